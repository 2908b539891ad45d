"""Job entry points. Each takes a SparkSession and the source directory and returns a DataFrame.

Jobs that write tables also take `output_dir`, which defaults to a new directory under the
session's `spark.checkpoint.dir`.
"""
