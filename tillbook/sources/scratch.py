"""Shared scratch storage for intermediate results, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# The data is mostly IDs and wide decimals, which the default Snappy codec compresses poorly.
PARQUET_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so it is computed only once for multiple downstream consumers."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back.

    Unlike a checkpoint, the Parquet copy has size statistics and supports column pruning.
    """
    return _materialise_to_folder(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def saved_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialise`, but delete the scratch folder when the context exits."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    try:
        yield _materialise_to_folder(rows, folder)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _materialise_to_folder(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
