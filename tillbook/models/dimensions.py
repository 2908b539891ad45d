"""The date dimension. The merchant and processor dimensions come directly from staging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit


def build_date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day from `start` to `end` (exclusive). Days of the week are numbered from Sunday = 0."""
    offsets = spark.range(0, (end - start).days, numPartitions=1)
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("date_day")
    ).selectExpr(
        "date_day",
        "year(date_day) AS year_number",
        "month(date_day) AS month_number",
        "date_format(date_day, 'yyyy-MM') AS year_month",
        "quarter(date_day) AS quarter_number",
        "dayofweek(date_day) - 1 AS day_of_week_number",
        "weekday(date_day) >= 5 AS is_weekend",
    )
