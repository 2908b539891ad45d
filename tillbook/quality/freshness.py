"""Feed freshness checks and late-arriving record counts for each daily run."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    make_dt_interval,
    max_by,
    min_by,
)

from tillbook.functions.dates import calendar_days_between, wall_clock
from tillbook.functions.money import total
from tillbook.operators.joins import union_all
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import FEEDS, Source

_SECONDS_PER_DAY = 86_400


def compute_feed_freshness(
    raw: RawTables,
    first_day: date,
    last_day: date,
    check_time: time = time(5),
    stale_after_hours: int = 24,
    late_after_days: int = 3,
) -> DataFrame:
    """Return one row per feed and daily check, with the latest load time and new key count since the previous check."""
    first_check = wall_clock(datetime.combine(first_day, check_time))
    num_checks = (last_day - first_day).days + 1
    # Zero-based index of the first check at or after a load. Negative for loads a day or more before `first_check`.
    check_no = ceil(
        (col("loaded_at") - first_check).cast("decimal(18,6)") / _SECONDS_PER_DAY
    ).cast("int")
    check_spine = (
        raw[FEEDS[0]]
        .sparkSession.range(num_checks, numPartitions=1)
        .select(
            explode(lit([source.name for source in FEEDS])).alias("source_table"),
            expr("int(id) AS check_no"),
        )
    )
    load_summaries = [
        _summarise_loads(raw[source], source, check_no, late_after_days)
        for source in FEEDS
    ]
    cumulative_window = Window.partitionBy("source_table").orderBy("check_no")
    return (
        union_all([check_spine, *load_summaries])
        .groupBy("source_table", "check_no")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            total("new_keys", "bigint").alias("new_keys"),
            total("late_keys", "bigint").alias("late_keys"),
        )
        .withColumn("last_loaded_at", F.max("loaded_at").over(cumulative_window))
        .where(f"check_no >= 0 AND check_no < {num_checks}")
        .withColumn("check_at", first_check + make_dt_interval("check_no"))
        .selectExpr(
            "source_table",
            "check_at",
            "last_loaded_at",
            f"(check_at - last_loaded_at <= INTERVAL {stale_after_hours} HOURS) IS NOT TRUE AS is_stale",
            "new_keys",
            "late_keys",
        )
    )


def find_stale_feeds(freshness: DataFrame) -> list[str]:
    """Return the names of the feeds that were stale at their latest check."""
    latest_checks = freshness.groupBy("source_table").agg(
        max_by("is_stale", "check_at").alias("is_stale")
    )
    return sorted(row.source_table for row in latest_checks.where("is_stale").collect())


def _summarise_loads(
    df: DataFrame, source: Source, check_no: Column, late_after_days: int
) -> DataFrame:
    """Return a feed's loads, with counts of the keys first seen in each load and how many of those were late."""
    is_late = calendar_days_between(source.event_time, "loaded_at") > late_after_days
    new_key_counts = (
        df.groupBy(*source.key)
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            min_by(is_late, "loaded_at").alias("came_late"),
        )
        .groupBy("loaded_at")
        .agg(count("*").alias("new_keys"), count_if("came_late").alias("late_keys"))
    )
    loads = union_all([new_key_counts, df.select("loaded_at").distinct()])
    return loads.withColumns({"source_table": lit(source.name), "check_no": check_no})
