"""Size estimates for deciding whether a DataFrame can be broadcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillbook.sources.scratch import materialise

# The rate and processor tables do not grow with transaction volume; this is hundreds of times their size.
LOOKUP_TABLE_LIMIT_BYTES = 16 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")` and derived from input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small enough; otherwise leave it to be shuffled."""
    return broadcast(df) if estimate_size_bytes(df) <= LOOKUP_TABLE_LIMIT_BYTES else df


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Return `df` with size statistics that are reliable for join planning.

    Spark estimates a filtered table at its unfiltered size. Materialising it exposes the actual size,
    so it is broadcast if small and shuffled otherwise.
    """
    return df if can_broadcast(df) else materialise(df)
