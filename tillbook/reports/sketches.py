"""Approximate dashboard metrics from mergeable sketches, whose size does not grow with the number of sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    to_date,
    unix_date,
    xxhash64,
)

from tillbook.functions.accounting import is_sale
from tillbook.functions.dates import truncate_to_month

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1/_QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_active_merchants(transactions: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct merchants with sales per processor, daily and over the trailing `window_days` days.

    Builds one HyperLogLog sketch per processor and day. The trailing estimate unions those sketches
    instead of recounting the sales.
    """
    trailing_window = (
        Window.partitionBy("processor_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - window_days, 0)
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("merchant_id"), _HLL_LG_CONFIG_K)
    return (
        transactions.where(is_sale() & isnotnull("merchant_id"))
        .groupBy("processor_id", to_date("created_at").alias("activity_date"))
        .agg(count("*").alias("charge_count"), sketch.alias("sketch"))
        .select(
            "processor_id",
            "activity_date",
            "charge_count",
            hll_sketch_estimate("sketch").alias("merchants_day"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                f"merchants_{window_days}d"
            ),
        )
    )


def estimate_charge_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 sale amounts per processor, currency and month."""
    quantiles = percentile_approx(
        "gross_amount_cents", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        transactions.where(is_sale())
        .groupBy(
            "processor_id",
            col("txn_currency").alias("currency"),
            truncate_to_month("created_at").alias("period_month"),
        )
        .agg(
            count("*").alias("charge_count"),
            F.min("gross_amount_cents").alias("min_cents"),
            quantiles[0].alias("p50_cents"),
            quantiles[1].alias("p90_cents"),
            quantiles[2].alias("p99_cents"),
            F.max("gross_amount_cents").alias("max_cents"),
        )
    )
