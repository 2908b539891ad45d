"""Staging models: deduplicate to the latest row per key, select declared columns and mask PII.

Rows are not filtered or cleaned based on their values. Data quality checks live in `tillbook.quality`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillbook.functions.text import mask
from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.versions import get_latest_rows
from tillbook.sources.schemas import FX_RATES, TRANSACTIONS, Source

# Fees have the same sign as the gross amount, so the subtraction also holds for refunds.
NET_AMOUNT_EXPR = "gross_amount_cents - fee_amount_cents AS net_amount_cents"


def stage_feed(df: DataFrame, source: Source, in_place: bool = False) -> DataFrame:
    """Return the most recently loaded row for each key of a feed.

    `in_place` shuffles only the key columns, plus the full rows of duplicated keys. Use it when the
    result is about to be written and would not benefit from being partitioned by key.
    """
    return _deduplicate_feed(df, source, in_place).selectExpr(*source.business_columns)


def stage_transactions(df: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the latest version of each transaction, with its net amount."""
    return _deduplicate_feed(df, TRANSACTIONS, in_place).selectExpr(
        "transaction_id",
        "merchant_id",
        "processor_id",
        "transaction_type",
        "gross_amount_cents",
        "currency",
        "fee_amount_cents",
        NET_AMOUNT_EXPR,
        "status",
        "created_at",
    )


def stage_fx_rates(df: DataFrame) -> DataFrame:
    """Return the latest rate for each currency and day.

    Aggregating tells the optimizer that the key is unique, so it can eliminate joins whose rate is unused.
    """
    return df.groupBy(*FX_RATES.key).agg(
        expr("max_by(usd_rate, loaded_at) AS usd_rate")
    )


def stage_merchants(df: DataFrame) -> DataFrame:
    """Mask the email address in the merchant table or its extracts."""
    masked = df.withColumn("merchant_email", mask(col("merchant_email")))
    return masked.withColumnRenamed("merchant_email", "merchant_email_masked")


def _deduplicate_feed(df: DataFrame, source: Source, in_place: bool) -> DataFrame:
    """Keep the latest row per key. Within a load, prefer export file rows, then the last file and line."""
    order_cols = [
        name for name in ("loaded_at", "file_name", "line_no") if name in df.columns
    ]
    if not in_place:
        return get_latest_rows(df, source.key, by=order_cols)
    dup_filter = KeyFilter(
        df.groupBy(*source.key).count().where("count > 1").drop("count")
    )
    return dup_filter.ruled_out(df).unionByName(
        get_latest_rows(dup_filter.roughly(df), source.key, by=order_cols)
    )
