"""Detect days when foreign currency amounts were booked at par because the FX rate was missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, to_date

from tillbook.functions.money import total
from tillbook.models.fx import with_fx_rates
from tillbook.operators.joins import union_all
from tillbook.operators.sizing import broadcast_if_small

_RATE_KEY = ("currency", "rate_date")


def find_rate_gaps(
    staged_transactions: DataFrame, legs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each currency and date missing a required FX rate, with the affected counts and amounts.

    Reconciliation cannot detect these gaps, because both sides fall back to the same rate of 1.
    """
    daily_transactions = _aggregate_daily_foreign_amounts(
        staged_transactions.select("currency", "created_at", "gross_amount_cents")
    )
    daily_legs = _aggregate_daily_foreign_amounts(
        legs.select("settlement_currency", "settled_at", "settled_amount_cents")
    )
    daily_totals = [
        daily_transactions.toDF(*_RATE_KEY, "transaction_count", "gross_cents"),
        daily_legs.toDF(*_RATE_KEY, "leg_count", "settled_cents"),
    ]
    measures = ("transaction_count", "leg_count", "gross_cents", "settled_cents")
    required_rates = (
        union_all(daily_totals)
        .groupBy(*_RATE_KEY)
        .agg(*(total(name, "bigint").alias(name) for name in measures))
    )
    quoted_days = rates.groupBy("currency").agg(count("usd_rate").alias("quoted_days"))
    return (
        with_fx_rates(required_rates, rates, "currency", "rate_date")
        .where("usd_rate IS NULL")
        .join(broadcast_if_small(quoted_days), "currency", "left")
        .selectExpr(
            *required_rates.columns, "(quoted_days > 0) IS TRUE AS currency_has_rates"
        )
    )


def _aggregate_daily_foreign_amounts(amounts: DataFrame) -> DataFrame:
    """Count non-USD rows and sum absolute amounts per currency and day. Expects (currency, timestamp, cents)."""
    return (
        amounts.toDF("currency", "needed_at", "cents")
        .where("currency IS DISTINCT FROM 'USD'")
        .groupBy("currency", to_date("needed_at"))
        .agg(count("*"), expr("sum(abs(cents))"))
    )
