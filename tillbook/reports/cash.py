"""Reports on processor receivables and payout latency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    to_date,
    zeroifnull,
)

from tillbook.functions.accounting import is_non_failed_transaction
from tillbook.functions.dates import (
    calendar_days_between,
    truncate_to_month,
    wall_clock,
)
from tillbook.functions.money import USD, total
from tillbook.operators.joins import with_events

_AGING_BUCKET = """
    CASE
        WHEN days_overdue <= 0 THEN 'not_due'
        WHEN days_overdue <= 7 THEN '1_7'
        WHEN days_overdue <= 30 THEN '8_30'
        WHEN days_overdue <= 90 THEN '31_90'
        ELSE 'over_90'
    END"""


def compute_receivables_aging(
    matched_transactions: DataFrame, disputes: DataFrame, as_of: date
) -> DataFrame:
    """Bucket receivables outstanding at the start of `as_of` by days past the processor's agreed payout delay."""
    cutoff = wall_clock(as_of)
    is_unpaid = isnull("first_settled_at") | (col("first_settled_at") >= cutoff)
    open_dispute_counts = (
        disputes.where("status = 'open'")
        .groupBy("transaction_id")
        .agg(count("*").alias("open_disputes"))
    )
    return (
        matched_transactions.where(
            is_non_failed_transaction() & (col("created_at") < cutoff) & is_unpaid
        )
        .join(open_dispute_counts, "transaction_id", "left")
        .withColumn(
            "days_overdue",
            calendar_days_between("created_at", cutoff)
            - zeroifnull("payout_delay_days"),
        )
        .groupBy(
            "processor_id",
            expr(_AGING_BUCKET).alias("bucket"),
            isnotnull("open_disputes").alias("on_hold"),
        )
        .agg(
            count("*").alias("transaction_count"),
            total("net_amount_usd").alias("net_amount_usd"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def compute_running_balances(
    valued_transactions: DataFrame, valued_legs: DataFrame
) -> DataFrame:
    """Return each merchant's bookings, payouts and running balance for every day with a booking or payout."""
    daily_payouts = valued_legs.groupBy(
        "transaction_id", to_date("settled_at").alias("day")
    ).agg(total("settled_amount_usd").alias("usd"))
    is_payout = isnotnull("event")
    cumulative_window = Window.partitionBy("merchant_id").orderBy("balance_date")
    return (
        with_events(valued_transactions, daily_payouts, "transaction_id", "day")
        .where(is_payout | is_non_failed_transaction())
        .groupBy(
            "merchant_id",
            coalesce("event.day", to_date("created_at")).alias("balance_date"),
        )
        .agg(
            total("net_amount_usd", where=~is_payout).alias("booked_usd"),
            total("event.usd").alias("settled_usd"),
        )
        .withColumn(
            "balance_usd",
            expr("sum(booked_usd - settled_usd)").over(cumulative_window).cast(USD),
        )
    )


def compute_payout_latency(legs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarise days from transaction to payout per processor and month, compared with the agreed payout delay.

    Percentiles are exact. They are computed from a histogram of whole days, which avoids sorting the legs.
    """
    group_keys = ["processor_id", "settled_month"]
    histogram = (
        legs.groupBy("transaction_id", to_date("settled_at").alias("settled_on"))
        .count()
        .join(transactions, "transaction_id")
        .withColumns(
            {
                "settled_month": truncate_to_month("settled_on"),
                "lag": calendar_days_between("created_at", "settled_on"),
            }
        )
        .groupBy(*group_keys, "payout_delay_days", "lag")
        .agg(F.sum("count").alias("legs"))
    )
    group_window = Window.partitionBy(group_keys)

    def compute_lag_percentile(percent: int) -> Column:
        return expr(
            f"min(lag) FILTER (WHERE legs_so_far * 100 >= all_legs * {percent})"
        )

    return (
        histogram.withColumn(
            "legs_so_far", F.sum("legs").over(group_window.orderBy("lag"))
        )
        .withColumn("all_legs", F.sum("legs").over(group_window))
        .groupBy(group_keys)
        .agg(
            expr("sum(legs) AS leg_count"),
            expr("sum(legs * int(lag > payout_delay_days)) AS late_count"),
            expr("sum(legs * lag) / sum(legs) AS mean_lag_days"),
            compute_lag_percentile(50).alias("median_lag_days"),
            compute_lag_percentile(95).alias("p95_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
