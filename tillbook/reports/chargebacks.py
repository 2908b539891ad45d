"""Reports on chargeback rates, dispute outcomes and open dispute exposure."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    median,
    to_date,
    unix_date,
    when,
)

from tillbook.functions.accounting import is_charge, is_sale
from tillbook.functions.dates import (
    calendar_days_between,
    calendar_months_between,
    explode_days,
    truncate_to_month,
)
from tillbook.functions.money import USD, cents_to_usd, ratio, divide_and_round, total
from tillbook.functions.text import extract_reason_code
from tillbook.models.disputes import join_transactions
from tillbook.operators.joins import with_events


def compute_rate_by_processor(
    valued_transactions: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Compute the chargeback rate (disputes opened / charges made) per processor and month."""
    monthly_disputes = disputes.groupBy(
        "transaction_id", truncate_to_month("opened_at").alias("month")
    ).agg(
        expr("count(*) AS disputes"),
        expr("count_if(status = 'lost') AS lost"),
        expr("sum(amount_cents) AS cents"),
    )
    month = coalesce("event.month", truncate_to_month("created_at"))
    return (
        with_events(valued_transactions, monthly_disputes, "transaction_id", "month")
        .where(isnotnull("event") | is_charge())
        .groupBy("processor_id", month.alias("period_month"), "processor_name")
        .agg(
            count_if(isnull("event")).alias("charge_count"),
            total("event.disputes", "bigint").alias("dispute_count"),
            total("event.lost", "bigint").alias("lost_count"),
            total(cents_to_usd("event.cents")).alias("disputed_usd"),
        )
        .withColumn(
            "chargeback_rate", divide_and_round("dispute_count", "charge_count", 4)
        )
    )


def summarise_outcomes_by_reason(
    disputes: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return dispute outcome counts, win rate and median days to resolution per reason and processor."""
    days_to_resolve = when(
        col("status").isin("won", "lost"),
        calendar_days_between("opened_at", "resolved_at"),
    )
    won_count, lost_count, open_count = (
        count_if(col("status") == status) for status in ("won", "lost", "open")
    )
    return (
        join_transactions(disputes, transactions)
        .groupBy(extract_reason_code().alias("reason_code"), "processor_id")
        .agg(
            count("*").alias("dispute_count"),
            won_count.alias("won_count"),
            lost_count.alias("lost_count"),
            open_count.alias("open_count"),
            ratio(won_count, won_count + lost_count).alias("win_rate"),
            # Spark's exact median keeps one counter per distinct value, here per whole number of days.
            median(days_to_resolve).alias("median_days_to_resolve"),
        )
    )


def compute_daily_exposure(claims: DataFrame, as_of: date) -> DataFrame:
    """Return the open dispute count, exposure and amount already paid out per processor and day through `as_of`.

    Each dispute produces three deltas (opened, paid out, closed) regardless of its duration. Running sums
    of the deltas give per-processor balances, and only those balances are exploded into daily rows.
    """
    end_exclusive = lit(as_of + timedelta(days=1))
    dispute_intervals = (
        claims.where(
            "resolved_at IS NOT NULL OR (status IN ('won', 'lost')) IS NOT TRUE"
        )
        .select(
            "processor_id",
            col("dispute_amount_usd").alias("usd"),
            to_date("opened_at").alias("opened_on"),
            least(to_date("resolved_at"), end_exclusive).alias("closed_on"),
            expr(
                "if(is_settled, to_date(greatest(first_settled_at, opened_at)), NULL) AS paid_on"
            ),
        )
        .where("opened_on < closed_on")
    )
    # A payout date that is null or after the close falls back to the close date, where the closing delta offsets it.
    deltas_expr = """stack(3,
        opened_on,                  1,  usd, NULL,
        least(paid_on, closed_on),  0, NULL,  usd,
        closed_on,                 -1, -usd, -usd) AS (day, disputes, exposed, paid)"""
    cumulative_window = Window.partitionBy("processor_id").orderBy("day")
    balances = (
        dispute_intervals.selectExpr("processor_id", deltas_expr)
        .groupBy("processor_id", "day")
        .agg(
            F.sum("disputes").alias("disputes"),
            total("exposed").alias("exposed"),
            total("paid").alias("paid"),
        )
        .withColumns(
            {
                "open_count": F.sum("disputes").over(cumulative_window),
                "exposure_usd": F.sum("exposed").over(cumulative_window).cast(USD),
                "paid_out_usd": F.sum("paid").over(cumulative_window).cast(USD),
                "holds_through": date_sub(lead("day").over(cumulative_window), 1),
            }
        )
    )
    exposure_date = explode_days(col("day"), col("holds_through")).alias(
        "exposure_date"
    )
    return balances.where("open_count > 0").select(
        "processor_id", exposure_date, "open_count", "exposure_usd", "paid_out_usd"
    )


def compute_trailing_rate(
    transactions: DataFrame, disputes: DataFrame, days: int
) -> DataFrame:
    """Compute each merchant's chargeback rate over the trailing `days` days, for every day with a charge or dispute."""
    daily_disputes = disputes.groupBy(
        "transaction_id", to_date("opened_at").alias("day")
    ).count()
    trailing_window = (
        Window.partitionBy("merchant_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - days, 0)
    )
    charge_count = F.sum("charges").over(trailing_window)
    dispute_count = F.sum("disputes").over(trailing_window)
    return (
        with_events(
            transactions.where("merchant_id IS NOT NULL"),
            daily_disputes,
            "transaction_id",
            "day",
        )
        .where(isnotnull("event") | is_charge())
        .groupBy(
            "merchant_id",
            coalesce("event.day", to_date("created_at")).alias("activity_date"),
        )
        .agg(
            count_if(isnull("event")).alias("charges"),
            total("event.count", "bigint").alias("disputes"),
        )
        .select(
            "merchant_id",
            "activity_date",
            charge_count.alias(f"charges_{days}d"),
            dispute_count.alias(f"disputes_{days}d"),
        )
        .withColumn(
            f"chargeback_rate_{days}d",
            ratio(col(f"disputes_{days}d"), col(f"charges_{days}d")),
        )
    )


def build_vintage_curves(
    transactions: DataFrame, dispute_summary: DataFrame, as_of: date
) -> DataFrame:
    """Compute the cumulative share of disputed sales per processor, vintage month and age in months."""
    dispute_age = calendar_months_between("created_at", "first_disputed_at")
    return (
        transactions.where(is_sale())
        .join(dispute_summary, "transaction_id", "left")
        .groupBy(
            "processor_id",
            truncate_to_month("created_at").alias("vintage_month"),
            dispute_age.alias("dispute_age"),
        )
        .count()
        .withColumn("age_now", calendar_months_between("vintage_month", lit(as_of)))
        .where("age_now >= 0")
        .selectExpr("*", "explode(sequence(0, age_now)) AS age_months")
        .groupBy("processor_id", "vintage_month", "age_months")
        .agg(
            F.sum("count").alias("charge_count"),
            total("count", "bigint", where=expr("dispute_age <= age_months")).alias(
                "disputed_count"
            ),
        )
        .selectExpr("*", "disputed_count / charge_count AS disputed_share")
    )
