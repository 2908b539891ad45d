"""Convert transactions to USD and match them to their settlement legs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.money import USD, cents_to_amount, cents_to_usd
from tillbook.models.fx import with_booking_rate
from tillbook.operators.sizing import broadcast_if_small


def filter_listed_transactions(staged: DataFrame, processors: DataFrame) -> DataFrame:
    """Keep the bookable transactions, those with a listed processor, and add the processor's payout terms."""
    processor_terms = processors.selectExpr(
        "processor_id", "processor_name", "payout_delay_days"
    )
    renamed = staged.withColumnsRenamed(
        {"status": "transaction_status", "currency": "txn_currency"}
    )
    return renamed.join(broadcast_if_small(processor_terms), "processor_id")


def with_is_listed(df: DataFrame, processors: DataFrame) -> DataFrame:
    """Add `is_listed`, which is null for the rows that `filter_listed_transactions` would drop."""
    listed_processors = processors.selectExpr("processor_id", "true AS is_listed")
    return df.join(broadcast_if_small(listed_processors), "processor_id", "left")


def convert_transactions_to_usd(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add gross, fee and net amounts in USD, using the rate on the authorisation date."""
    return with_booking_rate(
        transactions, rates, "txn_currency", "created_at"
    ).withColumns(
        {
            f"{prefix}_amount_usd": cents_to_usd(f"{prefix}_amount_cents")
            for prefix in ("gross", "fee", "net")
        }
    )


def convert_legs_to_usd(legs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each leg's USD amount, using the market rate on its settlement date rather than the processor's rate."""
    with_rate = with_booking_rate(legs, rates, "settlement_currency", "settled_at")
    return with_rate.withColumn(
        "settled_amount_usd", cents_to_usd("settled_amount_cents")
    )


def with_leg_totals(transactions: DataFrame, usd_legs: DataFrame) -> DataFrame:
    """Add each transaction's settlement totals and the details of its latest leg.

    Legs are aggregated before the join to avoid fan-out and skew.
    """
    leg_totals = aggregate_legs(usd_legs, ["transaction_id"])
    return with_settlement_status(
        transactions.join(leg_totals, "transaction_id", "left")
    )


def aggregate_legs(usd_legs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate legs by `key`, returning their totals and the details of the latest leg."""
    return usd_legs.groupBy(*key).agg(
        expr("min(settled_at) AS first_settled_at"),
        expr("max(settled_at) AS settled_at"),
        expr(
            "max(struct(settled_at, settlement_id, settlement_currency, payout_id)) AS last_leg"
        ),
        expr("sum(settled_amount_cents) AS settled_amount_cents"),
        expr(f"cast(sum(settled_amount_usd) AS {USD}) AS settled_amount_usd"),
    )


def with_settlement_status(transactions: DataFrame) -> DataFrame:
    """Add `is_settled` and `settlement_status`. A transaction is settled if it has at least one leg."""
    return transactions.selectExpr(
        "*",
        "settled_at IS NOT NULL AS is_settled",
        "if(settled_at IS NOT NULL, 'settled', 'unsettled') AS settlement_status",
    )


def build_leg_view(usd_legs: DataFrame) -> DataFrame:
    """Return settlement legs with amounts in both the settlement currency and USD."""
    return usd_legs.select(
        "settlement_id",
        "transaction_id",
        "payout_id",
        "settled_at",
        "settlement_currency",
        cents_to_amount("settled_amount_cents").alias("settled_amount"),
        "usd_rate",
        "settled_amount_usd",
    )


def build_settlement_view(matched_transactions: DataFrame) -> DataFrame:
    """Return matched transactions with every amount in both its original currency and USD."""
    return matched_transactions.select(
        "transaction_id",
        "merchant_id",
        "processor_id",
        "processor_name",
        "transaction_type",
        "transaction_status",
        "txn_currency",
        "created_at",
        cents_to_amount("gross_amount_cents").alias("gross_amount"),
        "gross_amount_usd",
        cents_to_amount("fee_amount_cents").alias("fee_amount"),
        "fee_amount_usd",
        cents_to_amount("net_amount_cents").alias("net_amount"),
        "net_amount_usd",
        "last_leg.settlement_id",
        "settled_at",
        "last_leg.settlement_currency",
        "last_leg.payout_id",
        "settlement_status",
        cents_to_amount("settled_amount_cents").alias("settled_amount"),
        "settled_amount_usd",
    )


def build_transaction_facts(matched_transactions: DataFrame) -> DataFrame:
    """Build the transaction fact table. Amounts are in USD only, so they are additive across rows."""
    return matched_transactions.selectExpr(
        "transaction_id",
        "merchant_id",
        "processor_id",
        "transaction_type",
        "transaction_status",
        "txn_currency",
        "created_at",
        "to_date(created_at) AS transaction_date",
        "gross_amount_usd",
        "fee_amount_usd",
        "net_amount_usd",
        "settlement_status",
        "settled_at",
        "settled_amount_usd",
    )
