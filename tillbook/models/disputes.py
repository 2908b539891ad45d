"""Dispute models at transaction grain and dispute grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillbook.functions.dates import calendar_days_between
from tillbook.functions.money import cents_to_amount, cents_to_usd
from tillbook.operators.joins import lookup_join
from tillbook.operators.sizing import can_broadcast


def dispute_standing(
    disputes: DataFrame, key_columns: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Summarize disputes by `key_columns`. The most recently opened dispute sets the status; the highest ID breaks ties."""
    return (
        disputes.where("transaction_id IS NOT NULL")
        .groupBy(*key_columns)
        .agg(
            expr("max(struct(opened_at, dispute_id, status, resolved_at)) AS deciding"),
            expr("min(opened_at) AS first_disputed_at"),
            expr("max(coalesce(resolved_at, opened_at)) AS last_dispute_activity_at"),
        )
        .selectExpr(
            *key_columns,
            "deciding.dispute_id AS deciding_dispute_id",
            "deciding.status AS dispute_status",
            "deciding.opened_at AS dispute_opened_at",
            "deciding.resolved_at AS dispute_resolved_at",
            "first_disputed_at",
            "last_dispute_activity_at",
        )
    )


def join_transactions(disputes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Inner join disputes to their transactions."""
    if not can_broadcast(disputes):
        # The semi join preserves the transactions' partitioning and leaves few rows for the salted join to shuffle.
        transactions = transactions.join(
            disputes.select("transaction_id").distinct(), "transaction_id", "left_semi"
        )
    return lookup_join(
        disputes, transactions, ["transaction_id"], "inner", spread_by="dispute_id"
    )


def build_valued_claims(disputes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join disputes to ledger entries and add the disputed amount in its original currency and in USD at the entry's rate."""
    return join_transactions(disputes, entries).withColumns(
        {
            "dispute_amount": cents_to_amount("amount_cents"),
            "dispute_amount_usd": cents_to_usd("amount_cents"),
        }
    )


def build_claim_view(claims: DataFrame) -> DataFrame:
    """Select each claim with its transaction's settlement status and settled amount."""
    return claims.selectExpr(
        "dispute_id",
        "transaction_id",
        "reason",
        "status AS dispute_status",
        "dispute_amount",
        "opened_at",
        "resolved_at",
        "merchant_id",
        "processor_id",
        "settlement_status",
        "settled_amount_usd",
        "dispute_amount_usd",
        "dispute_id = deciding_dispute_id AS is_deciding",
    )


def build_dispute_facts(claims: DataFrame) -> DataFrame:
    """Build the dispute fact table. Amounts remain in the transaction currency."""
    return claims.select(
        "dispute_id",
        "transaction_id",
        "merchant_id",
        "processor_id",
        "reason",
        col("status").alias("dispute_status"),
        "dispute_amount",
        "opened_at",
        "resolved_at",
        calendar_days_between("opened_at", "resolved_at").alias("days_to_resolve"),
        col("settlement_status").alias("transaction_settlement_status"),
    )
