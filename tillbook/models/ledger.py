"""The ledger: one entry per transaction, with the accounting policy applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.accounting import (
    bad_debt_writeoff,
    fx_gain_loss,
    revenue_category,
)
from tillbook.models.transactions import with_leg_totals

LEDGER_COLUMNS = (
    "transaction_id",
    "merchant_id",
    "processor_id",
    "transaction_type",
    "txn_currency",
    "transaction_at",
    "settlement_status",
    "settled_at",
    "payout_id",
    "transaction_amount_usd",
    "settled_amount_usd",
    "dispute_status",
    "dispute_resolved_at",
    "revenue_category",
    "fx_gain_loss_usd",
    "bad_debt_writeoff_usd",
)


def build_ledger_entries(
    matched_transactions: DataFrame, dispute_summary: DataFrame
) -> DataFrame:
    """Add dispute status, revenue category, FX gain/loss and write-off to matched transactions."""
    return apply_accounting_policy(
        matched_transactions.join(dispute_summary, "transaction_id", "left")
    )


def apply_accounting_policy(transactions: DataFrame) -> DataFrame:
    """Add revenue category, FX gain/loss and write-off to matched transactions that already include dispute status."""
    enriched_df = transactions.withColumns(
        {"revenue_category": revenue_category(), "fx_gain_loss_usd": fx_gain_loss()}
    )
    return enriched_df.withColumn("bad_debt_writeoff_usd", bad_debt_writeoff())


def with_write_offs(
    valued_transactions: DataFrame, disputed_legs: DataFrame, dispute_summary: DataFrame
) -> DataFrame:
    """Add only the dispute status and write-off columns needed for net revenue.

    Only disputed transactions can be written off, so settlement legs of other transactions may be omitted.
    """
    entries = build_ledger_entries(
        with_leg_totals(valued_transactions, disputed_legs), dispute_summary
    )
    return entries.selectExpr(
        *dict.fromkeys(valued_transactions.columns + dispute_summary.columns),
        "bad_debt_writeoff_usd"
    )


def build_ledger_view(
    entries: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project entries onto the ledger schema, followed by any `extra_columns`."""
    aliased_df = entries.selectExpr(
        "*",
        "created_at AS transaction_at",
        "net_amount_usd AS transaction_amount_usd",
        "last_leg.payout_id",
    )
    return aliased_df.selectExpr(*LEDGER_COLUMNS, *extra_columns)
