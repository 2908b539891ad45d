"""Restatements of a closed accounting period caused by late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.dates import wall_clock
from tillbook.incremental.touched import Increment
from tillbook.models.books import Books
from tillbook.operators.key_filter import KeyFilter
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import FEEDS, TRANSACTIONS
from tillbook.sources.scratch import materialise

_TRACKED_FIELDS = "struct(merchant_id, transaction_at, revenue_category, transaction_amount_usd, settled_amount_usd)"


def restatements(raw: RawTables, close_date: date) -> DataFrame:
    """Return entries dated before `close_date` that loads since then added, removed or changed in a tracked field."""
    candidate_ids = materialise(_get_restatement_candidates(raw, close_date))

    def get_closed_entries(tables: RawTables, alias: str) -> DataFrame:
        ledger = (
            Books(tables)
            .around(candidate_ids)
            .fct_ledger_entries.where(col("transaction_at") < wall_clock(close_date))
        )
        return ledger.selectExpr("transaction_id", f"{_TRACKED_FIELDS} AS {alias}")

    return (
        get_closed_entries(raw.loaded_before(close_date), "old")
        .join(get_closed_entries(raw, "new"), "transaction_id", "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "transaction_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.revenue_category AS old_category",
            "new.revenue_category AS new_category",
            "old.transaction_amount_usd AS old_amount_usd",
            "new.transaction_amount_usd AS new_amount_usd",
            "old.settled_amount_usd AS old_settled_usd",
            "new.settled_amount_usd AS new_settled_usd",
        )
    )


def _get_restatement_candidates(raw: RawTables, close_date: date) -> DataFrame:
    """Return the IDs of transactions that may have changed, to avoid building both ledgers in full."""
    post_close = raw.loaded_since(close_date)
    affected_ids = Increment(
        raw.loaded_before(close_date), {feed: post_close[feed] for feed in FEEDS}
    ).touched_transactions()
    versions_in_period = raw[TRANSACTIONS].where(
        col("created_at") < wall_clock(close_date)
    )
    return KeyFilter(affected_ids).roughly(versions_in_period.select("transaction_id"))
