"""Incremental refresh of the revenue mart, keyed by merchant and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.dates import truncate_to_month
from tillbook.incremental.ledger import LEDGER_SOURCES
from tillbook.incremental.loads import inspect_loads
from tillbook.models.books import Books
from tillbook.models.publishing import KEYS, REVENUE_MART
from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.merge import merge_rows
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import DISPUTES, TRANSACTIONS
from tillbook.sources.scratch import saved_meanwhile
from tillbook.sources.warehouse import CommitMetadata, StoredTable

MART_KEY = KEYS[REVENUE_MART]


def refresh_revenue_mart(
    table: StoredTable,
    books: Books,
    extra_columns: Sequence[str] = (),
    metadata: CommitMetadata | None = None,
) -> None:
    """Refresh the stored mart from `books`, recomputing only the keys affected by unapplied loads.

    `extra_columns` are SQL expressions added to the rows written by this run.
    """
    loads = inspect_loads(books.raw, LEDGER_SOURCES, table.notes.get("loads"))
    metadata = {**(metadata or {}), "loads": loads.fingerprint}

    def merge_into_mart(source: Books, scope: DataFrame | None) -> None:
        updates = source.mart_revenue_monthly
        merge_rows(
            table,
            updates.selectExpr("*", *extra_columns),
            MART_KEY,
            updates.columns,
            scope,
            metadata,
        )

    if loads.increment:
        with (
            saved_meanwhile(
                loads.increment.touched_transactions().distinct()
            ) as affected_ids,
            saved_meanwhile(
                _get_affected_mart_keys(books.raw, affected_ids)
            ) as mart_keys,
            saved_meanwhile(
                _get_contributing_transactions(books.raw, mart_keys)
            ) as contributing_ids,
        ):
            merge_into_mart(books.around(contributing_ids), mart_keys)
    elif loads.changed:
        merge_into_mart(books, None)


def _get_affected_mart_keys(raw: RawTables, transaction_ids: DataFrame) -> DataFrame:
    """Return mart keys for all versions of the transactions, so a correction also refreshes the previous key."""
    id_filter = KeyFilter(transaction_ids)
    transaction_keys = id_filter.refine(
        id_filter.roughly(_get_transaction_mart_keys(raw)).distinct()
    )
    dispute_months = (
        _get_dispute_months(id_filter.roughly(raw[DISPUTES]))
        .withColumnRenamed("period_month", "opened_month")
        .distinct()
    )
    return (
        transaction_keys.join(dispute_months, "transaction_id", "left")
        .selectExpr(
            "merchant_id", "explode(array(period_month, opened_month)) AS period_month"
        )
        .where("period_month IS NOT NULL")
        .distinct()
    )


def _get_contributing_transactions(raw: RawTables, mart_keys: DataFrame) -> DataFrame:
    """Return the IDs of transactions with any version created or disputed in a merchant-month in `mart_keys`."""
    dispute_months = (
        KeyFilter(mart_keys.select("period_month"))
        .roughly(_get_dispute_months(raw[DISPUTES]))
        .distinct()
    )
    merchants = (
        KeyFilter(dispute_months.select("transaction_id"))
        .roughly(_get_transaction_mart_keys(raw))
        .drop("period_month")
        .distinct()
    )
    transaction_keys = _get_transaction_mart_keys(raw).unionByName(
        merchants.join(dispute_months, "transaction_id")
    )
    # Wrap the key in a struct so that matching is null-safe when the merchant is missing.
    key_expr = f"struct({', '.join(MART_KEY.columns)}) AS cell"
    matched = KeyFilter(mart_keys.selectExpr(key_expr)).exactly(
        transaction_keys.selectExpr("transaction_id", key_expr), "transaction_id"
    )
    return matched.select("transaction_id").distinct()


def _get_dispute_months(disputes: DataFrame) -> DataFrame:
    return disputes.select(
        "transaction_id", truncate_to_month("opened_at").alias("period_month")
    )


def _get_transaction_mart_keys(raw: RawTables) -> DataFrame:
    return raw[TRANSACTIONS].select(
        "transaction_id",
        "merchant_id",
        truncate_to_month("created_at").alias("period_month"),
    )
