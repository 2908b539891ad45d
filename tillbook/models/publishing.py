"""Publish models as warehouse tables or temporary views."""

from pyspark.sql import DataFrame

from tillbook.models.books import Books
from tillbook.operators.keys import UniqueKey
from tillbook.sources.schemas import (
    DISPUTES,
    FX_RATES,
    MERCHANTS,
    PROCESSORS,
    SETTLEMENTS,
    TRANSACTIONS,
)
from tillbook.sources.warehouse import CommitMetadata, StoredTable, Warehouse

LEDGER = "fct_ledger_entries"
REVENUE_MART = "mart_revenue_monthly"

STAGING_MODELS = {
    TRANSACTIONS: "stg_transactions",
    SETTLEMENTS: "stg_settlements",
    DISPUTES: "stg_disputes",
    FX_RATES: "stg_fx_rates",
    PROCESSORS: "stg_processors",
    MERCHANTS: "stg_merchants",
}

PUBLISHED_MODELS = (
    "merchant_snapshot",
    "dim_merchant",
    "dim_processor",
    "dim_date",
    "fct_transactions",
    "fct_disputes",
    LEDGER,
    REVENUE_MART,
    "mart_merchant_metrics",
)

# Unique keys, validated before a table is published.
KEYS = {
    "fct_transactions": UniqueKey(("transaction_id",)),
    "fct_disputes": UniqueKey(("dispute_id",)),
    LEDGER: UniqueKey(("transaction_id",)),
    REVENUE_MART: UniqueKey(("merchant_id", "period_month"), nullable=("merchant_id",)),
}

# Tables that grow with transaction volume are partitioned by the month of this column.
MONTH_COLUMNS = {
    **{
        STAGING_MODELS[feed]: feed.event_time
        for feed in (TRANSACTIONS, SETTLEMENTS, DISPUTES)
    },
    "entries": "created_at",
    "fct_transactions": "created_at",
    "fct_disputes": "opened_at",
    LEDGER: "transaction_at",
    REVENUE_MART: "period_month",
}


def get_model_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the warehouse table for a model."""
    return warehouse.table(name, MONTH_COLUMNS.get(name))


def publish_model(
    warehouse: Warehouse,
    books: Books,
    name: str,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite a model's table and read it back. Rows that violate its unique key never become visible."""
    table = get_model_table(warehouse, name)
    table.replace(
        books.model(name), metadata, KEYS[name].require if name in KEYS else None
    )
    return table.read()


def create_views(books: Books) -> None:
    """Register every staging and published model as a temporary view of the same name, for use in SQL."""
    for name in (*STAGING_MODELS.values(), *PUBLISHED_MODELS):
        books.model(name).createOrReplaceTempView(name)
