"""Jobs that build the models, from staging to the marts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook import policy
from tillbook.concurrency import map_concurrently
from tillbook.functions.dates import wall_clock
from tillbook.incremental.ledger import LEDGER_SOURCES
from tillbook.incremental.loads import inspect_loads
from tillbook.models.books import Books
from tillbook.models.disputes import build_claim_view
from tillbook.models.ledger_history import (
    LEDGER_HISTORY,
    build_ledger_history,
    get_ledger_as_of,
)
from tillbook.models.merchant_history import (
    HISTORY_TABLE,
    apply_merchant_snapshot,
    extend_stored_history,
    with_last_action,
)
from tillbook.models.privacy import PrivacyPolicy
from tillbook.models.publishing import STAGING_MODELS, publish_model
from tillbook.models.transactions import build_leg_view, build_settlement_view
from tillbook.operators.joins import union_all
from tillbook.quality.row_accounts import reconcile_row_counts
from tillbook.sources.raw import has_source, read_source
from tillbook.sources.schemas import MERCHANT_EXTRACTS, Source
from tillbook.sources.warehouse import Warehouse


def staging_layer_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six staging tables and reconcile raw row counts against duplicate, superseded and staged rows."""
    books = Books.read(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)

    def stage_source(source: Source) -> DataFrame:
        return reconcile_row_counts(
            source,
            books.raw[source],
            publish_model(warehouse, books, STAGING_MODELS[source]),
        )

    return union_all(map_concurrently(spark, stage_source, STAGING_MODELS))


def stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest loaded version of each charge and refund, with the net amount due to the merchant."""
    return Books.read(spark, source_dir).stg_transactions


def stg_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest loaded version of each settlement leg."""
    return Books.read(spark, source_dir).stg_settlements


def stg_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest loaded version of each dispute."""
    return Books.read(spark, source_dir).stg_disputes


def dim_merchant(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the merchant dimension. Email addresses are masked before it is written."""
    return publish_model(
        Warehouse(spark, output_dir), Books.read(spark, source_dir), "dim_merchant"
    )


def merchant_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed extracts to the stored SCD Type 2 merchant history, and return it."""
    table = Warehouse(spark, output_dir).table(HISTORY_TABLE)
    extend_stored_history(table, Books.read(spark, source_dir).stg_merchant_extracts)
    return table.read()


def merchant_list_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = datetime(2027, 1, 1, 5),
    extracts_before: date = date(2027, 1, 1),
) -> DataFrame:
    """Apply the merchant list to the stored history as a snapshot at `run_time`, and report the changes.

    If no history exists yet, it is first backfilled from any extracts taken before `extracts_before`.
    """
    table = Warehouse(spark, output_dir).table(HISTORY_TABLE)
    books = Books.read(spark, source_dir)
    if not table.exists and has_source(spark, source_dir, MERCHANT_EXTRACTS):
        is_before_cutoff = col("extracted_at") < wall_clock(extracts_before)
        extend_stored_history(
            table, books.stg_merchant_extracts.where(is_before_cutoff)
        )
    apply_merchant_snapshot(table, books.stg_merchants, run_time)
    return with_last_action(table)


def pii_masking_by_role(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    roles: Sequence[str] = ("bi_reader", "finance_admin"),
    tagged_columns: Sequence[str] = policy.PII_COLUMNS,
    privileged_roles: Sequence[str] = policy.PRIVILEGED_ROLES,
) -> DataFrame:
    """Publish the merchant extracts as one table per role, masking PII unless the role is privileged."""
    privacy = PrivacyPolicy(tuple(tagged_columns), tuple(privileged_roles))
    warehouse = Warehouse(spark, output_dir)
    extracts = read_source(spark, source_dir, MERCHANT_EXTRACTS)
    merchants = extracts.select(
        "merchant_id",
        "extracted_at",
        "merchant_name",
        "merchant_email",
        "category",
        "status",
    )

    def publish_for_role(role: str) -> DataFrame:
        table = warehouse.table(f"{role}/{MERCHANT_EXTRACTS.name}")
        table.replace(privacy.view_for(role, merchants.distinct()))
        return table.read().select(lit(role).alias("reader_role"), "*")

    return union_all(map_concurrently(spark, publish_for_role, roles))


def transactions_settled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions with processor and legs, in original currency and USD at transaction and settlement dates."""
    return build_settlement_view(Books.read(spark, source_dir).matched_transactions)


def settlement_legs_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each settlement leg with its booked market FX rate, so settled amounts can be traced to their legs."""
    return build_leg_view(Books.read(spark, source_dir).valued_legs)


def transaction_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each dispute with the amount paid out on its transaction, flagging the dispute used by the ledger."""
    return build_claim_view(Books.read(spark, source_dir).claims)


def fct_transactions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the transaction fact table, the source of USD volume and processor cost."""
    return publish_model(
        Warehouse(spark, output_dir), Books.read(spark, source_dir), "fct_transactions"
    )


def fct_disputes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dispute fact table, which holds each dispute's merchant, resolution time and payout status."""
    return publish_model(
        Warehouse(spark, output_dir), Books.read(spark, source_dir), "fct_disputes"
    )


def fct_ledger_entries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the full ledger: one entry per transaction with its category, FX gain or loss, and write-off."""
    return publish_model(
        Warehouse(spark, output_dir),
        Books.read(spark, source_dir),
        "fct_ledger_entries",
    )


def ledger_entry_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store every version of each ledger entry. Return the full history, or the snapshot at `as_of` if given."""
    table = Warehouse(spark, output_dir).table(LEDGER_HISTORY, "transaction_at")
    raw = Books.read(spark, source_dir).raw
    source_metadata = {"loads": inspect_loads(raw, LEDGER_SOURCES).fingerprint}
    if table.notes != source_metadata:
        table.replace(build_ledger_history(raw), source_metadata)
    return get_ledger_as_of(table.read(), as_of) if as_of else table.read()


def mart_revenue_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the revenue mart: volume, losses, cost and their ratios per merchant and month."""
    return publish_model(
        Warehouse(spark, output_dir),
        Books.read(spark, source_dir),
        "mart_revenue_monthly",
    )


def mart_merchant_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    assumed_cac_usd: int = policy.ASSUMED_CAC_USD,
) -> DataFrame:
    """Overwrite the merchant mart: cohort, active months and lifetime revenue relative to acquisition cost."""
    books = Books.read(spark, source_dir, policy.Settings(assumed_cac_usd))
    return publish_model(Warehouse(spark, output_dir), books, "mart_merchant_metrics")
