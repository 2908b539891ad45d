"""Idempotent CSV ingestion jobs. Rerunning against the same output never loads data twice."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.ledger import refresh_ledger
from tillbook.ingest.csv_tables import load_csv_tables
from tillbook.ingest.loading import (
    QUARANTINE_TABLE,
    load_export_files,
    with_loaded_files,
)
from tillbook.ingest.parsing import EXPORT_FEEDS
from tillbook.models.books import Books
from tillbook.models.ledger import LEDGER_COLUMNS
from tillbook.models.publishing import LEDGER, get_model_table
from tillbook.operators.joins import union_all
from tillbook.quality.row_accounts import profile_columns
from tillbook.sources.raw import RawTables, read_source
from tillbook.sources.schemas import LANDING_LINES, RAW_SOURCES
from tillbook.sources.warehouse import Warehouse


def load_csv_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the six raw tables with the CSV files in `<source_dir>/<table>`, and profile every column."""
    loaded_tables = load_csv_tables(Warehouse(spark, output_dir), source_dir)
    return union_all(
        [profile_columns(source.name, loaded_tables[source]) for source in RAW_SOURCES]
    )


def ingest_transaction_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid transaction file lines to the raw table, quarantine the rest, and return the table."""
    return _ingest_feed_files(spark, source_dir, output_dir, "transactions")


def ingest_settlement_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid settlement file lines to the raw table, quarantine the rest, and return the table."""
    return _ingest_feed_files(spark, source_dir, output_dir, "settlements")


def ingest_dispute_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid dispute file lines to the raw table, quarantine the rest, and return the table."""
    return _ingest_feed_files(spark, source_dir, output_dir, "disputes")


def ingest_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all feeds' files and return each rejected line with its reason, for follow-up with the sender."""
    warehouse = Warehouse(spark, output_dir)
    load_export_files(warehouse, read_source(spark, source_dir, LANDING_LINES))
    return warehouse.append_only(QUARANTINE_TABLE).read()


def export_files_to_ledger(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending export files and merge the resulting changes into the ledger table.

    Return the ledger with a `change_type` column marking each entry as added, changed or unchanged by the last merge.
    """
    warehouse = Warehouse(spark, output_dir)
    raw = RawTables.read(spark, source_dir)
    table = get_model_table(warehouse, LEDGER)
    if not table.exists:
        refresh_ledger(table, Books(raw))
    load_export_files(warehouse, raw[LANDING_LINES])
    books = Books(with_loaded_files(raw, warehouse))
    refresh_ledger(
        table,
        books,
        [f"{table.version} AS merged_onto"],
        {"merged_onto": table.version},
    )

    base_version = table.notes.get("merged_onto", table.version)
    entries = table.read()
    was_merged = f"merged_onto <=> {base_version}"
    existing_keys = (
        table.at_version(base_version)
        .read()
        .selectExpr("transaction_id", "'changed' AS change_type")
    )
    merged = (
        entries.where(was_merged)
        .join(existing_keys, "transaction_id", "left")
        .fillna({"change_type": "added"})
    )
    unchanged = entries.where(f"NOT {was_merged}").selectExpr(
        "*", "'unchanged' AS change_type"
    )
    return unchanged.unionByName(merged).select(*LEDGER_COLUMNS, "change_type")


def _ingest_feed_files(
    spark: SparkSession, source_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    load_export_files(warehouse, read_source(spark, source_dir, LANDING_LINES), feed)
    return warehouse.append_only(EXPORT_FEEDS[feed].name).read()
