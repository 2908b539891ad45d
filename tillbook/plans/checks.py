"""Jobs that run data quality checks and list the rows that fail them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import truncate_to_month
from tillbook.models.books import Books
from tillbook.models.publishing import STAGING_MODELS
from tillbook.quality import reconciliation, suite
from tillbook.quality.checks import list_orphans, list_violations
from tillbook.quality.freshness import compute_feed_freshness, find_stale_feeds
from tillbook.quality.rate_gaps import find_rate_gaps
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import FEEDS
from tillbook.sources.scratch import checkpoint
from tillbook.sources.warehouse import Warehouse


def data_test_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run every data test and store the results. Failures are logged, or raised at the end if `strict`."""
    table = Warehouse(spark, output_dir).table(suite.RESULTS_TABLE)
    with (
        Books.read(spark, source_dir)
        .staged_in_place()
        .saving(*(STAGING_MODELS[feed] for feed in FEEDS)) as staged,
        staged.by_transaction().saving("entries") as books,
    ):
        suite.run_suite(table, books)
    suite.report_failures("Data tests", suite.failed_checks(table.read()), strict)
    return table.read()


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List rows that reference a nonexistent merchant, processor or transaction."""
    books = Books.read(spark, source_dir)
    mart_keys = books.transactions.select(
        "merchant_id", truncate_to_month("created_at").alias("period_month")
    ).distinct()
    return list_orphans(
        books.using(mart_revenue_monthly=mart_keys),
        suite.RELATIONSHIP_CHECKS,
        suite.ROW_KEYS,
    )


def value_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List rows that fail an accepted-values or range check."""
    return list_violations(
        Books.read(spark, source_dir), suite.VALUE_CHECKS, suite.ROW_KEYS
    )


def oversized_disputes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List disputes that exceed their transaction's amount, at face value or in USD."""
    return reconciliation.oversized_disputes(Books.read(spark, source_dir).claims)


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether the ledger's settled total is within a cent of the total of all settlement legs."""
    books = Books.read(spark, source_dir)
    return reconciliation.reconcile_settled_total(
        books.valued_legs, books.fct_ledger_entries
    )


def settlement_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List reconciliation breaks: unmatched legs, settled failed transactions, and short or duplicate payments."""
    books = Books.read(spark, source_dir)
    return reconciliation.find_breaks(
        books.stg_settlements, books.stg_transactions, books.stg_processors
    )


def payout_tie_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each payout batch against the ledger and report cash with no matching entry."""
    books = Books.read(spark, source_dir)
    return reconciliation.tie_out_payouts(books.valued_legs, books.transactions)


def missing_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the currencies and dates where amounts were treated as USD because the FX rate was missing."""
    books = Books.read(spark, source_dir)
    return find_rate_gaps(
        books.stg_transactions, books.stg_settlements, books.stg_fx_rates
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2026, 1, 2),
    last_day: date = date(2027, 1, 1),
    strict: bool = False,
) -> DataFrame:
    """Report feed freshness before each daily run. Log feeds that are stale on `last_day`, or raise if `strict`."""
    freshness = checkpoint(
        compute_feed_freshness(RawTables.read(spark, source_dir), first_day, last_day)
    )
    suite.report_failures("Freshness checks", find_stale_feeds(freshness), strict)
    return freshness
