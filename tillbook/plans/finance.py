"""Finance and treasury reports: period close, FX and cash."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.restatements import restatements
from tillbook.incremental.touched import rate_users
from tillbook.models.books import Books
from tillbook.reports import cash, closing, currency
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import FX_RATES


def ledger_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the ledger by month and revenue category for the period close."""
    return closing.sum_by_category(Books.read(spark, source_dir).fct_ledger_entries)


def bad_debt_by_close_month(
    spark: SparkSession, source_dir: str, *, lag_days: Sequence[int] = (0, 15)
) -> DataFrame:
    """Sum write-offs by the close month that recognises them, for each lag between loss and recognition."""
    return closing.sum_writeoffs_by_close_month(
        Books.read(spark, source_dir).disputed.entries, lag_days
    )


def bad_debt_allowance(
    spark: SparkSession, source_dir: str, *, as_of: date = date(2026, 12, 31)
) -> DataFrame:
    """Estimate ultimate write-offs for each transaction month using the chain-ladder method."""
    return closing.compute_chain_ladder(Books.read(spark, source_dir).earnings, as_of)


def gmv_to_ledger_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the reconciling items between each month's GMV and its gross revenue in the ledger."""
    return closing.build_gmv_bridge(Books.read(spark, source_dir).entries)


def revenue_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each merchant's month-on-month change in net revenue into volume, refunds and write-offs."""
    return closing.compute_month_on_month_change(
        Books.read(spark, source_dir).monthly_net_revenue
    )


def ledger_restatements(
    spark: SparkSession, source_dir: str, *, close: date = date(2026, 10, 1)
) -> DataFrame:
    """List entries in the period before `close` that later loads added, removed or changed."""
    return restatements(RawTables.read(spark, source_dir), close)


def audit_sample(
    spark: SparkSession, source_dir: str, *, size: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Return a deterministic audit sample of ledger entries, stratified by month and category."""
    return closing.stratified_sample(
        Books.read(spark, source_dir).fct_ledger_entries, size, salt
    )


def fx_gain_loss_by_corridor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute FX gains and losses by month, transaction currency and settlement currency."""
    return currency.compute_fx_gains_by_corridor(
        Books.read(spark, source_dir).matched_transactions
    )


def fx_correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """List entries affected by FX rate corrections, valued at both the original and the current rates."""
    books = Books.read(spark, source_dir)
    rates = currency.get_first_and_current_rates(books.raw[FX_RATES])
    affected_books = books.around(
        rate_users(books.raw, rates.where("old_rate IS DISTINCT FROM new_rate"))
    )
    return currency.find_revalued_transactions(
        affected_books.transactions, affected_books.stg_settlements, rates
    )


def fx_last_known_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """List transactions booked at par due to a missing FX rate, with the error against the last known rate."""
    books = Books.read(spark, source_dir)
    return currency.revalue_at_last_known_rate(books.transactions, books.stg_fx_rates)


def revenue_in_reporting_currency(
    spark: SparkSession, source_dir: str, *, reporting_currency: str = "EUR"
) -> DataFrame:
    """Compute GMV and refunds per merchant and month, converted to `reporting_currency`."""
    books = Books.read(spark, source_dir)
    return currency.convert_to_reporting_currency(
        books.valued_transactions, books.stg_fx_rates, reporting_currency
    )


def processor_fx_markup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each processor's FX markup by comparing its applied rates with market rates."""
    books = Books.read(spark, source_dir)
    return currency.compute_conversion_markups(
        books.stg_settlements, books.transactions, books.stg_fx_rates
    )


def unsettled_aging(
    spark: SparkSession, source_dir: str, *, as_of: date = date(2027, 1, 1)
) -> DataFrame:
    """Group outstanding processor receivables by time overdue, reporting disputed amounts separately."""
    books = Books.read(spark, source_dir)
    return cash.compute_receivables_aging(
        books.matched_transactions, books.stg_disputes, as_of
    )


def receivable_balance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each merchant's running balance of amounts booked but not yet paid out."""
    books = Books.read(spark, source_dir)
    return cash.compute_running_balances(books.valued_transactions, books.valued_legs)


def payout_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each processor's payout latency in days with its SLA, by month."""
    books = Books.read(spark, source_dir)
    return cash.compute_payout_latency(books.stg_settlements, books.transactions)
