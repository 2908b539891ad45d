"""Merchant and cohort reporting jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import policy
from tillbook.models.books import Books
from tillbook.operators.joins import union_all
from tillbook.reports import cohorts, merchants, sketches
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import MERCHANT_EXTRACTS, MERCHANTS


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly GMV and net revenue per merchant, with its signup cohort and age in months."""
    books = Books.read(spark, source_dir)
    return cohorts.compute_cohort_activity(
        books.monthly_net_revenue, books.dim_merchant
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the active merchants in each signup cohort for each subsequent month."""
    books = Books.read(spark, source_dir)
    return cohorts.build_retention_matrix(books.transactions, books.dim_merchant)


def cohort_payback(
    spark: SparkSession,
    source_dir: str,
    *,
    assumed_cac_usd: int = policy.ASSUMED_CAC_USD
) -> DataFrame:
    """Return the ratio of cumulative net revenue to acquisition cost per cohort and month."""
    books = Books.read(spark, source_dir)
    return cohorts.build_payback_curves(
        books.monthly_net_revenue, books.dim_merchant, assumed_cac_usd
    )


def merchant_activity_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned merchants per month."""
    return cohorts.compute_growth_accounting(Books.read(spark, source_dir).transactions)


def ledger_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ledger entry with the merchant's status and category as of the transaction time."""
    books = Books.read(spark, source_dir)
    entry_columns = ("transaction_id", "merchant_id", "created_at AS transaction_at")
    joined = merchants.with_merchant_as_of(books.transactions, books.merchant_snapshot)
    return joined.selectExpr(
        *entry_columns, "version_no", "merchant_status", "merchant_category"
    )


def losses_by_merchant_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate chargebacks and bad debt by point-in-time and current merchant status."""
    books = Books.read(spark, source_dir)
    return merchants.compute_losses_by_status(
        books.earnings, books.merchant_snapshot, books.dim_merchant
    )


def merchant_status_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each merchant's status periods, with their duration and the next status."""
    return merchants.build_status_periods(
        Books.read(spark, source_dir).merchant_snapshot
    )


def top_merchants(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top merchants by GMV for each month, with their share of the platform total."""
    books = Books.read(spark, source_dir)
    return merchants.get_top_merchants_by_gmv(
        books.valued_transactions, books.dim_merchant, count
    )


def linked_merchant_groups(
    spark: SparkSession,
    source_dir: str,
    *,
    placeholders: Sequence[str] = ("nobody@unset.example",)
) -> DataFrame:
    """Group accounts that have ever shared an email address, e.g. a suspended merchant and its new account."""
    raw = RawTables.read(spark, source_dir)
    return merchants.find_linked_accounts(
        union_all([raw[MERCHANTS], raw[MERCHANT_EXTRACTS]]), placeholders
    )


def approx_active_merchants(
    spark: SparkSession, source_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate distinct merchants with sales per processor, daily and over a trailing window of `days` days."""
    return sketches.estimate_active_merchants(
        Books.read(spark, source_dir).transactions, days
    )


def approx_charge_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate sale amount percentiles per processor, currency and month."""
    return sketches.estimate_charge_percentiles(
        Books.read(spark, source_dir).transactions
    )
