"""Chargeback reporting jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.books import Books
from tillbook.reports import chargebacks


def dispute_rate_by_processor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the chargeback rate and disputed USD amount per processor and month."""
    books = Books.read(spark, source_dir)
    return chargebacks.compute_rate_by_processor(
        books.valued_transactions, books.stg_disputes
    )


def dispute_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the win rate and median days to resolution per dispute reason and processor."""
    books = Books.read(spark, source_dir)
    return chargebacks.summarise_outcomes_by_reason(
        books.stg_disputes, books.disputed.transactions
    )


def open_dispute_exposure(
    spark: SparkSession, source_dir: str, *, as_of: date = date(2026, 12, 31)
) -> DataFrame:
    """Return end-of-day exposure to open disputes and the portion at risk of becoming bad debt."""
    return chargebacks.compute_daily_exposure(
        Books.read(spark, source_dir).claims, as_of
    )


def chargeback_rate_trailing(
    spark: SparkSession, source_dir: str, *, days: int = 30
) -> DataFrame:
    """Return each merchant's chargeback rate over the trailing `days` days, to detect increases before period close."""
    books = Books.read(spark, source_dir)
    return chargebacks.compute_trailing_rate(
        books.transactions, books.stg_disputes, days
    )


def chargeback_vintages(
    spark: SparkSession, source_dir: str, *, as_of: date = date(2026, 12, 31)
) -> DataFrame:
    """Return the cumulative dispute rate per processor, monthly sales vintage and age."""
    books = Books.read(spark, source_dir)
    return chargebacks.build_vintage_curves(
        books.transactions, books.dispute_standing, as_of
    )
