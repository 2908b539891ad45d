"""Jobs that query metrics by name: ad hoc queries and predefined dashboard queries."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook import policy
from tillbook.concurrency import map_concurrently
from tillbook.metrics import query_metrics, views
from tillbook.models.books import Books
from tillbook.operators.joins import union_all
from tillbook.sources.scratch import materialise

FINANCE_METRICS = (
    "gmv",
    "refunds_usd",
    "processor_cost_usd",
    "charge_count",
    "bad_debt_writeoff_usd",
    "dispute_count",
    "net_revenue",
    "gross_profit_usd",
    "take_rate",
    "contribution_margin_pct",
    "chargeback_rate",
)

_MERCHANT_MONTH = ("merchant", "metric_time__month")
_ACTIVE_IN_NORTH_AMERICA = MappingProxyType(
    {"merchant__status": "active", "merchant__country": ("US", "CA")}
)
_GROUPING_BY_GRAIN = MappingProxyType(
    {
        "day": "merchant__country",
        "week": "merchant__category",
        "month": "merchant",
        "quarter": None,
    }
)


def metric_query_by_name(
    spark: SparkSession,
    source_dir: str,
    *,
    metrics: Sequence[str] = (
        "gmv",
        "net_revenue",
        "take_rate",
        "contribution_margin_pct",
        "bad_debt_writeoff_usd",
    ),
    group_by: Sequence[str] = ("metric_time__month", "merchant"),
    where: Mapping[str, Any] | None = None,
    start: date | None = None,
    end: date | None = None,
    order_by: Sequence[str] | None = None,
    on_spine: bool = False,
) -> DataFrame:
    """Query metrics by the given dimensions, with optional filters. `order_by` defaults to `group_by`.

    `on_spine` includes periods with no activity between `start` and `end`.
    """
    order_by = group_by if order_by is None else order_by
    books = Books.read(spark, source_dir)
    return query_metrics(
        books,
        metrics,
        group_by,
        where=where,
        start=start,
        end=end,
        order_by=order_by,
        on_spine=on_spine,
    )


def metric_query_on_spine(
    spark: SparkSession,
    source_dir: str,
    *,
    metrics: Sequence[str] = FINANCE_METRICS,
    groupings: Mapping[str, str | None] = _GROUPING_BY_GRAIN,
    where: Mapping[str, Any] | None = None,
    start: date = policy.CALENDAR_START,
    end: date = policy.CALENDAR_END - timedelta(days=1),
) -> DataFrame:
    """Union metrics at several time grains from `start` through `end`, including periods with no activity.

    `groupings` maps each grain to the dimension it is grouped by, if any.
    """

    def query_grain(books: Books, grain: str) -> DataFrame:
        period = f"metric_time__{grain}"
        dimension = groupings[grain]
        group_by = [period, dimension] if dimension else [period]
        result = query_metrics(
            books, metrics, group_by, where=where, start=start, end=end, on_spine=True
        )
        group_expr = f"string({dimension or 'NULL'}) AS group_value"
        return materialise(
            result.selectExpr(
                f"'{grain}' AS grain", group_expr, f"{period} AS period_start", *metrics
            )
        )

    with Books.read(spark, source_dir).saving("earnings", "claims") as facts:
        return union_all(
            map_concurrently(spark, lambda grain: query_grain(facts, grain), groupings)
        )


def metrics_by_merchant_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the finance metrics per merchant and month, including months with only dispute activity."""
    result = query_metrics(
        Books.read(spark, source_dir), FINANCE_METRICS, _MERCHANT_MONTH
    )
    return result.toDF("merchant_id", "metric_month", *FINANCE_METRICS)


def metrics_by_merchant_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return GMV, net revenue and chargeback rate per quarter, merchant category and country."""
    metrics = ("gmv", "net_revenue", "chargeback_rate")
    group_by = ("metric_time__quarter", "merchant__category", "merchant__country")
    result = query_metrics(Books.read(spark, source_dir), metrics, group_by)
    return result.toDF("metric_quarter", "category", "country", *metrics)


def metrics_filtered_weekly(
    spark: SparkSession,
    source_dir: str,
    *,
    where: Mapping[str, Any] = _ACTIVE_IN_NORTH_AMERICA,
    start: date = date(2026, 4, 1),
    end: date = date(2026, 9, 30),
    grain: str = "week",
) -> DataFrame:
    """Return volume, cost and dispute metrics per period for merchants matching `where`, oldest first."""
    metrics = ("gmv", "charge_count", "dispute_count", "take_rate", "chargeback_rate")
    group_by = [f"metric_time__{grain}"]
    books = Books.read(spark, source_dir)
    result = query_metrics(
        books, metrics, group_by, where=where, start=start, end=end, order_by=group_by
    )
    return result.toDF(f"metric_{grain}", *metrics)


def metrics_on_time_spine(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = policy.CALENDAR_START,
    end: date = policy.CALENDAR_END,
) -> DataFrame:
    """Return gap-filled daily metrics and month-to-date GMV per merchant category. `end` is exclusive."""
    books = Books.read(spark, source_dir)
    metrics = ("gmv", "refunds_usd", "charge_count", "dispute_count")
    daily = query_metrics(books, metrics, ["metric_time__day", "merchant__category"])
    categories = views.get_merchant_categories(books.dim_merchant)
    filled = views.fill_time_spine(
        daily.toDF("date_day", "category", *metrics), "date_day", categories, start, end
    )
    return filled.withColumn(
        "gmv_month_to_date", views.month_to_date("gmv", "date_day", per="category")
    )


def transaction_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate counts and amounts of all transactions by month, processor, currency, type and status."""
    measures = (
        "transaction_count",
        "gross_amount_usd",
        "fee_amount_usd",
        "net_amount_usd",
    )
    attributes = ("txn_currency", "transaction_type", "transaction_status")
    group_by = (
        "metric_time__month",
        "processor",
        *(f"transaction__{name}" for name in attributes),
    )
    result = query_metrics(Books.read(spark, source_dir), measures, group_by)
    return result.toDF("metric_month", "processor_id", *attributes, *measures)


def metrics_with_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return GMV, cost, take rate and merchant count by quarter, processor and currency, with all subtotals."""
    return views.build_sales_cube(Books.read(spark, source_dir).valued_transactions)


def mart_metric_cross_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the revenue mart against metrics computed from the fact tables, per merchant and month."""
    books = Books.read(spark, source_dir)
    metrics = query_metrics(books, views.CROSS_CHECKED_METRICS, _MERCHANT_MONTH)
    return views.find_mart_mismatches(books.mart_revenue_monthly, metrics)
