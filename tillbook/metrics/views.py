"""Dashboard views of metric results: time spine filling, subtotals and mart reconciliation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, grouping, lit

from tillbook.functions.accounting import is_sale
from tillbook.functions.dates import explode_days, truncate_to_month
from tillbook.functions.money import USD, ratio, total
from tillbook.operators.joins import union_all

# Maps each metric shared with the mart to its mart column, in comparison order.
_METRIC_TO_MART_COLUMN = {
    "net_revenue": "net_revenue_usd",
    "take_rate": "take_rate",
    "contribution_margin_pct": "contribution_margin_pct",
    "chargeback_rate": "chargeback_rate",
}
CROSS_CHECKED_METRICS = tuple(_METRIC_TO_MART_COLUMN)
# The mart rounds its ratios to four decimal places.
_TOLERANCE = "0.0001"


def fill_time_spine(
    daily_df: DataFrame, date_col: str, groups: DataFrame, start: date, end: date
) -> DataFrame:
    """Return additive daily metrics for every row of `groups` and every day from `start` to `end` (exclusive).

    Missing days are zero-filled. The spine is unioned rather than joined so that null group keys also match.
    """
    first_day = lit(start)
    last_day = lit(end - timedelta(days=1))
    keys = [date_col, *groups.columns]
    spine = groups.select("*", explode_days(first_day, last_day).alias(date_col))
    agg_exprs = [
        total(name, dtype).alias(name)
        for name, dtype in daily_df.dtypes
        if name not in keys
    ]
    return (
        union_all([daily_df.where(col(date_col).between(first_day, last_day)), spine])
        .groupBy(keys)
        .agg(*agg_exprs)
    )


def get_merchant_categories(merchants: DataFrame) -> DataFrame:
    """Return the distinct merchant categories, always including null for unknown merchants."""
    uncategorised = merchants.sparkSession.sql("SELECT string(NULL) AS category")
    return merchants.select("category").union(uncategorised).distinct()


def month_to_date(amount_col: str, date_col: str, per: str) -> Column:
    """Return the running total of a daily USD amount for each `per` group, reset each month."""
    return (
        F.sum(amount_col)
        .over(Window.partitionBy(per, truncate_to_month(date_col)).orderBy(date_col))
        .cast(USD)
    )


def build_sales_cube(valued_transactions: DataFrame) -> DataFrame:
    """Compute GMV, cost, take rate and merchant count by quarter, processor and currency, with all subtotals.

    Sales are pre-aggregated by merchant, so the cube expands aggregates rather than individual transactions.
    """
    dimensions = {
        "metric_quarter": "all_quarters",
        "processor_id": "all_processors",
        "currency": "all_currencies",
    }
    return (
        valued_transactions.where(is_sale())
        .selectExpr(
            "*",
            "trunc(created_at, 'quarter') AS metric_quarter",
            "txn_currency AS currency",
        )
        .groupBy(*dimensions, "merchant_id")
        .agg(
            total("gross_amount_usd").alias("gross"),
            total("fee_amount_usd").alias("fees"),
        )
        .cube(*dimensions)
        .agg(
            *(
                grouping(dimension).cast("boolean").alias(flag)
                for dimension, flag in dimensions.items()
            ),
            total("gross").alias("gmv"),
            total("fees").alias("processor_cost_usd"),
            count_distinct("merchant_id").alias("merchant_count"),
        )
        .select(
            *dimensions.values(),
            *dimensions,
            "gmv",
            "processor_cost_usd",
            "merchant_count",
        )
        .withColumn("take_rate", ratio(col("processor_cost_usd"), col("gmv")))
    )


def find_mart_mismatches(mart: DataFrame, metrics: DataFrame) -> DataFrame:
    """Report the first metric that differs from the mart for each merchant and month in `metrics`.

    Some mismatches are expected: without sales the mart reports zero while the metrics are null, the
    mart has no margin for negative revenue, and it has no row for a month with only disputes.
    """
    mart_structs = mart.selectExpr("struct(*) AS mart")
    join_condition = expr(
        "merchant <=> mart.merchant_id AND metric_time__month = mart.period_month"
    )
    mismatch_clauses = " ".join(
        f"WHEN isnull({name}) <> isnull(mart.{column}) OR abs({name} - mart.{column}) > {_TOLERANCE} THEN '{name}'"
        for name, column in _METRIC_TO_MART_COLUMN.items()
    )
    return metrics.join(mart_structs, join_condition, "left").selectExpr(
        "merchant AS merchant_id",
        "metric_time__month AS period_month",
        "mart.net_revenue_usd AS mart_net_revenue",
        "net_revenue AS metric_net_revenue",
        f"CASE WHEN mart IS NULL THEN 'not_in_mart' {mismatch_clauses} ELSE 'agree' END AS verdict",
    )
