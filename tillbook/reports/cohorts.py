"""Reports that follow merchants from month to month, by the month in which they signed up."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
)

from tillbook.functions.accounting import is_captured_charge
from tillbook.functions.dates import (
    calendar_months_between,
    explode_months,
    truncate_to_month,
)
from tillbook.functions.money import USD, ratio, total
from tillbook.sources.scratch import checkpoint


def compute_cohort_activity(
    monthly_revenue: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the active months of each merchant in `merchants`, with its cohort and months since signup."""
    return monthly_revenue.join(_assign_cohorts(merchants), "merchant_id").select(
        "merchant_id",
        "period_month",
        "cohort_month",
        _months_since_signup(),
        "gmv",
        "net_revenue_usd",
    )


def build_retention_matrix(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Count merchants with any transaction, and those with a captured charge, per cohort and month."""
    activity = transactions.groupBy(
        "merchant_id", truncate_to_month("created_at").alias("period_month")
    ).agg(bool_or(is_captured_charge()).alias("charged"))
    count_exprs = (
        count("*").alias("active_merchants"),
        count_if("charged").alias("charging_merchants"),
    )
    return (
        _build_cohort_grid(activity, merchants, *count_exprs)
        .where("period_month >= cohort_month")
        .select(
            "cohort_month",
            "period_month",
            _months_since_signup(),
            "cohort_size",
            "active_merchants",
            "charging_merchants",
        )
        .selectExpr("*", "active_merchants / cohort_size AS retention_rate")
    )


def build_payback_curves(
    monthly_revenue: DataFrame, merchants: DataFrame, assumed_cac_usd: int
) -> DataFrame:
    """Compute each cohort's ratio of cumulative net revenue to acquisition cost. A ratio of 1 is break-even."""
    cumulative_window = Window.partitionBy("cohort_month").orderBy("period_month")
    cumulative_revenue = (
        F.sum("earned")
        .over(cumulative_window)
        .cast(USD)
        .alias("cumulative_net_revenue_usd")
    )
    return (
        _build_cohort_grid(
            monthly_revenue, merchants, total("net_revenue_usd").alias("earned")
        )
        .select("cohort_month", "period_month", "cohort_size", cumulative_revenue)
        .where("period_month >= cohort_month")
        .withColumn(
            "ltv_to_cac",
            ratio(
                col("cumulative_net_revenue_usd"), col("cohort_size") * assumed_cac_usd
            ),
        )
    )


def compute_growth_accounting(transactions: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed merchants per month, based on captured charges."""
    previous_active_month = lag("period_month").over(
        Window.partitionBy("merchant_id").orderBy("period_month")
    )
    counts = checkpoint(
        transactions.where(is_captured_charge() & isnotnull("merchant_id"))
        .select("merchant_id", truncate_to_month("created_at").alias("period_month"))
        .distinct()
        .withColumn("last_active", previous_active_month)
        .groupBy("period_month")
        .agg(
            expr("count(*) AS active"),
            expr("count_if(last_active IS NULL) AS first_time"),
            expr("count_if(add_months(last_active, 1) = period_month) AS retained"),
        )
    )
    month_range = counts.agg(
        F.min("period_month").alias("first"), F.max("period_month").alias("last")
    )
    previous_month_counts = counts.selectExpr(
        "add_months(period_month, 1) AS period_month", "active AS active_before"
    )
    return (
        month_range.select(
            explode_months(col("first"), col("last")).alias("period_month")
        )
        .join(counts, "period_month", "left")
        .join(previous_month_counts, "period_month", "left")
        .fillna(0)
        .selectExpr(
            "period_month",
            "active AS active_merchants",
            "first_time AS new_merchants",
            "retained AS retained_merchants",
            "active - first_time - retained AS reactivated_merchants",
            "active_before - retained AS lapsed_merchants",
        )
    )


def _assign_cohorts(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "merchant_id", truncate_to_month("signup_date").alias("cohort_month")
    )


def _months_since_signup() -> Column:
    return calendar_months_between("cohort_month", "period_month").alias(
        "months_since_signup"
    )


def _build_cohort_grid(
    merchant_months: DataFrame, merchants: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute cohort size and `agg_exprs` for every cohort in every month with any activity, zero-filling gaps."""
    cohorts = _assign_cohorts(merchants)
    grid_keys = ["cohort_month", "period_month"]
    # Keep merchants without a cohort so their months appear in the grid. Yields one row per cohort and period.
    aggregated = checkpoint(
        merchant_months.join(cohorts, "merchant_id", "left")
        .groupBy(grid_keys)
        .agg(*agg_exprs)
    )
    periods = lit(aggregated.agg(collect_set("period_month")).first()[0]).cast(
        "array<date>"
    )
    cohort_sizes = (
        cohorts.where("cohort_month IS NOT NULL")
        .groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
    )
    return (
        cohort_sizes.withColumn("period_month", explode(periods))
        .join(aggregated, grid_keys, "left")
        .fillna(0)
    )
