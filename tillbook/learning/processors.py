"""Fee schedule estimation and volume forecasting per processor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    to_date,
    try_divide,
    weekday,
    zeroifnull,
)

from tillbook.functions.accounting import is_sale
from tillbook.functions.dates import explode_days
from tillbook.functions.money import USD, total
from tillbook.operators.joins import lookup_join
from tillbook.operators.sizing import ensure_size_stats
from tillbook.sources.scratch import checkpoint, materialise, saved_meanwhile

MIN_CHARGES_FOR_FIT = 10
HISTORY_WEEKS = 8


def fee_schedules(transactions: DataFrame, tolerance: float) -> DataFrame:
    """Fit the fee rate and fixed fee per processor and currency by least squares, and count overcharges.

    A fee is an overcharge if it exceeds `tolerance` times the fitted fee by more than one cent.
    """
    group_cols = ["processor_id", "currency"]
    charges = (
        transactions.where(is_sale())
        .withColumnsRenamed(
            {
                "txn_currency": "currency",
                "gross_amount_cents": "gross",
                "fee_amount_cents": "fee",
            }
        )
        .where("gross > 0 AND currency IS NOT NULL AND fee IS NOT NULL")
        .select(*group_cols, "gross", "fee", F.hash("transaction_id").alias("scatter"))
    )
    with saved_meanwhile(charges) as staged_charges:
        return materialise(_fit_schedules(staged_charges, group_cols, tolerance))


def _fit_schedules(
    charges: DataFrame, group_cols: list[str], tolerance: float
) -> DataFrame:
    initial_fits = (
        charges.groupBy(group_cols)
        .agg(
            regr_slope("fee", "gross").alias("slope"),
            regr_intercept("fee", "gross").alias("intercept"),
            expr(
                f"count(*) >= {MIN_CHARGES_FOR_FIT} AND min(gross) < max(gross) AS can_fit"
            ),
        )
        .where("can_fit")
        .selectExpr("*", "cast(slope AS decimal(24,9)) AS rounded_slope")
    )
    # With doubles, one very large amount causes precision loss in the intercept. The pass that counts
    # overcharges therefore also fits the residuals of the rounded slope, which are small and computed exactly.
    residual = expr(
        "cast(fee AS decimal(12,0)) - rounded_slope * cast(gross AS decimal(12,0))"
    )
    return (
        lookup_join(
            charges,
            ensure_size_stats(initial_fits),
            group_cols,
            "inner",
            spread_by="scatter",
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("charge_count"),
            (first("rounded_slope") + regr_slope(residual, "gross")).alias("fee_rate"),
            regr_intercept(residual, "gross").alias("fixed_fee_cents"),
            expr(
                f"count_if(fee - {tolerance} * (intercept + slope * gross) > 1) AS overcharged_count"
            ),
        )
    )


def volume_forecast(
    valued_transactions: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual daily GMV per processor for `horizon_days` days from `start`.

    The forecast averages two estimates from the preceding weeks: the processor's mean for that weekday,
    and its weekly volume times the weekday's share of platform-wide sales. The first preserves the
    processor's own weekly seasonality; the second is far less noisy for small processors.
    """
    is_past = col("day") < start
    is_recent = is_past & (col("day") >= start - timedelta(weeks=HISTORY_WEEKS))
    daily_sales = checkpoint(
        valued_transactions.where(is_sale())
        .groupBy("processor_id", to_date("created_at").alias("day"))
        .agg(total("gross_amount_usd").alias("gmv"), count("*").alias("sales"))
    )
    recent_sales = daily_sales.where(is_recent).withColumn("weekday", weekday("day"))
    processor_means = recent_sales.groupBy("processor_id", "weekday").agg(
        expr(f"double(sum(gmv)) / {HISTORY_WEEKS} AS own_mean")
    )
    platform_sales = recent_sales.groupBy("weekday").agg(
        F.sum("sales").alias("platform_sales")
    )
    processor_window = Window.partitionBy("processor_id")
    platform_share = try_divide(
        "platform_sales", F.sum("platform_sales").over(processor_window)
    )
    estimate = (
        col("own_mean") + F.sum("own_mean").over(processor_window) * platform_share
    ) / 2
    weekday_forecasts = (
        daily_sales.where(is_past)
        .select("processor_id")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 6)) AS weekday")
        .join(processor_means, ["processor_id", "weekday"], "left")
        .join(platform_sales, "weekday", "left")
        .fillna(0)
        .withColumn("forecast_gmv", greatest(estimate, lit(0.0)))
    )
    return (
        weekday_forecasts.withColumn(
            "day",
            explode_days(lit(start), lit(start + timedelta(days=horizon_days - 1))),
        )
        .where("weekday(day) = weekday")
        .join(daily_sales, ["processor_id", "day"], "left")
        .withColumn("actual_gmv", zeroifnull("gmv").cast(USD))
        .selectExpr(
            "processor_id", "day AS forecast_date", "actual_gmv", "forecast_gmv"
        )
    )
