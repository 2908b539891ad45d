"""Exchange rate lookups. Rate tables are small enough to broadcast, so the input rows are not shuffled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, lead, least

from tillbook.functions.dates import explode_days
from tillbook.functions.money import usd_per_cent_sql
from tillbook.operators.sizing import broadcast_if_small


def with_fx_rates(
    df: DataFrame, rates: DataFrame, currency_col: str, timestamp_col: str
) -> DataFrame:
    """Left join `rates` on currency and date, adding its non-key columns (null when no rate matches)."""
    lookup_df = rates.withColumnsRenamed({"currency": "_currency", "rate_date": "_day"})
    join_condition = expr(
        f"{currency_col} = _currency AND to_date({timestamp_col}) = _day"
    )
    return df.join(broadcast_if_small(lookup_df), join_condition, "left").drop(
        "_currency", "_day"
    )


def with_booking_rate(
    df: DataFrame, rates: DataFrame, currency_col: str, timestamp_col: str
) -> DataFrame:
    """Add the spot rate at which each row is booked, as `usd_rate` and `usd_per_cent`.

    A missing rate defaults to 1. This is correct for USD, which is never quoted, but wrong for any
    other currency; `tillbook.quality.rate_gaps` reports those cases.
    """
    lookup_df = rates.selectExpr("*", f"{usd_per_cent_sql('usd_rate')} AS usd_per_cent")
    return with_fx_rates(df, lookup_df, currency_col, timestamp_col).selectExpr(
        "* EXCEPT (usd_rate, usd_per_cent)",
        "coalesce(usd_rate, 1) AS usd_rate",
        "coalesce(usd_per_cent, 0.01) AS usd_per_cent",
    )


def with_last_known_rate(
    df: DataFrame, rates: DataFrame, currency: Column, as_of_date: Column
) -> DataFrame:
    """Add `known_rate` and `known_on` from the currency's latest rate on or before `as_of_date`, or nulls if none.

    Each rate is forward-filled until the next one, and lookup dates are capped at the currency's last
    rate date. This turns the as-of join into two equi-joins against tables bounded by the date range.
    """
    non_null_rates = rates.where("usd_rate IS NOT NULL")
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = non_null_rates.withColumn(
        "good_through", coalesce(date_sub(next_date, 1), "rate_date")
    ).select(
        col("currency").alias("_currency"),
        explode_days(col("rate_date"), col("good_through")).alias("_day"),
        col("rate_date").alias("known_on"),
        col("usd_rate").alias("known_rate"),
    )
    last_dates = non_null_rates.groupBy(col("currency").alias("_quoted")).agg(
        F.max("rate_date").alias("_last_day")
    )
    join_condition = [
        col("_quoted") == col("_currency"),
        least(as_of_date, "_last_day") == col("_day"),
    ]
    return (
        df.join(broadcast_if_small(last_dates), currency == col("_quoted"), "left")
        .join(broadcast_if_small(daily_rates), join_condition, "left")
        .drop("_quoted", "_last_day", "_currency", "_day")
    )
