"""Financial close reports: totals, revenue bridges, variances, loss allowances and audit samples."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    product,
    row_number,
    sha2,
)

from tillbook.functions import accounting
from tillbook.functions.dates import calendar_months_between, truncate_to_month
from tillbook.functions.money import AMOUNT_TYPE, ratio, total
from tillbook.sources.scratch import checkpoint


def sum_by_category(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by month and revenue category."""
    return ledger.groupBy(
        truncate_to_month("transaction_at").alias("period_month"), "revenue_category"
    ).agg(
        count("*").alias("entry_count"),
        total("transaction_amount_usd").alias("transaction_amount_usd"),
        total("settled_amount_usd").alias("settled_amount_usd"),
        total("fx_gain_loss_usd", AMOUNT_TYPE).alias("fx_gain_loss_usd"),
        total("bad_debt_writeoff_usd").alias("bad_debt_writeoff_usd"),
    )


def sum_writeoffs_by_close_month(
    entries: DataFrame, lag_days: Sequence[int]
) -> DataFrame:
    """Sum write-offs by close month and transaction month for each recognition lag, in days after the loss."""
    return (
        entries.where(_is_in_category(accounting.BAD_DEBT_WRITEOFF))
        .withColumn("lag_days", explode(lit(sorted(set(lag_days)))))
        .groupBy(
            "lag_days",
            truncate_to_month(date_add(_dispute_lost_at(), "lag_days")).alias(
                "close_month"
            ),
            truncate_to_month("created_at").alias("transaction_month"),
        )
        .agg(
            count("*").alias("writeoff_count"),
            total("bad_debt_writeoff_usd").alias("bad_debt_writeoff_usd"),
        )
    )


def build_gmv_bridge(entries: DataFrame) -> DataFrame:
    """Build the monthly bridge from GMV (the gross amount of all sales) to recognised net revenue.

    GMV minus the five deduction columns that follow it, plus `outside_gmv_usd`, equals `gross_revenue_usd` exactly.
    """
    is_sale = col("is_sale")
    is_recognised = _is_in_category(accounting.GROSS_REVENUE)

    def sum_net_amount(condition: Column) -> Column:
        return total("net_amount_usd", where=condition)

    return (
        entries.withColumn("is_sale", coalesce(accounting.is_sale(), lit(False)))
        .groupBy(truncate_to_month("created_at").alias("period_month"))
        .agg(
            total("gross_amount_usd", where=is_sale).alias("gmv"),
            total("gross_amount_usd", where=is_sale & isnull("fee_amount_cents")).alias(
                "fee_unknown_usd"
            ),
            total("fee_amount_usd", where=is_sale).alias("fees_usd"),
            sum_net_amount(
                is_sale & _is_in_category(accounting.PENDING_DISPUTE_HOLD)
            ).alias("held_usd"),
            sum_net_amount(
                is_sale & _is_in_category(accounting.BAD_DEBT_WRITEOFF)
            ).alias("written_off_usd"),
            sum_net_amount(is_sale & _is_in_category(accounting.UNRECOGNIZED)).alias(
                "unrecognized_usd"
            ),
            sum_net_amount(~is_sale & is_recognised).alias("outside_gmv_usd"),
            sum_net_amount(is_recognised).alias("gross_revenue_usd"),
        )
    )


def compute_month_on_month_change(monthly_revenue: DataFrame) -> DataFrame:
    """Break down each merchant's change in net revenue from the previous calendar month by driver.

    Each row is emitted twice: in its own month, and negated in the next. The month after a merchant's
    last active month therefore shows the drop to zero, unless it is later than the last month in the input.
    """
    change_columns = {
        "gmv": "gmv_change",
        "refunds_usd": "refund_change",
        "bad_debt_writeoff_usd": "bad_debt_change",
        "net_revenue_usd": "net_change",
    }
    monthly_revenue = checkpoint(
        monthly_revenue.select("merchant_id", "period_month", *change_columns)
    )
    last_month = monthly_revenue.agg(F.max("period_month")).first()[0]
    return (
        monthly_revenue.selectExpr(
            "*",
            "stack(2, period_month, 1, add_months(period_month, 1), -1) AS (month, sign)",
        )
        .where(col("month") <= lit(last_month))
        .groupBy("merchant_id", col("month").alias("period_month"))
        .agg(
            total("net_revenue_usd", where=col("sign") > 0).alias("net_revenue_usd"),
            *(
                total(expr(f"if(sign > 0, {metric}, -{metric})")).alias(name)
                for metric, name in change_columns.items()
            ),
        )
    )


def stratified_sample(ledger: DataFrame, sample_size: int, salt: str) -> DataFrame:
    """Sample up to `sample_size` entries per month and category, weighted to represent the whole stratum.

    Entries are ranked by a salted SHA-256 hash of their ID, so an auditor can reproduce the sample.
    Spark applies the limit in every task before the shuffle, so no task ever holds a whole stratum.
    """
    stratum_keys = ["period_month", "revenue_category"]
    entries = ledger.select(
        truncate_to_month("transaction_at").alias("period_month"),
        "revenue_category",
        "transaction_id",
    )
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        sha2(concat(lit(salt), "transaction_id"), 256)
    )
    sampled = entries.withColumn("draw_no", row_number().over(sample_window)).where(
        col("draw_no") <= sample_size
    )
    return sampled.join(entries.groupBy(stratum_keys).count(), stratum_keys).selectExpr(
        *stratum_keys,
        "draw_no",
        "transaction_id",
        "count AS stratum_size",
        f"count / least(count, {sample_size}) AS weight",
    )


def compute_chain_ladder(entries: DataFrame, as_of: date) -> DataFrame:
    """Return write-offs to date and a chain-ladder estimate of ultimate losses per transaction month.

    The age-to-age factor is the growth in cumulative write-offs from the previous age, across all months
    that have reached that age. A month's development factor is the product of the factors for all later ages.
    """
    loss_age = greatest(
        calendar_months_between("created_at", _dispute_lost_at()), lit(0)
    )
    losses = entries.groupBy(
        truncate_to_month("created_at").alias("transaction_month"),
        loss_age.alias("loss_age"),
    ).agg(total("bad_debt_writeoff_usd").alias("lost"))
    observed_losses = checkpoint(
        losses.withColumn(
            "age_now", calendar_months_between("transaction_month", lit(as_of))
        ).where("age_now >= 0")
    )
    cumulative_loss = total("lost", where=expr("loss_age <= age"))
    previous_cumulative_loss = total("lost", where=expr("loss_age < age"))
    development_factors = (
        observed_losses.where("age_now > 0")
        .selectExpr("*", "explode(sequence(1, age_now)) AS age")
        .groupBy("age")
        .agg(
            coalesce(ratio(cumulative_loss, previous_cumulative_loss), lit(1.0)).alias(
                "factor"
            )
        )
        .selectExpr("factor", "explode(sequence(0, age - 1)) AS age_now")
        .groupBy("age_now")
        .agg(product("factor").alias("factor"))
    )
    return (
        observed_losses.groupBy("transaction_month", "age_now")
        .agg(total("lost", where=expr("loss_age <= age_now")).alias("written_off_usd"))
        .join(development_factors, "age_now", "left")
        .selectExpr(
            "transaction_month",
            "written_off_usd",
            "coalesce(factor, 1) AS development_factor",
        )
        .selectExpr("*", "written_off_usd * development_factor AS ultimate_usd")
    )


def _is_in_category(category: str) -> Column:
    return col("revenue_category") == category


def _dispute_lost_at() -> Column:
    """Return when the deciding dispute was lost, falling back to its open time if the resolution time is null."""
    return coalesce("dispute_resolved_at", "dispute_opened_at")
