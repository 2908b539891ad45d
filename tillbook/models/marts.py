"""The finance marts: revenue per merchant and month, and lifetime value per merchant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.accounting import is_charge, is_refund, is_sale
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import AMOUNT_TYPE, USD, divide_and_round, total
from tillbook.operators.joins import union_all, with_events
from tillbook.operators.key_filter import KeyFilter


def build_monthly_revenue(
    entries: DataFrame, disputes: DataFrame, are_stored: bool = False
) -> DataFrame:
    """Compute GMV, refunds, write-offs, cost and their ratios for each merchant and month with transactions.

    Amounts are attributed to the transaction month and disputes to the month they were opened, so the
    chargeback rate can exceed 1. Both are computed in a single pass over the entries unless `are_stored`
    is set, in which case a second scan finds the few disputed entries and the rest skip the join.
    """
    dispute_counts = disputes.groupBy(
        "transaction_id", truncate_to_month("opened_at").alias("month")
    ).count()
    if are_stored:
        merchant_lookup = KeyFilter(disputes.select("transaction_id")).roughly(
            entries.select("transaction_id", "merchant_id")
        )
        events = merchant_lookup.join(dispute_counts, "transaction_id").selectExpr(
            "merchant_id", "struct(month, count) AS event"
        )
        combined_df = union_all([entries, events])
    else:
        combined_df = with_events(entries, dispute_counts, "transaction_id", "month")
    is_entry = isnull("event")
    is_sale_entry = is_entry & is_sale()
    totals = (
        combined_df.groupBy(
            "merchant_id",
            coalesce("event.month", truncate_to_month("created_at")).alias(
                "period_month"
            ),
        )
        .agg(
            total("gross_amount_usd", where=is_sale_entry).alias("gmv"),
            total("gross_amount_usd", where=is_entry & is_refund()).alias(
                "refunds_usd"
            ),
            total("bad_debt_writeoff_usd", where=is_entry).alias(
                "bad_debt_writeoff_usd"
            ),
            total("fx_gain_loss_usd", AMOUNT_TYPE, where=is_entry).alias(
                "fx_gain_loss_usd"
            ),
            total("fee_amount_usd", where=is_sale_entry).alias("processor_cost_usd"),
            count_if(is_entry & is_charge()).alias("charge_count"),
            total("event.count", "bigint").alias("disputed_transaction_count"),
            bool_or(is_entry).alias("has_transactions"),
        )
        .where("has_transactions")
        .drop("has_transactions")
    )
    return (
        _with_net_revenue(totals)
        .selectExpr(
            "*",
            f"cast(net_revenue_usd - processor_cost_usd AS {USD}) AS gross_profit_usd",
        )
        .withColumns(
            {
                "take_rate": divide_and_round("processor_cost_usd", "gmv", 4),
                "contribution_margin_pct": divide_and_round(
                    "gross_profit_usd", "net_revenue_usd", 4
                ),
                "chargeback_rate": divide_and_round(
                    "disputed_transaction_count", "charge_count", 4
                ),
            }
        )
    )


def monthly_net_revenue(entries: DataFrame) -> DataFrame:
    """Compute a cheaper version of `build_monthly_revenue` with only net revenue and its three components."""
    totals = entries.groupBy(
        "merchant_id", truncate_to_month("created_at").alias("period_month")
    ).agg(
        total("gross_amount_usd", where=is_sale()).alias("gmv"),
        total("gross_amount_usd", where=is_refund()).alias("refunds_usd"),
        total("bad_debt_writeoff_usd").alias("bad_debt_writeoff_usd"),
    )
    return _with_net_revenue(totals)


def build_merchant_lifetime_metrics(
    merchants: DataFrame, monthly_revenue: DataFrame, assumed_cac_usd: int
) -> DataFrame:
    """Compute each merchant's lifetime net revenue and its ratio to customer acquisition cost (CAC)."""
    lifetime_totals = monthly_revenue.groupBy("merchant_id").agg(
        expr("count(*) AS active_months"),
        expr("max(period_month) AS last_active_month"),
        expr("sum(net_revenue_usd) AS earned"),
    )
    return (
        merchants.join(lifetime_totals, "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "category",
            "status",
            when(isnotnull("active_months"), truncate_to_month("signup_date")).alias(
                "cohort_month"
            ),
            "active_months",
            "last_active_month",
            zeroifnull("earned").cast(USD).alias("lifetime_net_revenue_usd"),
            lit(assumed_cac_usd).alias("assumed_cac_usd"),
        )
        .withColumn(
            "ltv_to_cac_ratio",
            divide_and_round("lifetime_net_revenue_usd", "assumed_cac_usd", 2),
        )
    )


def _with_net_revenue(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*",
        f"cast(gmv + refunds_usd - bad_debt_writeoff_usd AS {USD}) AS net_revenue_usd",
    )
