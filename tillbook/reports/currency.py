"""FX reports: gains and losses, and the impact of incorrect or missing exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, to_date, when

from tillbook.functions.accounting import fx_gain_loss, is_refund, is_sale
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import (
    AMOUNT_TYPE,
    USD,
    cents_to_amount,
    cents_to_usd,
    ratio,
    divide_and_round,
    total,
)
from tillbook.models.fx import with_last_known_rate, with_fx_rates


def compute_fx_gains_by_corridor(matched_transactions: DataFrame) -> DataFrame:
    """Sum FX gains and losses by month, transaction currency and settlement currency."""
    gain_loss = col("result")
    return (
        matched_transactions.where("is_settled AND net_amount_cents IS NOT NULL")
        .withColumns(
            {
                "result": fx_gain_loss(),
                "settlement_currency": col("last_leg.settlement_currency"),
            }
        )
        .groupBy(
            truncate_to_month("created_at").alias("period_month"),
            "txn_currency",
            "settlement_currency",
        )
        .agg(
            count("*").alias("entry_count"),
            total("net_amount_usd").alias("net_amount_usd"),
            total(gain_loss, AMOUNT_TYPE, where=gain_loss > 0).alias("fx_gain_usd"),
            total(gain_loss, AMOUNT_TYPE, where=gain_loss < 0).alias("fx_loss_usd"),
            total(gain_loss, AMOUNT_TYPE).alias("fx_gain_loss_usd"),
        )
    )


def get_first_and_current_rates(raw_rates: DataFrame) -> DataFrame:
    """Return the first-loaded rate as `old_rate` and the latest as `new_rate` for each currency and date."""
    return raw_rates.groupBy("currency", "rate_date").agg(
        expr("min_by(usd_rate, loaded_at) AS old_rate"),
        expr("max_by(usd_rate, loaded_at) AS new_rate"),
    )


def find_revalued_transactions(
    transactions: DataFrame, settlement_legs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Find transactions whose USD value differs between the old and new rates from `get_first_and_current_rates`.

    A single lookup returns both rates, so the feeds are read and joined only once for both valuations.
    """
    rate_exprs = {version: f"coalesce({version}_rate, 1)" for version in ("old", "new")}
    settled_exprs = [
        total(cents_to_usd("settled_amount_cents", rate)).alias(
            f"{version}_settled_usd"
        )
        for version, rate in rate_exprs.items()
    ]
    settlement_totals = (
        with_fx_rates(settlement_legs, rates, "settlement_currency", "settled_at")
        .groupBy("transaction_id")
        .agg(lit(True).alias("is_settled"), *settled_exprs)
    )
    old_gain_loss, new_gain_loss = (
        fx_gain_loss(f"{version}_amount_usd", f"{version}_settled_usd")
        for version in rate_exprs
    )
    return (
        with_fx_rates(transactions, rates, "txn_currency", "created_at")
        .withColumns(
            {
                f"{version}_amount_usd": cents_to_usd("net_amount_cents", rate)
                for version, rate in rate_exprs.items()
            }
        )
        .join(settlement_totals, "transaction_id", "left")
        .where("old_amount_usd <> new_amount_usd OR old_settled_usd <> new_settled_usd")
        .select(
            "transaction_id",
            truncate_to_month("created_at").alias("period_month"),
            "old_amount_usd",
            "new_amount_usd",
            "old_settled_usd",
            "new_settled_usd",
            (new_gain_loss - old_gain_loss)
            .cast(AMOUNT_TYPE)
            .alias("fx_gain_loss_change"),
        )
    )


def revalue_at_last_known_rate(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalue non-USD transactions booked at par using the last known rate, and compute the misstatement."""
    non_usd_transactions = transactions.where("txn_currency <> 'USD'")
    return (
        with_last_known_rate(
            non_usd_transactions, rates, col("txn_currency"), to_date("created_at")
        )
        .where("known_on IS DISTINCT FROM to_date(created_at)")
        .select(
            "transaction_id",
            col("txn_currency").alias("currency"),
            col("known_on").alias("rate_date"),
            col("known_rate").alias("usd_rate"),
            cents_to_amount("gross_amount_cents").alias("gross_at_default_usd"),
            cents_to_usd("gross_amount_cents", "known_rate").alias(
                "gross_at_last_rate_usd"
            ),
        )
        .selectExpr(
            "*",
            f"cast(gross_at_default_usd - gross_at_last_rate_usd AS {USD}) AS misstatement_usd",
        )
    )


def convert_to_reporting_currency(
    valued_transactions: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Sum GMV and refunds per merchant and month in `currency`, rounding each transaction to cents.

    Other currencies are converted via USD at the last known positive rate. Transactions that predate the
    first positive rate cannot be converted and are counted in `untranslated_count`.
    """
    if currency == "USD":
        with_rates = valued_transactions.withColumn("known_rate", lit(1))
    else:
        valid_rates = rates.where((col("currency") == currency) & (col("usd_rate") > 0))
        with_rates = with_last_known_rate(
            valued_transactions, valid_rates, lit(currency), to_date("created_at")
        )
    converted_amount = when(
        col("txn_currency") == currency, cents_to_amount("gross_amount_cents")
    ).otherwise(divide_and_round("gross_amount_usd", "known_rate", 2))
    return (
        with_rates.withColumn("translated", converted_amount)
        .groupBy("merchant_id", truncate_to_month("created_at").alias("period_month"))
        .agg(
            total("translated", AMOUNT_TYPE, where=is_sale()).alias("gmv"),
            total("translated", AMOUNT_TYPE, where=is_refund()).alias("refunds"),
            count_if(isnull("translated")).alias("untranslated_count"),
        )
    )


def compute_conversion_markups(
    settlement_legs: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the FX markup (applied rate shortfall against the market rate) per processor and currency pair."""

    def with_market_rate(df: DataFrame, currency_col: str, rate_col: str) -> DataFrame:
        with_rates = with_fx_rates(df, rates, currency_col, "settled_on")
        return with_rates.selectExpr(
            *df.columns, f"if({currency_col} = 'USD', 1, usd_rate) AS {rate_col}"
        ).where(f"{rate_col} > 0")

    # Legs with the same transaction, currency and date share a market rate, so aggregate them before the join.
    conversions = (
        settlement_legs.where("fx_rate_applied > 0")
        .groupBy(
            "transaction_id",
            "settlement_currency",
            to_date("settled_at").alias("settled_on"),
        )
        .agg(
            expr("count(*) AS legs"),
            expr("sum(abs(settled_amount_cents)) AS cents"),
            expr(
                "sum(abs(settled_amount_cents) * double(fx_rate_applied)) AS cents_times_rate"
            ),
            expr("double(min(fx_rate_applied)) AS worst_rate"),
        )
        .join(transactions, "transaction_id")
        .where("txn_currency <> settlement_currency")
    )
    shortfall_usd = expr("sum((cents - cents_times_rate / market) * to_usd / 100)")
    return (
        with_market_rate(
            with_market_rate(conversions, "txn_currency", "from_usd"),
            "settlement_currency",
            "to_usd",
        )
        .withColumns(
            {
                "market": ratio(col("from_usd"), col("to_usd")),
                "volume": cents_to_usd("cents", "to_usd"),
            }
        )
        .groupBy("processor_id", "txn_currency", "settlement_currency")
        .agg(
            F.sum("legs").alias("leg_count"),
            total("volume").alias("volume_usd"),
            ratio(shortfall_usd, F.sum("volume")).alias("mean_markup"),
            expr("max(1 - worst_rate / market) AS max_markup"),
        )
    )
