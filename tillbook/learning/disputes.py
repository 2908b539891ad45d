"""Models for the probability that a sale is disputed and that a dispute is lost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull

from tillbook.functions.accounting import is_sale
from tillbook.functions.dates import wall_clock
from tillbook.functions.text import extract_reason_code
from tillbook.learning.classifier import fit_classifier
from tillbook.models.disputes import join_transactions
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import checkpoint, materialise, saved_meanwhile

# Smoothing prior: a merchant's own history gets half the weight at this expected dispute count.
_PRIOR_DISPUTE_COUNT = 2.0


def dispute_risk(
    transactions: DataFrame,
    dispute_status: DataFrame,
    merchants: DataFrame,
    train_before: date,
) -> DataFrame:
    """Return the predicted dispute `risk` and actual outcome for each sale on or after `train_before`.

    A regression on features known at authorisation (merchant category, processor, amount, time of day)
    gives a base risk. This is scaled by the merchant's historical ratio of observed to expected
    disputes, shrunk towards one for merchants with little history.
    """
    sales = transactions.where(is_sale()).join(dispute_status, "transaction_id", "left")
    categories = merchants.select("merchant_id", "category")
    features = lookup_join(
        sales, categories, ["merchant_id"], "left", spread_by="transaction_id"
    ).select(
        "transaction_id",
        "merchant_id",
        "category",
        "processor_id",
        expr(
            "double(floor(log2(greatest(gross_amount_cents, 512))) - 12) AS size_class"
        ),
        expr("hour(created_at) < 6 AS at_night"),
        isnotnull("first_disputed_at").alias("disputed"),
        (col("created_at") < wall_clock(train_before)).alias("is_past"),
    )
    with saved_meanwhile(features) as examples:
        return materialise(_score_holdout_sales(examples))


def _score_holdout_sales(examples: DataFrame) -> DataFrame:
    train_df = examples.where("is_past")
    score = fit_classifier(
        train_df,
        "disputed",
        ["category", "processor_id", "size_class", "at_night"],
        penalty=4.0,
    )
    merchant_factors = (
        score(train_df.where("merchant_id IS NOT NULL"))
        .groupBy("merchant_id")
        .agg(
            (
                (count_if("disputed") + _PRIOR_DISPUTE_COUNT)
                / (F.sum("probability") + _PRIOR_DISPUTE_COUNT)
            ).alias("record")
        )
    )
    holdout_scores = score(examples.where("NOT is_past"))
    scored = lookup_join(
        holdout_scores,
        merchant_factors,
        ["merchant_id"],
        "left",
        spread_by="transaction_id",
    )
    # Scaling the hazard rather than the probability keeps the result between zero and one.
    return scored.selectExpr(
        "transaction_id",
        "disputed",
        "1 - pow(1 - probability, coalesce(record, 1)) AS risk",
    )


def predict_loss_probabilities(
    disputes: DataFrame, transactions: DataFrame, train_before: date
) -> DataFrame:
    """Train on resolved disputes opened before `train_before` and predict the loss probability of all others.

    The features are the reason code and whether the dispute is partial, both known when it is opened.
    """
    examples = checkpoint(
        join_transactions(disputes, transactions)
        .withColumn(
            "lost", expr("CASE status WHEN 'lost' THEN true WHEN 'won' THEN false END")
        )
        .select(
            "dispute_id",
            "lost",
            extract_reason_code().alias("reason_code"),
            expr("double((amount_cents < gross_amount_cents) IS TRUE) AS is_partial"),
            (isnotnull("lost") & (col("opened_at") < wall_clock(train_before))).alias(
                "is_past"
            ),
        )
    )
    score = fit_classifier(
        examples.where("is_past"), "lost", ["reason_code", "is_partial"], penalty=1.5
    )
    return score(examples.where("NOT is_past")).selectExpr(
        "dispute_id", "lost", "probability AS loss_probability"
    )
