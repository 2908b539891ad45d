"""Merchant reports: status history, top merchants by GMV and linked accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    row_number,
)

from tillbook.functions.accounting import is_sale
from tillbook.functions.dates import calendar_days_between, truncate_to_month
from tillbook.functions.money import ratio, total
from tillbook.functions.text import normalize_text
from tillbook.operators.components import connected_components
from tillbook.operators.history import as_of_join
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import checkpoint


def with_merchant_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the merchant's version, status and category as of each transaction's creation time."""
    attribute_exprs = ("status AS merchant_status", "category AS merchant_category")
    versions = history.selectExpr(
        "merchant_id", "version_no", *attribute_exprs, "valid_from", "valid_to"
    )
    return as_of_join(
        transactions, versions, "merchant_id", "created_at", spread_by="transaction_id"
    )


def compute_losses_by_status(
    entries: DataFrame, history: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate monthly disputed transactions and bad debt by the merchant's transaction-time and current status."""
    return (
        with_merchant_as_of(entries, history)
        .groupBy(
            "merchant_id",
            truncate_to_month("created_at").alias("period_month"),
            "merchant_status",
        )
        .agg(
            count("*").alias("transactions"),
            count("first_disputed_at").alias("disputed"),
            F.sum("bad_debt_writeoff_usd").alias("written_off"),
        )
        .join(merchants, "merchant_id", "left")
        .groupBy(
            "period_month",
            col("merchant_status").alias("status_then"),
            col("status").alias("status_now"),
        )
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.sum("disputed").alias("disputed_count"),
            total("written_off").alias("bad_debt_writeoff_usd"),
        )
    )


def build_status_periods(history: DataFrame) -> DataFrame:
    """Merge contiguous merchant versions with the same status into periods (gaps and islands)."""
    version_window = Window.partitionBy("merchant_id").orderBy("version_no")
    is_same_status = lag("status").over(version_window).eqNullSafe(col("status"))
    is_contiguous = lag("valid_to").over(version_window).eqNullSafe(col("valid_from"))
    return (
        history.withColumn("starts_spell", ~(is_same_status & is_contiguous))
        .withColumn(
            "spell_no", count_if("starts_spell").over(version_window).cast("int")
        )
        .groupBy("merchant_id", "spell_no", "status")
        .agg(
            F.min("valid_from").alias("started_at"),
            max_by("valid_to", "version_no").alias("ended_at"),
            count("*").alias("version_count"),
        )
        .withColumn("duration_days", calendar_days_between("started_at", "ended_at"))
        .withColumn(
            "next_status",
            lead("status").over(Window.partitionBy("merchant_id").orderBy("spell_no")),
        )
    )


def get_top_merchants_by_gmv(
    valued_transactions: DataFrame, merchants: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` merchants by GMV in each month, with their share of platform GMV."""
    merchant_gmv = checkpoint(
        valued_transactions.where(is_sale())
        .groupBy(truncate_to_month("created_at").alias("period_month"), "merchant_id")
        .agg(total("gross_amount_usd").alias("gmv"))
    )
    platform_gmv = (
        merchant_gmv.groupBy("period_month")
        .agg(F.sum("gmv").alias("platform_gmv"))
        .where("platform_gmv > 0")
    )
    # Spark applies the rank limit in every task before the shuffle, so no task holds a whole month.
    rank_window = Window.partitionBy("period_month").orderBy(desc("gmv"), "merchant_id")
    return (
        merchant_gmv.where("merchant_id IS NOT NULL")
        .withColumn("gmv_rank", row_number().over(rank_window))
        .where(col("gmv_rank") <= top_n)
        .withColumn("gmv_so_far", F.sum("gmv").over(rank_window))
        .join(platform_gmv, "period_month", "left")
        .join(merchants, "merchant_id", "left")
        .select(
            "period_month",
            "gmv_rank",
            "merchant_id",
            "merchant_name",
            "gmv",
            ratio(col("gmv"), col("platform_gmv")).alias("gmv_share"),
            ratio(col("gmv_so_far"), col("platform_gmv")).alias("cumulative_share"),
        )
    )


def find_linked_accounts(
    records: DataFrame, placeholder_emails: Sequence[str]
) -> DataFrame:
    """Assign each merchant to a group of accounts linked directly or transitively by shared email addresses.

    `records` may contain multiple unmasked rows per merchant. Merchants sharing an email are linked to the
    lowest merchant ID among them rather than pairwise, and emails are dropped before anything is persisted.
    """
    email = col("address")
    merchant_emails = (
        records.select(
            "merchant_id", normalize_text(col("merchant_email")).alias("address")
        )
        .where(email.contains("@") & ~email.isin(*placeholder_emails))
        .distinct()
    )
    email_stats = merchant_emails.groupBy("address").agg(
        F.min("merchant_id").alias("first_user"), count("*").alias("users")
    )
    edges = lookup_join(
        merchant_emails,
        email_stats.where("users > 1"),
        ["address"],
        "inner",
        spread_by="merchant_id",
    )
    components = connected_components(
        edges.select("merchant_id", "first_user")
    ).withColumnRenamed("node", "merchant_id")
    members = checkpoint(
        records.groupBy("merchant_id")
        .agg(bool_or(col("status") == "suspended").alias("was_suspended"))
        .join(components, "merchant_id", "left")
        .selectExpr(
            "merchant_id", "coalesce(root, merchant_id) AS group_id", "was_suspended"
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_if("was_suspended").alias("suspended_members"),
    )
    return lookup_join(
        members.drop("was_suspended"),
        group_stats,
        ["group_id"],
        "inner",
        spread_by="merchant_id",
    )
