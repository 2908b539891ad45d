"""SCD Type 2 history of ledger entries, versioned by load time.

Loads are not replayed. Each version of a raw row is valid from its load until the next load of the same key.
An entry can only change at a validity boundary of its transaction, settlement legs, disputes or rates,
so it is computed once per boundary, using the same rules as the current ledger.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from tillbook.functions.dates import wall_clock
from tillbook.functions.money import USD
from tillbook.models import transactions
from tillbook.models.disputes import dispute_standing
from tillbook.models.ledger import (
    LEDGER_COLUMNS,
    apply_accounting_policy,
    build_ledger_view,
)
from tillbook.models.staging import NET_AMOUNT_EXPR
from tillbook.operators.joins import union_all
from tillbook.operators.sizing import can_broadcast
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import (
    DISPUTES,
    FX_RATES,
    PROCESSORS,
    SETTLEMENTS,
    TRANSACTIONS,
    Source,
)

LEDGER_HISTORY = "ledger_entry_history"

_PERIOD_COLUMNS = ("transaction_id", "valid_from", "valid_to")


def build_ledger_history(raw: RawTables) -> DataFrame:
    """Return one row per period in which an entry exists unchanged, with `version_no`, `valid_from` and `valid_to`."""
    legs = _build_leg_periods(raw)
    if not can_broadcast(raw[TRANSACTIONS]):
        # The exploded states are several times larger than the shuffled data. An explicit partition count
        # stops AQE from coalescing the join's partitions by shuffle size, which would make their sorts spill.
        legs = legs.repartition(
            int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "transaction_id",
        )
    periods = (
        _build_transaction_periods(raw)
        .join(_collect_periods_by_transaction(legs, "legs"), "transaction_id", "left")
        .join(
            _collect_periods_by_transaction(_build_dispute_periods(raw), "disputes"),
            "transaction_id",
            "left",
        )
    )
    entries = apply_accounting_policy(
        transactions.with_settlement_status(
            _with_settlement_and_dispute_state(_split_periods_at_boundaries(periods))
        )
    )
    return _merge_unchanged_periods(
        build_ledger_view(entries, ["moment", "next_moment"])
    )


def get_ledger_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the point-in-time ledger from `history`, reflecting rows loaded at or before `as_of`."""
    is_expired = coalesce(col("valid_to") <= wall_clock(as_of), lit(False))
    return history.where((col("valid_from") <= wall_clock(as_of)) & ~is_expired).select(
        *LEDGER_COLUMNS
    )


def _with_validity_periods(df: DataFrame, source: Source) -> DataFrame:
    """Deduplicate rows and add each version's validity period. Assumes at most one distinct row per key and load."""
    next_loaded_at = lead("loaded_at").over(
        Window.partitionBy(*source.key).orderBy("loaded_at")
    )
    # Unlike `distinct`, this leaves the versions partitioned by key, as the window and joins require.
    version = struct(*(name for name in df.columns if name not in source.key))
    versions = (
        df.groupBy(*source.key)
        .agg(collect_set(version).alias("all"))
        .select(*source.key, inline("all"))
    )
    return versions.withColumn("valid_to", next_loaded_at).withColumnRenamed(
        "loaded_at", "valid_from"
    )


def _build_rate_periods(raw: RawTables) -> DataFrame:
    """Return the versions of each FX rate, preceded by a placeholder with a null rate and start time."""
    placeholders = raw[FX_RATES].select(*FX_RATES.key)
    periods = _with_validity_periods(union_all([raw[FX_RATES], placeholders]), FX_RATES)
    return periods.withColumnsRenamed(
        {"valid_from": "rate_from", "valid_to": "rate_to"}
    )


def _intersect_rate_periods(df: DataFrame) -> DataFrame:
    overlap = {
        "valid_from": greatest("valid_from", "rate_from"),
        "valid_to": least("valid_to", "rate_to"),
    }
    return (
        df.withColumns(overlap)
        .where("(valid_from < valid_to) IS NOT FALSE")
        .drop("rate_from", "rate_to")
    )


def _build_transaction_periods(raw: RawTables) -> DataFrame:
    versions = _with_validity_periods(raw[TRANSACTIONS], TRANSACTIONS).selectExpr(
        "*", NET_AMOUNT_EXPR
    )
    filtered_df = transactions.filter_listed_transactions(versions, raw[PROCESSORS])
    return _intersect_rate_periods(
        transactions.convert_transactions_to_usd(filtered_df, _build_rate_periods(raw))
    )


def _build_leg_periods(raw: RawTables) -> DataFrame:
    """Aggregate settlement legs by transaction and validity period, so the date range bounds the rows per transaction."""
    versions = _with_validity_periods(raw[SETTLEMENTS], SETTLEMENTS).where(
        "transaction_id IS NOT NULL"
    )
    usd_legs = _intersect_rate_periods(
        transactions.convert_legs_to_usd(versions, _build_rate_periods(raw))
    )
    return transactions.aggregate_legs(usd_legs, _PERIOD_COLUMNS).select(
        *_PERIOD_COLUMNS, "last_leg", "settled_amount_usd"
    )


def _build_dispute_periods(raw: RawTables) -> DataFrame:
    """Return the latest dispute per transaction and validity period, since only it can determine the status."""
    versions = _with_validity_periods(raw[DISPUTES].drop("reason"), DISPUTES)
    latest_dispute = struct(
        "dispute_opened_at",
        "deciding_dispute_id",
        "dispute_status",
        "dispute_resolved_at",
    )
    return dispute_standing(versions, _PERIOD_COLUMNS).select(
        *_PERIOD_COLUMNS, latest_dispute.alias("deciding")
    )


def _collect_periods_by_transaction(periods: DataFrame, output_col: str) -> DataFrame:
    period = struct(*periods.drop("transaction_id").columns)
    return periods.groupBy("transaction_id").agg(collect_list(period).alias(output_col))


def _split_periods_at_boundaries(periods: DataFrame) -> DataFrame:
    """Split each transaction's periods at every validity boundary of its `legs` and `disputes`."""
    bounds = (
        f"coalesce({name}.{bound}, array())"
        for name in ("legs", "disputes")
        for bound in _PERIOD_COLUMNS[1:]
    )
    inner_bounds = f"filter(concat({', '.join(bounds)}), edge -> valid_from < edge AND (edge < valid_to) IS NOT FALSE)"
    return (
        periods.where("valid_from IS NOT NULL")
        .selectExpr("*", f"sort_array(array_distinct({inner_bounds})) AS cuts")
        .selectExpr(
            "*", "posexplode(concat(array(valid_from), cuts)) AS (step, moment)"
        )
        .selectExpr("*", "coalesce(get(cuts, step), valid_to) AS next_moment")
    )


def _with_settlement_and_dispute_state(periods: DataFrame) -> DataFrame:
    """Add the settlement state and the latest dispute as of each period's start (`moment`)."""
    is_active_sql = (
        "span -> span.valid_from <= moment AND (moment < span.valid_to) IS NOT FALSE"
    )
    add_sql = (
        f"(so_far, amount) -> cast(coalesce(so_far + amount, so_far, amount) AS {USD})"
    )
    return (
        periods.selectExpr(
            "*",
            f"filter(legs, {is_active_sql}) AS paid",
            f"filter(disputes, {is_active_sql}) AS filed",
        )
        .selectExpr(
            "*",
            "array_max(paid.last_leg) AS last_leg",
            "array_max(filed.deciding) AS deciding",
        )
        .selectExpr(
            "*",
            "last_leg.settled_at",
            f"aggregate(paid.settled_amount_usd, cast(NULL AS {USD}), {add_sql}) AS settled_amount_usd",
            "deciding.dispute_status",
            "deciding.dispute_resolved_at",
        )
    )


def _merge_unchanged_periods(states: DataFrame) -> DataFrame:
    window = Window.partitionBy("transaction_id").orderBy("moment")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry = struct(*LEDGER_COLUMNS)
    previous_end = lag("next_moment").over(window)
    previous_entry = struct(
        *(lag(name).over(window).alias(name) for name in LEDGER_COLUMNS)
    )
    is_continuation = coalesce(
        (previous_end == col("moment")) & (previous_entry == entry), lit(False)
    )
    last_end = last("next_moment").over(unbounded_window)
    return (
        states.withColumns(
            {
                "continues": is_continuation,
                "previous_end": previous_end,
                "last_end": last_end,
            }
        )
        .where("NOT continues")
        .select(
            *LEDGER_COLUMNS,
            row_number().over(window).alias("version_no"),
            col("moment").alias("valid_from"),
            coalesce(lead("previous_end").over(window), "last_end").alias("valid_to"),
        )
    )
