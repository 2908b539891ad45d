"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.operators.sizing import can_broadcast

# Keys with more rows than this are salted into buckets of roughly this size.
ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS_PER_KEY = 65_536
# Only this many of the most frequent keys are salted, which bounds the broadcast size. Every other
# key holds under 1/MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Key frequencies are estimated from a 1-in-N sample. This only affects partitioning; every row is joined.
GAUGE_EVERY = 101


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    spread_by: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup`, which has few rows per key.

    `how` is "inner", "left", "left_semi" or "left_anti". Unless one side can be broadcast, hot keys are
    salted: their rows are bucketed by a hash of the `spread_by` column, and their rows in `lookup` are
    replicated to each bucket. Adaptive query execution cannot fix the skew when a side was just aggregated.
    """
    key = list(key)
    if not (can_broadcast(df) or can_broadcast(lookup)):
        df, lookup = _salt_hot_keys(df, lookup, key, spread_by)
        key.append("_slice")
    key_aliases = {name: f"_table_{name}" for name in key}
    join_conditions = [expr(f"{name} = {alias}") for name, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        "_slice", *key_aliases.values()
    )


def with_events(
    parents: DataFrame, events: DataFrame, key: str, period_col: str
) -> DataFrame:
    """Return one row per parent with a null `event` struct, plus one row for each of its `events`.

    This lets a single scan of the parents be grouped by both parent and event dates. `events` must
    already be aggregated by key and calendar period (`period_col`), so each key has few rows.
    """
    event_fields = ", ".join(name for name in events.columns if name != key)
    is_first = f"row_number() OVER (PARTITION BY {key} ORDER BY {period_col}) = 1"
    flagged_events = events.selectExpr(
        key, f"struct({event_fields}) AS _event", f"{is_first} AS _is_first"
    )
    return parents.join(flagged_events, key, "left").selectExpr(
        "* EXCEPT (_event, _is_first)",
        "explode(if(_is_first, array(NULL, _event), array(_event))) AS event",
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, key: list[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    hot_keys = broadcast(
        df.where(f"pmod(hash({spread_by}), {GAUGE_EVERY}) = 0")
        .groupBy(key)
        .agg(expr(f"count(*) * {GAUGE_EVERY} AS count"))
        .where(f"count > {ROWS_PER_SLICE}")
        .orderBy(desc("count"), *key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *key,
            f"least(ceil(count / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS_PER_KEY}) AS _slices",
        )
    )
    num_buckets = expr("coalesce(_slices, 1)")
    row_hash = xxhash64(spread_by)
    # Null keys never match, so their rows can go to any partition.
    key_not_null = reduce(and_, (isnotnull(name) for name in key))
    row_salt = when(key_not_null, pmod(row_hash, num_buckets)).otherwise(row_hash)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        df.join(hot_keys, key, "left").select(*df.columns, row_salt.alias("_slice")),
        lookup.join(hot_keys, key, "left").select(
            *lookup.columns, all_salts.alias("_slice")
        ),
    )
