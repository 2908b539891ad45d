"""Deduplicate an append-only feed to one version per key.

Spark plans the `row_number() = 1` filter as a window group limit on both sides of the shuffle, so each
map task emits one row per key regardless of the number of duplicates. The result is partitioned and
sorted by the key, so a join on the key needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_latest_rows(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ("loaded_at",)
) -> DataFrame:
    """Return the full row with the greatest `by` values for each key. Tied rows must be duplicates."""
    return _get_first_row_per_key(df, key, ", ".join(f"{name} DESC" for name in by))


def get_earliest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the full row loaded first for each key. Tied rows must be duplicates."""
    return _get_first_row_per_key(df, key, "loaded_at")


def _get_first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _rank"
    return df.selectExpr("*", rank_expr).where("_rank = 1").drop("_rank")
