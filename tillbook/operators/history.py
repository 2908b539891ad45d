"""SCD Type 2 history built from successive full extracts of a table, and point-in-time joins against it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
)

from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.versions import get_latest_rows


def create_empty_history(extracts: DataFrame, key: str) -> DataFrame:
    """Return an empty history with a schema derived from `extracts`."""
    attribute_cols = [
        name for name in extracts.columns if name not in (key, "extracted_at")
    ]
    validity_exprs = ["extracted_at AS valid_from", "extracted_at AS valid_to"]
    return extracts.where("false").selectExpr(
        key, "0 AS version_no", *attribute_cols, *validity_exprs
    )


def with_extract_number(
    extracts: DataFrame, extract_times: Sequence[datetime]
) -> DataFrame:
    """Keep rows extracted at one of `extract_times` and add that time's 1-based rank as `extract_no`."""
    position = array_position(_to_timestamp_array(extract_times), col("extracted_at"))
    return extracts.withColumn("extract_no", position.cast("int")).where(
        "extract_no > 0"
    )


def extend_history(
    history: DataFrame,
    extracts: DataFrame,
    extract_times: Sequence[datetime],
    key: str,
    stamp: str,
) -> DataFrame:
    """Apply the extracts whose `extracted_at` is in `extract_times` to `history`, in chronological order.

    A key gets a new version when its change timestamp, `stamp`, is later than that of its open version.
    A key missing from an extract is closed at that extract's time; if it reappears, a new version starts
    at the time it does. Validity boundaries never move backwards, so a key's versions cannot overlap.

    All extracts are applied in a single pass. They are deduplicated first, so each key's window
    partition has at most one row per extract.
    """
    deduped = get_latest_rows(
        with_extract_number(extracts, extract_times), [key, "extract_no"], by=[stamp]
    )
    # Open versions were last seen just before the first new extract (0), closed versions earlier (-1).
    existing = history.selectExpr("*", "if(valid_to IS NULL, 0, -1) AS extract_no")
    timeline = union_all([existing, deduped]).withColumn(
        "next_extract_at", get(_to_timestamp_array(extract_times), "extract_no")
    )
    return _assign_validity_periods(
        _find_version_starts(timeline, key, stamp), key
    ).select(history.columns)


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time_col: str, *, spread_by: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at `time_col`, or nulls if there was none."""
    is_valid = expr(
        f"valid_from <= {time_col} AND (valid_to IS NULL OR valid_to > {time_col})"
    )
    return lookup_join(
        df, history, [key], "left", spread_by=spread_by, condition=is_valid
    )


def _to_timestamp_array(timestamps: Sequence[datetime]) -> Column:
    return lit([str(ts) for ts in sorted(timestamps)]).cast("array<timestamp_ntz>")


def _find_version_starts(timeline: DataFrame, key: str, stamp: str) -> DataFrame:
    """Return rows that start a version. `stay_no` numbers each island of consecutive extracts containing the key."""
    key_window = Window.partitionBy(key).orderBy("extract_no", "version_no")
    island_window = Window.partitionBy(key, "stay_no").orderBy("extract_no")
    preceding_window = island_window.rowsBetween(Window.unboundedPreceding, -1)
    full_island_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        timeline.withColumn(
            "returns", lag("extract_no").over(key_window) < col("extract_no") - 1
        )
        .withColumn(
            "stay_no",
            expr("count_if(returns OR version_no IS NOT NULL)").over(key_window),
        )
        .select(
            "*",
            F.max(stamp).over(preceding_window).alias("open_stamp"),
            last("next_extract_at").over(full_island_window).alias("gone_at"),
            expr(
                f"coalesce(valid_from, if(returns, extracted_at, {stamp})) AS claimed_from"
            ),
        )
        .where(f"open_stamp IS NULL OR {stamp} > open_stamp")
    )


def _assign_validity_periods(version_starts: DataFrame, key: str) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy("stay_no", "extract_no")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    last_boundary = F.max(greatest("claimed_from", "valid_to")).over(preceding_window)
    replaced_at = when(
        lead("stay_no").over(key_window) == col("stay_no"),
        lead("valid_from").over(key_window),
    )
    deleted_at = when(isnotnull("gone_at"), greatest("gone_at", "valid_from"))
    return version_starts.withColumn(
        "valid_from", greatest("claimed_from", last_boundary)
    ).withColumns(
        {
            "valid_to": coalesce("valid_to", replaced_at, deleted_at),
            "version_no": row_number().over(key_window),
        }
    )
