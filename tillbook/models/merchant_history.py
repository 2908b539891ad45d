"""SCD Type 2 merchant history, for point-in-time joins between transactions and merchant attributes."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.functions.dates import wall_clock
from tillbook.operators.history import create_empty_history, extend_history
from tillbook.sources.warehouse import CommitMetadata, StoredTable

HISTORY_TABLE = "merchant_snapshot"


class ExtractOutOfOrder(ValueError):
    """Raised when an extract arrives after a later one, or part of the same one, was applied. Rebuild the history."""


def build_merchant_history(extracts: DataFrame) -> DataFrame:
    """Build the full merchant version history from staged extracts."""
    return _extend_merchant_history(
        create_empty_history(extracts, "merchant_id"),
        extracts,
        get_extract_times(extracts),
    )


def extend_stored_history(table: StoredTable, extracts: DataFrame) -> None:
    """Update the stored history with any staged `extracts` that have not been applied yet."""
    apply_extracts(
        table,
        extracts,
        set(get_extract_times(extracts)) - set(get_applied_times(table)),
    )


def apply_merchant_snapshot(
    table: StoredTable, merchants: DataFrame, run_time: datetime
) -> None:
    """Idempotently apply a full staged snapshot as of `run_time`. An empty snapshot closes every open version."""
    if get_applied_times(table)[-1:] != [run_time]:
        apply_extracts(
            table,
            merchants.withColumn("extracted_at", wall_clock(run_time)),
            [run_time],
        )


def apply_extracts(
    table: StoredTable,
    extracts: DataFrame,
    extract_times: Iterable[datetime],
    metadata: CommitMetadata | None = None,
) -> None:
    """Apply the staged extracts for `extract_times`, which must all be later than those already applied."""
    applied = get_applied_times(table)
    pending = sorted(extract_times)
    if table.exists and not pending:
        return
    if applied and pending[0] <= applied[-1]:
        raise ExtractOutOfOrder(
            f"Rows of the extract of {pending[0]} came after that of {applied[-1]} was applied"
        )
    history = (
        table.read() if table.exists else create_empty_history(extracts, "merchant_id")
    )
    metadata = {
        **table.notes,
        **(metadata or {}),
        "extracts": [str(time) for time in applied + pending],
    }
    table.replace(_extend_merchant_history(history, extracts, pending), metadata)


def with_last_action(table: StoredTable) -> DataFrame:
    """Return the stored history with `run_action`: whether the last write started, ended or kept each version."""
    history = table.read()
    previous_history = (
        table.at_version(table.version - 1).read()
        if table.version > 1
        else history.limit(0)
    )
    previous_state = previous_history.selectExpr(
        "merchant_id", "version_no", "valid_to IS NULL AS was_open"
    )
    action = "if(was_open IS NULL, 'started', if(was_open AND valid_to IS NOT NULL, 'ended', 'kept')) AS run_action"
    return history.join(
        previous_state, ["merchant_id", "version_no"], "left"
    ).selectExpr(*history.columns, action)


def get_applied_times(table: StoredTable) -> list[datetime]:
    """Return the timestamps of the extracts and snapshots applied to the stored history, oldest first."""
    return [datetime.fromisoformat(time) for time in table.notes.get("extracts", [])]


def get_extract_times(extracts: DataFrame) -> list[datetime]:
    """Collect the distinct extract timestamps: one per extract, regardless of merchant count."""
    return [
        row.extracted_at for row in extracts.select("extracted_at").distinct().collect()
    ]


def _extend_merchant_history(
    history: DataFrame, extracts: DataFrame, extract_times: list[datetime]
) -> DataFrame:
    return extend_history(
        history,
        extracts,
        extract_times,
        key="merchant_id",
        stamp="source_last_modified",
    )
