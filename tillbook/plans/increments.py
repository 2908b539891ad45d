"""Incremental refresh jobs: one run per cut-off over the data loaded before it, then a final run over all data.

Pass no cut-offs for the nightly run, or pass cut-offs to backfill a table in steps. Cut-offs that the
table has already reached are skipped, so rerunning a job never rolls a table back.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.ledger import high_water_audit, refresh_ledger
from tillbook.incremental.loads import reaches
from tillbook.incremental.mart import refresh_revenue_mart
from tillbook.models.books import Books
from tillbook.models.publishing import LEDGER, REVENUE_MART, get_model_table
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import StoredTable, Warehouse


def ledger_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = (date(2026, 10, 1), date(2026, 12, 31)),
) -> DataFrame:
    """Merge entries affected by new loads into the ledger table, tagging each with the run that last changed it."""
    table = get_model_table(Warehouse(spark, output_dir), LEDGER)
    for run_number, books in _iter_pending_runs(
        table, RawTables.read(spark, source_dir), cutoffs
    ):
        refresh_ledger(
            table, books, [f"{run_number} AS last_changed_run"], {"run": run_number}
        )
    return table.read()


def ledger_new_column_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2026, 12, 1),
    new_column: str = "gross_amount_usd",
) -> DataFrame:
    """Write the ledger as of `cutoff`, then merge later loads with `new_column`, which stays null for old entries."""
    table = get_model_table(Warehouse(spark, output_dir), LEDGER)
    raw = RawTables.read(spark, source_dir)
    _refresh_ledger_to_cutoff(table, raw, cutoff)
    refresh_ledger(table, Books(raw), [new_column])
    return table.read()


def ledger_high_water_delta(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2026, 12, 1),
) -> DataFrame:
    """Write the ledger as of `cutoff`, then report what its event-time high-water marks would select or miss."""
    table = get_model_table(Warehouse(spark, output_dir), LEDGER)
    raw = RawTables.read(spark, source_dir)
    _refresh_ledger_to_cutoff(table, raw, cutoff)
    return high_water_audit(table, Books(raw))


def mart_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = (date(2026, 12, 25),),
) -> DataFrame:
    """Recompute the mart's merchant-months affected by new loads, and flag the rows changed by the last run."""
    table = get_model_table(Warehouse(spark, output_dir), REVENUE_MART)
    for run_number, books in _iter_pending_runs(
        table, RawTables.read(spark, source_dir), cutoffs
    ):
        refresh_revenue_mart(
            table, books, [f"{run_number} AS last_changed_run"], {"run": run_number}
        )
    last_run = max(table.notes.get("run", 0), len(cutoffs) + 1)
    return table.read().selectExpr(
        "* EXCEPT (last_changed_run)", f"last_changed_run <=> {last_run} AS changed"
    )


def _iter_pending_runs(
    table: StoredTable, raw: RawTables, cutoffs: Sequence[date]
) -> Iterator[tuple[int, Books]]:
    """Yield the run number and `Books` for each pending run. Numbering continues from the table's last run."""
    for position, cutoff in enumerate([*cutoffs, None], start=1):
        if cutoff is None or not _has_reached_cutoff(table, cutoff):
            run_number = max(position, table.notes.get("run", 0) + 1)
            yield run_number, Books(raw.loaded_before(cutoff) if cutoff else raw)


def _refresh_ledger_to_cutoff(table: StoredTable, raw: RawTables, cutoff: date) -> None:
    if not _has_reached_cutoff(table, cutoff):
        refresh_ledger(table, Books(raw.loaded_before(cutoff)))


def _has_reached_cutoff(table: StoredTable, cutoff: date) -> bool:
    return reaches(table.notes.get("loads", {}), cutoff)
