"""Streaming jobs that process all available files in the input tables and return the result.

The checkpoint is stored in `output_dir`, so a rerun processes only new files. A micro-batch contains
all pending data, or `loads_per_batch` complete loads, extracts or export file deliveries, oldest
first. Order-dependent jobs fail if a later run receives an earlier load, or the remainder of a
partially processed extract or file. To run a stream continuously, use the `start` method of its class in
`tillbook.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.bursts import FailedChargeBursts
from tillbook.streaming.disputes import ChargebackAlerts, DisputeLifecycle
from tillbook.streaming.job import StreamJob
from tillbook.streaming.matching import SettlementMatching
from tillbook.streaming.upserts import (
    DailyVolume,
    FileIngest,
    LedgerUpsert,
    MerchantHistory,
)


def stream_file_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Ingest incoming export files for all feeds exactly once, and return the per-file audit records."""
    return _run_stream_jobs(
        source_dir, loads_per_batch, FileIngest(Warehouse(spark, output_dir))
    )


def stream_merchant_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Update the merchant history as new extracts arrive."""
    return _run_stream_jobs(
        source_dir, loads_per_batch, MerchantHistory(Warehouse(spark, output_dir))
    )


def stream_ledger_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = 200,
) -> DataFrame:
    """Upsert transactions, settlement legs and disputes into the ledger, however late or out of order they arrive."""
    warehouse = Warehouse(spark, output_dir)
    jobs = [LedgerUpsert(warehouse, source_dir, feed) for feed in LedgerUpsert.FEEDS]
    return _run_stream_jobs(source_dir, loads_per_batch, *jobs)


def stream_daily_gmv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily GMV, refunds and fees per merchant, correcting them when a transaction is restated."""
    return _run_stream_jobs(
        source_dir,
        loads_per_batch,
        DailyVolume(Warehouse(spark, output_dir), source_dir),
    )


def stream_settlement_matching(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Match incoming settlement legs and transactions, and report records that are late or unmatched after 14 days."""
    return _run_stream_jobs(
        source_dir, loads_per_batch, SettlementMatching(Warehouse(spark, output_dir))
    )


def stream_dispute_lifecycle(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Record every dispute status transition, and flag decisions that were reopened or overturned."""
    return _run_stream_jobs(
        source_dir, loads_per_batch, DisputeLifecycle(Warehouse(spark, output_dir))
    )


def stream_chargeback_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    min_disputes: int = 2,
    max_rate: float = 0.05,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of merchants whose four-week chargeback rate exceeds `max_rate`."""
    job = ChargebackAlerts(Warehouse(spark, output_dir), min_disputes, max_rate)
    return _run_stream_jobs(source_dir, loads_per_batch, job)


def stream_failed_charge_bursts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    loads_per_batch: int | None = None,
) -> DataFrame:
    """Detect bursts of failed charges per merchant, and emit each burst after it ends."""
    return _run_stream_jobs(
        source_dir, loads_per_batch, FailedChargeBursts(Warehouse(spark, output_dir))
    )


def _run_stream_jobs(
    source_dir: str, loads_per_batch: int | None, *jobs: StreamJob
) -> DataFrame:
    for job in jobs:
        job.catch_up(RawTables.stream(job.spark, source_dir), loads_per_batch)
    return jobs[-1].result()
