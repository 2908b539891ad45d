"""Tests that streaming results are independent of batch boundaries and restarts."""

import zlib
from bisect import bisect
from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests.comparison import assert_matches_reference_sql
from tests.rows import (
    dispute,
    append_source_files,
    settlement_leg,
    processor,
    rate,
    transaction,
    values,
)
from tillbook.plans import streams
from tillbook.sources import schemas
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import DISPUTES, SETTLEMENTS, TRANSACTIONS
from tillbook.streaming.upserts import DailyVolume, LedgerUpsert

STATIC_SOURCES = (schemas.FX_RATES, schemas.PROCESSORS, schemas.MERCHANTS)
NUM_BATCHES = 3


def in_any_order(source, row, random):
    """Assign a row to a random batch, keeping lines from the same file together."""
    return (
        zlib.crc32(row["file_name"].encode()) % NUM_BATCHES
        if "file_name" in row
        else random.randrange(NUM_BATCHES)
    )


def assign_batch_by_load_time(source, row, random):
    """Assign a batch in load order using per-source cutoffs, randomly splitting any load that falls on a cutoff."""
    cutoffs = [datetime(2026, 4, 1), datetime(2026, 12, 25)]
    if source is not TRANSACTIONS:
        cutoffs = [datetime(2026, 10, 1), datetime(2026, 12, 1)]
    if "loaded_at" not in row:
        return bisect(cutoffs, row.get("extracted_at", datetime.min))
    return bisect(cutoffs, row["loaded_at"]) - (
        row["loaded_at"] in cutoffs and random.random() < 0.5
    )


def split_into_batches(tables, assign_batch):
    random = Random(0)
    batches = [{} for _ in range(NUM_BATCHES)]
    for source, rows in tables.items():
        for row in rows:
            batches[
                0 if source in STATIC_SOURCES else assign_batch(source, row, random)
            ].setdefault(source, []).append(row)
    return batches


def test_backlog_can_be_processed_in_multiple_batches(
    spark, large, tmp_path, awkward_rows
):
    for batch_id, tables in enumerate(split_into_batches(awkward_rows, in_any_order)):
        source_dir = append_source_files(tmp_path, str(batch_id), tables)
    loads_per_batch = (
        len({row["loaded_at"] for row in awkward_rows[TRANSACTIONS]}) // NUM_BATCHES + 1
    )
    totals = streams.stream_daily_gmv(
        spark, source_dir, str(tmp_path / "output"), loads_per_batch=loads_per_batch
    )
    assert_matches_reference_sql(totals, "stream_daily_gmv", source_dir)
    assert len(list(tmp_path.rglob("received.parquet/batch-*"))) == NUM_BATCHES


def test_ledger_streams_can_run_concurrently(spark, warehouse, awkward):
    jobs = [
        LedgerUpsert(warehouse, awkward, feed) for feed in reversed(LedgerUpsert.FEEDS)
    ]
    for query in [
        job.start(RawTables.stream(spark, awkward), availableNow=True) for job in jobs
    ]:
        query.awaitTermination()
    assert_matches_reference_sql(jobs[0].result(), "fct_ledger_entries", awkward)


def test_restated_transaction_retracts_original_amount_after_rate_change(
    spark, tmp_path, warehouse
):
    first_load = {
        TRANSACTIONS: [transaction("moves", currency="EUR"), transaction("stays")],
        schemas.FX_RATES: [rate("EUR", "2026-03-02", "1.1")],
        schemas.PROCESSORS: [processor("p1")],
    }
    second_load = {
        TRANSACTIONS: [
            transaction(
                "moves", currency="EUR", merchant_id="m2", loaded_at="2026-04-01"
            )
        ],
        schemas.FX_RATES: [rate("EUR", "2026-03-02", "1.2", "2026-04-01")],
    }
    job = DailyVolume(warehouse, append_source_files(tmp_path, "first", first_load))
    query = job.start(
        RawTables.stream(spark, job.lookup_dir), processingTime="0 seconds"
    )
    try:
        query.processAllAvailable()
        for source in (schemas.FX_RATES, TRANSACTIONS):
            append_source_files(tmp_path, "second", {source: second_load[source]})
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "merchant_id", "gmv") == [("m1", 100), ("m2", 120)]


def test_missing_settlement_is_emitted_only_after_allowed_lateness(
    spark, tmp_path, warehouse
):
    def process_load(load_name, tables):
        streams.stream_settlement_matching(
            spark, append_source_files(tmp_path, load_name, tables), warehouse.path
        )
        return values(
            warehouse.append_only("settlement_matches").read(),
            "transaction_id",
            "outcome",
        )

    deadlines = {"settled_at": "2026-03-16 12:00", "loaded_at": "2026-03-23 12:00"}
    first_load = {
        TRANSACTIONS: [transaction("slow"), transaction("unpaid")],
        SETTLEMENTS: [settlement_leg("s0", "x", **deadlines)],
    }
    assert process_load("first", first_load) == []
    assert process_load(
        "second", {SETTLEMENTS: [settlement_leg("s1", "slow", **deadlines)]}
    ) == [("slow", "matched")]
    assert process_load(
        "third",
        {
            SETTLEMENTS: [
                settlement_leg("s2", "unpaid", loaded_at="2026-03-23 12:00:01")
            ]
        },
    ) == [
        ("slow", "matched"),
        ("unpaid", "late_leg"),
        ("unpaid", "no_settlement"),
    ]


def test_late_attempt_merges_sessions_and_burst_is_emitted_once_closed(
    spark, tmp_path, warehouse
):
    noon = datetime(2026, 3, 2, 12)

    def process_load(minute_offsets, delay_days):
        rows = [
            transaction(
                f"t{minute}",
                status="failed",
                created_at=noon + timedelta(minutes=minute),
            )
            | {"loaded_at": noon + timedelta(days=delay_days)}
            for minute in minute_offsets
        ]
        source_dir = append_source_files(
            tmp_path, str(delay_days), {TRANSACTIONS: rows}
        )
        streams.stream_failed_charge_bursts(spark, source_dir, warehouse.path)
        return values(
            warehouse.append_only("failed_charge_bursts").read(),
            "started_at",
            "attempt_count",
        )

    assert process_load([0, 1, 9, 10], delay_days=1) == []
    assert process_load([5], delay_days=7) == []
    assert process_load([6], delay_days=8) == [(noon, 5)]


def test_later_charges_clear_alert_and_lower_threshold_restores_it(
    spark, tmp_path, warehouse
):
    def process_load(load_name, tables, max_rate=0.5):
        source_dir = append_source_files(tmp_path, load_name, tables)
        alerts = streams.stream_chargeback_alerts(
            spark, source_dir, warehouse.path, max_rate=max_rate
        )
        return values(alerts, "period_start", "charge_count")

    assert (
        process_load("disputes", {DISPUTES: [dispute("d1", "t0"), dispute("d2", "t0")]})
        == []
    )
    assert len(process_load("charge", {TRANSACTIONS: [transaction("t0")]})) == 4
    assert process_load(
        "more", {TRANSACTIONS: [transaction(f"t{n}") for n in range(4)]}
    ) == [(date(2026, 3, 9), 0)]
    assert len(process_load("nothing", {}, max_rate=0.4)) == 4
