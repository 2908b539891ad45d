"""Tests that each incremental run produces the same table as a full rebuild over the same loads."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from tests.comparison import assert_matches_reference_sql
from tests.rows import (
    dispute,
    export_file,
    append_source_files,
    settlement_leg,
    processor,
    rate,
    transaction,
    values,
)
from tests.stress import Stopped, recording_derived_ids, stopping_at
from tillbook.incremental.mart import refresh_revenue_mart
from tillbook.models.books import Books
from tillbook.models.publishing import LEDGER, REVENUE_MART, get_model_table
from tillbook.operators import key_filter
from tillbook.plans import increments
from tillbook.plans.ingestion import export_files_to_ledger
from tillbook.plans.tables import ledger_entry_history
from tillbook.sources.schemas import (
    DISPUTES,
    FX_RATES,
    LANDING_LINES,
    PROCESSORS,
    SETTLEMENTS,
    TRANSACTIONS,
)

SECOND_LOAD_AT = "2026-12-31 04:00"

FIRST_LOAD = {
    TRANSACTIONS: [
        *map(
            transaction,
            ["held", "loses-leg", "gains-leg", "delisted", "decided", "paid-in-euros"],
        ),
        transaction("quiet", created_at="2026-01-05 12:00"),
        transaction("moved", merchant_id=None, created_at="2026-02-05 12:00"),
        transaction("in-euros", currency="EUR"),
        transaction("not-yet-listed", processor_id="p2"),
    ],
    SETTLEMENTS: [
        settlement_leg("s1", "loses-leg"),
        settlement_leg("s2", "decided"),
        settlement_leg("s3", "late"),
        settlement_leg("s4", "paid-in-euros", settlement_currency="EUR"),
    ],
    DISPUTES: [
        dispute("d1", "held"),
        dispute("d2", "decided", opened_at="2026-04-02 10:00"),
    ],
    FX_RATES: [rate("EUR", "2026-03-02", "1.1")],
    PROCESSORS: [processor("p1")],
}

CORRECTIONS = {
    TRANSACTIONS: [
        transaction("late", created_at="2026-04-01 12:00", loaded_at=SECOND_LOAD_AT),
        transaction("moved", merchant_id="m2", loaded_at=SECOND_LOAD_AT),
        transaction("delisted", processor_id=None, loaded_at=SECOND_LOAD_AT),
    ],
    SETTLEMENTS: [
        settlement_leg("s1", "gains-leg", loaded_at=SECOND_LOAD_AT),
        settlement_leg("s5", "held", loaded_at=SECOND_LOAD_AT),
    ],
    DISPUTES: [
        dispute(
            "d2",
            "decided",
            status="lost",
            opened_at="2026-04-02 10:00",
            loaded_at=SECOND_LOAD_AT,
        )
    ],
    FX_RATES: [
        rate("EUR", "2026-03-02", "1.2", SECOND_LOAD_AT),
        rate("EUR", "2026-03-04", "1.2", SECOND_LOAD_AT),
    ],
}


@pytest.mark.parametrize(
    "job",
    [
        increments.ledger_incremental_merge,
        increments.ledger_new_column_merge,
        increments.ledger_high_water_delta,
        increments.mart_incremental_refresh,
    ],
)
def test_multi_run_jobs_are_idempotent(spark, tmp_path, warehouse, job):
    append_source_files(tmp_path, "first", FIRST_LOAD)
    source_dir = append_source_files(tmp_path, "corrections", CORRECTIONS)
    job(spark, source_dir, warehouse.path)
    versions = [warehouse.table(name).version for name in (LEDGER, REVENUE_MART)]
    assert_matches_reference_sql(
        job(spark, source_dir, warehouse.path), job.__name__, source_dir
    )
    assert [
        warehouse.table(name).version for name in (LEDGER, REVENUE_MART)
    ] == versions


@pytest.mark.parametrize(
    "listed_bytes",
    [key_filter.LISTED_UP_TO_BYTES, -1],
    ids=["listed", "full bloom filter"],
)
def test_high_water_mark_audit_is_independent_of_filter_size(
    spark, samples, listed_bytes
):
    source_dir = str(samples / "sf0.01")
    with patch.multiple(key_filter, LISTED_UP_TO_BYTES=listed_bytes, BLOOM_WORDS=1):
        assert_matches_reference_sql(
            increments.ledger_high_water_delta(spark, source_dir),
            "ledger_high_water_delta",
            source_dir,
        )


def test_mart_refresh_skips_disputes_of_unaffected_merchants_and_months(
    spark, tmp_path, warehouse
):
    first_load = {
        TRANSACTIONS: [
            transaction("of-another", merchant_id="m2"),
            *(
                transaction(txn_id, created_at="2026-01-05 12:00")
                for txn_id in ("disputed-in-march", "disputed-in-may")
            ),
        ],
        DISPUTES: [
            dispute("d1", "of-another"),
            dispute("d2", "disputed-in-march"),
            dispute("d3", "disputed-in-may", opened_at="2026-05-02 10:00"),
        ],
        PROCESSORS: [processor("p1")],
    }
    table = get_model_table(warehouse, REVENUE_MART)
    refresh_revenue_mart(
        table, Books.read(spark, append_source_files(tmp_path, "first", first_load))
    )
    source_dir = append_source_files(
        tmp_path,
        "second",
        {TRANSACTIONS: [transaction("new", loaded_at=SECOND_LOAD_AT)]},
    )
    with recording_derived_ids() as derived_ids:
        refresh_revenue_mart(table, Books.read(spark, source_dir))
    assert derived_ids == [{"new", "disputed-in-march"}]
    assert_matches_reference_sql(table.read(), REVENUE_MART, source_dir)


def test_export_files_are_ingested_exactly_once_after_crash(spark, tmp_path, warehouse):
    def build_export_lines(file_name, *records):
        header = (
            "transaction_id,processor_id,gross_amount_cents,fee_amount_cents,created_at"
        )
        return export_file(
            file_name,
            "transactions",
            [header, *(f"{record},0,2026-03-02 12:00:00" for record in records)],
        )

    export_lines = build_export_lines(
        "b.csv",
        "new,p1,100",
        "new,p1,200",
        "quiet,p1,300",
        "delisted,p9,1",
        "held,p1,oops",
    )
    source_dir = append_source_files(
        tmp_path,
        "first",
        FIRST_LOAD
        | {
            LANDING_LINES: export_lines
            + build_export_lines("a.csv", *["new,p1,900"] * 3)
        },
    )
    with stopping_at(f"{LEDGER}/commits/0000000002"), pytest.raises(Stopped):
        export_files_to_ledger(spark, source_dir, warehouse.path)
    for _ in range(2):
        ledger = export_files_to_ledger(spark, source_dir, warehouse.path)
        changes = ledger.where("change_type <> 'unchanged'")
        assert values(
            changes, "transaction_id", "transaction_amount_usd", "change_type"
        ) == [
            ("new", 2, "added"),
            ("quiet", 3, "changed"),
        ]
        assert ledger.count() == 9 and warehouse.table(LEDGER).version == 2
    assert values(
        warehouse.append_only("ingest_quarantine").read(), "file_name", "line_no"
    ) == [("b.csv", 6)]


def test_entry_history_reproduces_point_in_time_ledger(spark, warehouse, awkward):
    history = ledger_entry_history(spark, awkward, warehouse.path)
    assert_matches_reference_sql(
        history.where("valid_to IS NULL").drop("version_no", "valid_from", "valid_to"),
        LEDGER,
        awkward,
    )
    for day in (datetime(2026, month, 11) for month in (2, 4, 7, 10, 12)):
        snapshot = ledger_entry_history(
            spark, awkward, warehouse.path, as_of=day - timedelta.resolution
        )
        assert_matches_reference_sql(
            snapshot, f"{LEDGER}_before_{day:%Y_%m_%d}", awkward
        )
    versions = values(
        history,
        "transaction_id",
        "version_no",
        "valid_from",
        "valid_to",
        *history.columns[1:-3],
    )
    for row, next_row in zip(versions, versions[1:]):
        if row[0] == next_row[0]:
            assert next_row[1] == row[1] + 1 and row[2] < row[3] <= next_row[2]
            assert row[3] < next_row[2] or row[4:] != next_row[4:]
    assert warehouse.table("ledger_entry_history").version == 1
