"""Test the daily batch: output tables, run status, crash recovery and idempotent reruns."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.rows import (
    settlement_leg,
    merchant,
    processor,
    transaction,
    values,
    write_tables,
)
from tillbook.plans import sql
from tillbook.plans.tables import merchant_list_snapshot
from tillbook.sources import schemas

VALID_TABLES = {
    schemas.TRANSACTIONS: [transaction("t1")],
    schemas.SETTLEMENTS: [settlement_leg("s1", "t1")],
    schemas.PROCESSORS: [processor("p1")],
    schemas.MERCHANTS: [merchant("m1")],
}


def test_snapshot_tracks_inserted_deleted_and_reinserted_merchants(
    spark, tmp_path, warehouse
):
    def apply_snapshot(day, *merchant_rows):
        folder = write_tables(tmp_path / str(day), {schemas.MERCHANTS: merchant_rows})
        history_df = merchant_list_snapshot(
            spark, folder, warehouse.path, run_time=datetime(2026, 6, day)
        )
        return values(
            history_df,
            "merchant_id",
            "version_no",
            "day(valid_from)",
            "day(valid_to)",
            "run_action",
        )

    assert apply_snapshot(1, merchant("m1")) == [("m1", 1, 15, None, "started")]
    assert apply_snapshot(2, merchant("m1", status="churned")) == [
        ("m1", 1, 15, None, "kept")
    ]
    assert apply_snapshot(3) == [("m1", 1, 15, 3, "ended")]
    for _ in range(2):
        assert apply_snapshot(4, merchant("m1")) == [
            ("m1", 1, 15, 3, "kept"),
            ("m1", 2, 4, None, "started"),
        ]
