"""Tests that micro-batches contain complete loads in load order and that out-of-order input is rejected."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_reference_sql
from tests.rows import (
    dispute,
    export_file,
    append_source_files,
    merchant,
    transaction,
    values,
)
from tests.stress import stopping_at
from tillbook.plans import streams
from tillbook.sources.schemas import (
    DISPUTES,
    LANDING_LINES,
    MERCHANT_EXTRACTS,
    TRANSACTIONS,
)
from tillbook.streaming.memory import BatchStateStore

EXTRACT = [
    merchant(merchant_id, extracted_at="2026-02-01") for merchant_id in ("m1", "m2")
]
EXPORT = export_file(
    "a.csv",
    "disputes",
    ["dispute_id,opened_at", "d1,2026-03-02 12:00:00", "d2,2026-03-02 12:00:00"],
)
LATER_LOAD = {"loaded_at": "2026-06-01"}


@pytest.mark.parametrize(
    "job, source, rows, complaint",
    [
        (
            streams.stream_merchant_snapshot,
            MERCHANT_EXTRACTS,
            EXTRACT,
            "ExtractOutOfOrder",
        ),
        (streams.stream_file_ingest, LANDING_LINES, EXPORT, "FileInParts"),
        (
            streams.stream_dispute_lifecycle,
            DISPUTES,
            [dispute("d", "t", **LATER_LOAD), dispute("d", "t")],
            "LoadOutOfOrder",
        ),
        (
            streams.stream_settlement_matching,
            TRANSACTIONS,
            [transaction("a", **LATER_LOAD), transaction("b")],
            "OutOfOrder",
        ),
    ],
)
def test_stream_fails_on_partial_or_out_of_order_load(
    spark, tmp_path, warehouse, job, source, rows, complaint
):
    job(
        spark,
        append_source_files(tmp_path, "first", {source: rows[:-1]}),
        warehouse.path,
    )
    with pytest.raises(StreamingQueryException, match=complaint):
        job(
            spark,
            append_source_files(tmp_path, "rest", {source: rows[-1:]}),
            warehouse.path,
        )


def test_restart_preserves_batch_boundaries_when_batch_size_changes(
    spark, warehouse, awkward, awkward_rows
):
    loads_per_batch = len({row["loaded_at"] for row in awkward_rows[DISPUTES]}) // 3
    with stopping_at("dispute_events.parquet/_parts/batch-0000000001"), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_dispute_lifecycle(
            spark, awkward, warehouse.path, loads_per_batch=loads_per_batch
        )
    events = streams.stream_dispute_lifecycle(spark, awkward, warehouse.path)
    assert_matches_reference_sql(events, "stream_dispute_lifecycle", awkward)


def test_state_store_limits_directories_read_and_ignores_replayed_batches(
    spark, warehouse
):
    state_store = BatchStateStore(warehouse.append_only("seen"), ["id"])
    max_dirs = 0
    for batch_id in range(22):
        for batch_df in (spark.range(batch_id, batch_id + 1), spark.range(99)):
            state_store.append(batch_id, batch_df)
        prior_state = state_store.read(before=batch_id)
        assert values(prior_state) == [(i,) for i in range(batch_id)]
        max_dirs = max(
            max_dirs, len({Path(uri).parent for uri in prior_state.inputFiles()})
        )
    assert (
        max_dirs == 6
        and state_store.read().count() == 22
        and state_store.read(before=6).count() == 6
    )
