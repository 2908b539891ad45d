"""Test that jobs write compressed files and avoid unnecessary shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.stress import recording_shuffles, session_settings
from tests.test_physical_plans import get_physical_plan, count_scans
from tillbook.models.books import Books
from tillbook.models.ledger_history import build_ledger_history
from tillbook.operators import key_filter
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import DISPUTES
from tillbook.sources.scratch import saved_meanwhile


def collect_sorted(df):
    return sorted(df.collect(), key=repr)


def create_range_df(spark, n_rows, value=0):
    columns = (
        "id",
        "date_add(DATE '2026-01-01', int(id % 50)) AS day",
        f"{value} AS value",
    )
    return spark.range(n_rows, numPartitions=2).selectExpr(*columns)


@pytest.fixture
def unlisted(spark, monkeypatch):
    """Disable broadcasting of key sets while leaving the Bloom filter size unchanged."""
    monkeypatch.setattr(key_filter, "LISTED_UP_TO_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_tables_and_intermediate_results_use_zstd_compression(spark, warehouse):
    df = spark.sql("SELECT 1 AS id, DATE '2026-01-01' AS day")
    tables = [warehouse.table("whole"), warehouse.table("monthly", "day")]
    for table in tables:
        table.replace(df)
    with saved_meanwhile(df) as materialized_df:
        stored_dfs = [
            materialized_df,
            warehouse.append_only("log").append("first", df),
            *(table.read() for table in tables),
        ]
        file_metadata = [
            pq.read_metadata(path)
            for stored_df in stored_dfs
            for path in stored_df.inputFiles()
        ]
    assert [
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    ] == ["ZSTD"] * 4


def test_ledger_history_scans_each_feed_once_without_shuffling_states(spark, awkward):
    history_df = build_ledger_history(RawTables.read(spark, awkward))
    assert [
        count_scans(history_df, feed)
        for feed in ("transaction", "settlement", "dispute")
    ] == [1, 1, 1]
    assert not [
        line
        for line in get_physical_plan(history_df).splitlines()
        if "Exchange" in line and "moment" in line
    ]


def test_partitions_table_by_month_without_shuffle(spark, warehouse):
    table = warehouse.table("monthly", "day")
    with recording_shuffles(spark) as shuffle_counts:
        table.replace(create_range_df(spark, 1000))
    assert shuffle_counts == [0]
    assert (table.read().count(), sorted(table.parts)) == (
        1000,
        ["2026-01-01", "2026-02-01"],
    )


def test_materialization_strategies_return_same_rows(spark, large, awkward):
    books = Books.read(spark, awkward)
    for name in ("stg_transactions", "stg_settlements"):
        assert collect_sorted(books.staged_in_place().model(name)) == collect_sorted(
            books.model(name)
        )
    with books.by_transaction().saving("entries") as materialized_books:
        assert collect_sorted(
            materialized_books.mart_revenue_monthly
        ) == collect_sorted(books.mart_revenue_monthly)


def test_affected_entries_need_no_extra_join_to_filter_settlement_legs(
    spark, unlisted, awkward
):
    books = Books.read(spark, awkward)
    expected_df = books.matched_transactions.where("hash(transaction_id) % 2 = 0")
    with saved_meanwhile(expected_df.select("transaction_id")) as ids_df:
        matched_df = books.around(ids_df).matched_transactions
        assert get_physical_plan(matched_df).count("SortMergeJoin") == 2
        assert collect_sorted(matched_df) == collect_sorted(expected_df)
