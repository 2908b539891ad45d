"""Tests for the supported input table layouts."""

from datetime import date

import pytest

from tests.rows import dispute, values, write_tables
from tillbook.plans.streams import stream_dispute_lifecycle
from tillbook.sources.raw import RawTables, read_source, verify_source
from tillbook.sources.schemas import DISPUTES

DISPUTE_VERSIONS = [
    dispute("d1", "t1"),
    dispute("d1", "t1", status="won", loaded_at="2026-04-02 04:00:00.000001"),
]


@pytest.fixture
def flat(tmp_path):
    return write_tables(tmp_path / "flat", {DISPUTES: DISPUTE_VERSIONS})


def write_partitioned(spark, source_dir, partition_column):
    partitioned_dir = f"{source_dir}-by-{partition_column}"
    df = read_source(spark, source_dir, DISPUTES).selectExpr(
        "*", "to_date(loaded_at) AS load_day"
    )
    df.write.partitionBy(partition_column).parquet(
        f"{partitioned_dir}/{DISPUTES.file_name}"
    )
    return partitioned_dir


@pytest.mark.parametrize("column", ["loaded_at", "load_day", "status"])
def test_partitioned_source_matches_unpartitioned_in_batch_and_streaming(
    spark, flat, column
):
    partitioned_dir = write_partitioned(spark, flat, column)
    verify_source(spark, partitioned_dir, DISPUTES)
    assert values(read_source(spark, partitioned_dir, DISPUTES)) == values(
        read_source(spark, flat, DISPUTES)
    )
    assert values(stream_dispute_lifecycle(spark, partitioned_dir)) == values(
        stream_dispute_lifecycle(spark, flat)
    )


def test_loaded_before_prunes_later_partitions(spark, flat, capsys):
    raw = RawTables.read(spark, write_partitioned(spark, flat, "loaded_at"))
    raw.loaded_before(date(2026, 4, 1))[DISPUTES].explain()
    assert "PartitionFilters: [isnotnull(loaded_at" in capsys.readouterr().out


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=DISPUTES.name):
        read_source(spark, str(tmp_path), DISPUTES)
