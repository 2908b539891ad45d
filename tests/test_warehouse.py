"""Tests that warehouse table writes are atomic."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import values
from tests.stress import Stopped, stopping_at
from tillbook.operators.keys import UniqueKey, KeyViolationError
from tillbook.sources.schemas import SchemaMismatchError
from tillbook.sources.scratch import saved_meanwhile, shared_folder

KEY = UniqueKey(("id",))


def create_monthly_df(spark, *rows):
    """Create a DataFrame from (id, month, amount) tuples, with dates in 2026."""
    values_sql = ", ".join(
        f"({row_id}, DATE '2026-{month}-15', {amount})"
        for row_id, month, amount in rows
    )
    return spark.sql(f"VALUES {values_sql} AS rows (id, day, amount)")


@pytest.fixture
def table(spark, warehouse):
    amounts_table = warehouse.table("amounts", "day")
    amounts_table.replace(
        create_monthly_df(spark, (1, 1, 10), (2, 2, 20), (3, 2, 30), (4, 3, 40)),
        {"run": 1},
    )
    return amounts_table


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse, table):
    with stopping_at("amounts/commits"), pytest.raises(Stopped):
        table.replace(create_monthly_df(spark, (9, 1, 90)), {"run": 2})
    reopened = warehouse.table("amounts")
    assert (reopened.read().count(), reopened.notes) == (4, {"run": 1})


def test_rows_failing_audit_are_not_published(spark, warehouse, table):
    with pytest.raises(KeyViolationError):
        table.replace(
            create_monthly_df(spark, (1, 1, 10), (1, 2, 10)), audit=KEY.require
        )
    assert warehouse.table("amounts").read().count() == 4


def test_conflicting_write_is_rejected_and_old_versions_stay_readable(
    spark, warehouse, table
):
    warehouse.table("amounts", "day").replace(create_monthly_df(spark, (9, 1, 90)))
    with pytest.raises(FileExistsError):
        table.replace(create_monthly_df(spark, (8, 1, 80)))
    assert values(warehouse.table("amounts").read(), "id") == [(9,)]
    assert warehouse.table("amounts", version=1).read().count() == 4


def test_obsolete_folders_are_not_referenced_by_retained_versions(
    spark, warehouse, table
):
    for amount in (11, 12):
        table.replace_months(["2026-01-01"], create_monthly_df(spark, (1, 1, amount)))
    [obsolete_dir] = table.obsolete_folders(keep_versions=2)
    shutil.rmtree(obsolete_dir)
    assert [
        values(warehouse.table("amounts", version=n).read(), "sum(amount)")
        for n in (2, 3)
    ] == [[(101,)], [(102,)]]


def test_temporary_files_are_deleted_on_context_exit(spark):
    with saved_meanwhile(spark.range(3)) as temp_df:
        files = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, table):
    table.replace_months(
        ["2026-01-01"],
        create_monthly_df(spark, (1, 1, 10)).selectExpr("'new' AS label", "id", "day"),
    )
    assert table.read().columns == ["id", "day", "amount", "label"]
    assert values(table.read().where("id < 3"), "amount", "label") == [
        (20, None),
        (None, "new"),
    ]
    with pytest.raises(SchemaMismatchError):
        table.replace_months(["2026-01-01"], create_monthly_df(spark, (1, 1, 1.5)))


def test_append_is_idempotent_and_atomic(spark, warehouse):
    log = warehouse.append_only("log")
    log.append("first", spark.range(2))
    with stopping_at("second"), pytest.raises(Stopped):
        log.append("second", spark.range(5))
    log.append("first", spark.range(7))
    assert values(
        spark.read.parquet(f"{warehouse.path}/log.parquet", recursiveFileLookup=True)
    ) == [(0,), (1,)]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_next_read_recovers_partially_published_append(spark, warehouse):
    warehouse.append_only("log").append("first", spark.range(8))
    log_dir = Path(warehouse.path, "log.parquet")
    data_file = next(log_dir.glob("first/*.parquet"))
    data_file.rename(next(log_dir.glob("_drafts/*")) / data_file.name)
    assert warehouse.append_only("log").read().count() == 8
