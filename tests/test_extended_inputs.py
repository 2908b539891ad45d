"""Validate jobs that first extend their inputs against the base job's SQL, run on inputs extended in DuckDB."""

import pytest

from tests.comparison import connect_duckdb, find_mismatches
from tillbook.ingest.parsing import EXPORT_FEEDS
from tillbook.plans import sql
from tillbook.plans.catalog import JOBS


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request, awkward) -> str:
    return (
        awkward
        if request.param == "awkward"
        else str(request.getfixturevalue("samples") / "sf0.01")
    )


def test_ledger_after_export_ingestion_matches_rebuild_from_accepted_rows(
    spark, source_dir
):
    connection = connect_duckdb(source_dir)
    ledger_sql = sql.build_statement("fct_ledger_entries")
    connection.execute(f"CREATE TABLE at_start AS {ledger_sql}")
    for name, feed in EXPORT_FEEDS.items():
        connection.execute(
            f"""
            CREATE TABLE all_{name} AS
            FROM (FROM {feed.name} UNION ALL BY NAME ({sql.build_statement(f"ingest_{name[:-1]}_files")}))
            QUALIFY row_number() OVER (
                PARTITION BY {feed.key[0]} ORDER BY loaded_at DESC, file_name DESC NULLS LAST, line_no DESC) = 1;
            CREATE OR REPLACE VIEW {feed.name} AS SELECT * EXCLUDE (file_name, line_no) FROM all_{name}"""
        )
    expected_sql = f"""
        SELECT now.*, CASE WHEN at_start.transaction_id IS NULL THEN 'added'
            WHEN now IS DISTINCT FROM at_start THEN 'changed' ELSE 'unchanged' END AS change_type
        FROM ({ledger_sql}) now LEFT JOIN at_start ON now.transaction_id = at_start.transaction_id"""
    assert not find_mismatches(
        connection,
        JOBS["export_files_to_ledger"](spark, source_dir).toArrow(),
        expected_sql,
    )


@pytest.mark.parametrize(
    "job, n_rows",
    [
        ("export_files_to_ledger", 0),
        ("merchant_list_snapshot", 0),
        ("ledger_entry_history", 0),
        ("metric_query_on_spine", 4),
    ],
)
def test_empty_inputs_return_only_date_spine_rows(spark, empty, job, n_rows):
    assert len(JOBS[job](spark, empty).collect()) == n_rows
