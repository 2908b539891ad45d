"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.plans import sql
from tillbook.sources.schemas import ALL_SOURCES

TOLERANCE = 1e-9


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job: str, source_dir: str
) -> None:
    """Assert that `result` matches the output of the reference SQL for `job` on the tables in `source_dir`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    mismatches = find_mismatches(
        connect_duckdb(source_dir), table, sql.build_statement(job)
    )
    assert not mismatches, f"{job} differs from its SQL: {mismatches}"


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for source in ALL_SOURCES:
        path = Path(source_dir, source.file_name)
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {source.name} AS SELECT * FROM '{files}'")
    return connection


def find_mismatches(
    connection: duckdb.DuckDBPyConnection, result: pa.Table, statement: str
) -> list[tuple]:
    """Return sample mismatches between `result` and the output of `statement`. `TOLERANCE` applies only to doubles."""
    connection.register("actual", result)
    connection.execute(f"CREATE OR REPLACE TABLE expected AS {statement}")
    columns, expected_columns = (
        _get_column_types(connection, table) for table in ("actual", "expected")
    )
    if columns != expected_columns:
        return [("columns", columns, expected_columns)]

    exact_columns = ", ".join(
        f'"{name}"' for name, dtype in columns if dtype != "DOUBLE"
    )
    mismatches = connection.execute(f"""
        (SELECT 'unexpected', * FROM (SELECT {exact_columns} FROM actual EXCEPT ALL SELECT {exact_columns} FROM expected)
         ORDER BY ALL LIMIT 3)
        UNION ALL
        (SELECT 'missing', * FROM (SELECT {exact_columns} FROM expected EXCEPT ALL SELECT {exact_columns} FROM actual)
         ORDER BY ALL LIMIT 3)""").fetchall()
    for name in (name for name, dtype in columns if dtype == "DOUBLE"):
        mismatches += connection.execute(f"""
            SELECT '{name}', a.id, a.figure, e.figure
            FROM (SELECT row({exact_columns}) AS id, {name} AS figure FROM actual) a
            JOIN (SELECT row({exact_columns}) AS id, {name} AS figure FROM expected) e ON a.id IS NOT DISTINCT FROM e.id
            WHERE (a.figure IS NULL) <> (e.figure IS NULL)
                OR abs(a.figure - e.figure) > {TOLERANCE} * greatest(abs(e.figure), 1)
            LIMIT 3""").fetchall()
    return mismatches


def _get_column_types(
    connection: duckdb.DuckDBPyConnection, table: str
) -> list[tuple[str, str]]:
    return [row[:2] for row in connection.execute(f"DESCRIBE {table}").fetchall()]
