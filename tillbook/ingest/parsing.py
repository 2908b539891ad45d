"""Parsing and validation of processor export lines, using each file's own header."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.csv_text import get_field_text, parse_strictly, split_fields
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.sizing import ensure_size_stats
from tillbook.sources.schemas import (
    DISPUTES,
    LANDING_LINES,
    SETTLEMENTS,
    TRANSACTIONS,
    Source,
)

EXPORT_FEEDS = {
    "transactions": TRANSACTIONS,
    "settlements": SETTLEMENTS,
    "disputes": DISPUTES,
}

HEADER = "header"
ACCEPTED = "accepted"


def validate_lines(lines: DataFrame, only_feed: str | None = None) -> DataFrame:
    """Parse landing lines for one feed or all feeds, adding typed columns and a `verdict`.

    The verdict is `header`, `accepted`, or the first matching error: `unknown_feed`, `malformed`,
    `missing_field`, `bad_number`, `bad_time`. Headers are joined to the lines instead of grouping
    lines by file, so a large file is parsed in parallel across tasks.
    """
    feeds = {only_feed: EXPORT_FEEDS[only_feed]} if only_feed else EXPORT_FEEDS
    layouts = ensure_size_stats(_parse_headers(lines, feeds.values()))
    validated_dfs = [
        _validate_feed(lines.where(f"feed = '{feed}'"), layouts, source)
        for feed, source in feeds.items()
    ]
    if not only_feed:
        unknown_feed_lines = lines.where(~col("feed").isin(*feeds))
        validated_dfs.append(
            unknown_feed_lines.selectExpr(
                "*", f"if(line_no = 1, '{HEADER}', 'unknown_feed') AS verdict"
            )
        )
    return union_all(validated_dfs)


def _parse_headers(lines: DataFrame, sources: Iterable[Source]) -> DataFrame:
    """Return each file's field count and 1-based column positions, with 0 for a missing column."""
    column_names = sorted(
        {name for source in sources for name in source.business_columns}
    )
    positions = (
        f"int(array_position(header, '{name}')) AS {name}_position"
        for name in column_names
    )
    headers = lines.where("line_no = 1").withColumn("header", split_fields("line_text"))
    return headers.selectExpr(
        "file_name", "array_size(header) AS field_count", *positions
    )


def _validate_feed(lines: DataFrame, layouts: DataFrame, source: Source) -> DataFrame:
    column_names = source.business_columns
    return (
        lookup_join(lines, layouts, ["file_name"], "left", spread_by="line_no")
        .withColumn("fields", split_fields("line_text"))
        .withColumns(
            {
                f"{name}_text": get_field_text("fields", f"{name}_position")
                for name in column_names
            }
        )
        .withColumns(
            {
                name: parse_strictly(f"{name}_text", source.columns[name])
                for name in column_names
            }
        )
        .selectExpr(
            *LANDING_LINES.columns, *column_names, _build_validation_sql(source)
        )
    )


def _build_validation_sql(source: Source) -> str:
    def build_parse_error_sql(*type_prefixes: str) -> str:
        column_names = (
            name
            for name in source.business_columns
            if source.columns[name].startswith(type_prefixes)
        )
        return " OR ".join(
            f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in column_names
        )

    missing_field_sql = " OR ".join(
        f"{name}_text IS NULL"
        for name in source.business_columns
        if name in source.required
    )
    return f"""
        CASE
            WHEN line_no = 1 THEN '{HEADER}'
            WHEN (array_size(fields) = field_count) IS NOT TRUE THEN 'malformed'
            WHEN {missing_field_sql} THEN 'missing_field'
            WHEN {build_parse_error_sql("bigint", "decimal")} THEN 'bad_number'
            WHEN {build_parse_error_sql("timestamp")} THEN 'bad_time'
            ELSE '{ACCEPTED}'
        END AS verdict"""
