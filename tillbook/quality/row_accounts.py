"""Control totals for verifying that no data was lost during loading or staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tillbook.functions.money import total
from tillbook.operators.joins import union_all
from tillbook.operators.key_filter import KeyFilter
from tillbook.sources.schemas import Source


def reconcile_row_counts(
    source: Source, raw_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Return one row that breaks down a source's raw row count into duplicate, superseded and staged rows.

    Staged rows are counted independently, so the three counts sum to the raw count only if staging is correct.
    """
    row_markers = [
        raw_df.selectExpr("true AS raw"),
        staged_df.selectExpr("true AS staged"),
    ]
    return union_all([*row_markers, _count_duplicate_key_versions(source, raw_df)]).agg(
        lit(source.name).alias("source_table"),
        count("raw").alias("raw_rows"),
        total(expr("deliveries - versions"), "bigint").alias("repeated_rows"),
        total(expr("versions - 1"), "bigint").alias("superseded_rows"),
        count("staged").alias("staged_rows"),
        count_if("changed").alias("changed_keys"),
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and, for strings, total character length."""

    def unpivot_columns(
        source_df: DataFrame, value_template: str, weight: int
    ) -> DataFrame:
        structs = (
            f"struct('{name}' AS column_name, {dtype == 'string'} AS is_text, string({value_template.format(name)}) AS value)"
            for name, dtype in df.dtypes
        )
        return source_df.selectExpr(
            f"inline(array({', '.join(structs)}))", f"{weight} AS weight"
        )

    # Add a zero-weight placeholder row per column so that every column is reported even if the table is empty.
    return (
        unpivot_columns(df, "{}", 1)
        .union(unpivot_columns(df.sparkSession.range(1, numPartitions=1), "NULL", 0))
        .groupBy("column_name", "is_text", "value")
        .agg(F.sum("weight").alias("uses"))
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(uses) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(
                "sum(uses * coalesce(length(value), 0)) FILTER (WHERE is_text) AS text_length"
            ),
        )
    )


def _count_duplicate_key_versions(source: Source, raw_df: DataFrame) -> DataFrame:
    """Count rows and versions per duplicate key. Prefiltering on those keys avoids comparing every row in full."""
    duplicate_key_filter = KeyFilter(
        raw_df.groupBy(*source.key).count().where("count > 1").drop("count")
    )
    # The collect_set size is bounded by the number of loads, regardless of how many duplicates a key has.
    version_count_expr = "size(collect_set(loaded_at))" if source.is_feed else "1"
    payload_expr = f"struct({', '.join(name for name in source.business_columns if name not in source.key)})"
    agg_exprs = (
        "count(*) AS deliveries",
        f"{version_count_expr} AS versions",
        f"min({payload_expr}) <> max({payload_expr}) AS changed",
    )
    return (
        duplicate_key_filter.roughly(raw_df)
        .groupBy(*source.key)
        .agg(*map(expr, agg_exprs))
    )
