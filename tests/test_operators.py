"""Tests that compare the generic operators with simple reference implementations."""

from random import Random
from unittest.mock import patch

import pytest
from tests.rows import values
from tests.stress import session_settings
from tillbook.models.books import Books
from tillbook.models.merchant_history import ExtractOutOfOrder, extend_stored_history
from tillbook.operators import key_filter
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.keys import UniqueKey, KeyViolationError


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    return spark.range(12_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 6 <> 1 THEN id % 997 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large, skewed, how):
    lookup_df = spark.range(1_000).selectExpr("id - id % 2 AS key", "id AS label")
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert values(salted_df) == values(
        skewed.join(lookup_df, "key", how), *salted_df.columns
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, large, skewed
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(
            skewed, spark.range(997).toDF("key"), ["key"], "left", spread_by="id"
        )
        partition_sizes = values(
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    assert (
        len(partition_sizes) == 8
        and partition_sizes[-1][0] < 1.3 * partition_sizes[0][0]
    )


@pytest.mark.parametrize(
    "listed_bytes", [key_filter.LISTED_UP_TO_BYTES, -1], ids=["listed", "bloom"]
)
def test_key_filter_has_no_false_negatives_and_refines_to_exact_matches(
    spark, large, skewed, listed_bytes
):
    with patch.multiple(key_filter, LISTED_UP_TO_BYTES=listed_bytes, BLOOM_WORDS=8):
        row_filter = KeyFilter(
            spark.range(100).selectExpr("nullif(id, 0) AS key"), nullable=("key",)
        )
        prefiltered_df = row_filter.roughly(skewed)
    expected = values(skewed.where("key IS NULL OR key BETWEEN 1 AND 99"))
    assert set(expected) <= set(values(prefiltered_df))
    assert prefiltered_df.select("key").distinct().count() in (
        range(101, 250) if listed_bytes < 0 else [100]
    )
    assert values(row_filter.refine(prefiltered_df)) == expected


@pytest.mark.parametrize(
    "listed_bytes",
    [key_filter.LISTED_UP_TO_BYTES, -1],
    ids=["listed", "full bloom filter"],
)
def test_filtered_books_return_exact_rows_for_any_filter_size(
    spark, large, awkward, listed_bytes
):
    books = Books.read(spark, awkward)
    ids = spark.range(1, 120).selectExpr("'t' || id AS transaction_id")
    with patch.multiple(key_filter, LISTED_UP_TO_BYTES=listed_bytes, BLOOM_WORDS=1):
        filtered_books = books.around(ids)
        for name in ("fct_ledger_entries", "stg_settlements", "stg_disputes"):
            full_df = books.model(name)
            expected = values(full_df.join(ids, "transaction_id"), *full_df.columns)
            assert expected and values(filtered_books.model(name)) == expected


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    random = Random(3)
    chain = random.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(900, 1_000))]
    edges += [
        (random.randrange(400, 700), random.randrange(400, 700)) for _ in range(150)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(
            connected_components(spark.createDataFrame(edges, "one long, other long"))
        )
        == expected
    )


def test_history_rejects_out_of_order_extract(spark, warehouse, awkward):
    extracts = Books.read(spark, awkward).stg_merchant_extracts
    table = warehouse.table("history")
    extend_stored_history(table, extracts.where("month(extracted_at) = 2"))
    with pytest.raises(ExtractOutOfOrder):
        extend_stored_history(table, extracts)


def test_keys_must_be_unique_and_non_null_unless_nullable(spark):
    df = spark.sql("VALUES (1, NULL), (1, 'x') AS rows (a, b)")
    UniqueKey(("a", "b"), nullable=("b",)).require(df)
    for key in (UniqueKey(("a",)), UniqueKey(("a", "b"))):
        with pytest.raises(KeyViolationError):
            key.require(df)
