"""Connected components using alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
passes is logarithmic in the length of the longest path, and the edge count never increases.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialise, saved_meanwhile


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edge_list.columns
    oriented = edge_list.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    with ExitStack() as stack:
        edges = stack.enter_context(
            saved_meanwhile(oriented.where("high <> low").distinct())
        )
        while not _is_star_forest(edges):
            for star_pass in (_small_star, _large_star):
                # Release each pass's materialised input as soon as its output has been written.
                with stack.pop_all():
                    edges = stack.enter_context(
                        saved_meanwhile(star_pass(edges).distinct())
                    )
        return materialise(edges.selectExpr("high AS node", "low AS root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    unconverged = (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_tangled"))
        .where("is_tangled")
    )
    return unconverged.count() == 0


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges, "low"), ["low"], "left", spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], "inner", spread_by="low"
    )
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
