"""Partition the pairwise comparisons within groups of similar texts into tiles of bounded size.

Each member has a `group`, a `node`, `n_copies`, a MinHash `signature` and a `fill`, the fraction of a block it
occupies. In a group larger than one block, members are first compared with the group's centre, which represents
what most of them have in common. Members close to the centre form the core, and links between them are inferred
without pairwise comparison. Every pair of blocks becomes a tile unless both belong to the core. The choice of
centre therefore affects performance but never drops a link.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    sign,
    xxhash64,
)

from tillbook.llm import columns, minhash, ragged
from tillbook.llm.frames import checkpoint_to_storage, stored_meanwhile
from tillbook.operators.joins import lookup_join


def filter_large_groups(members: DataFrame) -> DataFrame:
    """Keep members of groups larger than one block, adding each group's `n_blocks`."""
    large_groups = checkpoint_to_storage(
        members.groupBy("group")
        .agg(ceil(F.sum("fill")).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    return lookup_join(members, large_groups, ["group"], "inner", spread_by="node")


@contextmanager
def split_at_cores(
    members: DataFrame,
    compared: str,
    centre_of: Callable[[pa.Array, int], bytes],
    are_close: Callable[[pa.Array, pa.Array], np.ndarray],
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the tiles of `members` that still need comparison, and the links inferred within cores."""

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_batches(batches, compared):
            yield batch.select(["group", "node", "n_copies"]).filter(
                are_close(batch[compared], batch["centre"])
            )

    with stored_meanwhile(members) as stored_members:
        with_centres = lookup_join(
            stored_members,
            checkpoint_to_storage(_select_centres(stored_members, compared, centre_of)),
            ["group"],
            "inner",
            spread_by="node",
        )
        cores = checkpoint_to_storage(
            with_centres.mapInArrow(
                filter_core_members, "group long, node long, n_copies long"
            )
        )
        flagged_members = stored_members.join(
            cores.selectExpr("group", "node", "true AS in_core"),
            ["group", "node"],
            "left",
        )
        yield _in_tiles(flagged_members.fillna({"in_core": False})), _build_core_links(
            cores
        )


def _select_centres(
    members: DataFrame, compared: str, centre_of: Callable[[pa.Array, int], bytes]
) -> DataFrame:
    """Select a `centre` for each `group` larger than one block.

    Each block computes a candidate from its `compared` values and the index of its most central row. The
    candidate with the highest support (agreement between that row and the rest of its block) is selected.
    """

    def compute_candidate_centre(block: pa.Table) -> pa.Table:
        central_index, support = minhash.find_central_signature(
            block["signature"].combine_chunks()
        )
        centre = centre_of(block[compared].combine_chunks(), central_index)
        return pa.table(
            {
                "group": block["group"].slice(0, 1),
                "support": [support],
                "centre": [centre],
            }
        )

    return (
        filter_large_groups(members)
        .withColumn("block", expr("pmod(xxhash64(node), n_blocks)"))
        .groupBy("group", "block")
        .applyInArrow(
            compute_candidate_centre, "group long, support double, centre binary"
        )
        .groupBy("group")
        .agg(expr("max(struct(support, centre)).centre AS centre"))
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Return each core `node` with `root`, the core's minimum node, and `n_links`, the row count of its other nodes."""
    totals = cores.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("n_copies").alias("total")
    )
    joined = lookup_join(cores, totals, ["group"], "inner", spread_by="node")
    return joined.selectExpr("node", "root", "total - n_copies AS n_links")


def _in_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each `group` into blocks sized by `fill`, and co-locate each pair of blocks as one `tile`.

    `side` is -1 or 1 for the two blocks of a tile, and 0 when a block is paired with itself.
    """
    block_counts = members.groupBy("group").agg(
        expr("int(ceil(sum(if(in_core, 0, fill)))) AS n_outer"),
        expr("int(ceil(sum(if(in_core, fill, 0)))) AS n_core"),
    )
    large_groups = checkpoint_to_storage(
        block_counts.where("n_core > 0 OR n_outer > 1")
    )
    own_block = expr(
        "if(in_core, n_outer + pmod(hash(node), n_core), pmod(hash(node), n_outer))"
    )
    other_block = col("other")
    tile_id = xxhash64(
        "group", least(own_block, other_block), greatest(own_block, other_block)
    )
    return (
        lookup_join(members, large_groups, ["group"], "left", spread_by="node")
        .fillna({"n_outer": 1, "n_core": 0})
        .withColumn(
            "other",
            explode(columns.index_range(expr("n_outer + if(in_core, 0, n_core)"))),
        )
        .withColumns(
            {"tile": tile_id, "side": sign(own_block - other_block).cast("byte")}
        )
        .drop("group", "fill", "in_core", "n_outer", "n_core", "other")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
