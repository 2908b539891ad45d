"""Jaccard similarity join on the word n-grams of documents, with Bayesian candidate pruning.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing" (2012): MinHash
values are compared a few at a time, and a pair is dropped once it is unlikely to reach the threshold.

1. Exact duplicates are collapsed into a single node.
2. Nodes that share an LSH bucket, or a rare shingle within an oversized bucket, form candidate pairs. Pairs that
   survive pruning define connected components (neighbourhoods), and only those are processed further.
3. Within a neighbourhood, every pair that survives pruning is verified on its full shingle sets.

In a large neighbourhood, texts that differ only in their unique shingles are verified through one representative.
Large buckets and neighbourhoods are then split into tiles of bounded size. Document pairs are never shuffled:
each task emits only a link count and one spanning-forest edge per node.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
)

from tillbook.llm import columns, minhash, ragged
from tillbook.llm.bands import find_candidate_groups
from tillbook.llm.frames import checkpoint_to_storage, stored_meanwhile
from tillbook.llm.minhash import Similarity
from tillbook.llm.tiling import filter_large_groups, split_at_cores
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.key_filter import KeyFilter

SIGNATURES_PER_BLOCK = 4096
TEXTS_PER_BLOCK = 512
TEXT_BYTES_PER_BLOCK = 4 << 20


def link_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Cluster near-duplicates and add `class_id` and `n_links` to `docs`, replacing columns of those names.

    `n_links` counts the other rows a row is linked to, including identical texts and duplicate rows. A cluster
    is a connected component of links, and `class_id` is its minimum `doc_id`, null only if all its ids are.
    A null text is treated as empty, and texts without words are linked to each other.
    """
    clusters = _cluster_texts(docs, similarity or Similarity(), count_links=True)
    keyed_docs = _with_digest(docs.drop("class_id", "n_links"))
    return lookup_join(
        keyed_docs, clusters, ["digest"], "left", spread_by="doc_id"
    ).select(
        "row.*",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep exactly one unchanged row per `link_near_duplicates` cluster, choosing the smallest id (nulls last)."""
    clusters = _cluster_texts(docs, similarity or Similarity(), count_links=False)
    duplicate_digests = checkpoint_to_storage(
        clusters.where("NOT leads_class").select("digest")
    )
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
    )
    distinct_docs = _with_digest(docs).withColumn("rank", rank).where("rank = 1")
    return distinct_docs.join(duplicate_digests, "digest", "left_anti").select("row.*")


def _cluster_texts(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` and `leads_class` for each distinct text whose rows have links.

    If `count_links` is false, cores are wider and `n_links` may be an overestimate.
    """
    nodes = checkpoint_to_storage(_build_nodes(docs, similarity))
    neighbourhoods = connected_components(
        _find_candidate_links(docs, nodes, similarity)
    )
    with stored_meanwhile(
        _join_neighbourhood_texts(docs, nodes, neighbourhoods)
    ) as neighbours:
        equivalents = checkpoint_to_storage(
            _find_equivalent_nodes(filter_large_groups(neighbours), similarity)
        )
        verified = _propagate_representative_links(
            equivalents,
            _verify_links(
                _collapse_to_representatives(neighbours, equivalents),
                similarity,
                count_links,
            ),
        )
    members = checkpoint_to_storage(
        nodes.join(
            verified.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .withColumn("n_links", expr("coalesce(n_links, 0) + n_copies - 1"))
        .where("n_links > 0")
        .join(connected_components(verified.select("node", "root")), "node", "left")
        .selectExpr("digest", "first_id", "n_links", "coalesce(root, node) AS root")
    )
    leaders = members.groupBy("root").agg(
        expr("min(struct(first_id IS NULL, first_id, digest)) AS leader")
    )
    return lookup_join(
        members, leaders, ["root"], "inner", spread_by="digest"
    ).selectExpr(
        "digest",
        "leader.first_id AS class_id",
        "n_links",
        "digest = leader.digest AS leads_class",
    )


def _text_digest() -> Column:
    return unhex(sha2(columns.null_to_empty("text"), 224)).alias("digest")


def _with_digest(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `digest` and the original columns, nested in a `row` struct to avoid name collisions."""
    return docs.select("doc_id", _text_digest(), struct("*").alias("row"))


def _build_nodes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    @arrow_udf("binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return ragged.map_sliced(similarity.signatures, texts)

    size = octet_length(columns.null_to_empty("text")).alias("n_bytes")
    return (
        docs.select(
            "doc_id", _text_digest(), size, signature_udf("text").alias("signature")
        )
        .groupBy("digest", "n_bytes", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _with_texts(docs: DataFrame, selected_nodes: DataFrame) -> DataFrame:
    """Add `text` to `selected_nodes`. Most other rows of `docs`, including duplicates, are filtered out at the scan."""
    nodes = checkpoint_to_storage(selected_nodes)
    id_filter = KeyFilter(nodes.selectExpr("first_id AS doc_id"), nullable=("doc_id",))
    filtered_docs = id_filter.roughly(docs.select("doc_id", "text"))
    texts = filtered_docs.select(
        _text_digest(), columns.null_to_empty("text").alias("text")
    ).dropDuplicates(["digest"])
    return nodes.join(texts, "digest")


def _shingle_sets(similarity: Similarity) -> Column:
    @arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return ragged.map_sliced(
            lambda chunk: pa.array(
                similarity.shingle_sets(chunk), pa.list_(pa.int64())
            ),
            texts,
        )

    return shingles_udf("text").alias("shingles")


def _find_candidate_links(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    def load_shingles(bucket_nodes: DataFrame) -> DataFrame:
        return _with_texts(docs, bucket_nodes.drop("signature")).select(
            "node", _shingle_sets(similarity)
        )

    members = (
        find_candidate_groups(nodes, similarity, SIGNATURES_PER_BLOCK, load_shingles)
        .join(nodes.select("node", "n_copies", "signature"), "node")
        .withColumn("fill", lit(1 / SIGNATURES_PER_BLOCK))
    )
    prune = partial(_prune_tiles, least_matches=similarity.least_matches())
    are_close = partial(minhash.are_plausible, least_matches=similarity.least_matches())

    def get_centre(signatures: pa.Array, central_index: int) -> bytes:
        return signatures[central_index].as_py()

    with split_at_cores(members, "signature", get_centre, are_close) as (
        tiles,
        core_links,
    ):
        return checkpoint_to_storage(
            tiles.mapInArrow(prune, "node long, root long")
            .union(core_links.drop("n_links"))
            .distinct()
        )


def _join_neighbourhood_texts(
    docs: DataFrame, nodes: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Join the nodes of each neighbourhood to their texts."""
    members = neighbourhoods.union(
        neighbourhoods.select("root", "root").distinct()
    ).join(nodes, "node")
    fill_expr = f"double(greatest(1 / {TEXTS_PER_BLOCK}, n_bytes / {TEXT_BYTES_PER_BLOCK})) AS fill"
    return _with_texts(docs, members).selectExpr(
        "root AS group", "node", "n_copies", "signature", "text", fill_expr
    )


def _find_equivalent_nodes(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Group nodes into equivalence classes that can be verified through a single representative.

    Returns each `node` in a class of two or more, with the class's smallest node as its representative
    (`stand_in`), the class's `n_rows`, and the node's `n_links` within the class.

    A shingle unique to one text of a `group` adds to that text's size but to no intersection. Equivalent nodes have
    the same number of unique shingles and the same shared ones, so they have the same Jaccard index with any third
    text. Any number of copies with one word changed collapse to about as many classes as the text has words.
    """
    shingle_sets = members.select(
        "group", "node", "n_copies", _shingle_sets(similarity)
    )
    unique_stats = (
        shingle_sets.select("group", "node", explode_outer("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(expr("if(count(*) = 1, min(node), NULL) AS node"))
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(count("*").alias("n_own"), bit_xor("shingle").alias("own_hash"))
    )
    set_stats = shingle_sets.selectExpr(
        "* EXCEPT (shingles)",
        "size(shingles) AS size",
        "aggregate(shingles, 0L, (a, b) -> a ^ b) AS whole_hash",
    )
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()
    class_key = "xxhash64(group, size, whole_hash ^ own_hash) AS kind"
    are_linked = (
        f"(size - n_own) * {denominator} >= (size + n_own) * {numerator} AS are_linked"
    )
    keyed_nodes = checkpoint_to_storage(
        set_stats.join(unique_stats, "node", "left")
        .fillna(0)
        .selectExpr("node", "n_copies", class_key, are_linked)
    )
    classes = keyed_nodes.groupBy("kind").agg(
        F.min("node").alias("stand_in"),
        F.sum("n_copies").alias("n_rows"),
        count("*").alias("n_twins"),
    )
    return lookup_join(
        keyed_nodes, classes.where("n_twins > 1"), ["kind"], "inner", spread_by="node"
    ).selectExpr(
        "node", "stand_in", "n_rows", "if(are_linked, n_rows - n_copies, 0) AS n_links"
    )


def _collapse_to_representatives(
    members: DataFrame, equivalents: DataFrame
) -> DataFrame:
    """Keep one node per equivalence class in `members`, with `n_copies` set to the class's total row count."""
    representatives = members.join(equivalents, "node", "left").where(
        "stand_in IS NULL OR stand_in = node"
    )
    return representatives.withColumn(
        "n_copies", coalesce("n_rows", "n_copies")
    ).select(members.columns)


def _propagate_representative_links(
    equivalents: DataFrame, links: DataFrame
) -> DataFrame:
    """Extend `links` with each node's links within its equivalence class and those found for its representative."""
    link_counts = links.groupBy(col("node").alias("stand_in")).agg(
        F.sum("n_links").alias("n_found")
    )
    propagated = lookup_join(
        equivalents, link_counts, ["stand_in"], "left", spread_by="node"
    ).selectExpr(
        "node",
        "stand_in AS root",
        "n_links + if(node = stand_in, 0, coalesce(n_found, 0)) AS n_links",
    )
    return links.union(checkpoint_to_storage(propagated.where("n_links > 0")))


def _verify_links(
    members: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Verify candidates by exact Jaccard index, returning rows of `node`, a connected `root` and a partial `n_links`.

    Jaccard distance obeys the triangle inequality, so texts within half the maximum distance of a centre set are
    all linked to each other. When counting links, the centre is the set of shingles found in most members, which
    recovers the original of a group of edited copies even if it is not in the corpus. Texts within the full
    distance of a member are only guaranteed to be connected, which is enough for clustering.
    """

    def get_centre(texts: pa.Array, central_index: int) -> bytes:
        return similarity.common_shingles(
            texts if count_links else texts.slice(central_index, 1)
        )

    threshold = (
        (1 + similarity.exact_threshold) / 2
        if count_links
        else similarity.exact_threshold
    )
    # A neighbourhood can contain millions of pairs right at the threshold, so use a much smaller per-pair tolerance.
    least_matches = replace(
        similarity, tolerance=similarity.tolerance**2
    ).least_matches()
    verify = partial(_verify_tiles, similarity=similarity, least_matches=least_matches)
    are_close = partial(similarity.are_within, threshold=threshold)
    with split_at_cores(members, "text", get_centre, are_close) as (tiles, core_links):
        return checkpoint_to_storage(
            tiles.mapInArrow(verify, "node long, root long, n_links long").union(
                core_links
            )
        )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], least_matches: list[int]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its tile reachable through unpruned pairs, skipping visited nodes."""
    for rows, tiles in ragged.rebatch_by_group(batches, "tile"):
        signatures = minhash.to_signature_matrix(rows["signature"])
        nodes = rows["node"].to_numpy()
        roots = nodes.copy()
        for tile in tiles:
            unvisited = np.arange(tile.start, tile.stop)
            while len(unvisited) > 1:
                root = nodes[unvisited[0]]
                frontier = [unvisited[0]]
                unvisited = unvisited[1:]
                while frontier and len(unvisited):
                    neighbours = minhash.filter_candidates(
                        signatures, frontier.pop(), unvisited, least_matches
                    )
                    roots[neighbours] = root
                    frontier += neighbours.tolist()
                    unvisited = unvisited[roots[unvisited] != root]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, least_matches: list[int]
) -> Iterator[pa.RecordBatch]:
    """For each node with links in its tile, yield the smallest node in its component and its number of linked rows."""
    threshold = similarity.exact_threshold
    for rows, tiles in ragged.rebatch_by_group(
        ragged.slice_batches(batches, "text"), "tile"
    ):
        signatures, shingles = minhash.to_signature_matrix(
            rows["signature"]
        ), similarity.shingles(rows["text"])
        nodes, n_copies, sides = (
            rows[name].to_numpy() for name in ("node", "n_copies", "side")
        )
        encoded = pa.array(shingles.values).dictionary_encode()
        shingle_sets = [
            np.unique(ids)
            for ids in np.split(encoded.indices.to_numpy(), shingles.offsets[1:-1])
        ]
        sizes = np.array([len(ids) for ids in shingle_sets])
        in_current_set = np.zeros(len(encoded.dictionary), dtype=bool)
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), dtype=np.int64)
        for tile in tiles:
            for row in range(tile.start, tile.stop - 1):
                candidates = np.arange(row + 1, tile.stop)
                candidates = minhash.filter_candidates(
                    signatures,
                    row,
                    candidates[sides[candidates] == -sides[row]],
                    least_matches,
                )
                if not len(candidates):
                    continue
                in_current_set[shingle_sets[row]] = True
                is_common = in_current_set[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates.tolist()]
                    )
                ]
                in_current_set[shingle_sets[row]] = False
                intersection = np.add.reduceat(
                    is_common,
                    ragged.lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                union = sizes[row] + sizes[candidates] - intersection
                linked = candidates[
                    intersection * threshold.denominator >= union * threshold.numerator
                ]
                n_links[row] += n_copies[linked].sum()
                n_links[linked] += n_copies[row]
                roots_to_merge = np.unique(np.append(roots[linked], roots[row]))
                roots[tile][np.isin(roots[tile], roots_to_merge[1:])] = roots_to_merge[
                    0
                ]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)
