"""Candidate generation for near-duplicate detection using MinHash LSH banding.

Texts whose signatures match in a band share a bucket. A widely quoted passage can produce oversized buckets of
texts that are not near duplicates, so texts in those buckets are regrouped by their rarest shingles. This is
the prefix filter of Chaudhuri et al. (2006), which has no false negatives. Only texts made up almost entirely
of common shingles remain in an oversized bucket.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    col,
    count,
    explode,
    lit,
    substring,
    xxhash64,
)

from tillbook.llm import minhash
from tillbook.llm.frames import checkpoint_to_storage, stored_meanwhile
from tillbook.llm.minhash import Similarity
from tillbook.operators.joins import lookup_join, union_all


def find_candidate_groups(
    nodes: DataFrame,
    similarity: Similarity,
    skew_threshold: int,
    get_shingles: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign `nodes` to candidate groups by their `signature`, returning (`node`, `group`) rows.

    `get_shingles` returns `node` and a `shingles` array for a subset of `nodes`. It is called only for members of
    buckets with more than `skew_threshold` nodes.
    """
    n_bands, band_width = similarity.banding()
    band_bytes = band_width * minhash.VALUE_BYTES
    band_keys = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(n_bands)
    )
    banded = nodes.select("node", explode(array(*band_keys)).alias("group"))
    bucket_sizes = checkpoint_to_storage(
        banded.groupBy("group").count().where("count > 1")
    )

    def get_members(buckets: DataFrame) -> DataFrame:
        return lookup_join(
            banded, buckets.select("group"), ["group"], "left_semi", spread_by="node"
        )

    is_oversized = col("count") > skew_threshold
    if bucket_sizes.where(is_oversized).count() == 0:
        return get_members(bucket_sizes)
    oversized_members = checkpoint_to_storage(
        get_members(checkpoint_to_storage(bucket_sizes.where(is_oversized)))
    )
    with stored_meanwhile(
        get_shingles(nodes.join(oversized_members, "node", "left_semi"))
    ) as shingle_sets:
        prefixes = checkpoint_to_storage(
            _group_by_shared_prefix(
                shingle_sets, similarity.exact_threshold, skew_threshold
            )
        )
    retained_members = oversized_members.join(
        prefixes.where("group IS NULL"), "node", "left_semi"
    )
    return union_all(
        [
            get_members(bucket_sizes.where(~is_oversized)),
            retained_members,
            prefixes.where("group IS NOT NULL"),
        ]
    )


def _group_by_shared_prefix(
    shingle_sets: DataFrame, threshold: Fraction, max_doc_freq: int
) -> DataFrame:
    """Assign each `node` one `group` per distinct posting list of its prefix shingles; null for common shingles.

    A text's prefix is its rarest shingles, one more than the number a near duplicate may be missing. The rarest
    shingle shared by two near duplicates is therefore in both prefixes. Shingles unique to one text need no group.
    """
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    doc_freqs = checkpoint_to_storage(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_holders"), bit_xor(xxhash64("node")).alias("group"))
        .where("n_holders > 1")
        .selectExpr(
            "shingle",
            f"least(n_holders, {max_doc_freq + 1}) AS n_holders",
            f"if(n_holders > {max_doc_freq}, NULL, group) AS group",
        )
    )
    node_window = Window.partitionBy("node")
    n_rarer = F.sum("count").over(
        node_window.orderBy(asc_nulls_first("n_holders"), "group")
    ) - col("count")
    numerator, denominator = (1 - threshold).as_integer_ratio()
    return (
        lookup_join(postings, doc_freqs, ["shingle"], "left", spread_by="node")
        .groupBy("node", "n_holders", "group")
        .count()
        .withColumn(
            "in_prefix",
            n_rarer * denominator <= F.sum("count").over(node_window) * numerator,
        )
        .where("in_prefix AND n_holders > 1")
        .select("node", "group")
    )
