"""Detection of exact and approximate benchmark matches in training text using spaced-seed hashing.

A mask such as 1101 hashes the tokens at its ones and ignores those at its zeros (Ma et al.,
"PatternHunter", 2002). Every position in the benchmark and the corpus is hashed with every mask, the two
sides are joined on the hash, and each hit is verified token by token. The masks are validated to be
lossless: wherever the allowed substitutions fall in a window, at least one mask placement avoids them.

Only built-in functions are used. To avoid shuffling the corpus for the search, the benchmark hashes are
broadcast in blocks of bounded size, with one corpus scan per block.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm import columns
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_text,
    checkpoint_to_storage,
    without,
)
from tillbook.operators.joins import lookup_join, union_all

TOKEN = r"[\p{L}\p{M}\p{N}]+"
# About 100 MB as a broadcast hash table.
SEEDS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: aligned texts may differ in at most `substitutions` of `window` consecutive tokens.

    Tokens are lowercased runs of letters and digits; positions past the end of a text count as mismatches.
    Items too short to meet these criteria must match in full. Items shorter than `min_item_tokens` are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks would miss a window with substitutions at {substituted_positions}"
                )
        if min(map(len, self.masks)) > self.min_item_tokens:
            raise ValueError("No mask fits into an item of min_item_tokens")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Add or replace the `contaminated` flag and the sorted `item_ids` of overlapping items in `docs`.

    `benchmark` must have `item_id` and `text` columns. Null or empty text on either side never matches.
    Duplicate rows get the same result, and duplicate items are listed once. IDs may be null: an item with
    a null ID still flags the document but is omitted from `item_ids`.
    """
    annotations = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            lit(True).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_annotations(docs, checkpoint_to_storage(annotations)).withColumns(
        {
            "contaminated": isnotnull("contaminated"),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contamination` would flag, leaving the rest unchanged."""
    # Use a constant item ID so that a passage shared by many items, such as a prompt template, is verified only once.
    passages = benchmark.select(lit(0).alias("item_id"), "text")
    return without(
        docs,
        checkpoint_to_storage(
            find_overlaps(docs, passages, rule).select(*DOCUMENT_KEY)
        ),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return one row per overlapping document-item pair, with the `first_hit` and `last_hit` token positions."""
    rule = rule or OverlapRule()
    benchmark_seeds = checkpoint_to_storage(
        _build_spaced_seeds(benchmark.select("item_id", "text").distinct(), rule)
        .where(col("n_tokens") >= rule.min_item_tokens)
        .select(
            "seed",
            "item_id",
            _get_context_tokens(rule).alias("item_tokens"),
            least("n_tokens", lit(rule.window - rule.substitutions)).alias("needed"),
        )
        .distinct()
    )
    n_blocks = max(1, math.ceil(benchmark_seeds.count() / SEEDS_PER_BLOCK))
    corpus_seeds = _build_spaced_seeds(select_keyed_text(docs), rule)

    def find_block_hits(block_id: int) -> DataFrame:
        block_seeds = (
            benchmark_seeds.select("seed")
            .where(pmod("seed", lit(n_blocks)) == block_id)
            .distinct()
        )
        # Deduplicate hits by seed and context so that repetitive text is verified only once.
        return checkpoint_to_storage(
            corpus_seeds.join(broadcast(block_seeds), "seed", "left_semi")
            .groupBy(
                *DOCUMENT_KEY, "seed", _get_context_tokens(rule).alias("doc_tokens")
            )
            .agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))
        )

    hits = union_all([find_block_hits(block_id) for block_id in range(n_blocks)])
    return (
        lookup_join(hits, benchmark_seeds, ["seed"], "inner", spread_by="doc_id")
        .where(
            _has_matching_window(
                col("doc_tokens"), col("item_tokens"), col("needed"), rule.window
            )
        )
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit"))
    )


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _build_spaced_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per token position `at` and mask that fits there, with the hash in `seed`."""
    tokens, pos = col("tokens"), col("at")

    def hash_masked_tokens(mask_index: int, mask: str) -> Column:
        seed = xxhash64(
            lit(mask_index),
            *(tokens[pos + offset] for offset in _get_mask_positions(mask)),
        )
        return when(pos + len(mask) <= col("n_tokens"), seed)

    hashes = (
        hash_masked_tokens(mask_index, mask)
        for mask_index, mask in enumerate(rule.masks)
    )
    return (
        texts.withColumn("tokens", columns.extract_matches(lower("text"), TOKEN))
        .withColumn("n_tokens", size(tokens))
        .withColumn("at", explode(columns.index_range(size(tokens))))
        .withColumn("seed", explode(array(*hashes)))
        .where(isnotnull("seed"))
    )


def _get_context_tokens(rule: OverlapRule) -> Column:
    """Return the space-separated tokens of all windows covering `at`, left-padded with empty tokens as needed."""
    pos, radius = col("at"), rule.window - 1
    n_preceding = least(pos, lit(radius))
    tokens = F.slice("tokens", pos - n_preceding + 1, n_preceding + rule.window)
    return concat_ws(" ", array_repeat(lit(""), radius - n_preceding), tokens)


def _has_matching_window(
    tokens: Column, other: Column, min_matches: Column, window_size: int
) -> Column:
    match_flags = zip_with(
        split(tokens, " "), split(other, " "), lambda a, b: (a == b) & (a != "")
    )
    match_positions = array_compact(
        transform(match_flags, lambda is_match, pos: when(is_match, pos))
    )

    def has_enough_matches_in_window(positions: Column) -> Column:
        start_indices = columns.index_range(size(positions) - min_matches + 1)
        return exists(
            start_indices,
            lambda i: positions[i + min_matches - 1] - positions[i] < window_size,
        )

    return columns.bind_once(match_positions, has_enough_matches_in_window)
