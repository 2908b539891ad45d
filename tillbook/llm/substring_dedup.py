"""Substring deduplication: remove passages that appear in an earlier document, using seed-and-extend.

Seeds are selected by winnowing (Schleimer et al., 2003). A window's anchor is its word n-gram with the
minimum hash, so identical windows have the same anchor at the same offset. Documents are joined on anchors,
matching each occurrence only to the earliest one, and every match is extended in both directions.

Each seed also carries a hash of its context (the words covered by its windows). Equal context hashes mean the
whole context matches, so the text need not be fetched. This fast path handles exact copies and long passages.

Two later documents may match each other where the earliest one differs. For anchors with three or more
occurrences, windows left unresolved by extension are therefore compared by fingerprint. Occurrences of an
anchor are never compared pairwise, so the cost stays linear even for a passage in a third of all documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    md5,
    reverse,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from tillbook.llm import columns, ragged
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_text,
    checkpoint_to_storage,
    stored_meanwhile,
)
from tillbook.operators.joins import lookup_join, union_all

_WORD_AND_SPACE = columns.WORD_PATTERN + r"[\x20\x09-\x0D]*"
_SPANS_TYPE = "array<struct<start:int,end:int>>"
# A seed covers `n_windows` windows beginning at `start`. In periodic text that run repeats `n_turns` times in a row.
_POSITION_COLUMNS = ("start", "n_windows", "n_turns")


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove every window of `min_words` words that also appears in a document with a smaller `doc_id`.

    Adds or overwrites `removed_spans` (maximal ranges of zero-based word positions, end exclusive) and
    `n_removed`. Duplicates are detected on the original input. Retained words keep their trailing whitespace,
    and texts without duplicates, including null and empty ones, are unchanged. The id must be strictly
    smaller, so repeats within a text and duplicate rows are ignored. Rows with a null id are unchanged
    and cause no removals. `anchor_words` affects performance only.
    """
    spans = find_repeated_spans(docs, min_words, anchor_words)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_spans"),
        F.sum(col("end") - col("start")).alias("n_removed"),
    )
    removed_spans = col("removed_spans")
    return join_annotations(docs, checkpoint_to_storage(spans_by_doc)).withColumns(
        {
            "text": when(removed_spans.isNull(), col("text")).otherwise(
                _cut(col("text"), removed_spans)
            ),
            "removed_spans": coalesce(removed_spans, array().cast(_SPANS_TYPE)),
            "n_removed": coalesce("n_removed", lit(0)),
        }
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Return one row per maximal duplicate span, with `DOCUMENT_KEY` and the word offsets `start` and `end`."""
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = (
        select_keyed_text(docs)
        .withColumn("doc_id", col("doc_id").cast("long"))
        .where(isnotnull("doc_id"))
    )
    winnowed = texts.mapInArrow(
        partial(_generate_seed_batches, min_words=min_words, anchor_words=anchor_words),
        "doc_id long, text_hash long, start int, n_windows int, n_turns int, anchor long, lead int, context long",
    )
    with stored_meanwhile(winnowed) as seeds, stored_meanwhile(
        _filter_shared_seeds(seeds)
    ) as candidates:
        shared_seeds = checkpoint_to_storage(_with_sources(candidates))
    with stored_meanwhile(
        _with_context_words(texts, shared_seeds, min_words)
    ) as seeds_to_extend:
        extended_seeds = checkpoint_to_storage(
            _extend_seeds(seeds_to_extend, min_words)
        )
    full_context_bounds = {"low": lit(0), "high": col("n_windows") + (min_words - 1)}
    match_dfs = [
        shared_seeds.where("equals_source AND is_later").withColumns(
            full_context_bounds
        ),
        extended_seeds.where(f"high - low >= {min_words} AND is_later"),
        _find_repeats_in_unresolved_windows(extended_seeds, min_words),
    ]
    occurrences = union_all(
        [
            df.select(*DOCUMENT_KEY, *_POSITION_COLUMNS, "low", "high")
            for df in match_dfs
        ]
    ).withColumn(
        "start",
        explode(expr("sequence(start, start + (n_turns - 1) * n_windows, n_windows)")),
    )
    return _merge_spans(
        occurrences.selectExpr(
            *DOCUMENT_KEY, "start + low AS start", "start + high AS end"
        )
    )


def _generate_seed_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one seed per run of windows sharing an anchor. `lead` is the anchor's offset from `start`."""
    ngrams_per_window = min_words - anchor_words + 1
    for batch in ragged.slice_batches(batches, "text"):
        word_hashes = ragged.hash_words(batch["text"])
        ngrams = ragged.hash_ngrams(word_hashes, anchor_words)
        windows = ngrams.window_starts(ngrams_per_window)
        min_indices = _sliding_argmin(ngrams.values, ngrams_per_window)[windows.values]
        run_starts = np.flatnonzero(ragged.flag_run_starts(min_indices))
        context_hashes = np.add.reduceat(
            ragged.hash_ngrams(word_hashes, min_words).values, run_starts
        )
        run_rows = windows.owners[run_starts]
        seed_runs = np.flatnonzero(
            ragged.flag_run_starts(context_hashes) | ragged.flag_run_starts(run_rows)
        )
        row_indices = run_rows[seed_runs]
        anchor_indices = min_indices[run_starts[seed_runs]]
        starts = windows.values[run_starts[seed_runs]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "start": (starts - ngrams.offsets[row_indices]).astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(min_indices))[
                    seed_runs
                ].astype(np.int32),
                "n_turns": np.diff(seed_runs, append=len(run_starts)).astype(np.int32),
                "anchor": ngrams.values[anchor_indices].view(np.int64),
                "lead": (anchor_indices - starts).astype(np.int32),
                "context": context_hashes[seed_runs].view(np.int64),
            }
        )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits; leftmost on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & index_mask).astype(np.int64)


def _filter_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Keep seeds whose anchor occurs in more than one `doc_id`. These are rare, so downstream steps stay small."""
    shared_anchors = (
        seeds.groupBy("anchor")
        .agg(expr("min(doc_id) < max(doc_id) AS is_shared"))
        .where("is_shared")
    )
    return lookup_join(
        seeds,
        checkpoint_to_storage(shared_anchors.select("anchor")),
        ["anchor"],
        "left_semi",
        spread_by="doc_id",
    )


def _with_sources(seeds: DataFrame) -> DataFrame:
    """Add flags comparing each seed to its source, the earliest seed with the same anchor."""
    anchor_stats = seeds.groupBy("anchor").agg(
        F.min(struct(*DOCUMENT_KEY, "start", "context")).alias("source"),
        expr("min(context) <> max(context) AS varies"),
        expr("count(*) > 2 AS is_crowded"),
    )
    return lookup_join(
        seeds, anchor_stats, ["anchor"], "inner", spread_by="doc_id"
    ).selectExpr(
        "* EXCEPT (context, source)",
        "doc_id > source.doc_id AS is_later",
        "struct(doc_id, text_hash, start, context) = source AS is_source",
        "context = source.context AS equals_source",
    )


def _with_context_words(
    texts: DataFrame, shared_seeds: DataFrame, min_words: int
) -> DataFrame:
    """Return seeds that differ from their source, plus those sources, with their context text in `words`."""
    seeds_by_doc = (
        shared_seeds.where("NOT equals_source OR (is_source AND varies)")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(
                struct(
                    *_POSITION_COLUMNS,
                    "anchor",
                    "lead",
                    "is_source",
                    "is_later",
                    "is_crowded",
                )
            ).alias("seeds")
        )
    )
    seeds = (
        join_annotations(texts, seeds_by_doc, "inner")
        .select(*DOCUMENT_KEY, "seeds", columns.split_words("text").alias("words"))
        .select(*DOCUMENT_KEY, "words", inline("seeds"))
    )
    context = F.slice("words", col("start") + 1, col("n_windows") + (min_words - 1))
    return seeds.withColumn("words", concat_ws(" ", context))


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Find the word range [`low`, `high`) of each context that matches its source, and list unresolved windows in `open`."""
    sources = seeds.where("is_source").selectExpr(
        "anchor", "lead AS source_lead", "words AS source_words"
    )

    def split_at_anchor(text_col: str, lead_col: str) -> Column:
        words = split(text_col, " ")
        before = F.slice(words, 1, col(lead_col))
        after = F.slice(words, col(lead_col) + 1, min_words)
        return struct(reverse(before).alias("before"), after.alias("after"))

    window_starts = columns.index_range(
        when(col("is_crowded"), col("n_windows")).otherwise(0)
    )
    return (
        lookup_join(
            seeds.where("NOT is_source"),
            sources,
            ["anchor"],
            "inner",
            spread_by="doc_id",
        )
        .withColumns(
            {
                "own": split_at_anchor("words", "lead"),
                "other": split_at_anchor("source_words", "source_lead"),
            }
        )
        .withColumn(
            "low",
            col("lead") - _common_prefix_length(col("own.before"), col("other.before")),
        )
        .withColumn(
            "high",
            col("lead") + _common_prefix_length(col("own.after"), col("other.after")),
        )
        .withColumn(
            "open",
            F.filter(
                window_starts,
                lambda start: (start < col("low")) | (start + min_words > col("high")),
            ),
        )
        .withColumn("words", when(size("open") > 0, col("words")))
        .select(
            *DOCUMENT_KEY,
            *_POSITION_COLUMNS,
            "is_later",
            "low",
            "high",
            "open",
            "words",
        )
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return (array_position(is_equal, False) - 1).cast("int")


def _find_repeats_in_unresolved_windows(
    extended_seeds: DataFrame, min_words: int
) -> DataFrame:
    window_text = concat_ws(" ", F.slice("words", col("low") + 1, min_words))
    windows = (
        extended_seeds.where(isnotnull("words"))
        .withColumn("words", split("words", " "))
        .withColumn("low", explode("open"))
        .select(
            *DOCUMENT_KEY,
            *_POSITION_COLUMNS,
            "low",
            unhex(md5(window_text)).alias("fingerprint"),
        )
    )
    shared_fingerprints = (
        windows.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    duplicates = lookup_join(
        windows,
        checkpoint_to_storage(shared_fingerprints),
        ["fingerprint"],
        "inner",
        spread_by="doc_id",
    )
    return duplicates.where("doc_id > first_id").withColumn(
        "high", col("low") + min_words
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("repeat", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("repeat")
    )


def _cut(text: Column, spans: Column) -> Column:
    def keep_words_outside_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    return concat_ws(
        "",
        columns.bind_once(
            columns.extract_matches(text, _WORD_AND_SPACE), keep_words_outside_spans
        ),
    )
