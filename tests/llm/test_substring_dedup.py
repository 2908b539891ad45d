"""Validate substring deduplication against a brute-force sliding-window search."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    create_df_with_conflicting_columns,
    split_words,
)
from tillbook.llm.substring_dedup import remove_repeats


def deduplicate_by_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(text):
        words = split_words(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_indices = {start + i for start in starts for i in range(window_size)}
        deduplicated.append(
            (
                doc_id,
                len(removed_indices),
                [
                    word
                    for i, word in enumerate(split_words(text))
                    if i not in removed_indices
                ],
            )
        )
    return sorted(deduplicated, key=repr)


def kept(spark, rows: list[tuple], *sizes: int) -> list[tuple]:
    deduplicated = remove_repeats(create_df(spark, rows), *sizes).collect()
    return sorted(
        ((row.doc_id, row.n_removed, split_words(row.text)) for row in deduplicated),
        key=repr,
    )


def test_duplicates_edits_and_edge_cases_match_brute_force(spark):
    base = generate_words("base", 400)
    passage = generate_words("passage", 50)
    rng = random.Random(1)
    rows = [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    for i in range(12):
        edited = [word if rng.random() > 0.02 else "edit" for word in base]
        rows += [
            (i, "\n ".join(edited)),
            (
                20 + i,
                " ".join(
                    generate_words(i, 30)
                    + passage[: 50 - i % 2]
                    + generate_words(-i - 1, i)
                ),
            ),
        ]
    long_text = " ".join(generate_words("long", 30_000))
    rows += [
        rows[-1],
        (None, " ".join(base)),
        (3, " ".join(base)),
        (-5, "la " * 120),
        (40, "la " * 300),
    ]
    rows += [(50, long_text), (51, f"new {long_text} words")]
    assert kept(spark, rows) == deduplicate_by_brute_force(rows, 50)


def test_salted_joins_find_matches_among_later_documents(spark, large):
    rng = random.Random(2)
    rows = [
        (rng.randrange(70), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(80)
    ]
    assert kept(spark, rows, 11, 3) == deduplicate_by_brute_force(rows, 11)


def test_removes_maximal_spans_and_preserves_whitespace_and_columns(spark):
    rows = [(1, "a b c d e"), (2, "x\ty\na b c d e  z\n"), (3, " p q r p q r ")]
    docs_df = create_df_with_conflicting_columns(
        create_df(spark, rows), "text_hash anchor start n_removed"
    )
    first, second, third = remove_repeats(docs_df, 3, 2).orderBy("doc_id").collect()
    assert (second.text, second.removed_spans, second.n_removed) == (
        "x\ty\nz\n",
        [(2, 7)],
        5,
    )
    assert (first.text, third.text, third.removed_spans) == (rows[0][1], rows[2][1], [])
    assert (second.text_hash, second.anchor, second.start) == ("extra",) * 3


def test_handles_empty_input_and_rejects_anchor_longer_than_window(spark):
    assert kept(spark, []) == []
    with pytest.raises(ValueError, match="anchor_words"):
        remove_repeats(create_df(spark, []), 5, 6)
