"""Test benchmark overlap detection against a brute-force comparison of every alignment."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)

BENCHMARK_COLUMNS = "item_id text"
BENCHMARK_TOKENS = [f"q{i}" for i in range(13)]


def overlaps_by_brute_force(text: str, item: str) -> bool:
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= offset + i < len(doc_tokens) and doc_tokens[offset + i] == token
            for i, token in enumerate(item_tokens)
        ]
        if len(item_tokens) >= 8 and any(
            sum(matches[i : i + 13]) >= min(11, len(item_tokens))
            for i in range(len(item_tokens))
        ):
            return True
    return False


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else f"Q{i}," for i in range(13))
        for positions in substitutions
    ]
    flagged_df = flag_contamination(
        create_df(spark, enumerate(texts)),
        create_df(spark, [(1, " ".join(BENCHMARK_TOKENS))], BENCHMARK_COLUMNS),
    )
    assert [row.contaminated for row in flagged_df.orderBy("doc_id").collect()] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_multi_block_benchmark_matches_brute_force(spark, large, monkeypatch):
    monkeypatch.setattr(decontamination, "SEEDS_PER_BLOCK", 100)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(150)]
    items = [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(15)]
    expected = [
        [i for i, item in enumerate(items) if overlaps_by_brute_force(text, item)]
        for text in texts
    ]
    flagged_df = flag_contamination(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), BENCHMARK_COLUMNS),
    )
    assert [row.item_ids for row in flagged_df.orderBy("doc_id").collect()] == expected
    assert 20 < sum(map(bool, expected)) < 130


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    passage = " ".join(BENCHMARK_TOKENS)
    short_passage = "s1 s2 s3 s4 s5 s6 s7 s8"
    items = [
        (None, passage),
        (2, short_passage),
        (2, short_passage),
        (3, "the of"),
        *((4, text) for text in EDGE_CASE_TEXTS),
    ]
    clean_rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        (2, short_passage.replace("s8", "s9")),
        (None, "the of"),
        (None, "the of"),
    ]
    contaminated_rows = [
        (1, f"{generate_sentence(1, 100_000)} {passage}"),
        (None, short_passage),
        (None, short_passage),
    ]
    docs = create_df_with_conflicting_columns(
        create_df(spark, clean_rows + contaminated_rows), "seed at tokens item_id"
    )
    actual = drop_contaminated(
        docs,
        create_df_with_conflicting_columns(
            create_df(spark, items, BENCHMARK_COLUMNS), "doc_id seed"
        ),
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (row + ("extra",) * 4 for row in clean_rows), key=repr
    )


def test_repeated_token_in_both_inputs_yields_single_overlap(spark):
    overlaps_df = find_overlaps(
        create_df(spark, [(1, "la " * 300_000)]),
        create_df(spark, [(7, "la " * 500)], BENCHMARK_COLUMNS),
    )
    assert overlaps_df.select(
        "doc_id", "item_id", "first_hit", "last_hit"
    ).collect() == [(1, 7, 0, 300_000 - 6)]


def test_empty_inputs_have_no_overlaps(spark):
    rows = [(1, " ".join(BENCHMARK_TOKENS))]
    assert flag_contamination(
        create_df(spark, rows), create_df(spark, [], BENCHMARK_COLUMNS)
    ).collect() == [(*rows[0], False, [])]
    assert (
        flag_contamination(
            create_df(spark, []), create_df(spark, rows, BENCHMARK_COLUMNS)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
