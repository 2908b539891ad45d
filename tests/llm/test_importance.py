"""Test importance resampling on held-out documents and against expected sampling probabilities."""

import math
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm.importance import find_kth_largest, resample


def test_samples_held_out_documents_similar_to_target(spark):
    # Generate out-of-domain texts from a different set of syllables.
    out_of_domain_texts = [
        " ".join(generate_words(i, 80, "zx qv kk wz".split())) for i in range(100)
    ]
    docs = create_df(
        spark,
        enumerate([generate_sentence(i, 80) for i in range(100)] + out_of_domain_texts),
    )
    target_df = create_df(
        spark, [(i, generate_sentence(f"target {i}", 1000)) for i in range(300)]
    )
    assert sorted(
        row.doc_id for row in resample(docs, target_df, 100).where("kept").collect()
    ) == list(range(100))


def test_sampling_is_proportional_to_importance_weights(spark):
    docs = create_df(spark, [(i, "ab"[i % 2]) for i in range(40_000)])
    sampled_rows = (
        resample(docs, create_df(spark, enumerate("aaab" * 5000)), 1000)
        .where("kept")
        .collect()
    )
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in sampled_rows}
    assert len(sampled_rows) == 1000 and weights == pytest.approx(
        {0: 1.5, 1: 0.5}, abs=0.01
    )
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) == pytest.approx(
        750, abs=45
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (9, generate_sentence(1, 400_000)),
    ]
    docs = create_df_with_conflicting_columns(
        create_df(spark, rows), "key kept log_weight"
    )
    actual = resample(docs, docs.limit(0), 100).collect()
    assert sorted(row.doc_id for row in actual if not row.kept) == [0, 1, 2]
    assert [row.log_weight for row in actual if row.kept] == [0.0] * 6
    assert resample(docs.limit(0), docs, 5).collect() == []


@pytest.mark.parametrize("k", [0, 1, 777, 5000])
def test_kth_largest_matches_sorted_list(spark, k):
    rng = random.Random(k)
    keys = [
        rng.choice([rng.randrange(-(1 << 55), 1 << 55), rng.randrange(50)])
        for _ in range(2000)
    ]
    expected = sorted(keys, reverse=True)[:k]
    assert find_kth_largest(
        create_df(spark, [(key,) for key in [*keys, None]], "key"), k
    ) == (expected[-1] if k else None)
