"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    generate_sentence,
    create_df_with_conflicting_columns,
    split_words,
)
from tillbook.llm import jaccard_join, minhash, tiling
from tillbook.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from tillbook.llm.minhash import Similarity


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in (split_words(text) for _, text in rows)
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        members, frontier = {i}, {i}
        while (
            frontier := {j for member in frontier for j in neighbors[member]} - members
        ):
            members |= frontier
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        expected.append((doc_id, min(ids, default=None), len(neighbors[i])))
    return sorted(expected, key=repr)


def collect_clusters(docs) -> list[tuple]:
    clusters_df = link_near_duplicates(docs).select("doc_id", "class_id", "n_links")
    return sorted(map(tuple, clusters_df.collect()), key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    base_words = generate_words("base", 200)
    chain_words = [f"w{i}" for i in range(400)]
    texts = [
        " ".join(
            word if rng.random() > 0.012 else f"edit{rng.random()}"
            for word in base_words
        )
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 10)]
    # Sharing 80 of 100 shingles is exactly at the similarity threshold; 79 is just below it.
    texts += [
        " ".join(f"{prefix}{i}" for i in range(n + 4))
        for prefix, n in zip("aabb", (100, 80, 100, 79))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "one ",
        texts[0],
        texts[0],
        generate_sentence(1, 20_000),
        generate_sentence(1, 19_000),
        generate_sentence(2, 50),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id, other text"),
        (None, texts[5]),
        (None, "no id at all"),
    ]


def test_clusters_and_link_counts_match_brute_force(spark, rows):
    docs = create_df_with_conflicting_columns(
        create_df(spark, rows), "digest row class_id node signature"
    )
    assert collect_clusters(docs) == cluster_by_brute_force(rows)


def test_tiling_skewed_groups_preserves_results(spark, rows, large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SIGNATURES_PER_BLOCK", 9)
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 7)
    original = generate_words("original", 150)
    near_duplicates = [
        (1000 + i, " ".join(original[:i] + original[i + bool(i) :])) for i in range(40)
    ]
    docs = create_df(spark, rows + near_duplicates)
    expected = cluster_by_brute_force(rows + near_duplicates)
    assert collect_clusters(docs) == expected
    deduplicated_ids = [row.doc_id for row in drop_near_duplicates(docs).collect()]
    assert set(deduplicated_ids) == {class_id for _, class_id, _ in expected}


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_sentence(1, 200)
    other_text = generate_sentence(2, 200)
    rows = [
        (None, text),
        (5, text),
        (4, text + " more"),
        (4, text + " more"),
        (4, text + " else"),
        (None, other_text),
    ]
    actual = drop_near_duplicates(
        create_df_with_conflicting_columns(
            create_df(spark, [*rows, (8, None), (9, "")]), "digest rank row"
        )
    ).collect()
    assert sorted((row.doc_id for row in actual), key=repr) == [4, 8, None]
    assert {row[2:] for row in actual} == {("extra",) * 3}


def test_empty_input_returns_no_clusters(spark):
    assert collect_clusters(create_df(spark, [])) == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    similarity = Similarity()

    def count_candidate_pairs(n_shared: int) -> int:
        texts = [
            " ".join(f"{pair}.{i}" for i in range(n + 4))
            for pair in range(500)
            for n in (100, n_shared)
        ]
        signatures = minhash.to_signature_matrix(similarity.signatures(pa.array(texts)))
        match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
        jaccard = n_shared / 100
        assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
        assert match_rates.var() == pytest.approx(
            jaccard * (1 - jaccard) / minhash.N_HASHES, rel=0.25
        )
        min_matches = similarity.least_matches()
        return sum(
            len(
                minhash.filter_candidates(signatures, i, np.array([i + 1]), min_matches)
            )
            for i in range(0, 1000, 2)
        )

    assert (count_candidate_pairs(80), count_candidate_pairs(45)) == (500, 0)


def make_near_duplicates(n_words: int, edit_counts: list[int]) -> list[str]:
    """Return one variant of a base text per entry in `edit_counts`, with that many words replaced."""
    rng = random.Random(2)
    edit_positions = [rng.sample(range(n_words), n_edits) for n_edits in edit_counts]
    return [
        " ".join(
            f"new{rng.random()}" if pos in positions else f"w{pos}"
            for pos in range(n_words)
        )
        for positions in edit_positions
    ]


def make_texts_with_shared_passage(n_texts: int) -> list[str]:
    """Return texts that share 70 of their 100 shingles, plus copies of some truncated to 79, 80 or 99 shingles."""
    passage = [f"w{pos}" for pos in range(74)]
    texts = [passage + [f"own{i}.{pos}" for pos in range(30)] for i in range(n_texts)]
    truncated = [words[: 83 + i % 2] for i, words in enumerate(texts[:6])]
    return [
        " ".join(words)
        for words in [*texts, *truncated, *(words[:-1] for words in texts[::10])]
    ]


@pytest.mark.parametrize(
    "texts",
    [
        pytest.param(
            make_near_duplicates(300, [14] + [3] * 300),
            id="behind an outlier and without the original",
        ),
        pytest.param(
            make_near_duplicates(64, [1] * 600) * 2,
            id="mostly too far apart to be linked",
        ),
        pytest.param(
            make_texts_with_shared_passage(600), id="that have only a passage in common"
        ),
    ],
)
def test_large_group_of_similar_texts_scales_linearly(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard_join, "SIGNATURES_PER_BLOCK", 20)
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 20)
    original_in_tiles = tiling._in_tiles
    tiled_text_counts = []

    def in_tiles_spy(members_df):
        tiles_df = original_in_tiles(members_df)
        if "text" in tiles_df.columns:
            tiled_text_counts.append(tiles_df.count())
        else:
            assert tiles_df.count() < 1.5 * members_df.count()
        return tiles_df

    monkeypatch.setattr(tiling, "_in_tiles", in_tiles_spy)
    rows = list(enumerate(texts))
    docs = create_df(spark, rows)
    expected = cluster_by_brute_force(rows)
    assert collect_clusters(docs) == expected
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == sorted(
        {row[1] for row in expected}
    )
    assert max(tiled_text_counts) < 1.5 * len(set(texts))


def test_variants_cluster_only_when_linked_directly_or_transitively(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 2)

    def make_variants(prefix: str, n_unique: int) -> list[str]:
        shared_words = [f"{prefix}{i}" for i in range(84)]
        return [
            " ".join(
                shared_words + [f"{prefix}.{variant}.{i}" for i in range(n_unique)]
            )
            for variant in range(4)
        ]

    # With 80 shared shingles, 10 unique shingles per text is exactly at the threshold; 11 falls below it.
    rows = list(
        enumerate(
            [
                *make_variants("a", 10),
                *make_variants("b", 11),
                *make_variants("c", 11),
                make_variants("c", 0)[0],
                make_variants("b", 11)[1],
            ]
        )
    )
    expected = cluster_by_brute_force(rows)
    assert {class_id for _, class_id, _ in expected} == {0, 4, 5, 6, 7, 8}
    assert collect_clusters(create_df(spark, rows)) == expected
