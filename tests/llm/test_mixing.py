"""Test domain posteriors on held-out texts and sampling rates against target token counts."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    generate_words,
    create_df_with_conflicting_columns,
)
from tillbook.llm.mixing import apply_mixture, fit_rates, plan_mixture

SYLLABLES = {"north": "ka ki ku ke ko".split(), "south": "ma mi mu me mo".split()}


def text(domain: str, seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words, SYLLABLES[domain]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, text(domain, f"train {i}", 300), domain)
        for i in range(5)
        for domain in SYLLABLES
    ]
    return create_df(
        spark,
        [*rows, (7, None, "north"), (8, "kaka", None), (9, "mama", "west")],
        "id text domain",
    )


def test_mixture_of_held_out_documents_matches_target_weights(spark, labelled):
    rows = [(i, text("north" if i % 4 else "south", i, 40)) for i in range(600)]
    mixed_domain_text = text("north", "a", 10) + " " + text("south", "a", 10)
    rows += [
        rows[0],
        (None, rows[4][1]),
        (700, None),
        (701, " "),
        (702, mixed_domain_text),
        (703, "unheard " * 3),
    ]
    docs = create_df_with_conflicting_columns(
        create_df(spark, rows), "rate words bucket copy"
    )
    plan_df = plan_mixture(docs, labelled, {"north": 1, "south": 1})

    plan_by_id = {row.doc_id: row for row in plan_df.collect()}
    assert all((plan_by_id[i].posteriors[0] > 0.9) == bool(i % 4) for i in range(600))
    assert 0.1 < plan_by_id[702].posteriors[0] < 0.9 and plan_by_id[703].posteriors == [
        0.5,
        0.5,
    ]
    assert (plan_by_id[0].n_rows, plan_by_id[700].rate, plan_by_id[701].n_copies) == (
        2,
        0,
        0,
    )
    tokens_per_domain = sum(
        row.rate * row.n_tokens * row.n_rows * np.array(row.posteriors)
        for row in plan_by_id.values()
    )
    assert tokens_per_domain == pytest.approx([(602 * 40 + 23) / 2] * 2, rel=1e-3)

    mixture = apply_mixture(docs, plan_df).collect()
    copy_counts = Counter(row.doc_id for row in mixture)
    assert copy_counts == Counter(
        {doc_id: row.n_copies * row.n_rows for doc_id, row in plan_by_id.items()}
    )
    assert sum(copy_counts[i] for i in range(0, 600, 4)) / len(
        mixture
    ) == pytest.approx(0.5, abs=0.04)
    assert {row.rate for row in mixture} == {"extra"} and {0, 1} <= {
        row.copy for row in mixture
    }


@pytest.mark.parametrize(
    "weights, total", [((0.45, 0.35, 0.2), 3000), ((1, 0, 0), 2500)]
)
def test_rates_for_soft_assignments_satisfy_least_squares_optimality_conditions(
    spark, weights, total
):
    posteriors = np.random.RandomState(1).dirichlet([0.4] * 3, size=100)
    token_counts = np.array([random.Random(i).randint(1, 100) for i in range(100)])
    rows = [(i, int(token_counts[i]), 1, posteriors[i].tolist()) for i in range(100)]
    posteriors_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, n_rows long, posteriors array<double>"
    )
    rates_df = fit_rates(
        posteriors_df.coalesce(1).cache(), weights, total, max_rate=2.0, tolerance=1e-4
    )
    rates = np.array([row.rate for row in rates_df.orderBy("doc_id").collect()])

    gradient = posteriors @ (
        ((rates * token_counts) @ posteriors - total * np.array(weights))
        / (token_counts @ posteriors)
    )
    assert rates.min() >= 0 and rates.max() <= 2
    assert np.abs(np.clip(rates - gradient, 0, 2) - rates).max() < 0.01


def test_handles_empty_inputs_and_long_texts_and_rejects_invalid_weights(
    spark, labelled
):
    assert plan_mixture(create_df(spark, []), labelled, {"north": 1}).collect() == []
    (row,) = plan_mixture(
        create_df(spark, [(1, "ka " * 200_000)]),
        labelled.limit(0),
        {"north": 3, "south": 1},
    ).collect()
    assert (row.n_tokens, row.posteriors, row.n_copies) == (200_000, [0.5, 0.5], 1)
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(create_df(spark, []), labelled, {"north": -1, "south": 2})
