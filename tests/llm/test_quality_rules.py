"""Test quality signals against a pure Python reference and the label model against known accuracies."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    generate_sentence,
    create_df_with_conflicting_columns,
    split_words,
)
from tillbook.llm.quality_rules import assess_quality, drop_low_quality, fit_label_model


def compute_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(1, 49),
        generate_sentence(2, 50),
        generate_sentence(3, 60_000),
        "a a a a",
        "x\n\nx\n x\nx\r\n \n ",
    ]
    parts = ["a ", "b ", "c\n", "#|\t", "é\U0001f600 "]
    texts += ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(60)]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = (
        assess_quality(create_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [tuple(row[name] for name in columns) for row in actual] == [
        compute_base_counts(text) for text in texts
    ]
    assert not any(row.kept for row in actual if row.base_failed)


def test_drops_low_quality_text_but_keeps_prose_with_one_negative_vote(spark):
    high_quality = [generate_sentence(i, 120) for i in range(40)] + [
        " ".join(generate_words("no full stop", 120))
    ]
    # Synthetic low-quality examples: symbol-heavy text, a tag list and all-caps text.
    low_quality = [
        text
        for words in (generate_words(f"junk {i}", 120) for i in range(3))
        for text in (
            "### ".join(words),
            " | ".join(w for w in words if len(w) > 3),
            "!! ".join(words).upper(),
        )
    ]
    rows = [
        *enumerate(high_quality + low_quality),
        (0, high_quality[0]),
        (None, high_quality[1]),
        (None, low_quality[0]),
        (1, None),
    ]
    actual = drop_low_quality(
        create_df_with_conflicting_columns(
            create_df(spark, rows), "kept votes words text_hash"
        )
    ).collect()
    assert Counter(row.text for row in actual) == Counter(
        high_quality + high_quality[:2]
    )
    assert {row[2:] for row in actual} == {("extra",) * 4}


def test_preserves_clean_corpus_and_handles_empty_input(spark):
    assert (
        drop_low_quality(
            create_df(spark, [(i, generate_sentence(i, 60)) for i in range(100)])
        ).count()
        == 100
    )
    assert assess_quality(create_df(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(3)
    accuracies = (0.95, 0.85, 0.7, 0.55)

    def sample_votes() -> tuple[int, ...]:
        true_label = 1 if rng.random() < 0.7 else -1
        return tuple(
            (
                0
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        )

    model = fit_label_model(Counter(sample_votes() for _ in range(50_000)))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.chance_of_good((1, 0, -1, -1)) > 0.5
