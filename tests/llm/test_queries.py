"""Validate the jobs on the sample tables against reference SQL, libraries, labels and brute-force results."""

import hashlib
import html
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

from tests.comparison import find_mismatches
from tests.llm.test_jaccard_join import cluster_by_brute_force
from tests.llm.test_quality_rules import compute_base_counts
from tests.llm.test_secret_scan import find_known_secret_spans
from tillbook.llm import queries, statements


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


def column(folder: str, table_name: str, column_name: str) -> dict:
    """Read one column of a table as a dict keyed by the table's first column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["repeated_passages", "archived_pages"],
)
def test_results_match_reference_sql(spark, folder, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    assert not find_mismatches(connection, job(spark, folder).toArrow(), statement)


def test_token_counts_match_sentencepiece(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = {
        i: len(tokenizer.encode(text or ""))
        for i, text in column(folder, "documents", "text").items()
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, folder).collect()
    }
    assert actual == {i: (count, count > 4096) for i, count in expected.items()}


def test_quality_verdicts_agree_with_held_out_labels(spark, folder):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    texts = column(folder, "documents", "text")
    labels = column(folder, "labels", "quality")
    assert {i: row[1:7] for i, row in verdicts.items()} == {
        i: compute_base_counts(text) for i, text in texts.items()
    }
    matches = [
        verdicts[i].kept == label
        for i, label in labels.items()
        if not verdicts[i].base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_importance_sample_prefers_high_quality_documents(spark, folder):
    is_sampled = {
        row.doc_id: row.kept
        for row in queries.importance_sample(spark, folder).collect()
    }
    matches = [
        is_sampled[i] == label
        for i, label in column(folder, "labels", "quality").items()
    ]
    assert sum(matches) >= 0.93 * len(matches)


def test_mixture_matches_target_language_weights(spark, folder):
    rows = queries.mixture_rates(spark, folder).collect()
    languages = column(folder, "documents", "lang")
    total_tokens = sum(row.rate * row.n_tokens for row in rows)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        language_tokens = sum(
            row.rate * row.n_tokens for row in rows if languages[row.doc_id] == language
        )
        assert language_tokens / total_tokens == pytest.approx(weight, abs=0.03)


def test_secret_spans_include_known_patterns(spark, folder):
    texts = column(folder, "documents", "text")
    for row in queries.secret_spans(spark, folder).collect():
        spans = [
            ":".join(map(str, span))
            for span in find_known_secret_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
        assert spans or not row.spans


def test_near_duplicate_classes_match_brute_force(spark, samples):
    folder = str(samples / "sf0.001")
    actual = sorted(
        map(tuple, queries.near_duplicate_classes(spark, folder).collect()), key=repr
    )
    assert actual == cluster_by_brute_force(
        list(column(folder, "documents", "text").items())
    )


def test_flags_documents_containing_benchmark_items(spark, folder):
    items = column(folder, "benchmark", "text").values()
    expected_ids = {
        i
        for i, text in column(folder, "documents", "text").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, folder)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_main_texts_match_article_content(spark, folder):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        i: extract_article_text(page)
        for i, page in column(folder, "pages", "html").items()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, folder).collect()
    } == expected
