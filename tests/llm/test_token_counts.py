"""Validate token counts against the SentencePiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm.queries import TOKENIZER_FILE
from tillbook.llm.token_counts import Vocabulary, count_tokens


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model_path) -> Vocabulary:
    return Vocabulary.read(model_path)


def test_counts_match_sentencepiece_for_edge_case_long_and_duplicate_rows(
    spark, model_path, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(1, 500_000),
        "<s> hi </s><unk>",
        "▁a▁▁b ",
        "漢字かな 한글",
        " " * 40 + "x",
        "one",
    ]
    docs_df = create_df_with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "n_tokens n_bytes other"
    )
    rows = count_tokens(docs_df, model_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row.other) == (
            len(text.encode()),
            len(library.encode(text)),
            "extra",
        )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text(" ▁aelnrst.\r\n=-é"), min_size=1, max_size=6))
def test_counts_match_sentencepiece_for_arbitrary_batches(vocabulary, library, texts):
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


@pytest.mark.parametrize(
    "alphabet", [" ", "a", "etaoinshr", "=-*/", "的一是\U0001f9ff"]
)
def test_counts_match_sentencepiece_around_pre_token_length_limit(
    vocabulary, library, alphabet
):
    texts = [
        "".join(random.Random(size).choices(alphabet, k=size))
        for size in (254, 255, 256, 257, 20_000)
    ]
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(create_df(spark, []), model_path).collect() == []
