"""Validate secret spans against Python regexes and evaluate the randomness model on held-out strings.

All credentials in this file are fake test values.
"""

import random
import re
import string

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm.secret_scan import (
    RandomnessModel,
    redact_secrets,
    generate_training_samples,
    scan_secrets,
)

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2


def find_known_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " + "x" * 1_000_000 + " c.",
        *(generate_sentence(i, 600) for i in range(60)),
    ]
    return RandomnessModel.fit(
        generate_training_samples(create_df(spark, enumerate(texts)))
    )


def test_known_pattern_spans_match_brute_force(spark, model):
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "=",
        " : ",
        '"',
        "abc",
        "\U0001f600",
        "\n",
        HEX,
        HEX[1:],
        ACCESS,
        "AKIA",
    ]
    texts = ["".join(random.Random(i).choices(parts, k=25)) for i in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token : abcdefg",
        f"é secret={HEX} " * 3000,
        texts[0],
    ]
    docs_df = create_df_with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "secrets start kind"
    )
    rows = scan_secrets(docs_df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_known_secret_spans(row.text)


def test_assignment_span_starts_at_key_name(spark, model):
    docs_df = create_df(
        spark,
        enumerate(
            [
                f'\U0001f600 Token = "{HEX}"',
                "passwd=q8Zr4Lw9Xk2Vb7Nm5Tj3",
                "password=short",
            ]
        ),
    )
    assert [
        row.secrets for row in scan_secrets(docs_df, model).orderBy("doc_id").collect()
    ] == [
        [("assign", 2, 35), ("hex", 11, 35)],
        [("assign", 0, 27)],
        [],
    ]


def test_detects_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(5)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48)))
        for _ in range(300)
    ]
    identifiers = [
        separator.join(generate_words(f"held out {i}", 5))
        for i in range(100)
        for separator in ("", "_")
    ]
    identifiers += [
        "".join(word.title() for word in generate_words(i, 5)) for i in range(50)
    ]
    identifiers += [str(rng.randrange(10**15, 10**16)) for _ in range(50)]
    scanned_df = scan_secrets(
        create_df(spark, enumerate(f"é {token}." for token in keys + identifiers)),
        model,
    ).orderBy("doc_id")
    is_detected = [
        row.secrets == [("random", 2, len(row.text) - 1)]
        for row in scanned_df.collect()
    ]
    assert sum(is_detected[:300]) >= 294 and sum(is_detected[300:]) <= 3


def test_redacts_overlapping_spans_with_one_placeholder(spark, model):
    texts = [
        f'é token = "x.{HEX}.y" and {ACCESS}',
        f"{HEX} \U0001f600 " * 700,
        "nothing here",
        "",
        None,
    ]
    redacted_df = redact_secrets(
        create_df(spark, enumerate(texts)), model, placeholder="#"
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        'é token = "#" and #',
        "# \U0001f600 " * 700,
        *texts[2:],
    ]


def test_untrained_model_detects_only_known_patterns(spark):
    untrained_model = RandomnessModel.fit(
        generate_training_samples(create_df(spark, []))
    )
    (row,) = scan_secrets(
        create_df(spark, [(1, f"q8Zr4Lw9Xk2Vb7Nm5Tj3 {HEX}")]), untrained_model
    ).collect()
    assert row.secrets == [("hex", 21, 45)]
    assert redact_secrets(create_df(spark, []), untrained_model).collect() == []
