"""Finding and redacting secrets: by well-known shapes, and by how random a string looks.

Two first-order Markov models of characters, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A long token is a secret if its log-likelihood ratio under them is high.
Scanning uses built-in functions on one row at a time, so it shuffles nothing.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    elt,
    explode,
    greatest,
    initcap,
    inline,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from tillbook.llm import columns

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"
# This share of every transition is spread evenly, which bounds the evidence that one odd pair can give.
_UNIFORM_SMOOTHING_WEIGHT = 0.1


@dataclass(frozen=True)
class SecretPattern:
    """Matches of `pattern` whose `group`, with which they must end, has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
LONG_TOKEN = SecretPattern("random", _ALPHABET_PATTERN + "{16,}")


@dataclass(frozen=True)
class RandomnessModel:
    """log P(next | previous) in random strings less that in identifiers, for each pair of `ALPHABET` in order."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Count the transitions in all of `samples`: a string `sample` and a boolean `is_random`.

        Rows with a null and characters outside `ALPHABET` are skipped. Unless both classes have samples,
        the model finds nothing random.
        """
        pairs = columns.extract_matches(
            "sample", f"(?=({_ALPHABET_PATTERN}{{2}}))", group=1
        )
        transitions = samples.where(isnotnull("is_random")).select(
            "is_random", explode(pairs).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, pair, count in (
            transitions.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][pair] = count
        if not all(counts.values()):
            return cls((0.0,) * len(ALPHABET) ** 2)
        return cls(
            tuple(
                map(
                    operator.sub,
                    _compute_transition_log_probs(counts[True]),
                    _compute_transition_log_probs(counts[False]),
                )
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """The log-likelihood ratio of a string over `ALPHABET`; positive if it is more likely random."""
        table = lit(np.array(self.log_ratios))

        def total(states: Column) -> Column:
            return aggregate(
                columns.index_range(size(states) - 1),
                lit(0.0),
                lambda so_far, i: so_far
                + table[states[i] * len(ALPHABET) + states[i + 1]],
            )

        return columns.bind_once(
            transform(
                split(token, ""), lambda letter: instr(lit(ALPHABET), letter) - 1
            ),
            total,
        )


def generate_training_samples(docs: DataFrame) -> DataFrame:
    """Labelled samples for `RandomnessModel.fit`, for want of a table of real secrets.

    Every three plain words of the texts give identifiers in the usual styles, and a digest of them gives
    keys in the usual encodings. Plain numbers count as ordinary.
    """
    plain = transform(
        columns.extract_matches("text", r"(?<!\S)[A-Za-z]{1,40}(?=[\s,.])"),
        lambda word: lower(word),
    )
    phrases = (
        docs.select(plain.alias("words"))
        .select(
            "words",
            explode(columns.index_range((size("words") / 3).cast("int"))).alias("at"),
        )
        .select(F.slice("words", col("at") * 3 + 1, 3).alias("words"))
        .withColumn("hex", sha2(concat_ws(" ", "words"), 256))
    )
    words = col("words")
    number = conv(substring("hex", 1, 14), 16, 10)
    base64 = rtrim(F.base64(unhex("hex")), lit("="))
    identifiers = (
        concat_ws("", words),
        concat_ws("_", words),
        concat_ws("-", words, right(number, lit(4))),
        concat_ws("/", words),
        upper(concat_ws("_", words)),
        concat(words[0], initcap(words[1]), initcap(words[2])),
        number,
    )
    keys = (
        col("hex"),
        upper("hex"),
        base64,
        translate(base64, "+/", "-_"),
        lower(base64),
        upper(base64),
    )

    def one_of(styles: tuple[Column, ...], is_random: bool) -> Column:
        sample = elt(pmod(F.hash("hex"), lit(len(styles))) + 1, *styles)
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return phrases.select(inline(array(one_of(identifiers, False), one_of(keys, True))))


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """`docs` with `secrets`, in place of a column of that name: each span's `kind`, `start` and `end`.

    Places are code points from 0, end exclusive. Spans are ordered by start, then by kind as in
    `KNOWN_SHAPES`; those of different kinds may overlap. A span is a whole match, so that of an assignment
    begins with the name. Kind `random` comes last, and marks tokens that reach `min_log_ratio` and are not
    already the value of a match. Null and empty texts have no spans. Rows are scanned one by one, so ids
    and repeats do not matter.
    """
    return docs.withColumn(
        "secrets",
        _find_secret_spans(
            columns.null_to_empty("text"), model, min_log_ratio, "match_start"
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 10.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """`docs` with one `placeholder` for each stretch of secret values. An assignment keeps its name."""
    text = col("text")

    def redacted(spans: Column) -> Column:
        def between_spans(letters: Column) -> Column:
            starts = array_prepend(
                columns.prefix_scan(spans["end"], lambda a, b: greatest(a, b)), 0
            )
            ends = array_append(spans["start"], size(letters))
            return zip_with(
                starts,
                ends,
                lambda a, b: when(
                    a <= b, concat_ws("", F.slice(letters, a + 1, b - a))
                ),
            )

        pieces = columns.bind_once(split(text, ""), between_spans)
        return when(size(spans) == 0, text).otherwise(concat_ws(placeholder, pieces))

    values = _find_secret_spans(
        columns.null_to_empty(text), model, min_log_ratio, "value_start"
    )
    return docs.withColumn("text", columns.bind_once(values, redacted))


def _compute_transition_log_probs(counts: Counter) -> list[float]:
    table = []
    for previous in ALPHABET:
        row = [counts[previous + following] + 1 for following in ALPHABET]
        total = sum(row)
        table += [
            math.log(
                (1 - _UNIFORM_SMOOTHING_WEIGHT) * count / total
                + _UNIFORM_SMOOTHING_WEIGHT / len(ALPHABET)
            )
            for count in row
        ]
    return table


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float, start: str
) -> Column:
    """The spans in order, each beginning at the place that `_find` calls `start`."""
    shapes = (*KNOWN_PATTERNS, LONG_TOKEN)

    def ranked(shape: SecretPattern) -> Column:
        return transform(
            _find_matches(text, shape),
            lambda span: span.withField("rank", lit(shapes.index(shape))),
        )

    def places(found: Column) -> Column:
        return transform(
            found,
            lambda span: struct(span[start].alias("start"), span["rank"], span["end"]),
        )

    def as_random(found: Column) -> Column:
        rank = lit(shapes.index(LONG_TOKEN)).alias("rank")
        return transform(
            found,
            lambda span: struct(span["value_start"].alias("start"), rank, span["end"]),
        )

    def with_random(known: Column) -> Column:
        tokens = F.filter(
            _find_matches(text, LONG_TOKEN),
            lambda span: model.log_ratio(span["value"]) >= min_log_ratio,
        )
        return concat(places(known), array_except(as_random(tokens), as_random(known)))

    kinds = array(*(lit(shape.kind) for shape in shapes))
    return transform(
        sort_array(
            columns.bind_once(concat(*map(ranked, KNOWN_PATTERNS)), with_random)
        ),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"), span["start"], span["end"]
        ),
    )


def _find_matches(text: Column, shape: SecretPattern) -> Column:
    """Each match's `value`, `match_start`, `value_start` and `end`, from the lengths of the matches and the gaps."""

    def span_of(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, shape.pattern, shape.group) if shape.group else match
        )
        return struct(
            value.alias("value"),
            (end - length(match)).alias("match_start"),
            (end - length(value)).alias("value_start"),
            end.alias("end"),
        )

    def located(found: Column) -> Column:
        gaps = F.slice(split(text, shape.pattern), 1, size(found))
        strides = zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        spans = zip_with(found, columns.prefix_scan(strides, operator.add), span_of)
        long_enough = F.filter(
            spans, lambda span: span["end"] - span["value_start"] >= shape.min_length
        )
        return when(size(found) > 0, long_enough).otherwise(array())

    return columns.bind_once(columns.extract_matches(text, shape.pattern), located)
