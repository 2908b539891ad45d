"""Judging documents by rules that vote, in place of rules that must all pass.

Each rule votes good or bad, or abstains. No labels are used: expectation-maximisation estimates how
accurate each rule is from how the rules agree over the whole corpus (Ratner et al., "Data Programming",
2016), and the weighted votes give each document its probability of being good. The texts are read once,
by built-in functions only, and are never shuffled to be judged.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm import columns
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_text,
    checkpoint_to_storage,
    without,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The fit reads one row per pattern of votes, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """SQL conditions over the columns of `text_signals`. A rule abstains where neither holds."""

    name: str
    bad_when: str
    good_when: str = "false"


# A rule that looks for one kind of defect abstains where it finds none: that says nothing of other kinds.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "short_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines > 0.95 * n_lines",
    ),
    Rule("words_without_letters", "n_letter_words < 0.8 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * n_letters"),
    Rule("punctuation_runs", "n_punctuation_runs > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and for each rule the chance that a vote it casts is right."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        weighted = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-sum(weighted, lit(_logit(self.good_share)))))

    def chance_of_good(self, votes: Sequence[int]) -> float:
        weighted = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (1 + math.exp(-sum(weighted, _logit(self.good_share))))


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """One row per row of `docs`: its `text_signals`, `base_failed`, `votes`, `p_quality` and `kept`.

    A text fails the base test if it has fewer than `MIN_WORDS` words, as null and empty ones do, or if more
    than `MAX_REPEAT_PERCENT` of them lie in repeated phrases. Any other is kept if `p_quality` is at least
    `min_probability`. Repeated rows get the same verdict and each count in the fit. Ids may be null, and
    columns other than `doc_id` and `text` are ignored.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    votes = array(
        *(
            when(expr(rule.bad_when), -1).when(expr(rule.good_when), 1).otherwise(0)
            for rule in rules
        )
    )
    voted = checkpoint_to_storage(compute_text_signals(docs)).withColumns(
        {
            "base_failed": expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
            "votes": votes,
        }
    )
    model = fit_label_model(
        {
            tuple(pattern): count
            for pattern, count in voted.groupBy("votes").count().collect()
        }
    )
    judged = voted.withColumn("p_quality", model.posterior(col("votes")))
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("p_quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The rows of `docs` that `assess_quality` keeps, unchanged."""
    return without(
        docs,
        checkpoint_to_storage(
            assess_quality(docs, rules, min_probability)
            .where("NOT kept")
            .select(*DOCUMENT_KEY)
        ),
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    prior_accuracy: float = 0.8,
    prior_votes: float = 10.0,
    max_steps: int = 200,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Expectation-maximisation over the number of documents with each pattern of votes (1, -1 or 0).

    Each rule starts out as if `prior_accuracy` of `prior_votes` votes had been right. That settles which of
    the two classes is the good one, and keeps a rule that hardly ever votes from seeming infallible.
    """
    patterns = sorted(pattern_counts.items())
    n_rules = len(patterns[0][0]) if patterns else 0
    total = sum(pattern_counts.values())
    model = LabelModel(0.5, (prior_accuracy,) * n_rules)
    for _ in range(max_steps):
        good, right, cast = (
            0.0,
            [prior_accuracy * prior_votes] * n_rules,
            [prior_votes] * n_rules,
        )
        for votes, count in patterns:
            chance = model.chance_of_good(votes)
            good += count * chance
            for i, vote in enumerate(votes):
                if vote:
                    cast[i] += count
                    right[i] += count * (chance if vote > 0 else 1 - chance)
        previous = model
        model = LabelModel(
            (good + 1) / (total + 2), tuple(r / c for r, c in zip(right, cast))
        )
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *model.accuracies),
            )
            < tolerance
        ):
            break
    return model


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Per row, `DOCUMENT_KEY` and the counts that rules look at. Lines count only if they hold a word."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    parts = select_keyed_text(docs).withColumns(
        {
            "text": columns.null_to_empty(text),
            "words": columns.split_words(text),
            "lines": F.filter(
                split(columns.null_to_empty(text), "\n"),
                lambda line: line.rlike(columns.WORD_PATTERN),
            ),
        }
    )

    def n_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": n_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": columns.bind_once(words, _count_repeated_trigram_words),
        "n_lines": size(lines),
        "n_ended_lines": n_matches(r"""[.!?…。]["'”»)]?[^\S\n]*(?:\n|\z)"""),
        "n_letters": length(text) - length(regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": n_matches(r"\p{Lu}"),
        "n_letter_words": n_matches(r"\p{L}\S*"),
        # Function words are short in most languages, so no list of them is needed.
        "n_short_words": n_matches(r"\s\p{L}{1,3}(?=\s)"),
        "n_punctuation_runs": n_matches("[!?#*$%&|<>=~^]{2,}"),
    }
    return parts.select(
        *DOCUMENT_KEY,
        *(count.cast("long").alias(name) for name, count in signals.items()),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many words lie in a phrase of three words that the text holds more than once."""

    def covered(ordered: Column) -> Column:
        twins = F.filter(
            columns.index_range(size(ordered) - 1),
            lambda i: ordered[i]["phrase"] == ordered[i + 1]["phrase"],
        )
        places = transform(
            twins,
            lambda i: array(
                *(ordered[i + j]["at"] + k for j in (0, 1) for k in (0, 1, 2))
            ),
        )
        return size(array_distinct(flatten(places)))

    def count(phrases: Column) -> Column:
        ordered = sort_array(
            transform(
                phrases, lambda phrase, i: struct(phrase.alias("phrase"), i.alias("at"))
            )
        )
        return when(size(array_distinct(phrases)) == size(phrases), 0).otherwise(
            columns.bind_once(ordered, covered)
        )

    starts = columns.index_range(size(words) - 2)
    return columns.bind_once(
        transform(
            starts, lambda i: concat_ws(" ", words[i], words[i + 1], words[i + 2])
        ),
        count,
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
