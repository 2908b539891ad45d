"""Mixing a corpus to target domain weights when a document's domain is known only as a probability.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains.
A document used `rate` times is then expected to give a domain rate x tokens x posterior tokens. Projected
gradient descent finds rates between 0 and a cap that bring those totals closest to the targets in least
squares. The rates stay on the executors; each step fetches one total per domain. Only built-in
functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    size,
    sqrt,
    transform,
    when,
)

from tillbook.llm import columns
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_text,
    checkpoint_to_storage,
)

# Words are hashed into this many buckets, which bounds the classifier's broadcast.
NUM_BUCKETS = 1 << 16
# This share of each domain's word distribution is that of all domains together.
_SMOOTHING_WEIGHT = 0.05
_CHECKPOINT_INTERVAL = 10


def plan_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """One row per distinct document, with how often to use it.

    `labelled` has `text` and `domain`; `targets` maps domains to weights in any unit. Tokens are words, and
    the mixture is to hold `total_tokens`, by default as many as `docs`. Where `max_rate` or a lack of
    documents puts a target out of reach, the closest mixture is returned.

    The columns are those of `domain_posteriors`, `rate`, and `n_copies`: the rate rounded up or down at
    random, in proportion. Rows that repeat id and text are `n_rows` of one document, and each is to be used
    that often. Null and empty texts get rate 0. Ids may be null, and other columns are ignored.
    """
    if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
        raise ValueError(
            "Target weights must not be negative, and one must be positive"
        )
    members = checkpoint_to_storage(
        compute_domain_posteriors(docs, labelled, list(targets))
    )
    rated = fit_rates(members, list(targets.values()), total_tokens, max_rate)
    return rated.withColumn(
        "n_copies",
        floor(col("rate") + columns.uniform(seed, *DOCUMENT_KEY)).cast("int"),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of `docs` as often as `plan` says, numbered from 0 in `copy`, in place of a column of that name."""
    wanted = checkpoint_to_storage(
        plan.where("n_copies > 0").select(*DOCUMENT_KEY, col("n_copies").alias("copy"))
    )
    return join_annotations(docs, wanted, "inner").withColumn(
        "copy", explode(columns.index_range(col("copy")))
    )


def compute_domain_posteriors(
    docs: DataFrame, labelled: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Per distinct document: `DOCUMENT_KEY`, `n_tokens`, `n_rows`, and `posteriors` in the order of `domains`.

    Domains are equally likely beforehand, so a text without a known word belongs to all alike. Labelled
    rows of other domains, or of none, are ignored. Words are not independent, so the evidence of n words
    is divided by the root of n; plain naive Bayes would be sure of every mixed text.
    """
    words = (
        select_keyed_text(docs)
        .withColumn("words", columns.split_words("text"))
        .withColumn("n_tokens", size("words").cast("long"))
        .select(*DOCUMENT_KEY, "n_tokens", explode_outer("words").alias("word"))
        .withColumn("bucket", when(isnotnull("word"), _hash_to_bucket("word")))
    )
    scores = [f"score_{i}" for i in range(len(domains))]
    summed = (
        words.join(
            broadcast(
                _compute_bucket_log_probs(labelled, domains).toDF("bucket", *scores)
            ),
            "bucket",
            "left",
        )
        .groupBy(*DOCUMENT_KEY, "n_tokens")
        .agg(
            expr("count(*) div greatest(n_tokens, 1) AS n_rows"),
            array(*(coalesce(F.sum(score), lit(0.0)) for score in scores)).alias(
                "scores"
            ),
        )
    )
    scale = col("n_rows") * sqrt(greatest("n_tokens", lit(1)))
    odds = transform("scores", lambda score: exp((score - array_max("scores")) / scale))
    posteriors = columns.bind_once(
        odds,
        lambda each: transform(
            each, lambda one: one / _sum_elements(each, len(domains))
        ),
    )
    return summed.select(
        *DOCUMENT_KEY, "n_tokens", "n_rows", posteriors.alias("posteriors")
    )


def fit_rates(
    members: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    max_steps: int = 200,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add `rate` to the rows of `domain_posteriors`.

    The loss is the sum over domains of (expected - target)² / supply, where supply is what rate 1 would give.
    A target counts only up to `max_rate` times the supply: more would drive up other domains' documents.
    With each document weighted by its tokens, the loss has curvature 1 at most, so steps of length 1 always
    descend. The descent ends when no rate moves by more than `tolerance`.
    """
    posteriors = col("posteriors")
    tokens = col("n_tokens") * col("n_rows")
    rate = col("rate")

    def expected(at_rate: Column) -> list[Column]:
        return [
            coalesce(F.sum(at_rate * tokens * posteriors[i]), lit(0.0))
            for i in range(len(weights))
        ]

    def projected(value: Column) -> Column:
        return when(
            tokens > 0, least(greatest(value, lit(0.0)), lit(max_rate))
        ).otherwise(0.0)

    supply = members.select(expected(lit(1.0))).first()
    budget = sum(supply) if total_tokens is None else total_tokens
    targets = [
        min(budget * weight / sum(weights), max_rate * mass)
        for weight, mass in zip(weights, supply)
    ]
    even_rate = min(budget / max(sum(supply), 1.0), max_rate)
    rated, totals = members.withColumn("rate", projected(lit(even_rate))), [
        even_rate * mass for mass in supply
    ]
    for step in range(1, max_steps + 1):
        errors = [
            (total - target) / mass if mass else 0.0
            for total, target, mass in zip(totals, targets, supply)
        ]
        gradient = sum(posteriors[i] * error for i, error in enumerate(errors))
        rated = rated.withColumns(
            {"last_rate": rate, "rate": projected(rate - gradient)}
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            rated = checkpoint_to_storage(rated)
        largest_move, *totals = rated.select(
            F.max(F.abs(rate - col("last_rate"))), *expected(rate)
        ).first()
        if (largest_move or 0.0) <= tolerance:
            break
    return rated.drop("last_rate")


def _compute_bucket_log_probs(labelled: DataFrame, domains: Sequence[str]) -> DataFrame:
    """For each bucket that the labelled texts use, its log-probability in each domain."""
    names = [f"count_{i}" for i in range(len(domains))]
    counts = checkpoint_to_storage(
        labelled.where(col("domain").isin(*domains))
        .select("domain", explode(columns.split_words("text")).alias("word"))
        .groupBy(_hash_to_bucket("word").alias("bucket"))
        .agg(
            *(
                count_if(col("domain") == domain).alias(name)
                for domain, name in zip(domains, names)
            )
        )
    )
    totals = counts.select(*(F.sum(name) for name in names)).first()
    shares = [col(name) / (total or 1) for name, total in zip(names, totals)]
    pooled = sum(shares) / len(shares)
    return counts.select(
        "bucket",
        *(
            log((1 - _SMOOTHING_WEIGHT) * share + _SMOOTHING_WEIGHT * pooled)
            for share in shares
        ),
    )


def _hash_to_bucket(word: str) -> Column:
    return pmod(F.hash(word), lit(NUM_BUCKETS))


def _sum_elements(values: Column, count: int) -> Column:
    return sum(values[i] for i in range(count))
