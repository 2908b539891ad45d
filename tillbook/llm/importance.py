"""Select documents that resemble a target corpus using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Unigrams and bigrams are hashed into buckets. One distribution over the buckets is fitted to the target
and one to the whole raw corpus; a document's weight is its likelihood ratio under the two. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, floor, lit, log

from tillbook.llm import columns, ragged
from tillbook.llm.frames import DOCUMENT_KEY, select_keyed_text, checkpoint_to_storage
from tillbook.llm.ragged import Ragged

# Perturbed log weights are quantized to multiples of this, so the k-th largest can be found with histograms.
_KEY_UNIT = 2.0**-28
_BINS_PER_PASS = 1 << 12
# Additive smoothing for each bucket's observed and expected target counts, to limit the influence of rare buckets.
_PSEUDO_COUNT = 30


def resample(
    docs: DataFrame, target: DataFrame, k: int, buckets: int = 1 << 16, seed: int = 0
) -> DataFrame:
    """Sample `k` documents, returning `DOCUMENT_KEY`, `log_weight` and a `kept` flag for every row of `docs`.

    Null and empty texts have a null weight and are never sampled; if fewer than `k` others exist, all are kept.
    Rows with the same id and text get the same noise, so a tie between them at the cutoff keeps more than
    `k`. Sampling is uniform if the target has no words. Ids may be null, and other columns are ignored.
    """
    log_ratios = _compute_log_ratios(
        _collect_bucket_counts(target, buckets), _collect_bucket_counts(docs, buckets)
    )

    @arrow_udf("double")
    def log_weight_udf(texts: pa.Array) -> pa.Array:
        return ragged.map_sliced(
            partial(_compute_log_weights, log_ratios=log_ratios), texts
        )

    weighted = checkpoint_to_storage(
        select_keyed_text(docs).select(
            *DOCUMENT_KEY, log_weight_udf("text").alias("log_weight")
        )
    )
    gumbel = -log(-log(columns.uniform(seed, *DOCUMENT_KEY)))
    perturbed = weighted.withColumn(
        "key", floor((col("log_weight") + gumbel) / _KEY_UNIT)
    )
    cutoff = find_kth_largest(perturbed.select("key"), k)
    return perturbed.withColumn(
        "kept", coalesce(col("key") >= lit(cutoff), lit(False))
    ).drop("key")


def find_kth_largest(keys: DataFrame, k: int) -> int | None:
    """Return the smallest of the top `k` integers in the single-column `keys`, or None if there are none.

    Each pass builds a histogram with a fixed number of bins and narrows the range to one bin. This avoids
    a global sort, so `k` can be any fraction of the rows.
    """
    values = keys.toDF("key")
    low, high, count = values.select(F.min("key"), F.max("key"), F.count("key")).first()
    remaining = min(k, count)
    if remaining <= 0:
        return None
    while low < high:
        width = (high - low) // _BINS_PER_PASS + 1
        bins = (
            values.where(col("key").between(low, high))
            .groupBy(expr(f"(key - ({low})) div {width}"))
            .agg(F.min("key"), F.max("key"), F.count("key"))
        )
        for _, low, high, count in sorted(bins.collect(), reverse=True):
            if count >= remaining:
                break
            remaining -= count
    return low


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log ratio of smoothed target probability to raw corpus probability."""
    raw_probs = raw_counts / max(raw_counts.sum(), 1)
    ratios = (target_counts + _PSEUDO_COUNT) / (
        raw_probs * target_counts.sum() + _PSEUDO_COUNT
    )
    return np.log(ratios / (1 + (ratios - 1) @ raw_probs))


def _collect_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each bucket, pre-aggregating per partition to keep the shuffle small."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition_buckets, buckets=buckets), "bucket long, count long"
    )
    counts = np.zeros(buckets)
    for bucket, count in partial_counts.groupBy("bucket").sum("count").collect():
        counts[bucket] = count
    return counts


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, dtype=np.int64)
    for batch in ragged.slice_batches(batches, "text"):
        for ngrams in _hash_ngram_features(batch["text"], buckets):
            counts += np.bincount(ngrams.values, minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    unigrams, bigrams = _hash_ngram_features(texts, len(log_ratios))
    weights = sum(
        np.bincount(ngrams.owners, log_ratios[ngrams.values], len(texts))
        for ngrams in (unigrams, bigrams)
    )
    return pa.array(weights, pa.float64(), mask=unigrams.lengths == 0)


def _hash_ngram_features(texts: pa.Array, buckets: int) -> list[Ragged]:
    """Return the bucket indices of each text's unigrams and of its bigrams."""
    words = ragged.hash_words(texts)
    return [
        Ragged(
            (ngrams.values >> np.uint64(32)).astype(np.int64) % buckets, ngrams.offsets
        )
        for ngrams in (words, ragged.hash_ngrams(words, 2))
    ]
