"""Jobs that run each operator with its production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `labels` (doc_id, quality), which covers a subset of the documents.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat_ws,
    elt,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from tillbook.llm import columns, warc
from tillbook.llm.decontamination import flag_contamination
from tillbook.llm.frames import sample_labelled_docs, checkpoint_to_storage
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.importance import resample
from tillbook.llm.jaccard_join import link_near_duplicates
from tillbook.llm.mixing import plan_mixture
from tillbook.llm.quality_rules import assess_quality
from tillbook.llm.secret_scan import (
    KNOWN_PATTERNS,
    LONG_TOKEN,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.token_counts import count_tokens
from tillbook.sources.scratch import new_scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Target fraction of the mixture's tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

# Maximum number of labelled documents used to train each model.
DOMAIN_MODEL_DOCUMENTS = 20_000
RANDOMNESS_MODEL_DOCUMENTS = 500
TARGET_MODEL_DOCUMENTS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeats(read_table(spark, folder, "documents")).withColumn(
        "kept", columns.split_words("text")
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, folder, "documents"), model_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base signals, its rule-based quality probability and whether it is kept."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = assess_quality(read_table(spark, folder, "documents"))
    return scored_docs.select(
        "doc_id", *signal_cols, "base_failed", "kept", "p_quality"
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC (in shared scratch storage by default), then read back each page's record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        col("headers")[warc.PAGE_ID_HEADER].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return warc.with_originals(
        checkpoint_to_storage(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most likely language and the sampling rate needed to reach `LANGUAGE_WEIGHTS`."""
    plan = plan_language_mixture(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    max_posterior = array_max("posteriors")
    language = elt(
        array_position("posteriors", max_posterior).cast("int"),
        *map(lit, LANGUAGE_WEIGHTS),
    )
    posterior_cols = (
        col("posteriors")[i].alias(f"p_{name}")
        for i, name in enumerate(LANGUAGE_WEIGHTS)
    )
    return plan.select(
        "doc_id",
        "n_tokens",
        language.alias("domain"),
        *posterior_cols,
        "rate",
        "n_copies",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per known pattern, a digest of those spans, and all spans as kind:start:end."""
    docs = read_table(spark, folder, "documents")

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    return scan_secrets(
        docs, fit_randomness_model(docs, read_table(spark, folder, "labels"))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(pattern.kind)).cast("long").alias(f"n_{pattern.kind}")
            for pattern in KNOWN_PATTERNS
        ),
        sha2(
            format_spans(
                F.filter("secrets", lambda span: span["kind"] != LONG_TOKEN.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return link_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and the ids of the matching items."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", "bigint(size(item_ids)) AS n_items", "item_ids"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log importance weight and whether it is sampled, targeting documents labelled good.

    The sampling fraction equals the fraction of labels that are good.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    good_fraction = (
        labels.select(avg((col("quality") == 1).cast("int"))).first()[0] or 0.0
    )
    target_docs = sample_labelled_docs(
        docs, labels.where("quality = 1"), TARGET_MODEL_DOCUMENTS
    )
    return resample(docs, target_docs, round(good_fraction * docs.count())).select(
        "doc_id", "log_weight", "kept"
    )


def plan_language_mixture(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan a mixture of `docs` that targets `LANGUAGE_WEIGHTS`, trusting `lang` only for documents labelled good."""
    labelled_docs = sample_labelled_docs(
        docs, labels.where("quality = 1"), DOMAIN_MODEL_DOCUMENTS
    )
    return plan_mixture(
        docs, labelled_docs.selectExpr("text", "lang AS domain"), LANGUAGE_WEIGHTS
    )


def fit_randomness_model(docs: DataFrame, labels: DataFrame) -> RandomnessModel:
    """Fit a model that distinguishes random strings from identifiers built from words in documents labelled good."""
    training_docs = sample_labelled_docs(
        docs, labels.where("quality = 1"), RANDOMNESS_MODEL_DOCUMENTS
    )
    return RandomnessModel.fit(generate_training_samples(training_docs))
