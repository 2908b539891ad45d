"""Build a training mixture from raw documents: filter by quality, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Every stage accepts an empty DataFrame and documents how it
handles null, empty and duplicate rows.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.frames import checkpoint_to_storage, stored_meanwhile
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import apply_mixture
from tillbook.llm.quality_rules import drop_low_quality
from tillbook.llm.queries import plan_language_mixture, fit_randomness_model, read_table
from tillbook.llm.secret_scan import redact_secrets


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same outcome."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the lowest ID (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` (null for null text). No rows are dropped."""
    model = fit_randomness_model(docs, read_table(spark, sf_dir, "labels"))
    return redact_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target language weights, dropping texts with no words. `copy` indexes each row's copies."""
    return apply_mixture(
        docs, plan_language_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output to shared storage as Parquet.

    A stage's input checkpoint is released once its output is written, so at most two copies of the corpus exist at once.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ExitStack() as checkpoint_stack:
        for _, stage in upstream_stages:
            with checkpoint_stack.pop_all():
                docs = checkpoint_stack.enter_context(
                    stored_meanwhile(stage(spark, docs, sf_dir))
                )
        return checkpoint_to_storage(final_stage(spark, docs, sf_dir))
