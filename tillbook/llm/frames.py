"""Helpers for joining operator annotations back to their source documents.

Annotations are keyed by `doc_id` and a hash of the text. Rows with the same id and text get the same
annotation, rows that share only the id remain distinct, and null ids are supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from tillbook.sources.scratch import materialise, saved_meanwhile

DOCUMENT_KEY = ("doc_id", "text_hash")

_WRITE_SETTINGS = {
    # Shuffle files are not reused once the result is written, so they can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held off-heap twice: once by the JVM and once by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only the `DOCUMENT_KEY` columns and `text`."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to `annotations`, which must have one row per `DOCUMENT_KEY`.

    Annotation columns replace existing columns of the same name.
    """
    annotation_cols = [name for name in annotations.columns if name not in DOCUMENT_KEY]
    joined = (
        docs.drop(*annotation_cols)
        .alias("doc")
        .join(annotations.alias("finding"), _document_join_condition(), how)
    )
    return joined.select("doc.*", *(f"finding.{name}" for name in annotation_cols))


def without(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no match in `annotations` (left anti join)."""
    return docs.alias("doc").join(
        annotations.select(*DOCUMENT_KEY).alias("finding"),
        _document_join_condition(),
        "left_anti",
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the documents for up to `max_rows` ids sampled by hash from `labels`. The cap bounds the broadcast size."""
    # The smallest hashes fall well within this fraction. Without the pre-filter, every task would send `max_rows` rows.
    fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    id_hash = xxhash64("doc_id")
    ids = (
        labels.select("doc_id")
        .where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return docs.join(broadcast(ids), "doc_id", "left_semi")


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss."""
    with frugal(rows.sparkSession):
        return materialise(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `checkpoint_to_storage`, but delete the checkpoint when the context exits."""
    with frugal(rows.sparkSession), saved_meanwhile(rows) as checkpoint:
        yield checkpoint


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_WRITE_SETTINGS` to the session, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    try:
        for name, value in _WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def _document_join_condition() -> Column:
    same_id = col("doc.doc_id").eqNullSafe(col("finding.doc_id"))
    return same_id & (xxhash64("doc.text") == col("finding.text_hash"))
