"""Test the pipeline end to end on a corpus with one targeted case per stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm.frames import checkpoint_to_storage
from tillbook.sources import scratch

BENCHMARK_TEXT = generate_sentence("item", 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [(i, generate_sentence(i, 150), "en" if i % 5 else None) for i in range(20)]
    rows += [(30 + i, text, "en") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[1],
        (40, generate_sentence(2, 150) + " Again.", "en"),
        (41, f"{generate_sentence(41, 80)} {BENCHMARK_TEXT}", "en"),
    ]
    # This is a dummy password used only for testing.
    rows += [
        (42, f"{generate_sentence(42, 80)} password=hunter22 was it.", "en"),
        (None, generate_sentence(43, 30_000), "en"),
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs = create_df(spark, rows, "doc_id text lang source").withColumn(
        "n_chars", length("text").cast("long")
    )
    create_df_with_conflicting_columns(
        docs, "text_hash digest kept seed secrets rate"
    ).write.parquet(f"{path}/documents.parquet")
    create_df(spark, [(1, BENCHMARK_TEXT)], "item_id text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    spark.range(15).selectExpr(
        "id AS doc_id", "if(id > 0, 1, NULL) AS quality"
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_rows(spark, folder):
    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    clean_ids = {*range(20), 42, None}
    expected = [
        (clean_ids | {40, 41}, 25),
        (clean_ids | {41}, 23),
        (clean_ids, 22),
        (clean_ids, 22),
    ]
    for (_, stage), (ids, n_rows) in zip(corpus_pipeline.STAGES, expected):
        docs = checkpoint_to_storage(stage(spark, docs, folder))
        rows = docs.collect()
        assert ({row.doc_id for row in rows}, len(rows), docs.dtypes) == (
            ids,
            n_rows,
            source_df.dtypes,
        )
    (redacted,) = (row for row in rows if row.doc_id == 42)
    assert redacted.text.endswith(
        "password=[SECRET] was it."
    ) and redacted.n_chars == len(redacted.text)
    mixture = corpus_pipeline.mix(spark, docs, folder).drop("copy").collect()
    assert mixture and set(mixture) <= set(rows)


def test_run_cleans_up_intermediate_checkpoints(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", lambda _, docs, __: docs)] * 4
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        len(result_df.collect())
        == pq.read_table(f"{folder}/documents.parquet").num_rows
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_empty_input_returns_empty_mixture(spark, folder, tmp_path):
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
