"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c \U0001f600 \x00 é",
    "x" * 70_000,
]

_SYLLABLES = (
    "ba con de er fi gra hen in lo man nu or per qui ra sto tion un ver wel".split()
)
_FUNCTION_WORDS = "the of and a to in is it".split()


def generate_words(
    seed: object, n_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]


def generate_sentence(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words)) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(
    spark: SparkSession, rows: Iterable[tuple], column_names: str = "doc_id text"
) -> DataFrame:
    """Create a DataFrame with an integer ID column followed by any number of string columns."""
    id_column, *string_columns = column_names.split()
    schema = pa.schema(
        {id_column: pa.int64(), **dict.fromkeys(string_columns, pa.string())}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_df_with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Append the given columns to `df`, each set to the literal 'extra'."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names.split())
    )
