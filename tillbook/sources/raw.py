"""Readers for the raw input tables.

Each table is stored in the input folder as `<name>.parquet`: either a single Parquet file or a folder
of files nested to any depth. Partitioning by `loaded_at` or `extracted_at` lets jobs prune loads they
do not need. A table also includes any data the CSV loader wrote under `<name>`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import wall_clock
from tillbook.sources.files import Folder
from tillbook.sources.schemas import SchemaMismatchError, Source
from tillbook.sources.warehouse import Warehouse


class RawTables:
    """The input tables of a job, indexed by `Source`.

    Each table is opened lazily and only once, so a job sees the same set of files throughout its run.
    """

    def __init__(self, open_source: Callable[[Source], DataFrame]):
        self._open = cache(open_source)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        return cls(lambda source: read_source(spark, folder, source))

    @classmethod
    def stream(cls, spark: SparkSession, folder: str) -> RawTables:
        """Open the tables as streams. Each micro-batch reads all pending files, since a load may span any of them."""

        def open_stream(source: Source) -> DataFrame:
            # By default, Spark ignores files more than a week older than the newest file it has seen.
            reader = spark.readStream.schema(source.ddl).option("maxFileAge", "36500d")
            if _is_partitioned(Folder(spark, folder), source):
                return reader.parquet(f"{folder}/{source.file_name}").selectExpr(
                    *source.columns
                )
            # The braces make the path a glob. Without one, a streaming source accepts a folder but not a single file.
            return reader.parquet(
                f"{folder}/{{{source.file_name}}}", recursiveFileLookup=True
            )

        return cls(open_stream)

    def __getitem__(self, source: Source) -> DataFrame:
        return self._open(source)

    def replacing(self, overrides: Mapping[Source, DataFrame]) -> RawTables:
        """Return a copy with the given tables overridden."""
        return RawTables(
            lambda source: overrides[source] if source in overrides else self[source]
        )

    def loaded_before(self, cutoff: date) -> RawTables:
        """Filter feeds to rows loaded before `cutoff`. Other sources have no load history and are not filtered."""
        return self._feeds_where(col("loaded_at") < wall_clock(cutoff))

    def loaded_since(self, cutoff: date) -> RawTables:
        """Filter feeds to rows loaded at or after `cutoff`, the complement of `loaded_before`."""
        return self._feeds_where(col("loaded_at") >= wall_clock(cutoff))

    def _feeds_where(self, condition: Column) -> RawTables:
        return RawTables(
            lambda source: (
                self[source].where(condition) if source.is_feed else self[source]
            )
        )


def read_source(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a source with its declared schema. Undeclared columns are never read."""
    input_folder, dfs = Folder(spark, folder), []
    if input_folder.has(source.name):
        dfs.append(Warehouse(spark, folder).table(source.name).read())
    if input_folder.has(source.file_name):
        df = _read_files(spark.read.schema(source.ddl), input_folder, source)
        dfs.append(
            df if df.columns == list(source.columns) else df.selectExpr(*source.columns)
        )
    if not dfs:
        raise FileNotFoundError(f"{folder} holds no table {source.name}")
    return reduce(DataFrame.unionByName, dfs)


def has_source(spark: SparkSession, folder: str, source: Source) -> bool:
    input_folder = Folder(spark, folder)
    return input_folder.has(source.file_name) or input_folder.has(source.name)


def verify_source(spark: SparkSession, folder: str, source: Source) -> None:
    """Validate Parquet files against the declared schema, since a missing column would otherwise be read as nulls."""
    input_folder = Folder(spark, folder)
    if not input_folder.has(source.file_name):
        return
    actual_types = dict(_read_files(spark.read, input_folder, source).dtypes)
    # Partition column types are only inferred from folder names here; actual reads use the declared types.
    path_glob = source.file_name
    while input_folder.has_match(f"{path_glob}/*=*"):
        actual_types |= {
            name: dtype
            for name, dtype in source.columns.items()
            if input_folder.has_match(f"{path_glob}/{name}=*")
        }
        path_glob += "/*=*"
    if mismatches := [
        f"{name} {dtype}"
        for name, dtype in source.columns.items()
        if actual_types.get(name) != dtype
    ]:
        raise SchemaMismatchError(f"{source.name} lacks {', '.join(mismatches)}")


def _read_files(
    reader: DataFrameReader, input_folder: Folder, source: Source
) -> DataFrame:
    path = f"{input_folder.path}/{source.file_name}"
    return reader.parquet(
        path, recursiveFileLookup=not _is_partitioned(input_folder, source)
    )


def _is_partitioned(input_folder: Folder, source: Source) -> bool:
    return input_folder.has_match(f"{source.file_name}/*=*")
