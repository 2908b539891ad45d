"""Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway, and a merge cannot overwrite its own
input. Each write therefore goes to a new folder and is committed by a small metadata file. This module
never deletes data. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import astuple
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.keys import UniqueKey
from tillbook.operators.versions import get_latest_rows
from tillbook.sources.files import Folder, read_folders
from tillbook.sources.schemas import SchemaMismatchError
from tillbook.sources.scratch import PARQUET_CODEC, new_scratch_path

CommitMetadata = Mapping[str, Any]

_MONTH_PARTITION_COLUMN = "part_month"
# Once a table has this many patches, the next patch compacts them into one.
MAX_PATCHES = 8


class StoredTable:
    """A versioned table that is overwritten in full or, given a `month_column`, by month partition.

    A numbered commit file lists the data folders of each version. `notes` holds metadata stored in the
    same commit: jobs record their progress there, so data and progress are always consistent.

    Small upserts and deletes can be stored as merge-on-read patches until their partitions are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month_column: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.month_column = month_column
        self.version = 0
        self.schema = StructType()
        self.parts: dict[str, str] = {}
        self.notes: dict[str, Any] = {}
        self._patches: dict[str, Any] | None = None
        self._commits = Folder(spark, f"{path}/commits")
        if commit_files := self._commits.names():
            self._adopt(
                self._commits.read_text(
                    _commit_file_name(version) if version else commit_files[-1]
                )
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def patched_months(self) -> list[str]:
        return self._patches["months"] if self._patches else []

    def at_version(self, version: int) -> StoredTable:
        return StoredTable(self.spark, self.path, self.month_column, version)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given months. Columns added after a row was written are null."""
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.path}")
        month_filter = (
            "true"
            if months is None
            else f"{_MONTH_PARTITION_COLUMN} IN ({', '.join(map(repr, ['', *months]))})"
        )
        return self._patched(self._unpatched(months), month_filter)

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        """Read the full months from `start` through `end`, inclusive, using partition pruning."""
        if not (self.month_column and self.parts):
            return self.read()
        month_filter = f"{_MONTH_PARTITION_COLUMN} BETWEEN '{(start or date.min).replace(day=1)}' AND '{end or date.max}'"
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_MONTH_PARTITION_COLUMN, "string")
        )
        folders = (f"{self.path}/{folder}" for folder in self.parts.values())
        df = reader.option("basePath", f"{self.path}/data").parquet(*folders)
        return self._patched(
            df.where(month_filter).select(self.schema.names), month_filter
        )

    def patch_share(self, months: Collection[str], new_row_count: int) -> float:
        """Return the ratio of patch rows, including `new_row_count` new ones, to base rows in `months`."""
        return (
            new_row_count + (self._patch_rows().count() if self._patches else 0)
        ) / max(self._unpatched(months).count(), 1)

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the distinct month partitions in `df`, as ISO dates of the first day of each month."""
        return [
            month
            for (month,) in df.selectExpr(self._month()).distinct().collect()
            if month
        ]

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`. If `audit` raises on the written rows, nothing is committed."""
        partitions = self._write(df)
        if audit:
            audit(self._open(partitions.values(), df.schema))
        self._commit(partitions, df.schema, metadata or {})

    def replace_months(
        self,
        months: Collection[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given month partitions with `df`, without a shuffle. All rows must fall in `months`."""
        if not set(months) >= set(self.patched_months):
            raise ValueError(
                f"The patched months of {self.path} must be rewritten together"
            )
        schema = self._widened(df.schema)
        unchanged_partitions = {
            name: folder for name, folder in self.parts.items() if name not in months
        }
        self._commit(
            unchanged_partitions | self._write(df),
            schema,
            {**self.notes, **(metadata or {})},
        )

    def patch(
        self,
        changes: DataFrame,
        key: UniqueKey,
        months: Collection[str],
        metadata: CommitMetadata,
    ) -> None:
        """Commit a patch to `months` with one change per key: an upsert if `_is_fresh`, otherwise a delete."""
        schema = self._widened(changes.drop("_is_fresh").schema)
        patch_df = changes.selectExpr("*", f"{self.version} AS _version")
        folders = (self._patches or {}).get("folders", [])
        if len(folders) >= MAX_PATCHES:
            combined = patch_df.unionByName(
                self._patch_rows(), allowMissingColumns=True
            )
            patch_df = get_latest_rows(combined, key.columns, by=["_version"])
            folders = []
        folder = _new_data_folder()
        patch_df.write.parquet(f"{self.path}/{folder}", compression=PARQUET_CODEC)
        months = sorted({*self.patched_months, *months})
        patches = {"key": astuple(key), "folders": [*folders, folder], "months": months}
        self._commit(self.parts, schema, {**self.notes, **metadata}, patches)

    def amend(self, schema: StructType, metadata: CommitMetadata | None = None) -> None:
        """Add any new columns in `schema` and update the commit metadata without writing data."""
        schema = self._widened(schema)
        metadata = {**self.notes, **(metadata or {})}
        if (schema, metadata) != (self.schema, self.notes):
            self._commit(self.parts, schema, metadata, self._patches)

    def obsolete_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders not referenced by the last `keep_versions` versions, for cleanup between writes."""
        retained_commits = [
            json.loads(self._commits.read_text(name))
            for name in self._commits.names()[-keep_versions:]
        ]
        referenced = {
            folder for commit in retained_commits for folder in commit["parts"].values()
        }
        referenced |= {
            folder
            for commit in retained_commits
            for folder in (commit.get("patches") or {}).get("folders", [])
        }
        obsolete = []
        for write_dir in (
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        ):
            names = Folder(self.spark, f"{self.path}/{write_dir}").names()
            partitions = [
                f"{write_dir}/{name}"
                for name in names
                if name.startswith(_MONTH_PARTITION_COLUMN)
            ] or [write_dir]
            obsolete += [
                f"{self.path}/{partition}"
                for partition in partitions
                if partition not in referenced
            ]
        return obsolete

    def _month(self) -> str:
        return (
            f"string(trunc({self.month_column}, 'month')) AS {_MONTH_PARTITION_COLUMN}"
        )

    def _open(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return read_folders(
            self.spark, [f"{self.path}/{folder}" for folder in folders], schema
        )

    def _unpatched(self, months: Collection[str] | None) -> DataFrame:
        folders = [
            folder
            for name, folder in self.parts.items()
            if months is None or name in months
        ]
        return self._open(folders, self.schema)

    def _patch_rows(self) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_is_fresh", "boolean")
            .add("_version", "integer")
        )
        return self._open(self._patches["folders"], schema)

    def _patched(self, df: DataFrame, month_filter: str) -> DataFrame:
        if not self._patches:
            return df
        key = UniqueKey(*map(tuple, self._patches["key"]))
        changes = self._patch_rows()
        upserts = (
            get_latest_rows(changes, key.columns, by=["_version"])
            .where("_is_fresh")
            .selectExpr("*", self._month())
        )
        unchanged = KeyFilter(changes.select(*key.columns), key.nullable).without(df)
        return unchanged.union(upserts.where(month_filter).selectExpr(df.columns))

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new folder, one file per task and month, and return each partition's folder."""
        folder = _new_data_folder()
        target = f"{self.path}/{folder}"
        if self.month_column is None:
            df.write.parquet(target, compression=PARQUET_CODEC)
            return {"whole": folder}
        df.selectExpr("*", self._month()).write.partitionBy(
            _MONTH_PARTITION_COLUMN
        ).parquet(target, compression=PARQUET_CODEC)
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in Folder(self.spark, target).names()
        }

    def _widened(self, new_schema: StructType) -> StructType:
        """Return the table schema with new columns appended. Existing columns are never dropped or retyped."""
        existing_types = {field.name: field.dataType for field in self.schema}
        type_conflicts = [
            field.name
            for field in new_schema
            if existing_types.get(field.name, field.dataType) != field.dataType
        ]
        if type_conflicts:
            raise SchemaMismatchError(
                f"{self.path} holds {', '.join(type_conflicts)} under another type"
            )
        return StructType(
            [
                *self.schema,
                *(field for field in new_schema if field.name not in existing_types),
            ]
        )

    def _commit(
        self,
        partitions: Mapping[str, str],
        schema: StructType,
        metadata: CommitMetadata,
        patches: CommitMetadata | None = None,
    ) -> None:
        version = self.version + 1
        layout = {
            "month_column": self.month_column,
            "parts": partitions,
            "patches": patches,
        }
        commit_json = json.dumps(
            {
                "version": version,
                **layout,
                "notes": metadata,
                "schema": schema.jsonValue(),
            }
        )
        self._commits.add_text(_commit_file_name(version), commit_json)
        self._adopt(commit_json)

    def _adopt(self, commit_json: str) -> None:
        commit = json.loads(commit_json)
        self.version, self.parts, self.notes = (
            commit["version"],
            commit["parts"],
            commit["notes"],
        )
        self.month_column, self._patches = self.month_column or commit.get(
            "month_column"
        ), commit.get("patches")
        self.schema = StructType.fromJson(commit["schema"])


class AppendOnlyTable:
    """An append-only table with one folder (part) per load or batch, readable by any Parquet reader.

    Each part is written to a hidden staging folder and committed by a marker file pointing to it. Its files are
    then moved into place. After a failure, the next read completes the move, so no atomic folder rename is needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._markers = Folder(spark, f"{path}/_parts")
        self._schema: StructType | None = None

    def parts(self) -> list[str]:
        return self._markers.names()

    def append(self, part: str, df: DataFrame) -> DataFrame:
        """Write `df` as `part` unless that part already exists, and return the stored part."""
        self._schema = df.schema
        if not self._markers.has(part):
            staging_dir = f"_drafts/{uuid4().hex}"
            df.write.parquet(
                f"{self._folder.path}/{staging_dir}", compression=PARQUET_CODEC
            )
            self._markers.add_text(part, staging_dir)
        return self.read([part])

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given parts."""
        folders = [
            self._in_view(part) for part in (self.parts() if parts is None else parts)
        ]
        return (
            read_folders(self.spark, folders, self._schema)
            if self._schema
            else self.spark.read.parquet(*folders)
        )

    def _in_view(self, part: str) -> str:
        self._folder.move_entries(self._markers.read_text(part), part)
        return f"{self._folder.path}/{part}"


class Warehouse:
    """A folder of tables. Defaults to a new folder in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "warehouse")

    def table(
        self, name: str, month_column: str | None = None, version: int | None = None
    ) -> StoredTable:
        """Open a versioned table at `version`, or at its latest version by default."""
        return StoredTable(self.spark, f"{self.path}/{name}", month_column, version)

    def append_only(self, name: str) -> AppendOnlyTable:
        """Open an append-only table. It is named like an input table, so other jobs can use it as a source."""
        return AppendOnlyTable(self.spark, f"{self.path}/{name}.parquet")


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _new_data_folder() -> str:
    """Return a unique partition-style path, so months from several writes can be read as one partitioned table."""
    return f"data/write=w{uuid4().hex}"
