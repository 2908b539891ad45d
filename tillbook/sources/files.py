"""Folder operations on any file system supported by the cluster's Hadoop configuration."""

from collections.abc import Callable, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A folder of write-once entries that are committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries whose default file system differs from the cluster's."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(f"{self.path}/{name}"))

    def has_match(self, pattern: str) -> bool:
        return bool(
            self._file_system.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        )

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, excluding hidden entries and in-progress writes."""
        folder_path = self._hadoop_path(f"{self.path}/{subfolder}")
        if not self._file_system.exists(folder_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(folder_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def add(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` on a hidden staging path, then rename it to `name`. Raise FileExistsError if `name` exists."""
        staging_path = f"{self.path}/_{uuid4().hex}"
        final_path = f"{self.path}/{name}"
        write(staging_path)
        if self.has(name) or not self._file_system.rename(
            self._hadoop_path(staging_path), self._hadoop_path(final_path)
        ):
            raise FileExistsError(final_path)

    def move_entries(self, source: str, target: str) -> None:
        """Move entries from subfolder `source` to `target` one at a time, skipping any that already exist there."""
        for name in self.names(source):
            source_path, target_path = (
                self._hadoop_path(f"{self.path}/{folder}/{name}")
                for folder in (source, target)
            )
            self._file_system.mkdirs(target_path.getParent())
            if not (
                self._file_system.exists(target_path)
                or self._file_system.rename(source_path, target_path)
            ):
                raise OSError(f"Could not move {source_path} to {target_path}")

    def add_text(self, name: str, text: str) -> None:
        def write(path: str) -> None:
            with closing(self._file_system.create(self._hadoop_path(path))) as stream:
                stream.write(text.encode())

        self.add(name, write)

    def read_text(self, name: str) -> str:
        with closing(
            self._file_system.open(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in `folders`, or return an empty DataFrame if no folders are given."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    # limit(0) tells the optimizer that the relation is empty, so it can prune joins against it.
    return spark.createDataFrame([], schema).limit(0)
