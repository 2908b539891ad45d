"""State from a stream's previous batches, compacted to keep the folder count low in long-running jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.sources.warehouse import AppendOnlyTable
from tillbook.streaming.job import batch_part_name

# Tiered compaction merges this many parts of the same tier into one. After n batches, a row has been written
# about log(n) / log(COMPACTION_INTERVAL) times, and fewer than COMPACTION_INTERVAL parts per tier are read.
COMPACTION_INTERVAL = 4


class BatchStateStore:
    """Stores the rows of consecutive batches, starting at batch 0. Compacted parts are sorted by `key`."""

    def __init__(self, table: AppendOnlyTable, key: Sequence[str]):
        self._table = table
        self._key = key

    @property
    def is_empty(self) -> bool:
        return not self._table.parts()

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch idempotently and return its stored rows. Only earlier batches are compacted."""
        stored = self._table.append(_batch_range_part_name(batch_id, batch_id), df)
        batch_count = 1
        while batch_id and batch_id % (batch_count * COMPACTION_INTERVAL) == 0:
            batch_count *= COMPACTION_INTERVAL
        if batch_count > 1:
            compacted = self._table.read(
                self._parts(batch_id - batch_count, batch_id)
            ).orderBy(*self._key)
            self._table.append(
                _batch_range_part_name(batch_id - batch_count, batch_id - 1), compacted
            )
        return stored

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read all batches, or only those with an id less than `before`."""
        return self._table.read(self._parts(0, before))

    def _parts(self, start: int, end: float) -> list[str]:
        """Return the fewest parts covering batches from `start` (inclusive) to `end` (exclusive)."""
        batch_ranges = sorted(
            tuple(map(int, name.split("-")[1:])) for name in self._table.parts()
        )
        longest_ranges = {
            first_id: last_id for first_id, last_id in batch_ranges if last_id < end
        }
        part_names = []
        while start in longest_ranges:
            part_names.append(_batch_range_part_name(start, longest_ranges[start]))
            start = longest_ranges[start] + 1
        return part_names


def _batch_range_part_name(first_id: int, last_id: int) -> str:
    return f"{batch_part_name(first_id)}-{last_id:010d}"
