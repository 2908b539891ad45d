"""Base classes for monitoring streams that deduplicate by id, keeping only the first-loaded version."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from tillbook.functions.dates import epoch_seconds
from tillbook.operators.joins import union_all
from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.versions import get_earliest_rows
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import Source
from tillbook.sources.scratch import saved_meanwhile
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import StreamJob, batch_part_name
from tillbook.streaming.memory import BatchStateStore

_ROW_KEY = ["row_id", "source_table"]

# Sentinel load times, in epoch seconds, for a feed with no loads yet and for one that has ended.
_MIN_LOAD_TIME = -(10**12)
_MAX_LOAD_TIME = 10**12


class FirstLoadJob(StreamJob):
    """Unions feeds, each in load order, into one stream keyed by `row_id` and `source_table`.

    An id may be resent at any time, so deduplication state never expires. It is kept in the Parquet table
    `received` rather than Spark's state store, which would have to hold every id on the executors.
    """

    needs_load_order = True

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.received = BatchStateStore(self.state.append_only("received"), _ROW_KEY)

    @abstractmethod
    def columns(self) -> Mapping[Source, Sequence[str]]:
        """Return the feeds to read, mapped to the SQL expressions to select from each."""

    def select(self, streams: RawTables) -> DataFrame:
        def select_feed(feed: Source, exprs: Sequence[str]) -> DataFrame:
            key_exprs = (f"{feed.key[0]} AS row_id", f"'{feed.name}' AS source_table")
            return streams[feed].selectExpr(*key_exprs, "loaded_at", *exprs)

        return union_all(
            [select_feed(feed, exprs) for feed, exprs in self.columns().items()]
        )

    def first_loaded(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the earliest row for each id not seen in a previous batch."""
        new_rows = get_earliest_rows(batch, _ROW_KEY)
        if batch_id:
            seen_keys = KeyFilter(batch.select(_ROW_KEY)).roughly(
                self.received.read(before=batch_id).select(_ROW_KEY)
            )
            new_rows = new_rows.join(seen_keys, _ROW_KEY, "left_anti")
        return self.received.append(batch_id, new_rows)


class CarryOverJob(FirstLoadJob):
    """Appends results to `final` once no later load can change them, and keeps the remaining rows in `pending`.

    Rows are finalized based on each feed's latest load time. An event-time watermark would be unsafe: a single
    future-dated row would advance it, and Spark would then drop on-time rows.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.final = warehouse.append_only(name)
        self.pending = self.state.table("pending")

    @abstractmethod
    def admit(self, df: DataFrame) -> DataFrame:
        """Transform first-loaded rows to the schema of the `pending` table."""

    @abstractmethod
    def judge(self, candidates: DataFrame, load_times: Mapping[str, int]) -> DataFrame:
        """Add `is_final` to new and pending rows, given each feed's latest load time in epoch seconds."""

    @abstractmethod
    def report(self, finalized: DataFrame) -> DataFrame:
        """Build the job's output from finalized rows."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.has_applied(self.pending, batch_id):
            return
        new_rows = self.first_loaded(batch, batch_id)
        load_times = self.pending.notes.get("clocks", self._clocks_at(_MIN_LOAD_TIME))
        batch_load_times = new_rows.groupBy("source_table").agg(
            floor(epoch_seconds("max(loaded_at)")).cast("bigint")
        )
        load_times = load_times | {
            name: max(load_time, load_times[name])
            for name, load_time in batch_load_times.collect()
        }
        candidates = self.admit(new_rows)
        if self.pending.exists:
            candidates = candidates.unionByName(self.pending.read())
        with saved_meanwhile(self.judge(candidates, load_times)) as classified:
            self.final.append(
                batch_part_name(batch_id), self.report(classified.where("is_final"))
            )
            pending_rows = classified.where("NOT is_final").selectExpr(
                candidates.columns
            )
            self.pending.replace(
                pending_rows, {**self.progress(batch_id), "clocks": load_times}
            )

    def result(self) -> DataFrame:
        finalized = self.judge(self.pending.read(), self._clocks_at(_MAX_LOAD_TIME))
        return self.final.read().unionByName(self.report(finalized))

    def _clocks_at(self, load_time: int) -> dict[str, int]:
        return {feed.name: load_time for feed in self.columns()}
