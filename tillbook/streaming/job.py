"""Base class for streaming jobs, with checkpointing and idempotent batches of complete loads."""

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import wall_clock
from tillbook.sources.files import Folder
from tillbook.sources.raw import RawTables
from tillbook.sources.scratch import saved_meanwhile
from tillbook.sources.warehouse import CommitMetadata, StoredTable, Warehouse


class LoadOutOfOrder(ValueError):
    """Raised when a job that requires load order receives a load out of order. The job must be rerun from scratch."""


class StreamJob(ABC):
    """A streaming job that incrementally updates warehouse tables.

    Spark delivers all pending files as one micro-batch. It is processed as a single batch or split into several
    by `clock`, so loads stay complete and ordered regardless of how they are spread across files.

    After a restart, the last micro-batch is replayed and yields the same batches and ids. To stay idempotent, a job
    either appends each batch as a part named after its id, or commits the id with its data and skips replays.
    """

    # Timestamp column that identifies the load a row belongs to.
    clock = "loaded_at"
    needs_load_order = False

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        # Store the checkpoint and state tables together, since neither is usable without the other.
        self.state = Warehouse(self.spark, f"{warehouse.path}/streams/{name}")

    @abstractmethod
    def select(self, streams: RawTables) -> DataFrame:
        """Return the streaming DataFrame whose batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result, assuming no more data arrives."""

    def start(
        self,
        streams: RawTables,
        loads_per_batch: int | None = None,
        **trigger: bool | str,
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        return (
            self.select(streams)
            .writeStream.foreachBatch(
                lambda micro_batch, epoch_id: self._take(
                    micro_batch, epoch_id, loads_per_batch
                )
            )
            .option("checkpointLocation", f"{self.state.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, streams: RawTables, loads_per_batch: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(streams, loads_per_batch, availableNow=True).awaitTermination()

    def progress(self, batch_id: int) -> CommitMetadata:
        """Return the progress metadata to commit with a batch's data."""
        return {f"batch of {self.name}": batch_id}

    def has_applied(self, table: StoredTable, batch_id: int) -> bool:
        return table.notes.get(f"batch of {self.name}", -1) >= batch_id

    def _take(
        self, micro_batch: DataFrame, epoch_id: int, loads_per_batch: int | None
    ) -> None:
        plans = Folder(self.spark, f"{self.state.path}/cuts")
        if not plans.has(str(epoch_id)):
            previous_plan = (
                json.loads(plans.read_text(str(epoch_id - 1)))
                if epoch_id
                else {"next_id": 0, "reached": {}}
            )
            plans.add_text(
                str(epoch_id),
                json.dumps(self._cut(micro_batch, previous_plan, loads_per_batch)),
            )
        plan = json.loads(plans.read_text(str(epoch_id)))
        if len(plan["spans"]) < 2:
            self.apply(micro_batch, plan["next_id"] - 1)
            return
        with saved_meanwhile(micro_batch) as df:
            for batch_id, load_range in enumerate(
                plan["spans"], start=plan["next_id"] - len(plan["spans"])
            ):
                self.apply(
                    df.where(col(self.clock).between(*map(wall_clock, load_range))),
                    batch_id,
                )

    def _cut(
        self,
        micro_batch: DataFrame,
        previous_plan: dict[str, Any],
        loads_per_batch: int | None,
    ) -> dict[str, Any]:
        """Return a batch plan: each batch's load time range, the next batch id, and each feed's latest load time."""
        loads, latest_by_feed = [], dict(previous_plan["reached"])
        if loads_per_batch or self.needs_load_order:
            source_expr = (
                "source_table"
                if "source_table" in micro_batch.columns
                else f"'{self.name}'"
            )
            loads = sorted(
                micro_batch.selectExpr(f"string({self.clock})", source_expr)
                .distinct()
                .collect()
            )
        for load_time, feed in loads:
            if self.needs_load_order and load_time < latest_by_feed.get(
                feed, load_time
            ):
                raise LoadOutOfOrder(
                    f"{feed}: the load of {load_time} came after that of {latest_by_feed[feed]}"
                )
            latest_by_feed[feed] = load_time
        load_times = sorted({load_time for load_time, _ in loads})
        batch_size = loads_per_batch or max(len(load_times), 1)
        load_ranges = [
            (load_times[i], load_times[: i + batch_size][-1])
            for i in range(0, len(load_times), batch_size)
        ]
        return {
            "spans": load_ranges,
            "next_id": previous_plan["next_id"] + max(len(load_ranges), 1),
            "reached": latest_by_feed,
        }


def batch_part_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
