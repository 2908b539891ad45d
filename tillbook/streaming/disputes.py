"""Streaming jobs for dispute status changes and merchant chargeback alerts."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    first,
    isnull,
    lag,
    lit,
)

from tillbook.functions.money import ratio, total
from tillbook.operators.joins import union_all
from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.merge import add_to_totals
from tillbook.operators.versions import get_latest_rows
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import DISPUTES, TRANSACTIONS, Source
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.first_loads import FirstLoadJob
from tillbook.streaming.job import StreamJob, batch_part_name
from tillbook.streaming.memory import BatchStateStore


class DisputeLifecycle(StreamJob):
    """Appends an event whenever a dispute appears or changes status. Disputes must arrive in load order.

    The state holds only emitted events, since new rows only need comparing with a dispute's latest event.
    """

    needs_load_order = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "dispute_events")
        self.events = warehouse.append_only(self.name)
        self.known = BatchStateStore(self.state.append_only("known"), DISPUTES.key)

    def select(self, streams: RawTables) -> DataFrame:
        return streams[DISPUTES].select(
            "dispute_id", "transaction_id", "status", "loaded_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # After deduplication, a dispute has at most one row per load.
        timeline = batch.selectExpr(
            "dispute_id",
            "int(NULL) AS change_no",
            "transaction_id",
            "status",
            "loaded_at AS changed_at",
        ).distinct()
        if batch_id:
            history = KeyFilter(batch.select("dispute_id")).roughly(
                self.known.read(before=batch_id)
            )
            timeline = (
                get_latest_rows(history, DISPUTES.key, by=["change_no"])
                .select(timeline.columns)
                .union(timeline)
            )
        self.known.append(
            batch_id,
            self.events.append(
                batch_part_name(batch_id), detect_status_changes(timeline)
            ),
        )

    def result(self) -> DataFrame:
        return self.events.read()


def detect_status_changes(timeline: DataFrame) -> DataFrame:
    """Return the new status change events in a dispute timeline. Rows with a `change_no` were already emitted."""
    window = Window.partitionBy("dispute_id").orderBy(
        asc_nulls_last("change_no"), "changed_at"
    )
    row_number = F.row_number().over(window)
    previous_status = lag("status").over(window)
    return (
        timeline.withColumn(
            "is_change", (row_number == 1) | ~previous_status.eqNullSafe(col("status"))
        )
        .where("is_change")
        .select(
            isnull("change_no").alias("is_new"),
            "dispute_id",
            (coalesce(first("change_no").over(window), lit(1)) + row_number - 1).alias(
                "change_no"
            ),
            "transaction_id",
            previous_status.alias("previous_status"),
            "status",
            "changed_at",
            datediff("changed_at", lag("changed_at").over(window)).alias(
                "days_in_previous"
            ),
        )
        .where("is_new")
        .drop("is_new")
        .selectExpr("*", "(previous_status IN ('won', 'lost')) IS TRUE AS is_reversal")
    )


class ChargebackAlerts(FirstLoadJob):
    """Maintains a table of merchants and periods that breach the dispute thresholds.

    Periods are four-week sliding windows starting every Monday. An alert requires at least `min_disputes`
    disputes and a dispute-to-charge ratio above `max_rate`. There is no lateness cutoff: counts are updated
    incrementally, so late-arriving charges can also clear an alert.
    """

    KEY = ("merchant_id", "period_start")
    WEEKS = 4

    def __init__(
        self, warehouse: Warehouse, min_disputes: int = 2, max_rate: float = 0.05
    ):
        super().__init__(warehouse, "chargeback_alerts")
        self.min_disputes = min_disputes
        self.max_rate = Decimal(str(max_rate))
        self.alerts = warehouse.table(self.name, "period_start")
        self.counts = self.state.table("period_counts", "period_start")

    def columns(self) -> Mapping[Source, Sequence[str]]:
        is_charge = "transaction_type = 'charge' AS is_charge"
        return {
            TRANSACTIONS: [
                "trunc(created_at, 'week') AS week",
                "merchant_id",
                is_charge,
            ],
            DISPUTES: ["trunc(opened_at, 'week') AS week", "transaction_id"],
        }

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.has_applied(self.counts, batch_id):
            new_rows = self.first_loaded(batch, batch_id)
            deltas = self._per_period(new_rows, self.received.read(before=batch_id))
            add_to_totals(self.counts, deltas, self.KEY, self.progress(batch_id))
        self._update_alerts()

    def catch_up(self, streams: RawTables, loads_per_batch: int | None = None) -> None:
        super().catch_up(streams, loads_per_batch)
        self._update_alerts()

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _update_alerts(self) -> None:
        """Recompute alerts for months whose counts were rewritten, or for all months if the thresholds changed."""
        thresholds = [self.min_disputes, str(self.max_rate)]
        processed_partitions = (
            self.alerts.notes["counts"]
            if self.alerts.notes.get("thresholds") == thresholds
            else {}
        )
        stale_months = [
            month
            for month, folder in self.counts.parts.items()
            if processed_partitions.get(month) != folder
        ]
        if self.alerts.exists and not stale_months:
            return
        charges = col("charge_count")
        disputes = col("dispute_count")
        alerts = (
            self.counts.read(stale_months)
            .where(
                (disputes >= self.min_disputes) & (disputes > charges * self.max_rate)
            )
            .withColumn("chargeback_rate", ratio(disputes, charges))
        )
        self.alerts.replace_months(
            stale_months,
            alerts,
            {"counts": self.counts.parts, "thresholds": thresholds},
        )

    def _per_period(self, new_rows: DataFrame, previous_rows: DataFrame) -> DataFrame:
        """Return a batch's count deltas per period. A dispute is counted once both it and its transaction arrive."""
        weekly_counts = [
            new_rows.where("is_charge")
            .groupBy("merchant_id", "week")
            .agg(count("*").alias("charges")),
            _disputes_by_merchant(new_rows, new_rows.union(previous_rows)),
            _disputes_by_merchant(previous_rows, new_rows),
        ]
        period_start_expr = f"explode(sequence(date_sub(week, {7 * (self.WEEKS - 1)}), week, INTERVAL 7 DAYS)) AS period_start"
        return (
            union_all(weekly_counts)
            .where("merchant_id IS NOT NULL")
            .selectExpr("*", period_start_expr)
            .groupBy(*self.KEY)
            .agg(
                total("charges", "bigint").alias("charge_count"),
                total("disputes", "bigint").alias("dispute_count"),
            )
        )


def _disputes_by_merchant(
    dispute_source: DataFrame, transaction_source: DataFrame
) -> DataFrame:
    disputes = dispute_source.where(f"source_table = '{DISPUTES.name}'")
    transactions = transaction_source.where(f"source_table = '{TRANSACTIONS.name}'")
    key_filter = KeyFilter(disputes.select("transaction_id"))
    merchant_lookup = key_filter.roughly(
        transactions.selectExpr("row_id AS transaction_id", "merchant_id")
    )
    weekly_counts = disputes.groupBy("transaction_id", "week").agg(
        count("*").alias("disputes")
    )
    return weekly_counts.join(merchant_lookup, "transaction_id").drop("transaction_id")
