"""Detect bursts of failed charges per merchant."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor

from tillbook.functions.dates import epoch_seconds
from tillbook.sources.schemas import TRANSACTIONS, Source
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.first_loads import CarryOverJob


class FailedChargeBursts(CarryOverJob):
    """Sessionizes failed charges into bursts, which indicate card testing or an outage.

    A burst continues while attempts are less than `gap` apart, and is reported if it has at least `min_attempts`.
    Attempts loaded more than `allowed_lateness` after their event time are ignored.

    Attempts in the same time bucket of length `gap` always share a burst, so they are pre-aggregated per bucket.
    This limits skew: a merchant under attack has one row per bucket rather than one per attempt.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        gap: timedelta = timedelta(minutes=5),
        min_attempts: int = 5,
        allowed_lateness: timedelta = timedelta(days=7),
    ):
        super().__init__(warehouse, "failed_charge_bursts")
        self.gap = int(gap.total_seconds())
        self.min_attempts = min_attempts
        self.late_after = int(allowed_lateness.total_seconds())

    def columns(self) -> Mapping[Source, Sequence[str]]:
        # Keep all transaction ids for deduplication, since any transaction may later be restated as failed.
        is_attempt = f"""
            transaction_type = 'charge' AND status = 'failed' AND merchant_id IS NOT NULL
            AND loaded_at - created_at <= INTERVAL {self.late_after} SECONDS"""
        return {
            TRANSACTIONS: [
                f"if({is_attempt}, struct(merchant_id, processor_id, created_at), NULL) AS attempt"
            ]
        }

    def admit(self, df: DataFrame) -> DataFrame:
        return (
            df.where("attempt IS NOT NULL")
            .select("attempt.*")
            .groupBy(
                "merchant_id",
                "processor_id",
                floor(epoch_seconds("created_at") / self.gap).alias("slot"),
            )
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("attempts"),
            )
            .drop("slot")
        )

    def judge(self, candidates: DataFrame, load_times: Mapping[str, int]) -> DataFrame:
        window = Window.partitionBy("merchant_id").orderBy("first_at")
        running_gap_count = expr(
            f"count_if(first_at - reached >= INTERVAL {self.gap} SECONDS)"
        ).over(window)
        burst_end = F.max(epoch_seconds("last_at")).over(
            Window.partitionBy("merchant_id", "burst_no")
        )
        watermark = load_times[TRANSACTIONS.name] - self.late_after
        return (
            candidates.withColumn(
                "reached",
                F.max("last_at").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn("burst_no", running_gap_count)
            .withColumn("is_final", burst_end + self.gap <= watermark)
        )

    def report(self, finalized: DataFrame) -> DataFrame:
        return (
            finalized.groupBy("merchant_id", "burst_no")
            .agg(
                F.min("first_at").alias("started_at"),
                F.max("last_at").alias("ended_at"),
                F.sum("attempts").alias("attempt_count"),
                count_distinct("processor_id").alias("processor_count"),
            )
            .where(col("attempt_count") >= self.min_attempts)
            .drop("burst_no")
        )
