"""Match settlement legs to transactions across the two streams."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillbook.functions.dates import epoch_seconds
from tillbook.operators.joins import lookup_join, union_all
from tillbook.sources.schemas import SETTLEMENTS, TRANSACTIONS, Source
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.first_loads import CarryOverJob


class SettlementMatching(CarryOverJob):
    """Matches settlement legs to their transactions, excluding transactions first loaded as failed.

    A leg must settle within `match_window` after its transaction. A row loaded more than `allowed_lateness`
    after its event time is reported as late and never matched. Matches are emitted immediately; an
    unmatched transaction or leg is emitted once the other feed's load time has advanced too far for a
    match to arrive. Only unexpired rows remain pending.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        match_window: timedelta = timedelta(days=14),
        allowed_lateness: timedelta = timedelta(days=7),
    ):
        super().__init__(warehouse, "settlement_matches")
        self.within = int(match_window.total_seconds())
        self.late_after = int(allowed_lateness.total_seconds())

    def columns(self) -> Mapping[Source, Sequence[str]]:
        return {
            TRANSACTIONS: [
                "created_at AS happened_at",
                "status = 'failed' AS has_failed",
            ],
            SETTLEMENTS: ["settled_at AS happened_at", "transaction_id AS pays"],
        }

    def admit(self, df: DataFrame) -> DataFrame:
        is_leg = f"source_table = '{SETTLEMENTS.name}'"
        return df.where("has_failed IS NOT TRUE").select(
            expr(f"if({is_leg}, pays, row_id) AS transaction_id"),
            expr(f"if({is_leg}, row_id, NULL) AS settlement_id"),
            epoch_seconds("happened_at").alias("second"),
            expr(
                f"loaded_at - happened_at > INTERVAL {self.late_after} SECONDS AS is_late"
            ),
            lit(False).alias("is_paid"),
        )

    def judge(self, candidates: DataFrame, load_times: Mapping[str, int]) -> DataFrame:
        transactions = candidates.where("settlement_id IS NULL")
        legs = self._judge_legs(
            candidates.where("settlement_id IS NOT NULL"),
            transactions,
            load_times[TRANSACTIONS.name],
        )
        classified = union_all(
            [
                legs,
                self._judge_transactions(
                    transactions, legs, load_times[SETTLEMENTS.name]
                ),
            ]
        )
        return classified.selectExpr("*", "outcome IS NOT NULL AS is_final")

    def report(self, finalized: DataFrame) -> DataFrame:
        return finalized.select(
            "transaction_id", "settlement_id", "outcome", "lag_seconds"
        )

    def _judge_legs(
        self, legs: DataFrame, transactions: DataFrame, transaction_load_time: int
    ) -> DataFrame:
        on_time_transactions = transactions.where("NOT is_late").selectExpr(
            "transaction_id", "second AS created"
        )
        outcome_expr = f"""
            CASE
                WHEN is_late THEN 'late_leg'
                WHEN second - created BETWEEN 0 AND {self.within} THEN 'matched'
                WHEN second < {transaction_load_time - self.late_after} THEN 'no_transaction'
            END AS outcome"""
        lag_expr = (
            "if(outcome = 'matched', bigint(second - created), NULL) AS lag_seconds"
        )
        return (
            lookup_join(
                legs,
                on_time_transactions,
                ["transaction_id"],
                "left",
                spread_by="settlement_id",
            )
            .selectExpr("*", outcome_expr)
            .selectExpr(*legs.columns, "outcome", lag_expr)
        )

    def _judge_transactions(
        self, transactions: DataFrame, legs: DataFrame, settlement_load_time: int
    ) -> DataFrame:
        """Classify transactions. Paid ones stay pending for further legs, then expire without emitting a row."""
        match_counts = (
            legs.where("outcome = 'matched'").groupBy("transaction_id").count()
        )
        is_expired = f"second < {settlement_load_time - self.late_after - self.within}"
        outcome_expr = f"CASE WHEN is_late THEN 'late_transaction' WHEN {is_expired} THEN 'no_settlement' END AS outcome"
        return (
            transactions.join(match_counts, "transaction_id", "left")
            .withColumn("is_paid", expr("is_paid OR count IS NOT NULL"))
            .where(f"NOT (is_paid AND {is_expired})")
            .selectExpr(*transactions.columns, outcome_expr)
        )
