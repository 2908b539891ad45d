"""Streaming jobs that update the batch tables: raw tables, merchant history, ledger and daily volume."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from tillbook.functions.accounting import is_charge, is_refund, is_sale
from tillbook.functions.money import cents_to_usd, total
from tillbook.incremental.ledger import merge_entries
from tillbook.incremental.touched import Increment
from tillbook.ingest.loading import AUDIT_TABLE, load_export_files
from tillbook.models.books import Books
from tillbook.models.fx import with_booking_rate
from tillbook.models.merchant_history import (
    HISTORY_TABLE,
    apply_extracts,
    get_extract_times,
)
from tillbook.models.publishing import LEDGER, get_model_table
from tillbook.models.staging import stage_merchants
from tillbook.models.transactions import with_is_listed
from tillbook.operators.key_filter import KeyFilter
from tillbook.operators.merge import add_to_totals
from tillbook.operators.versions import get_latest_rows
from tillbook.sources.files import read_folders
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import (
    DISPUTES,
    LANDING_LINES,
    MERCHANT_EXTRACTS,
    SETTLEMENTS,
    TRANSACTIONS,
    Source,
)
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import StreamJob
from tillbook.streaming.memory import BatchStateStore


class FileIngest(StreamJob):
    """Ingests a stream of landing lines in which each file arrives complete. The result is the file audit table."""

    clock = "received_at"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "file_ingest")

    def select(self, streams: RawTables) -> DataFrame:
        return streams[LANDING_LINES]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        load_export_files(self.warehouse, batch)

    def result(self) -> DataFrame:
        return self.warehouse.append_only(AUDIT_TABLE).read().drop("line_check")


class MerchantHistory(StreamJob):
    """Updates merchant history from a stream of full extracts, oldest first. Out-of-order extracts are rejected."""

    clock = "extracted_at"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, HISTORY_TABLE)
        self.history = warehouse.table(HISTORY_TABLE)

    def select(self, streams: RawTables) -> DataFrame:
        return stage_merchants(streams[MERCHANT_EXTRACTS])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.has_applied(self.history, batch_id):
            apply_extracts(
                self.history, batch, get_extract_times(batch), self.progress(batch_id)
            )

    def result(self) -> DataFrame:
        return self.history.read()


class LedgerUpsert(StreamJob):
    """Upserts one of `FEEDS` into the ledger. Each feed has its own job, and rows may arrive in any order.

    All rows are retained, and the transactions affected by a batch are recomputed from everything the
    three jobs have received, so a settlement leg can arrive arbitrarily long before its transaction.
    FX rates and processors are reloaded from `lookup_dir` for each batch.
    """

    # Backlogs are processed in this order, so only the few disputed transactions are computed twice.
    FEEDS = (SETTLEMENTS, TRANSACTIONS, DISPUTES)
    _one_writer = Lock()

    def __init__(self, warehouse: Warehouse, lookup_dir: str, feed: Source):
        super().__init__(warehouse, f"ledger/{feed.name}")
        self.lookup_dir = lookup_dir
        self.feed = feed
        shared_state = Warehouse(self.spark, f"{warehouse.path}/streams/ledger")
        self.received = {
            source: BatchStateStore(shared_state.append_only(source.name), source.key)
            for source in self.FEEDS
        }

    def select(self, streams: RawTables) -> DataFrame:
        return streams[self.feed]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        store = self.received[self.feed]
        with self._one_writer:
            new_rows = store.append(batch_id, batch)
            ledger = get_model_table(self.warehouse, LEDGER)
            if (
                self.has_applied(ledger, batch_id)
                or self.received[TRANSACTIONS].is_empty
            ):
                return
            received = {source: self._all_received(source) for source in self.FEEDS}
            raw_tables = RawTables.read(self.spark, self.lookup_dir).replacing(received)
            increment = Increment(
                raw_tables.replacing({self.feed: store.read(before=batch_id)}),
                {self.feed: new_rows},
            )
            merge_entries(ledger, Books(raw_tables), increment, self.progress(batch_id))

    def result(self) -> DataFrame:
        return get_model_table(self.warehouse, LEDGER).read()

    def _all_received(self, source: Source) -> DataFrame:
        store = self.received[source]
        return (
            read_folders(self.spark, [], source.ddl) if store.is_empty else store.read()
        )


class DailyVolume(StreamJob):
    """Maintains GMV, refunds and fees per merchant and day from a stream of transactions in any order.

    For each transaction in a batch, the previous version is retracted from the totals and the current
    version is added. No other rows are re-aggregated, regardless of merchant size. Each version is stored
    with the FX rate read from `lookup_dir` on arrival, so a retraction exactly cancels the original amount.
    """

    KEY = ("merchant_id", "transaction_date")

    def __init__(self, warehouse: Warehouse, lookup_dir: str):
        super().__init__(warehouse, "daily_volume")
        self.lookup_dir = lookup_dir
        self.totals = warehouse.table(self.name, "transaction_date")
        self.received = BatchStateStore(
            self.state.append_only("received"), TRANSACTIONS.key
        )

    def select(self, streams: RawTables) -> DataFrame:
        return streams[TRANSACTIONS]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.has_applied(self.totals, batch_id):
            return
        books = Books(RawTables.read(self.spark, self.lookup_dir))
        with_listed_flag = with_is_listed(batch, books.stg_processors)
        with_rates = with_booking_rate(
            with_listed_flag, books.stg_fx_rates, "currency", "created_at"
        )
        new_rows = self.received.append(
            batch_id, with_rates.withColumn("batch_id", lit(batch_id))
        )
        key_filter = KeyFilter(new_rows.select(*TRANSACTIONS.key))
        previous = key_filter.refine(
            _get_latest_versions(
                key_filter.roughly(self.received.read(before=batch_id))
            )
        )
        deltas = (
            _to_signed_amounts(_get_latest_versions(previous.unionByName(new_rows)), 1)
            .unionByName(_to_signed_amounts(previous, -1))
            .groupBy(*self.KEY)
            .agg(
                total("gross", where=is_sale()).alias("gmv"),
                total("gross", where=is_refund()).alias("refunds_usd"),
                total("fee", where=is_sale()).alias("processor_cost_usd"),
                total("one", "bigint", where=is_charge()).alias("charge_count"),
                total("one", "bigint").alias("transaction_count"),
            )
        )
        add_to_totals(
            self.totals,
            deltas,
            self.KEY,
            self.progress(batch_id),
            keep="transaction_count > 0",
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("transaction_count")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest loaded version of each transaction, breaking ties by the highest batch id."""
    return get_latest_rows(versions, TRANSACTIONS.key, by=("loaded_at", "batch_id"))


def _to_signed_amounts(versions: DataFrame, sign: int) -> DataFrame:
    return versions.where("is_listed").select(
        "merchant_id",
        to_date("created_at").alias("transaction_date"),
        "transaction_type",
        col("status").alias("transaction_status"),
        cents_to_usd(f"{sign} * gross_amount_cents").alias("gross"),
        cents_to_usd(f"{sign} * fee_amount_cents").alias("fee"),
        lit(sign).alias("one"),
    )
