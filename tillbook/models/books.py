"""The model dependency graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook import policy
from tillbook.concurrency import map_concurrently
from tillbook.models import dimensions, disputes, ledger, marts, staging, transactions
from tillbook.models.merchant_history import build_merchant_history
from tillbook.operators.key_filter import KeyFilter
from tillbook.sources.raw import RawTables, has_source
from tillbook.sources.run_log import RunLog
from tillbook.sources.schemas import (
    DISPUTES,
    FX_RATES,
    MERCHANT_EXTRACTS,
    MERCHANTS,
    PROCESSORS,
    SETTLEMENTS,
    TRANSACTIONS,
    Source,
)
from tillbook.sources.scratch import saved_meanwhile
from tillbook.sources.warehouse import StoredTable, Warehouse

# Models with the same rows as `entries` and a subset of its columns.
_ENTRY_UPSTREAM_MODELS = (
    "transactions",
    "valued_transactions",
    "matched_transactions",
    "earnings",
)
# Models aggregated above the transaction grain.
_AGGREGATE_MODELS = (
    "monthly_net_revenue",
    "mart_revenue_monthly",
    "mart_merchant_metrics",
)
# Models that depend on the settings, so a stored copy may not match the current ones.
_POLICY_DEPENDENT_MODELS = ("dim_date", "mart_merchant_metrics")


class Books:
    """All models derived from one set of raw tables, each a lazy DataFrame built on first access.

    `using` overrides any model with a stored or modified copy, which downstream models then build on.
    Spark prunes the columns and lookups that a consumer of a wide model does not use.
    """

    def __init__(self, raw: RawTables, settings: policy.Settings = policy.Settings()):
        self.raw = raw
        self.settings = settings
        self._given: dict[str, DataFrame] = {}
        self._scopes: tuple[KeyFilter, ...] = ()
        self._stored_entries: StoredTable | None = None
        self._candidate_legs: Callable[[], DataFrame] | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        settings: policy.Settings = policy.Settings(),
    ) -> Books:
        """Load from the raw tables in `folder`, falling back to the tables written there by a daily close."""
        books = cls(RawTables.read(spark, folder), settings)
        if has_source(spark, folder, TRANSACTIONS):
            return books
        warehouse = Warehouse(spark, folder)
        versions = RunLog(warehouse).table_versions()
        tables = {
            name: warehouse.table(name, version=versions[name])
            for name in versions.keys() - _POLICY_DEPENDENT_MODELS
        }
        books = books.using(**{name: table.read() for name, table in tables.items()})
        books._stored_entries = tables.get("entries")
        return books

    @property
    def spark(self) -> SparkSession:
        return self.stg_processors.sparkSession

    def model(self, name: str) -> DataFrame:
        """Return the model with the given name."""
        return getattr(self, self._known(name))

    def using(self, **models: DataFrame) -> Books:
        """Return a copy with the named models overridden. Overriding `entries` avoids rejoining transactions."""
        books = self._rebuilt(self.raw, self._given | models)
        if "entries" not in models:
            return books
        return books.using(
            **{
                name: books.entries.selectExpr(books.model(name).columns)
                for name in _ENTRY_UPSTREAM_MODELS
            }
        )

    def staged_in_place(self) -> Books:
        """Return books optimized for writing the two large staged feeds: rows without duplicates are not shuffled."""
        if self._scopes or self._given.keys() & {"stg_transactions", "stg_settlements"}:
            return self
        return self.using(
            stg_transactions=staging.stage_transactions(
                self.raw[TRANSACTIONS], in_place=True
            ),
            stg_settlements=staging.stage_feed(
                self.raw[SETTLEMENTS], SETTLEMENTS, in_place=True
            ),
        )

    def by_transaction(self) -> Books:
        """Return a copy with stored transactions repartitioned for joins, before USD conversion doubles the row width."""
        return self.using(
            stg_transactions=self.stg_transactions.repartition("transaction_id")
        )

    def in_months_of(self, start: date | None, end: date | None) -> Books:
        """Return books with stored entries pruned to the monthly partitions from `start` through `end`."""
        if self._stored_entries is None or not (start or end):
            return self
        return self.using(entries=self._stored_entries.read_between(start, end))

    def around(self, transaction_ids: DataFrame) -> Books:
        """Return a copy filtered to exactly the given transactions, with all of their settlement legs and disputes.

        Most other rows are filtered at scan time; semi joins remove the rest after deduplication.
        """
        key_filter = KeyFilter(
            transaction_ids.where("transaction_id IS NOT NULL").select("transaction_id")
        )

        def prefilter_source(source: Source) -> DataFrame:
            df = self.raw[source]
            if source in (SETTLEMENTS, DISPUTES):
                # Filter by primary key so that a later version referencing another transaction still takes precedence.
                return KeyFilter(key_filter.roughly(df).select(*source.key)).roughly(df)
            return key_filter.roughly(df) if source is TRANSACTIONS else df

        def get_candidate_legs() -> DataFrame:
            if "stg_settlements" in self._given:
                return key_filter.roughly(self.stg_settlements)
            return staging.stage_feed(books.raw[SETTLEMENTS], SETTLEMENTS)

        overrides = {
            name: (
                _filter_by_transactions(df, key_filter)
                if "transaction_id" in df.columns
                else df
            )
            for name, df in self._given.items()
            if name not in _AGGREGATE_MODELS
        }
        books = self._rebuilt(RawTables(prefilter_source), overrides)
        books._scopes += (key_filter,)
        books._candidate_legs = (
            None if "valued_legs" in overrides else get_candidate_legs
        )
        return books

    @cached_property
    def disputed(self) -> Books:
        """Books filtered to disputed transactions, which are a small fraction of the total."""
        disputes_df = (
            self._given["stg_disputes"]
            if "stg_disputes" in self._given
            else self.raw[DISPUTES]
        )
        return self.around(disputes_df).using(stg_disputes=self.stg_disputes)

    @contextmanager
    def saving(self, *names: str) -> Iterator[Books]:
        """Yield a copy with the named models materialized once for reuse within the `with` block."""
        with ExitStack() as stack:
            materialized = map_concurrently(
                self.spark,
                stack.enter_context,
                map(saved_meanwhile, map(self.model, names)),
            )
            yield self.using(**dict(zip(names, materialized)))

    def _rebuilt(self, raw: RawTables, overrides: dict[str, DataFrame]) -> Books:
        books = Books(raw, self.settings)
        books._given, books._scopes = overrides, self._scopes
        for name, df in overrides.items():
            setattr(books, self._known(name), df)
        return books

    @classmethod
    def _known(cls, name: str) -> str:
        if not isinstance(vars(cls).get(name), cached_property):
            raise KeyError(f"Unknown model {name!r}")
        return name

    # Staging

    @cached_property
    def stg_transactions(self) -> DataFrame:
        staged = staging.stage_transactions(self.raw[TRANSACTIONS])
        return reduce(
            lambda rows, key_filter: key_filter.refine(rows), self._scopes, staged
        )

    @cached_property
    def stg_settlements(self) -> DataFrame:
        return reduce(
            _filter_by_transactions,
            self._scopes,
            staging.stage_feed(self.raw[SETTLEMENTS], SETTLEMENTS),
        )

    @cached_property
    def stg_disputes(self) -> DataFrame:
        return reduce(
            _filter_by_transactions,
            self._scopes,
            staging.stage_feed(self.raw[DISPUTES], DISPUTES),
        )

    @cached_property
    def stg_fx_rates(self) -> DataFrame:
        return staging.stage_fx_rates(self.raw[FX_RATES])

    @cached_property
    def stg_processors(self) -> DataFrame:
        return self.raw[PROCESSORS]

    @cached_property
    def stg_merchants(self) -> DataFrame:
        return staging.stage_merchants(self.raw[MERCHANTS])

    @cached_property
    def stg_merchant_extracts(self) -> DataFrame:
        return staging.stage_merchants(self.raw[MERCHANT_EXTRACTS])

    # Intermediate models. From `transactions` to `entries`, each adds columns to the previous one.

    @cached_property
    def transactions(self) -> DataFrame:
        return transactions.filter_listed_transactions(
            self.stg_transactions, self.stg_processors
        )

    @cached_property
    def valued_transactions(self) -> DataFrame:
        return transactions.convert_transactions_to_usd(
            self.transactions, self.stg_fx_rates
        )

    @cached_property
    def matched_transactions(self) -> DataFrame:
        if self._candidate_legs is None:
            return transactions.with_leg_totals(
                self.valued_transactions, self.valued_legs
            )
        # The join already drops legs of other transactions, so no semi join is needed first.
        legs = transactions.convert_legs_to_usd(
            self._candidate_legs(), self.stg_fx_rates
        )
        return transactions.with_leg_totals(self.valued_transactions, legs)

    @cached_property
    def entries(self) -> DataFrame:
        return ledger.build_ledger_entries(
            self.matched_transactions, self.dispute_standing
        )

    @cached_property
    def earnings(self) -> DataFrame:
        return ledger.with_write_offs(
            self.valued_transactions, self.disputed.valued_legs, self.dispute_standing
        )

    @cached_property
    def valued_legs(self) -> DataFrame:
        return transactions.convert_legs_to_usd(self.stg_settlements, self.stg_fx_rates)

    @cached_property
    def dispute_standing(self) -> DataFrame:
        return disputes.dispute_standing(self.stg_disputes)

    @cached_property
    def claims(self) -> DataFrame:
        return disputes.build_valued_claims(self.stg_disputes, self.disputed.entries)

    @cached_property
    def monthly_net_revenue(self) -> DataFrame:
        return marts.monthly_net_revenue(self.earnings)

    # Published tables

    @cached_property
    def merchant_snapshot(self) -> DataFrame:
        return build_merchant_history(self.stg_merchant_extracts)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return self.stg_merchants.drop("source_last_modified")

    @cached_property
    def dim_processor(self) -> DataFrame:
        return self.stg_processors

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(
            self.spark, self.settings.calendar_start, self.settings.calendar_end
        )

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return transactions.build_transaction_facts(self.matched_transactions)

    @cached_property
    def fct_disputes(self) -> DataFrame:
        return disputes.build_dispute_facts(self.claims)

    @cached_property
    def fct_ledger_entries(self) -> DataFrame:
        return ledger.build_ledger_view(self.entries)

    @cached_property
    def mart_revenue_monthly(self) -> DataFrame:
        return marts.build_monthly_revenue(
            self.entries, self.stg_disputes, are_stored="entries" in self._given
        )

    @cached_property
    def mart_merchant_metrics(self) -> DataFrame:
        return marts.build_merchant_lifetime_metrics(
            self.dim_merchant, self.monthly_net_revenue, self.settings.assumed_cac_usd
        )


def _filter_by_transactions(rows: DataFrame, transactions: KeyFilter) -> DataFrame:
    """Return the rows that belong to the given transactions."""
    id_columns = [
        name for name in (*SETTLEMENTS.key, *DISPUTES.key) if name in rows.columns
    ]
    return transactions.exactly(rows, spread_by=id_columns[0] if id_columns else None)
