"""Fact, dimension and metric definitions shared by all metric queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, trunc, when, zeroifnull

from tillbook.functions.accounting import is_charge, is_refund, is_sale
from tillbook.functions.money import AMOUNT_TYPE, USD, ratio


class UnknownName(ValueError):
    """Raised when a query references a metric or dimension that is undefined or not applicable."""


@dataclass(frozen=True)
class Fact:
    """A fact table that measures aggregate over, with its time column and the entities it can join to.

    All `models` contain the same rows. Later ones have more columns and are more expensive to build.
    """

    models: tuple[str, ...]
    time: str
    entities: tuple[str, ...]


# A ledger entry is a transaction row with extra columns, so measures on both are computed in a single pass.
TRANSACTIONS = Fact(
    ("valued_transactions", "earnings", "entries"),
    "created_at",
    ("transaction", "merchant"),
)
DISPUTES = Fact(("claims",), "opened_at", ("dispute", "transaction", "merchant"))


@dataclass(frozen=True)
class Dimension:
    """A column of an entity to group or filter by."""

    entity: str
    column: str
    is_time: bool = False
    grain: str = "day"

    def value(self) -> Column:
        if not self.is_time:
            return col(self.column)
        return (
            to_date(self.column)
            if self.grain == "day"
            else trunc(self.column, self.grain)
        )


# Resolves to the time column of each metric's fact. Like any time dimension it takes a grain: `metric_time__month`.
METRIC_TIME = "metric_time"
GRAINS = ("day", "week", "month", "quarter", "year")

DIMENSIONS = {
    "transaction": Dimension("transaction", "transaction_id"),
    "merchant": Dimension("transaction", "merchant_id"),
    "processor": Dimension("transaction", "processor_id"),
    "dispute": Dimension("dispute", "dispute_id"),
    "transaction__transaction_date": Dimension(
        "transaction", "created_at", is_time=True
    ),
    "transaction__transaction_type": Dimension("transaction", "transaction_type"),
    "transaction__transaction_status": Dimension("transaction", "transaction_status"),
    "transaction__txn_currency": Dimension("transaction", "txn_currency"),
    "transaction__ledger_entry_date": Dimension(
        "transaction", "created_at", is_time=True
    ),
    "transaction__revenue_category": Dimension("transaction", "revenue_category"),
    "dispute__opened_date": Dimension("dispute", "opened_at", is_time=True),
    "dispute__dispute_status": Dimension("dispute", "status"),
    "merchant__merchant_name": Dimension("merchant", "merchant_name"),
    "merchant__category": Dimension("merchant", "category"),
    "merchant__country": Dimension("merchant", "country"),
    "merchant__status": Dimension("merchant", "status"),
    "merchant__signup_date": Dimension("merchant", "signup_date", is_time=True),
}


@dataclass(frozen=True)
class Measure:
    """The sum of `column` over the fact rows matching `where`, or their row count if `column` is `None`.

    The result is null, not zero, if no row contributes.
    """

    description: str
    fact: Fact
    column: str | None
    dtype: str = USD
    where: Callable[[], Column] | None = None

    def total(self) -> Column:
        value = col(self.column) if self.column else lit(1)
        return F.sum(when(self.where(), value) if self.where else value)


@dataclass(frozen=True)
class DerivedMetric:
    """A formula over other metrics, evaluated after aggregation."""

    description: str
    inputs: tuple[str, ...]
    formula: Callable[..., Column]


METRICS: dict[str, Measure | DerivedMetric] = {
    "gross_amount_usd": Measure(
        "Gross amount of all transactions", TRANSACTIONS, "gross_amount_usd"
    ),
    "fee_amount_usd": Measure(
        "Fees on all transactions", TRANSACTIONS, "fee_amount_usd"
    ),
    "net_amount_usd": Measure(
        "Gross less fees, where the fee is known", TRANSACTIONS, "net_amount_usd"
    ),
    "transaction_count": Measure(
        "Transactions of any kind", TRANSACTIONS, None, "bigint"
    ),
    "gmv": Measure(
        "Charges that went through", TRANSACTIONS, "gross_amount_usd", where=is_sale
    ),
    "refunds_usd": Measure(
        "Money given back, negative", TRANSACTIONS, "gross_amount_usd", where=is_refund
    ),
    "processor_cost_usd": Measure(
        "Fees paid on GMV", TRANSACTIONS, "fee_amount_usd", where=is_sale
    ),
    "charge_count": Measure(
        "Attempts to charge, failed ones too", TRANSACTIONS, None, "bigint", is_charge
    ),
    "bad_debt_writeoff_usd": Measure(
        "Disputes lost after payout", TRANSACTIONS, "bad_debt_writeoff_usd"
    ),
    "fx_gain_loss_usd": Measure(
        "USD settled above USD booked", TRANSACTIONS, "fx_gain_loss_usd", AMOUNT_TYPE
    ),
    "dispute_count": Measure("Disputes opened", DISPUTES, None, "bigint"),
    "dispute_amount": Measure(
        "Claims at face value, whatever their currency",
        DISPUTES,
        "dispute_amount",
        AMOUNT_TYPE,
    ),
    "dispute_amount_usd": Measure(
        "Claims at the rate of their transaction", DISPUTES, "dispute_amount_usd"
    ),
    "net_revenue": DerivedMetric(
        "GMV less refunds and bad debt; null without GMV",
        ("gmv", "refunds_usd", "bad_debt_writeoff_usd"),
        lambda gmv, refunds, bad_debt: (
            gmv + zeroifnull(refunds) - zeroifnull(bad_debt)
        ).cast(USD),
    ),
    "gross_profit_usd": DerivedMetric(
        "Net revenue after processors' fees",
        ("net_revenue", "processor_cost_usd"),
        lambda revenue, cost: (revenue - zeroifnull(cost)).cast(USD),
    ),
    "take_rate": DerivedMetric(
        "Share of GMV that processors keep", ("processor_cost_usd", "gmv"), ratio
    ),
    "contribution_margin_pct": DerivedMetric(
        "Share of net revenue left as gross profit",
        ("gross_profit_usd", "net_revenue"),
        ratio,
    ),
    "chargeback_rate": DerivedMetric(
        "Disputes opened per attempt to charge",
        ("dispute_count", "charge_count"),
        lambda disputes, charges: ratio(zeroifnull(disputes), charges),
    ),
}


def find_metric(name: str) -> Measure | DerivedMetric:
    if name not in METRICS:
        raise UnknownName(f"Unknown metric {name!r}. Known: {', '.join(METRICS)}")
    return METRICS[name]


def find_dimension(name: str, fact: Fact) -> Dimension:
    """Resolve a dimension name for `fact`, applying its grain suffix if present."""
    base_name, _, grain = name.rpartition("__")
    if grain not in GRAINS:
        base_name, grain = name, None
    known_dimensions = {
        METRIC_TIME: Dimension(fact.entities[0], fact.time, is_time=True),
        **DIMENSIONS,
    }
    dimension = known_dimensions.get(base_name)
    if dimension is None or (grain and not dimension.is_time):
        raise UnknownName(
            f"Unknown dimension {name!r}. Known: {', '.join(known_dimensions)}"
        )
    if dimension.entity not in fact.entities:
        raise UnknownName(f"{name!r} does not apply to metrics of a {fact.entities[0]}")
    return replace(dimension, grain=grain) if grain else dimension
