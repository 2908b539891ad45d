"""Tests that compare job output on a small dataset with hand-calculated results.

In March, m1 makes four charges of 100 with a fee of 3. One is paid out, one is paid out and then lost in a
dispute, one fails, and one is in euros, whose rate is later corrected from 1.1 to 1.2. In April, m1 refunds
50 euros on a day without a rate, and m2 makes a charge of 200 that is never paid out and is disputed for 250 in May.
One transaction references an unknown processor, and one settlement leg has no matching transaction.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import (
    dispute,
    settlement_leg,
    merchant,
    processor,
    rate,
    transaction,
    write_tables,
)
from tillbook.plans.catalog import JOBS
from tillbook.sources import schemas

APRIL = {"created_at": "2026-04-02 12:00", "loaded_at": "2026-04-03 04:00"}
PAID_IN_APRIL = {
    "settled_at": "2026-04-04 09:00",
    "payout_id": "payout-2",
    "loaded_at": "2026-04-05 04:00",
}
REFUND = {
    "transaction_type": "refund",
    "status": "refunded",
    "gross_amount_cents": -5_000,
    "fee_amount_cents": -100,
}
M2 = merchant(
    "m2",
    category="Games",
    signup_date="2026-03-10",
    source_last_modified="2026-03-10 08:00",
)
SUSPENDED_M2 = M2 | {
    "status": "suspended",
    "merchant_email": " OWNER@m1.example",
    "source_last_modified": "2026-04-01",
}

EXAMPLE_TABLES = {
    schemas.TRANSACTIONS: [
        *map(transaction, ["paid", "paid", "lost"]),
        transaction("euro", currency="EUR"),
        transaction("failed", status="failed"),
        transaction(
            "held",
            merchant_id="m2",
            gross_amount_cents=20_000,
            fee_amount_cents=600,
            **APRIL,
        ),
        transaction("refund", currency="EUR", **REFUND, **APRIL),
        transaction("stray", merchant_id="m9", processor_id="p9", status="pending"),
    ],
    schemas.SETTLEMENTS: [
        settlement_leg("s1", "paid"),
        settlement_leg("s2", "lost"),
        settlement_leg(
            "s3", "euro", settled_amount_cents=12_000, fx_rate_applied="1.2"
        ),
        settlement_leg(
            "s4",
            "refund",
            settled_amount_cents=-4_000,
            settlement_currency="EUR",
            **PAID_IN_APRIL,
        ),
        settlement_leg("s5", "nowhere", settled_amount_cents=1_000, **PAID_IN_APRIL),
    ],
    schemas.DISPUTES: [
        dispute(
            "d1",
            "lost",
            status="lost",
            resolved_at="2026-04-09 10:00",
            loaded_at="2026-04-10 04:00",
        ),
        dispute(
            "d2",
            "held",
            amount_cents=25_000,
            opened_at="2026-05-10 10:00",
            loaded_at="2026-05-11 04:00",
        ),
    ],
    schemas.FX_RATES: [
        rate("EUR", "2026-03-02", "1.1"),
        rate("EUR", "2026-03-02", "1.2", "2026-11-01"),
        rate("EUR", "2026-03-04", "1.25"),
    ],
    schemas.PROCESSORS: [processor("p1")],
    schemas.MERCHANTS: [merchant("m1"), SUSPENDED_M2],
    schemas.MERCHANT_EXTRACTS: [
        *(row | {"extracted_at": "2026-03-15"} for row in (merchant("m1"), M2)),
        *(
            row | {"extracted_at": "2026-04-15"}
            for row in (merchant("m1"), SUSPENDED_M2)
        ),
    ],
}


def collect_as_strings(df) -> list[list[str]]:
    def format_value(value) -> str:
        if isinstance(value, (float, Decimal)):
            return f"{round(float(value), 4) + 0:.10g}"
        return "-" if value is None else str(value)

    return sorted([format_value(value) for value in row] for row in df.collect())


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("book"), EXAMPLE_TABLES)


def test_time_spine_is_complete_with_equal_totals_at_every_grain(spark, book):
    totals = JOBS["metric_query_on_spine"](spark, book).selectExpr(
        "grain", "1 AS one", "gmv", "dispute_count"
    )
    row_counts = {"day": 364, "week": 2 * 53, "month": 2 * 12, "quarter": 4}
    assert collect_as_strings(totals.groupBy("grain").sum()) == sorted(
        [grain, str(n), "520", "2"] for grain, n in row_counts.items()
    )


def test_metric_query_on_spine_includes_empty_periods(spark, book):
    request = {
        "metrics": ["net_revenue"],
        "group_by": ["metric_time__month"],
        "on_spine": True,
    }
    result = JOBS["metric_query_by_name"](
        spark, book, start=date(2026, 2, 9), end=date(2026, 3, 9), **request
    )
    assert collect_as_strings(result) == [["2026-02-01", "0"], ["2026-03-01", "223"]]
    with pytest.raises(ValueError, match="needs a start"):
        JOBS["metric_query_by_name"](spark, book, **request)


def test_recent_losses_are_projected_with_historical_development_factors(
    spark, tmp_path
):
    # October's losses doubled in their second month, so December's are projected to double too.
    months = {"a": (10, 10), "b": (10, 11), "c": (12, 12)}
    tables = {
        schemas.TRANSACTIONS: [
            transaction(txn_id, created_at=f"2026-{charge_month}-01")
            for txn_id, (charge_month, _) in months.items()
        ],
        schemas.SETTLEMENTS: [settlement_leg(txn_id, txn_id) for txn_id in months],
        schemas.DISPUTES: [
            dispute(txn_id, txn_id, status="lost", resolved_at=f"2026-{loss_month}-20")
            for txn_id, (_, loss_month) in months.items()
        ],
        schemas.PROCESSORS: [processor("p1")],
    }
    allowance = JOBS["bad_debt_allowance"](spark, write_tables(tmp_path, tables))
    assert collect_as_strings(allowance) == [
        ["2026-10-01", "194", "1", "194"],
        ["2026-12-01", "97", "2", "194"],
    ]
