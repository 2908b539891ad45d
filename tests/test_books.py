"""Test the models on a small set of payments with hand-calculated expected values."""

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
    values,
    write_tables,
)
from tillbook.metrics import UnknownName, query_metrics
from tillbook.metrics.definitions import DIMENSIONS, METRICS
from tillbook.models.books import Books
from tillbook.plans import finance, metrics, tables
from tillbook.sources import schemas

MARCH, APRIL, MAY = (date(2026, month, 1) for month in (3, 4, 5))

PAYMENTS = {
    schemas.TRANSACTIONS: [
        transaction("plain", fee_amount_cents=None),
        transaction("plain", loaded_at="2026-03-04 04:00"),
        transaction("plain", loaded_at="2026-03-04 04:00"),
        transaction("lost", gross_amount_cents=49_900, fee_amount_cents=1_467),
        transaction("held"),
        transaction("failed", status="failed"),
        transaction(
            "refund",
            transaction_type="refund",
            gross_amount_cents=-2_000,
            fee_amount_cents=-60,
        ),
        transaction("foreign", merchant_id="m2", currency="GBP"),
        transaction(
            "no-rate", merchant_id="m2", currency="GBP", created_at="2026-04-09 12:00"
        ),
        transaction("unlisted", processor_id="gone"),
    ],
    schemas.SETTLEMENTS: [
        settlement_leg("s1", "plain"),
        settlement_leg("s2", "lost", settled_amount_cents=48_433),
        settlement_leg(
            "s3", "foreign", settled_amount_cents=6_000, settlement_currency="EUR"
        ),
        settlement_leg(
            "s4",
            "foreign",
            settled_amount_cents=5_000,
            settlement_currency="EUR",
            settled_at="2026-03-05 09:00",
        ),
    ],
    schemas.DISPUTES: [
        dispute("d1", "lost", status="won"),
        dispute("d2", "lost", status="lost", resolved_at="2026-03-20 01:00"),
        dispute("d3", "held", opened_at="2026-05-02 10:00"),
    ],
    schemas.FX_RATES: [
        rate("GBP", "2026-03-02", "1.3"),
        rate("GBP", "2026-03-02", "1.25", "2026-06-01"),
        rate("EUR", "2026-03-04", "1.1"),
        rate("EUR", "2026-03-05", "1.1001"),
    ],
    schemas.PROCESSORS: [processor("p1")],
    schemas.MERCHANTS: [
        merchant("m1"),
        merchant("m2", country="GB", category=None),
        merchant("idle"),
    ],
    schemas.MERCHANT_EXTRACTS: [merchant("m1", extracted_at="2026-02-01")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("payments"), PAYMENTS)


@pytest.fixture(scope="module")
def books(spark, folder):
    return Books.read(spark, folder)


def test_ledger_entry_categories_and_amounts(books):
    columns = (
        "transaction_id",
        "revenue_category",
        "settled_amount_usd",
        "fx_gain_loss_usd",
        "bad_debt_writeoff_usd",
    )
    assert values(books.fct_ledger_entries, *columns) == [
        ("failed", "unrecognized", None, 0, 0),
        ("foreign", "gross_revenue", Decimal("121.005"), Decimal("-0.25"), 0),
        ("held", "pending_dispute_hold", None, 0, 0),
        ("lost", "bad_debt_writeoff", Decimal("484.33"), 0, Decimal("484.33")),
        ("no-rate", "unrecognized", None, 0, 0),
        ("plain", "gross_revenue", 97, 0, 0),
        ("refund", "revenue_reversal", None, 0, 0),
    ]


def test_revenue_mart_excludes_dispute_only_months(books):
    columns = (
        "gmv",
        "net_revenue_usd",
        "take_rate",
        "contribution_margin_pct",
        "chargeback_rate",
    )
    assert values(
        books.mart_revenue_monthly, "merchant_id", "period_month", *columns
    ) == [
        (
            "m1",
            MARCH,
            699,
            Decimal("194.67"),
            Decimal("0.0296"),
            Decimal("0.8938"),
            Decimal("0.5"),
        ),
        ("m2", MARCH, 125, 125, Decimal("0.03"), Decimal("0.97"), 0),
        ("m2", APRIL, 100, 100, Decimal("0.03"), Decimal("0.97"), 0),
    ]


@pytest.mark.parametrize(
    "cost, ratios", [(100, [0, Decimal("1.95"), Decimal("2.25")]), (0, [None] * 3)]
)
def test_merchant_mart_uses_assumed_acquisition_cost(spark, folder, cost, ratios):
    mart_df = tables.mart_merchant_metrics(spark, folder, assumed_cac_usd=cost)
    expected = list(zip(["idle", "m1", "m2"], [None, 1, 2], ratios))
    assert (
        values(mart_df, "merchant_id", "active_months", "ltv_to_cac_ratio") == expected
    )


def test_only_lost_chargebacks_reduce_revenue_after_payout(spark, tmp_path):
    large_charge = {
        "merchant_id": "loses",
        "gross_amount_cents": 49_900,
        "fee_amount_cents": 1_467,
    }
    small_charge = {
        "merchant_id": "wins",
        "gross_amount_cents": 29_900,
        "fee_amount_cents": 897,
    }
    payments = {
        schemas.TRANSACTIONS: [
            *(transaction(f"large{i}", **large_charge) for i in range(3)),
            *(transaction(f"small{i}", **small_charge) for i in range(3)),
            transaction("declined", **small_charge, status="failed"),
        ],
        schemas.SETTLEMENTS: [
            settlement_leg("s1", "large0"),
            settlement_leg("s2", "small0"),
        ],
        schemas.DISPUTES: [
            dispute("d1", "large0", status="lost"),
            dispute("d2", "large1"),
            dispute("d3", "small0", status="won"),
        ],
        schemas.PROCESSORS: [processor("p1")],
    }
    books = Books.read(spark, write_tables(tmp_path, payments))
    columns = (
        "merchant_id",
        "gmv",
        "net_revenue_usd",
        "contribution_margin_pct",
        "chargeback_rate",
    )
    assert values(books.mart_revenue_monthly, *columns) == [
        ("loses", 1497, Decimal("1012.67"), Decimal("0.9565"), Decimal("0.6667")),
        ("wins", 897, 897, Decimal("0.97"), Decimal("0.25")),
    ]
    assert values(
        query_metrics(books, ["take_rate", "contribution_margin_pct"], ["merchant"])
    ) == [
        pytest.approx(("loses", 0.0293988, 0.956541), abs=1e-6),
        pytest.approx(("wins", 0.03, 0.97)),
    ]


def test_model_override_propagates_downstream(books):
    books_without_fx = books.using(stg_fx_rates=books.stg_fx_rates.where("false"))
    assert values(
        books_without_fx.fct_ledger_entries.where("transaction_id = 'foreign'"),
        "fx_gain_loss_usd",
    ) == [(13,)]
    with pytest.raises(KeyError):
        books.using(ledger=books.entries)


def test_lag_moves_write_off_to_next_close_month(spark, folder):
    bad_debt_df = finance.bad_debt_by_close_month(spark, folder, lag_days=[11, 12])
    assert values(bad_debt_df, "lag_days", "close_month") == [(11, MARCH), (12, APRIL)]


def test_reporting_currency_is_configurable(spark, folder):
    def get_gmv(currency):
        report_df = finance.revenue_in_reporting_currency(
            spark, folder, reporting_currency=currency
        )
        return values(
            report_df.where("merchant_id = 'm1'"), "gmv", "untranslated_count"
        )

    assert (get_gmv("USD"), get_gmv("GBP"), get_gmv("EUR")) == (
        [(699, 0)],
        [(Decimal("559.2"), 0)],
        [(0, 5)],
    )


def test_pii_masking_tags_and_roles_are_configurable(spark, folder):
    masked_df = tables.pii_masking_by_role(
        spark,
        folder,
        roles=["auditor", "finance_admin"],
        tagged_columns=["category"],
        privileged_roles=["auditor"],
    )
    assert values(masked_df, "reader_role", "category") == [
        ("auditor", "Books"),
        ("finance_admin", "B*****"),
    ]


def test_metrics_include_dispute_only_months(books):
    result_df = query_metrics(
        books,
        ["gmv", "dispute_count"],
        ["metric_time__month"],
        order_by=["-metric_time__month"],
    )
    assert list(map(tuple, result_df.collect())) == [
        (MAY, None, 1),
        (APRIL, 100, None),
        (MARCH, 824, 2),
    ]


def test_all_metrics_can_be_queried_without_group_by(books):
    totals = query_metrics(books, list(METRICS)).first()
    assert (totals.transaction_count, totals.net_revenue, totals.fx_gain_loss_usd) == (
        7,
        Decimal("419.67"),
        -0.25,
    )
    assert (totals.dispute_amount_usd, totals.chargeback_rate) == (300, 0.5)


def test_disputes_can_be_grouped_by_all_dimensions(books):
    result_df = query_metrics(books, ["dispute_count"], list(DIMENSIONS))
    assert values(result_df, "dispute", "transaction__revenue_category") == [
        ("d1", "bad_debt_writeoff"),
        ("d2", "bad_debt_writeoff"),
        ("d3", "pending_dispute_hold"),
    ]


@pytest.mark.parametrize(
    "where, gmv",
    [
        ({"merchant__country": "GB"}, 225),
        ({"merchant__category": [None, "Games"]}, 225),
        ({"transaction__revenue_category": "gross_revenue", "merchant": "m1"}, 100),
        ({"metric_time__month": lambda month: month > MARCH}, 100),
    ],
)
def test_metric_filters(books, where, gmv):
    assert values(query_metrics(books, ["gmv"], where=where)) == [(gmv,)]


def test_filtered_report_date_range_and_grain_are_configurable(spark, folder):
    date_range = {"start": MARCH, "end": date(2026, 4, 9)}
    report_df = metrics.metrics_filtered_weekly(
        spark, folder, where={}, grain="quarter", **date_range
    )
    assert [
        (row.metric_quarter, row.gmv, row.dispute_count) for row in report_df.collect()
    ] == [
        (date(2026, 1, 1), 824, 2),
        (APRIL, 100, None),
    ]


@pytest.mark.parametrize(
    "request_",
    [
        {"metrics": []},
        {"metrics": ["profit"]},
        {"metrics": ["gmv"], "group_by": ["merchant__colour"]},
        {"metrics": ["gmv"], "group_by": ["merchant__country__month"]},
        {"metrics": ["chargeback_rate"], "group_by": ["dispute__dispute_status"]},
        {"metrics": ["gmv"], "where": {"region": "EU"}},
        {"metrics": ["gmv"], "order_by": ["merchant"]},
    ],
)
def test_rejects_invalid_metric_queries(books, request_):
    with pytest.raises(UnknownName):
        query_metrics(books, **request_)
