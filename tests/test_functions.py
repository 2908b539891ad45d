"""Tests for column expressions: accounting policy, money, dates, masking and CSV parsing."""

import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import floor

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import values
from tillbook.functions.accounting import revenue_category
from tillbook.functions.csv_text import get_field_text, split_fields
from tillbook.functions.dates import (
    calendar_days_between,
    calendar_months_between,
    wall_clock,
)
from tillbook.functions.money import cents_to_usd, divide_and_round
from tillbook.functions.text import mask, extract_reason_code
from tillbook.models.dimensions import build_date_dimension
from tillbook.models.fx import with_booking_rate

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, **columns):
    """Evaluate an expression over the given columns and return the results in row order."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def test_revenue_category_covers_all_type_dispute_and_settlement_combinations(spark):
    cases = list(
        product(
            ["charge", "refund", "CHARGE", None],
            ["open", "won", "lost", "Lost", None],
            [True, False],
        )
    )
    types, disputes, settled = zip(*cases)
    actual = evaluate(
        spark,
        revenue_category(),
        transaction_type=types,
        dispute_status=disputes,
        is_settled=settled,
    )

    by_dispute = {("lost", True): "bad_debt_writeoff"} | {
        ("open", paid): "pending_dispute_hold" for paid in settled
    }
    by_type = {("charge", True): "gross_revenue"} | {
        ("refund", paid): "revenue_reversal" for paid in settled
    }
    assert actual == [
        by_dispute.get((d, paid)) or by_type.get((t, paid), "unrecognized")
        for t, d, paid in cases
    ]


def test_usd_conversion_preserves_precision_for_extreme_amounts(spark):
    day = "DATE '2026-03-02'"
    rates = spark.sql(
        f"VALUES ('A', {day}, 1.234567), ('B', {day}, 0.000001) AS t (currency, rate_date, usd_rate)"
    )
    amounts = spark.sql(
        f"VALUES ('A', {day}, -999999999999), ('B', {day}, 1) AS t (paid_in, paid_on, cents)"
    )
    joined_df = with_booking_rate(amounts, rates, "paid_in", "paid_on")
    for usd in (cents_to_usd("cents"), cents_to_usd("cents", "usd_rate")):
        assert values(joined_df.select(usd.alias("usd"))) == [
            (Decimal("-12345669999.98765433"),),
            (Decimal("1e-8"),),
        ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(-5, 10**22)),
        min_size=50,
        max_size=50,
    )
)
def test_divide_and_round_rounds_once_half_away_from_zero(spark, generated_pairs):
    boundary_pairs = [
        (sign * (10**17 + offset), 2 * 10**21)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    pairs = generated_pairs + boundary_pairs
    dividends, divisors = (
        pa.array([Decimal(n).scaleb(-8) for n in operands], pa.decimal128(28, 8))
        for operands in zip(*pairs)
    )

    def reference_divide(a, b):
        return Fraction(
            floor(abs(Fraction(a, b)) * 10_000 + Fraction(1, 2)) * (-1 if a < 0 else 1),
            10_000,
        )

    actual = evaluate(
        spark, divide_and_round("top", "bottom", 4), top=dividends, bottom=divisors
    )
    assert actual == [reference_divide(a, b) if b > 0 else None for a, b in pairs]


def test_date_differences_count_calendar_boundaries(spark):
    start = wall_clock("2026-01-31 23:00")
    end = wall_clock("2026-02-01 01:00")
    diffs_df = spark.range(1).select(
        calendar_days_between(start, end),
        calendar_months_between(start, end),
        calendar_days_between(end, start),
    )
    assert values(diffs_df) == [(1, 1, -1)]


def test_date_dimension_excludes_end_date_and_numbers_weekdays_from_sunday(spark):
    days = values(build_date_dimension(spark, date(2026, 1, 1), date(2026, 12, 31)))
    assert len(days) == 364
    assert days[2:5] == [
        (date(2026, 1, 3), 2026, 1, "2026-01", 1, 6, True),
        (date(2026, 1, 4), 2026, 1, "2026-01", 1, 0, True),
        (date(2026, 1, 5), 2026, 1, "2026-01", 1, 1, False),
    ]
    assert days[-1] == (date(2026, 12, 30), 2026, 12, "2026-12", 4, 3, False)


def test_masking(spark):
    # The email addresses are synthetic.
    cases = {
        "billing@shop.example": "bi*****@shop.example",
        "q@z.test": "q@*****@z.test",
        "abc@b@c": "ab*****@b@c",
        " Padded Name": " *****",
        "\U0001d4cfüx@y": "\U0001d4cfü*****@y",
        "": "*****",
        None: None,
    }
    assert evaluate(spark, mask(col("text")), text=list(cases)) == list(cases.values())
    assert evaluate(spark, mask(col("text"), "#"), text=["name"]) == ["n#####"]


def test_reason_codes_ignore_padding_ascii_case_and_free_text(spark):
    cases = {
        " FRAUD ": "fraud",
        "Other : a:b": "other",
        "ÉCHEC": "Échec",
        "\tx": "\tx",
        ":": "",
        None: None,
    }
    assert evaluate(spark, extract_reason_code(), reason=list(cases)) == list(
        cases.values()
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a ,"\\ü', max_size=5), min_size=3, max_size=3),
        min_size=30,
        max_size=30,
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = spark.createDataFrame(pa.table({"line": buffer.getvalue().splitlines()}))
    fields = lines.withColumn("fields", split_fields("line")).select(
        *(get_field_text("fields", n) for n in "1234")
    )
    expected = [[field or None for field in record] + [None] for record in records]
    assert [list(row) for row in fields.collect()] == expected


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Intentionally malformed CSV lines.
    lines = ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"""', 'a,"']
    assert evaluate(spark, split_fields("line"), line=lines) == [None] * len(lines)
