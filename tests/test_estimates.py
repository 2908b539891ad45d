"""Validate approximate jobs against exact counts, brute-force results or a baseline on held-out rows."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparison import connect_duckdb
from tests.rows import processor, transaction, values, write_tables
from tillbook.plans import merchants, sql
from tillbook.sources.schemas import (
    DISPUTES,
    MERCHANT_EXTRACTS,
    MERCHANTS,
    PROCESSORS,
    TRANSACTIONS,
)


def make_query_runner(source_dir, result_df):
    """Return a function that runs SQL over the input tables, the booked `sales` and the job's `result`."""
    connection = connect_duckdb(source_dir)
    connection.register("result", result_df.toArrow())
    connection.execute(
        f"CREATE TABLE sales AS SELECT * FROM ({sql.build_statement('entries')}) WHERE is_sale"
    )
    connection.execute(
        f"CREATE TABLE disputes AS {sql.build_statement('booked_disputes')}"
    )
    return lambda statement: connection.execute(statement).fetchall()


def compute_roc_auc(labeled_scores):
    """Return the probability that a positive row scores above a negative one, counting ties as half."""
    positive_scores = np.array([score for label, score in labeled_scores if label])
    negative_scores = np.sort([score for label, score in labeled_scores if not label])
    negatives_below = (
        np.searchsorted(negative_scores, positive_scores, "left")
        + np.searchsorted(negative_scores, positive_scores, "right")
    ) / 2
    return negatives_below.mean() / len(negative_scores)


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_merchant_estimates_are_close_to_exact_counts(spark, source_dir):
    run_query = make_query_runner(
        source_dir, merchants.approx_active_merchants(spark, source_dir)
    )
    assert run_query(
        "SELECT processor_id, activity_date, charge_count FROM result ORDER BY ALL"
    ) == run_query(
        "SELECT processor_id, created_on, count(*) FROM sales WHERE merchant_id IS NOT NULL GROUP BY ALL ORDER BY ALL"
    )
    for column, days in {"merchants_day": 1, "merchants_30d": 30}.items():
        pairs = run_query(f"""
            SELECT {column}, count(DISTINCT merchant_id) FROM result r
            JOIN sales s ON s.processor_id = r.processor_id AND activity_date - created_on BETWEEN 0 AND {days - 1}
            GROUP BY r.processor_id, activity_date, {column}""")
        assert all(
            abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
        )


def test_percentile_estimates_are_observed_amounts_within_rank_tolerance(
    spark, source_dir
):
    run_query = make_query_runner(
        source_dir, merchants.approx_charge_percentiles(spark, source_dir)
    )
    groups = run_query(
        "SELECT processor_id, currency, period_month, list(gross_amount_cents) FROM sales GROUP BY ALL"
    )
    estimates = {row[:3]: row[3:] for row in run_query("SELECT * FROM result")}
    assert len(estimates) == len(groups)
    for *group_key, amounts in groups:
        count, min_amount, *quantiles, max_amount = estimates[tuple(group_key)]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.005) * count - 1
            )


def make_daily_sales(merchant_id, day_offsets, **changes):
    """Build one sale for each day offset, where 0 is 2026-01-01."""
    return [
        transaction(
            f"{merchant_id}-{day}",
            merchant_id=merchant_id,
            created_at=datetime(2026, 1, 1) + timedelta(day),
        )
        | changes
        for day in day_offsets
    ]


def write_tables_with_edge_cases(folder, transactions, extra_tables=None):
    """Write the input tables with each transaction duplicated, plus invalid rows that models must safely ignore."""
    invalid_rows = make_daily_sales(
        "unlisted", range(0, 360, 9), processor_id=None
    ) + make_daily_sales("unsure", range(0, 360, 9), status=None)
    return write_tables(
        folder,
        {
            TRANSACTIONS: transactions * 2 + invalid_rows,
            PROCESSORS: [processor("p1")],
            **(extra_tables or {}),
        },
    )
