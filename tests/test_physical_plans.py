"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tillbook.models.books import Books
from tillbook.plans import checks, finance, metrics


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_scans(df, entity):
    """Count a table's scans in the physical plan, identifying it by its first column, `<entity>_id`."""
    return len(re.findall(rf"FileScan parquet \[{entity}_id#", get_physical_plan(df)))


@pytest.fixture(scope="module")
def books(spark, awkward):
    return Books.read(spark, awkward)


def test_partial_deduplication_runs_before_shuffle(books):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(books.stg_transactions),
    )


def test_mart_scans_large_sources_once_and_avoids_expensive_operators(books):
    mart = books.mart_revenue_monthly
    assert (count_scans(mart, "transaction"), count_scans(mart, "settlement")) == (1, 1)
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", get_physical_plan(mart)
    )


def test_rate_and_processor_joins_are_broadcast_without_extra_shuffle(books):
    plan = get_physical_plan(books.valued_transactions)
    assert (
        plan.count("BroadcastHashJoin") == 2
        and plan.count("hashpartitioning(transaction_id") == 1
    )


def test_mart_does_not_broadcast_large_tables(spark, large, awkward):
    assert "Broadcast" not in get_physical_plan(
        Books.read(spark, awkward).mart_revenue_monthly
    )


def test_metrics_skip_settlement_scan_when_not_needed(spark, awkward):
    assert (
        count_scans(metrics.metrics_filtered_weekly(spark, awkward), "settlement") == 0
    )


def test_undisputed_transactions_are_filtered_before_shuffle(books):
    plan = get_physical_plan(books.disputed.stg_transactions)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_orphan_check_scans_transactions_at_most_once_per_role(spark, large, awkward):
    assert count_scans(checks.orphan_rows(spark, awkward), "transaction") <= 3


def test_audit_sample_limits_each_stratum_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit \[period_month.*25, Partial",
        get_physical_plan(finance.audit_sample(spark, awkward)),
    )
