"""Invariants that must hold within and across reports for any input, tested on the edge-case dataset.

Each invariant is a SQL query that returns violating rows from the results of the jobs it references.
"""

import re

import duckdb
import pytest

from tillbook.concurrency import map_concurrently
from tillbook.plans.catalog import JOBS


def build_condition_check(condition: str, relation: str) -> str:
    return f"FROM {relation} WHERE ({condition}) IS NOT TRUE"


def build_equality_check(left: str, right: str) -> str:
    return f"FROM (SELECT (SELECT {left}) AS a, (SELECT {right}) AS b) WHERE (a = b) IS NOT TRUE"


def build_entry_grain_check(job_name: str) -> str:
    ids_sql = "list(transaction_id ORDER BY transaction_id) FROM "
    return build_equality_check(ids_sql + job_name, ids_sql + "fct_ledger_entries")


INVARIANTS = {
    "staging accounts for every raw row": build_condition_check(
        "raw_rows = repeated_rows + superseded_rows + staged_rows", "staging_layer_run"
    ),
    "legs and rates multiply no settled transaction": build_entry_grain_check(
        "transactions_settled"
    ),
    "legs and rates multiply no transaction fact": build_entry_grain_check(
        "fct_transactions"
    ),
    "merchant versions lose and multiply no entry": build_entry_grain_check(
        "ledger_status_as_of"
    ),
    "payouts add up to the settled total of the ledger": build_equality_check(
        "sum(ledger_usd) FROM payout_tie_out",
        "sum(settled_amount_usd) FROM fct_ledger_entries",
    ),
    "categories add up to the ledger": build_equality_check(
        "[sum(entry_count), sum(transaction_amount_usd)] FROM ledger_by_category",
        "[count(*), sum(transaction_amount_usd)] FROM fct_ledger_entries",
    ),
    "corridors add up to the FX result of the ledger": build_equality_check(
        "sum(fx_gain_loss_usd) FROM fx_gain_loss_by_corridor",
        "sum(fx_gain_loss_usd) FROM fct_ledger_entries",
    ),
    "measures count every transaction once": build_equality_check(
        "sum(transaction_count) FROM transaction_measures",
        "count(*) FROM fct_transactions",
    ),
    "mart and metrics agree where both have a net revenue": build_condition_check(
        "mart_net_revenue IS NULL OR metric_net_revenue IS NULL OR mart_net_revenue = metric_net_revenue",
        "mart_metric_cross_check",
    ),
    "every level of subtotals has the same amounts": build_equality_check(
        """count(DISTINCT amounts) FROM (
            SELECT [sum(gmv), sum(processor_cost_usd)] AS amounts FROM metrics_with_subtotals
            GROUP BY all_quarters, all_processors, all_currencies)""",
        "1",
    ),
    "the bridge leads from volume to gross revenue": build_condition_check(
        """gmv - fee_unknown_usd - fees_usd - held_usd - written_off_usd - unrecognized_usd + outside_gmv_usd
            = gross_revenue_usd""",
        "gmv_to_ledger_bridge",
    ),
    "a movement of revenue is the sum of its parts": build_condition_check(
        "net_change = gmv_change + refund_change - bad_debt_change", "revenue_movement"
    ),
    "the disputed share of a vintage only rises, to 1 at most": build_condition_check(
        "disputed_share BETWEEN earlier AND 1",
        """(SELECT *, lag(disputed_share, 1, 0) OVER (PARTITION BY processor_id, vintage_month ORDER BY age_months)
            AS earlier FROM chargeback_vintages)""",
    ),
    "charging merchants are active ones of their cohort": build_condition_check(
        "active_merchants BETWEEN charging_merchants AND cohort_size",
        "cohort_retention",
    ),
    "flows carry active merchants from month to month": build_condition_check(
        "active_merchants = earlier + new_merchants + reactivated_merchants - lapsed_merchants",
        "(SELECT *, lag(active_merchants, 1, 0) OVER (ORDER BY period_month) AS earlier FROM merchant_activity_flows)",
    ),
    "spells hold every merchant version once": build_equality_check(
        "sum(version_count) FROM merchant_status_spells",
        "count(*) FROM merchant_snapshot",
    ),
    "a group of linked merchants is as large as it says": build_condition_check(
        "group_size = n_members",
        "(SELECT *, count(*) OVER (PARTITION BY group_id) AS n_members FROM linked_merchant_groups)",
    ),
}


@pytest.fixture(scope="module")
def results(spark, awkward) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the result of each job referenced by an invariant."""
    job_names = sorted(
        JOBS.keys() & set(re.findall(r"\w+", " ".join(INVARIANTS.values())))
    )
    connection = duckdb.connect()
    for job_name, table in zip(
        job_names,
        map_concurrently(
            spark, lambda name: JOBS[name](spark, awkward).toArrow(), job_names
        ),
    ):
        assert table.num_rows, f"{job_name} has no rows that could break a law"
        connection.register(job_name, table)
    return connection


@pytest.mark.parametrize("law", INVARIANTS)
def test_invariant_has_no_violations(results, law):
    assert results.execute(INVARIANTS[law]).fetchall() == []
