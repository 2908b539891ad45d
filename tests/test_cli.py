"""Test the command-line interface."""

from datetime import date
from pathlib import Path

import pytest
from tillbook.cli import build_parser, main
from tillbook.plans.catalog import JOBS


def test_parses_options_using_job_parameter_types():
    arguments = 'metric_query_by_name in --metrics gmv take_rate --start 2026-04-01 --where {"merchant":["m1"]}'
    parsed = build_parser().parse_args(arguments.split())
    assert (parsed.metrics, parsed.start) == (["gmv", "take_rate"], date(2026, 4, 1))
    assert parsed.where == {"merchant": ["m1"]}


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "in"])


def test_models_can_be_queried_in_sql(spark, awkward, capsys):
    assert (
        main(
            [
                "sql",
                awkward,
                "SELECT merchant_email_masked FROM dim_merchant WHERE merchant_id = 'idle'",
            ]
        )
        == 0
    )
    assert "ow*****@idle.example" in capsys.readouterr().out


def test_metrics_and_dimensions_can_be_listed(capsys):
    assert main(["list_metrics"]) == 0
    output = capsys.readouterr().out
    assert "take_rate" in output and "merchant__country" in output


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []


def test_failed_strict_check_returns_nonzero_exit_code(spark, empty):
    assert main(["source_freshness", empty, "--strict"]) == 1
