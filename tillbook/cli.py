"""Command-line interface with one subcommand per job and an option for each job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillbook.metrics.definitions import DIMENSIONS, GRAINS, METRIC_TIME, METRICS
from tillbook.models.books import Books
from tillbook.models.publishing import create_views
from tillbook.plans.catalog import JOBS
from tillbook.quality.suite import ChecksFailed
from tillbook.session import build_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show or save its result. Return exit code 1 if a strict job fails its data quality checks."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parameters = vars(build_parser().parse_args(argv))
    if "job" not in parameters:
        print(_format_metric_list())
        return 0
    job = parameters.pop("job")
    output_path = parameters.pop("save")
    try:
        result = job(build_session(), **parameters)
    except ChecksFailed as exc:
        logger.error("%s", exc)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Payment feeds to ledger, marts and metrics."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    subparsers.add_parser(
        "list_metrics", help="List the metrics and the dimensions to ask for them by."
    )
    for name, job in {"sql": _run_sql, **JOBS}.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_parameter(subparser, parameter)
    return parser


def _run_sql(spark: SparkSession, source_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the staging models, dimensions, facts and marts."""
    create_views(Books.read(spark, source_dir))
    return spark.sql(statement)


def _format_metric_list() -> str:
    metrics = (f"  {name:<25}{metric.description}" for name, metric in METRICS.items())
    dimensions = (f"  {name}" for name in (METRIC_TIME, *DIMENSIONS))
    grains = f"A date takes a grain, as in {METRIC_TIME}__month: {', '.join(GRAINS)}"
    return "\n".join(["Metrics", *metrics, "Dimensions", *dimensions, grains])


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _get_argparse_options(parameter.annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    if origin is UnionType:
        return _get_argparse_options(get_args(annotation)[0])
    if origin is Sequence:
        return {"nargs": "*", **_get_argparse_options(get_args(annotation)[0])}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
