"""Registry of all jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from tillbook.plans import (
    checks,
    daily_close,
    finance,
    increments,
    ingestion,
    merchants,
    metrics,
    predictions,
    risk,
    streams,
    tables,
)

Job = Callable[..., DataFrame]

_MODULES = (
    daily_close,
    ingestion,
    tables,
    increments,
    checks,
    metrics,
    finance,
    risk,
    merchants,
    predictions,
    streams,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
