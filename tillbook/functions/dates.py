"""Calendar arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    explode,
    expr,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)


def wall_clock(moment: date | str) -> Column:
    """Convert a date, datetime or ISO string to a `timestamp_ntz` literal."""
    return lit(str(moment)).cast("timestamp_ntz")


def truncate_to_month(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(moment, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from `start` to `end`: 31 January to 1 February counts as one."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(end, start)


def epoch_seconds(moment: str) -> Column:
    """Return fractional seconds since 1970-01-01 00:00, without time zone conversion."""
    return expr(
        f"cast({moment} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18,6))"
    )


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` to `end` inclusive; no rows if `end` is before `start`."""
    return explode(when(start <= end, sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from `start` to `end` inclusive; no rows if `end` is before `start`."""
    return explode(when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH"))))
