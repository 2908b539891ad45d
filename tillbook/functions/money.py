"""Exact monetary arithmetic. Amounts stay decimal, so totals never depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when, zeroifnull

AMOUNT_TYPE = "decimal(28,2)"
# Scale 8 (2 for cents plus 6 for the FX rate) holds a converted amount without rounding.
USD = "decimal(28,8)"

ONE_CENT = Decimal("0.01")


def cents_to_amount(cents: str) -> Column:
    """Convert minor units to a decimal amount in the same currency."""
    return expr(f"cast({cents} * 0.01 AS {AMOUNT_TYPE})")


def usd_per_cent_sql(rate: str) -> str:
    """Return a SQL expression for the USD value of one minor unit at `rate`."""
    return f"cast({rate} * 0.01 AS decimal(18,8))"


def cents_to_usd(cents: str, rate: str | None = None) -> Column:
    """Convert minor units to unrounded USD at `rate`, which defaults to the row's booking rate.

    The casts keep the product's precision within 38 digits. Beyond that, Spark silently reduces the scale.
    """
    return expr(
        f"cast(cast({cents} AS decimal(19,0)) * {usd_per_cent_sql(rate) if rate else 'usd_per_cent'} AS {USD})"
    )


def total(value: Column | str, dtype: str = USD, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`; zero if there are no non-null values."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return zeroifnull(F.sum(value)).cast(dtype)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double; null for a null operand or a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_and_round(numerator: str, denominator: str, scale: int) -> Column:
    """Return the exact quotient rounded half away from zero; null unless the denominator is positive.

    Decimal division already rounds, and double rounding can round up a value just below the midpoint.
    To avoid this, the numerator is first truncated so that the quotient is exact at `scale + 1` decimal places.
    """
    dividend = f"cast({numerator} AS {USD})"
    divisor = f"cast({denominator} AS {USD})"
    step = format(Decimal(1).scaleb(-scale - 1), "f")
    truncated = f"({dividend} - mod({dividend}, {divisor} * {step})) / {divisor}"
    return expr(
        f"if({divisor} > 0, cast(round({truncated}, {scale}) AS decimal(28,{scale})), NULL)"
    )
