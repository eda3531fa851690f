"""Exact arithmetic on counts and amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, try_mod

from loanscape.schema import TOTAL


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and round half away from zero to ``scale`` decimal places; null for a zero divisor.

    Floating-point division rounds ties such as 57 / 800 incorrectly, and decimal division
    followed by ``round`` rounds twice. Truncating the exact quotient at one extra decimal place
    avoids double rounding. The dividend must be a decimal, or a count below 10^13.
    """
    scaled = dividend * 10 ** (scale + 1)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def fraction(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as a double rounded to four decimals; null if ``whole`` is 0."""
    part, whole = (
        col(value) if isinstance(value, str) else value for value in (part, whole)
    )
    return rounded_quotient(part, whole, 4).cast("double")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def to_cents(col_name: str) -> Column:
    """Convert an amount column to integer cents."""
    return expr(f"CAST({col_name} * 100 AS BIGINT)")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return cents.cast("decimal(24,0)") * lit(Decimal("0.01"))
