"""Case-insensitive string comparisons by lowercasing. Whitespace and accents are significant."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower

# Terminal loan statuses, and the subset that indicates cancellation.
FINISHED_STATUSES = (
    "Fully Repaid",
    "Fully Cancelled",
    "Fully Transferred",
    "Terminated",
)
CANCELLED_STATUSES = ("Fully Cancelled", "Terminated")


def lowercase_column(col_name: str) -> Column:
    """Lowercase a string column, keeping its name."""
    return expr(f"lower({col_name}) AS {col_name}")


def is_any_of(col_name: str, values: Iterable[str | None]) -> Column:
    """Check whether a column equals one of ``values``, ignoring case. Nulls never match."""
    return lower(col_name).isin(
        [lower(lit(value)) for value in values if value is not None]
    )


def status_in(statuses: Iterable[str]) -> Column:
    """Check whether ``loan_status`` is one of ``statuses``; false, not null, for a null status."""
    return is_any_of("loan_status", statuses).eqNullSafe(True)
