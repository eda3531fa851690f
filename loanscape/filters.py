"""The five optional filters that every report accepts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loanscape.functions.text import is_any_of


@dataclass(frozen=True)
class ReportFilter:
    """Loan filters, combined with AND; ``None`` disables a filter.

    The years are an inclusive range of approval years. Region and country refer to the borrowing
    country in ``countries``. String comparisons are case-insensitive, nulls never match, and an
    empty list matches nothing.
    """

    year_from: int | None = None
    year_to: int | None = None
    region: str | None = None
    country: str | None = None
    statuses: Sequence[str] | None = None
    loan_types: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.statuses, str) or isinstance(self.loan_types, str):
            raise TypeError(
                "statuses and loan_types take a list of values, not one string"
            )

    def by_table(self) -> dict[str, Column]:
        """Return the combined predicate for each filtered table.

        Years become a date range, which can be pushed down to Parquet, unlike ``year()``.
        """
        predicates = defaultdict(list)
        if self.year_from is not None:
            start_date = f"make_date({self.year_from:d}, 1, 1)"
            predicates["loan_dates"].append(
                expr(f"board_approval_date >= {start_date}")
            )
        if self.year_to is not None:
            end_date = f"make_date({self.year_to:d}, 12, 31)"
            predicates["loan_dates"].append(expr(f"board_approval_date <= {end_date}"))
        if self.region is not None:
            predicates["countries"].append(is_any_of("region", [self.region]))
        if self.country is not None:
            predicates["countries"].append(is_any_of("country", [self.country]))
        if self.statuses is not None:
            predicates["loans"].append(is_any_of("loan_status", self.statuses))
        if self.loan_types is not None:
            predicates["loans"].append(is_any_of("loan_type", self.loan_types))
        return {
            table: reduce(and_, conditions) for table, conditions in predicates.items()
        }
