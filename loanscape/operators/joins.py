"""Join helpers for cases where both tables grow with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanscape.schema import LOAN_KEY, PERIOD


def merge_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark decides what to broadcast based on file size. Snapshots are highly repetitive and
    compress to one or two bytes per row, so ten million rows can be mistaken for a small table.
    """
    return left.join(right.hint("merge"), key, how)


def merge_on_loan_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner-join on the loan key, keeping all columns; each partition is sorted by loan number.

    A downstream per-loan aggregation then does not need to buffer and re-sort the joined rows.
    """
    joined = merge_join(left, right, ["loan_number", PERIOD])
    return joined.select(*LOAN_KEY, *joined.columns[len(LOAN_KEY) :])
