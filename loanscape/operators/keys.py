"""Presence checks, conflict detection and deduplication for loan keys."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanscape.ledger import Ledger
from loanscape.operators.periods import filter_periods, collect_periods
from loanscape.runtime import Scratch
from loanscape.schema import LOAN_KEY, STAGING_COLUMNS

PRESENCE_FLAGS = {
    "loans": "in_loans",
    "loan_money": "in_money",
    "loan_dates": "in_dates",
    "loan_thirdparty": "in_thirdparty",
}


def get_key_presence(ledger: Ledger, periods: list[date] | None = None) -> DataFrame:
    """Return every loan key in the four history tables, with a presence flag per table.

    Aggregating the union of the keys once avoids a chain of outer joins, each of which would
    shuffle the keys again.
    """
    table_keys = [
        ledger[table].selectExpr(*LOAN_KEY, f"{1 << bit} AS tables")
        for bit, table in enumerate(PRESENCE_FLAGS)
    ]
    all_keys = reduce(DataFrame.union, table_keys)
    flags = [
        expr(f"(bit_or(tables) & {1 << bit}) > 0 AS {flag}")
        for bit, flag in enumerate(PRESENCE_FLAGS.values())
    ]
    filtered_keys = all_keys if periods is None else filter_periods(all_keys, periods)
    return filtered_keys.groupBy(*LOAN_KEY).agg(*flags)


def find_key_conflicts(batch: DataFrame, ledger: Ledger) -> DataFrame:
    """Return staged loan keys that are duplicated in the batch or already in a history table.

    Each key includes ``n_rows`` and the presence flags. Only key columns are read.
    """
    key_counts = (
        batch.dropna(subset=LOAN_KEY).groupBy(*LOAN_KEY).agg(expr("count(*) AS n_rows"))
    )
    flags = list(PRESENCE_FLAGS.values())
    return (
        key_counts.join(
            get_key_presence(ledger, collect_periods(batch)), LOAN_KEY, "left"
        )
        .fillna(False, flags)
        .filter(" OR ".join(["n_rows > 1", *flags]))
    )


def count_conflict_versions(
    batch: DataFrame, ledger: Ledger, scratch: Scratch
) -> DataFrame:
    """Return :func:`find_key_conflicts` with each key's distinct row count as ``n_versions``.

    Full rows are compared only for duplicate keys. If those are few, no other rows are shuffled.
    """
    conflicts = scratch.table(find_key_conflicts(batch, ledger))
    duplicate_keys = scratch.table(conflicts.filter("n_rows > 1").select(LOAN_KEY))
    versions = (
        batch.select(STAGING_COLUMNS)
        .join(duplicate_keys, LOAN_KEY, "left_semi")
        .distinct()
    )
    return conflicts.join(
        versions.groupBy(*LOAN_KEY).count(), LOAN_KEY, "left"
    ).selectExpr(
        *LOAN_KEY, "n_rows", "nvl(count, 1) AS n_versions", *PRESENCE_FLAGS.values()
    )


def deduplicate_by_loan_key(df: DataFrame) -> DataFrame:
    """Return one row per loan key, with ``n_rows`` and a ``conflicting`` flag set if rows differ.

    A key's rows are identical exactly when their min equals their max. Both support partial
    aggregation before the shuffle, so a key with many versions costs no more than any other.
    """
    value_struct = (
        f"struct({', '.join(name for name in df.columns if name not in LOAN_KEY)})"
    )
    aggregated = df.groupBy(*LOAN_KEY).agg(
        expr(f"min({value_struct}) AS least"),
        expr(f"max({value_struct}) AS greatest"),
        expr("count(*) AS n_rows"),
    )
    return aggregated.selectExpr(
        *LOAN_KEY, "least.*", "n_rows", "least != greatest AS conflicting"
    )
