"""Deduplicate to one row per key.

These helpers use aggregations rather than window functions. With partial aggregation, each task
shuffles only one row per key, however many duplicates the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` expressions with nulls first."""
    return _select_per_key("min_by", df, key_cols, order)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by the ``order`` expressions."""
    return _select_per_key("max_by", df, key_cols, order)


def nulls_last(*cols: str) -> list[str]:
    """Build sort expressions that order the given columns ascending with nulls last."""
    return [expr for name in cols for expr in (f"{name} IS NULL", name)]


def _select_per_key(
    agg_name: str, df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    selected_row = F.expr(
        f"{agg_name}(struct({value_cols}), struct({', '.join(order)})) AS picked"
    )
    return df.groupBy(*key_cols).agg(selected_row).selectExpr(*key_cols, "picked.*")
