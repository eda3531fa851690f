"""Period filtering and partitioning helpers that avoid scanning the full history."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from loanscape.schema import PERIOD


def collect_periods(df: DataFrame) -> list[date]:
    """Collect the distinct periods in ascending order. Periods are dates, so the list is small."""
    periods = df.selectExpr(PERIOD).filter(f"{PERIOD} IS NOT NULL").distinct()
    return sorted(row[0] for row in periods.collect())


def date_literals(dates: Iterable[date]) -> str:
    """Format dates as comma-separated SQL literals."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def filter_periods(df: DataFrame, periods: Iterable[date]) -> DataFrame:
    """Filter to the given periods with a predicate that prunes partitions and row groups."""
    literals = date_literals(periods)
    return df.filter(f"{PERIOD} IN ({literals})" if literals else "false")


def exclude_periods(df: DataFrame, periods: Iterable[date]) -> DataFrame:
    """Filter out rows in the given periods."""
    literals = date_literals(periods)
    return df.filter(f"{PERIOD} NOT IN ({literals})") if literals else df


def cluster_by_period(df: DataFrame) -> DataFrame:
    """Rebalance rows by period for a partitioned write, splitting large periods."""
    return df.hint("rebalance", PERIOD)
