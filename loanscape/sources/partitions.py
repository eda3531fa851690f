"""Hive-style partitioning for history tables, with one subdirectory per period.

Periods are stored only in the directory names. Listing them scans no rows, and a period is dropped
from a table by omitting its partitions from the next commit.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanscape.operators.periods import (
    cluster_by_period,
    filter_periods,
    exclude_periods,
)
from loanscape.schema import PERIOD, TABLES
from loanscape.sources.files import FileSystem
from loanscape.sources.store import Part, TableStore


@dataclass(frozen=True)
class PartitionLayout:
    """A table's ``partitions``, mapped to their periods, and unpartitioned (``plain``) paths."""

    partitions: dict[str, date]
    plain: tuple[str, ...]


def period_of(folder: str) -> date | None:
    """Parse the period from a partition directory name, or return None for any other name."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return date.fromisoformat(value) if column == PERIOD else None


def discover_layout(spark: SparkSession, part: Part) -> PartitionLayout:
    """Classify a part's paths as partitioned or unpartitioned by name, skipping empty ones."""
    partitions, unpartitioned_paths = [], []
    for path in part.folders:
        if period_of(path):
            partitions.append(path)
            continue
        names = [
            name
            for name in FileSystem(spark, path).names_in(path)
            if name[0] not in "_."
        ]
        if all(map(period_of, names)):
            partitions += [f"{path}/{name}" for name in names]
        else:
            unpartitioned_paths.append(path)
    return PartitionLayout(
        {path: period_of(path) for path in partitions}, tuple(unpartitioned_paths)
    )


def write_history(store: TableStore, table: str, rows: DataFrame) -> Part:
    """Write rows partitioned by period, with a ledger table's declared columns first, in order.

    Column order matters because Spark looks up Parquet footer statistics by position.
    """
    declared_columns = TABLES[table].names if table in TABLES else []
    if rows.columns[: len(declared_columns)] != declared_columns:
        rows = rows.selectExpr(*dict.fromkeys([*declared_columns, *rows.columns]))
    return store.write(table, rows, by_period=True)


def without_periods(store: TableStore, table: str, periods: Collection[date]) -> Part:
    """Return a replacement part for the table that excludes ``periods``, ready to commit.

    Other partitions are left in place. Unpartitioned files that contain any of the periods are
    rewritten as partitions, which is a one-time cost.
    """
    part = store.link(table)
    if not periods:
        return part
    layout = discover_layout(store.spark, part)
    retained_paths = [
        path for path, period in layout.partitions.items() if period not in periods
    ]
    other_paths = layout.plain
    unpartitioned_df = store.read_part(replace(part, folders=other_paths))
    if other_paths and not filter_periods(unpartitioned_df, periods).isEmpty():
        remaining_df = cluster_by_period(exclude_periods(unpartitioned_df, periods))
        other_paths = write_history(store, table, remaining_df).folders
    return replace(part, folders=(*retained_paths, *other_paths))


def partitioned(store: TableStore, table: str) -> Part:
    """Return the full table as a part, rewriting any unpartitioned files as partitions."""
    part = store.link(table)
    layout = discover_layout(store.spark, part)
    if not layout.plain:
        return part
    df = cluster_by_period(store.read_part(replace(part, folders=layout.plain)))
    return replace(
        part, folders=(*layout.partitions, *write_history(store, table, df).folders)
    )
