"""A Parquet table store with atomic multi-table commits.

Readers must never see a load or key change applied to only some tables. Each write therefore goes
to a new directory, and a single commit file then lists the directories of every table::

    root/loans/write=<id>/end_of_period=2024-05-31/part-....parquet
    root/countries/write=<id>/part-....parquet
    root/_commits/0000000007.json

The store only swaps directory references. A table is exactly the rows that ``spark.read.parquet``
returns for its directories. A single writer at a time is assumed.
"""

from __future__ import annotations

import logging
import re
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanscape.errors import MissingTableError
from loanscape.runtime import create_empty_df, make_unique_path
from loanscape.schema import PERIOD, TABLES
from loanscape.sources.files import CommitLog, FileSystem, make_unique_name

logger = logging.getLogger(__name__)

_PARTITION_SUFFIX_PATTERN = re.compile(r"(?:/[^/=]+=[^/]*)+$")


@dataclass(frozen=True)
class Part:
    """A set of data directories for one table, invisible to readers until committed."""

    table: str
    schema: StructType
    folders: tuple[str, ...] = ()


class TableStore:
    """A snapshot of the tables under ``root``, as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._log = CommitLog(spark, self.root)
        self._lock = threading.Lock()

    @classmethod
    def for_job(cls, spark: SparkSession, root: str | None, label: str) -> TableStore:
        """Open the store at ``root``, or a new one in the shared directory if no root is given."""
        if not root:
            root = make_unique_path(spark, label)
            logger.info("no folder was given for the %s tables; using %s", label, root)
        return cls(spark, root)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.version

    @property
    def notes(self) -> dict:
        """Small metadata values committed with the tables, such as streaming progress."""
        return self._log.state.get("notes", {})

    @property
    def _tables(self) -> dict[str, dict]:
        return self._log.state.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._tables)

    def read(self, table: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the DataFrame."""
        return self.read_part(self.link(table))

    def with_stored(self, table: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the table's existing rows, if the table exists."""
        if table not in self:
            return df
        return df.unionByName(self.read(table), allowMissingColumns=True)

    def link(self, table: str) -> Part:
        """Return a full table as a part. Committing it to another store makes a shallow clone.

        A ledger table that is not in the commit log falls back to plain ``<table>.parquet``.
        """
        if table in self:
            entry = self._tables[table]
            paths = (
                path if ":/" in path else f"{self.root}/{path}"
                for path in entry["folders"]
            )
            return Part(table, StructType.fromJson(entry["schema"]), tuple(paths))
        path = f"{self.root}/{table}.parquet"
        if table not in TABLES or not self._files.exists(path):
            raise MissingTableError(f"there is no table {table!r} in {self.root}")
        return Part(table, TABLES[table], (path,))

    def read_part(self, part: Part) -> DataFrame:
        """Read a part, committed or not, using one scan per base path."""
        paths_by_base = defaultdict(list)
        for path in part.folders:
            paths_by_base[_PARTITION_SUFFIX_PATTERN.sub("", path)].append(path)
        scans = []
        for base_path, paths in paths_by_base.items():
            reader = self.spark.read.schema(part.schema)
            reader = (
                reader if base_path in paths else reader.option("basePath", base_path)
            )
            df = reader.parquet(*paths)
            scans.append(
                df if df.columns == part.schema.names else df[part.schema.names]
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, part.schema)
        )

    def write(
        self, table: str, df: DataFrame, by_period: bool = False, **options: str
    ) -> Part:
        """Write ``df`` to a new directory, optionally partitioned by period."""
        path = f"{self.root}/{table}/write={make_unique_name()}"
        df.write.options(**options).parquet(
            path, partitionBy=PERIOD if by_period else None
        )
        return Part(table, df.schema, (path,))

    def write_split(
        self,
        df: DataFrame,
        table_column: str,
        columns_by_table: Mapping[str, list[str]],
    ) -> list[Part]:
        """Write several tables in one pass, routing each row to the table in ``table_column``."""
        base_path = (
            f"{self.root}/{'+'.join(columns_by_table)}/write={make_unique_name()}"
        )
        df.write.parquet(base_path, partitionBy=table_column)
        parts = []
        for table, columns in columns_by_table.items():
            paths = filter(self._files.exists, [f"{base_path}/{table_column}={table}"])
            parts.append(
                Part(table, StructType([df.schema[c] for c in columns]), tuple(paths))
            )
        return parts

    def commit(
        self,
        *,
        replace: Iterable[Part] = (),
        append: Iterable[Part] = (),
        notes: Mapping[str, object] | None = None,
        reset: bool = False,
    ) -> None:
        """Apply the ``replace`` parts and then the ``append`` parts in one atomic commit.

        ``reset`` first clears all existing tables and notes.
        """
        with self._lock:
            tables, existing_notes = (
                ({}, {}) if reset else (dict(self._tables), self.notes)
            )
            for part in replace:
                tables[part.table] = self._entry(part, [])
            for part in append:
                existing_paths = tables.get(part.table, {}).get("folders", [])
                tables[part.table] = self._entry(part, existing_paths)
            self._log.append(
                {"tables": tables, "notes": {**existing_notes, **(notes or {})}}
            )

    def superseded_folders(self) -> list[str]:
        """List replaced or uncommitted directories, for the operator's retention policy.

        An earlier shallow clone of this store may still reference them.
        """
        active_paths = {
            path for table in self.names() for path in self.link(table).folders
        }
        active_parents = {path.rpartition("/")[0] for path in active_paths}

        def find_unreferenced(parent: str, marker: str) -> Iterable[str]:
            for path in (
                f"{parent}/{n}" for n in self._files.names_in(parent) if marker in n
            ):
                if path not in active_paths:
                    yield from (
                        find_unreferenced(path, "=")
                        if path in active_parents
                        else [path]
                    )

        tables = self._files.names_in(self.root)
        return [
            path
            for table in tables
            for path in find_unreferenced(f"{self.root}/{table}", "write=")
        ]

    def _entry(self, part: Part, existing_paths: list[str]) -> dict:
        """Build a table's commit log entry, using the declared schema for ledger tables.

        Paths under the root are stored as relative paths, so the store can be relocated.
        """
        new_paths = [path.removeprefix(f"{self.root}/") for path in part.folders]
        schema = TABLES.get(part.table, part.schema)
        return {"schema": schema.jsonValue(), "folders": [*existing_paths, *new_paths]}


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table with its declared schema from a store or a directory of plain Parquet tables."""
    return TableStore(spark, location).read(table)
