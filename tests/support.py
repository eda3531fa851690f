"""Test helpers to write small tables, run SQL on DuckDB, compare results and inject failures."""

from __future__ import annotations

import io
import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loanscape.schema import STORED_TABLES, TABLES
from loanscape.sources.store import TableStore


def get_sample_tables_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to a ledger table's schema; extra keys are ignored, missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every ledger table as Parquet and return the directory; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def run_duckdb_query(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(tables_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def unordered(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, for order-insensitive comparison."""
    return sorted(
        tuples(rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode=mode)
    return buffer.getvalue()


def count_started_jobs(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local-mode session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def collect_stored_rows(store: TableStore) -> dict[str, list[tuple]]:
    return {table: unordered(store.read(table)) for table in STORED_TABLES}


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    to_rows = tuples if ordered else unordered
    for actual_row, expected_row in zip(to_rows(actual), to_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def stop_at_write(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, then fail each later one once its files are on disk."""
    write_counter = itertools.count()

    def inject_failure(write: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            result = write(*args, **kwargs)
            parts = result if isinstance(result, list) else [result]
            if (
                any(part.table == table for part in parts)
                and next(write_counter) >= after
            ):
                raise InjectedFailure(table)
            return result

        return wrapper

    patches = {
        name: inject_failure(getattr(TableStore, name))
        for name in ("write", "write_split")
    }
    with mock.patch.multiple(TableStore, **patches):
        yield


@contextmanager
def stop_after_batch(batch_id: int) -> Iterator[None]:
    """Fail a stream after a batch is committed to the tables but before Spark checkpoints it."""
    original_commit = TableStore.commit

    def commit_then_fail(store: TableStore, **changes) -> None:
        original_commit(store, **changes)
        notes = changes.get("notes") or {}
        if any(
            name.endswith("_batch") and value == batch_id
            for name, value in notes.items()
        ):
            raise InjectedFailure(batch_id)

    with mock.patch.object(TableStore, "commit", commit_then_fail):
        yield


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return found == wanted
