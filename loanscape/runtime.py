"""Scratch storage and concurrency helpers for multi-step jobs.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so
they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanscape.errors import LedgerError
from loanscape.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Name = TypeVar("Name")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise LedgerError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanscape-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for intermediate Parquet tables.

    Writing a table truncates lineage like a checkpoint, but also allows column pruning downstream
    and gives the optimizer accurate size statistics. Aggregates that are joined back to rows with
    a hot key are written here too, since Spark only splits a skewed join if it shuffles both
    sides for that join.

    The directory is deleted when the ``with`` block exits; use :func:`materialize` to retain the
    block's result.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self._spark = spark
        self._folder = make_unique_path(spark, label)

    def table(self, *dfs: DataFrame, **options: str) -> DataFrame:
        """Write the DataFrames to Parquet sequentially and read them back as one DataFrame."""
        paths = [f"{self._folder}/{uuid.uuid4().hex}" for _ in dfs]
        for df, path in zip(dfs, paths):
            df.write.options(**options).parquet(path)
        return self._spark.read.schema(dfs[0].schema).parquet(*paths)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Write the next iteration's state, then delete all tables previously written here."""
        previous_dir, self._folder = self._folder, make_unique_path(
            self._spark, "scratch"
        )
        try:
            return self.table(df)
        finally:
            FileSystem(self._spark, previous_dir).remove_tree(previous_dir)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        FileSystem(self._spark, self._folder).remove_tree(self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to its own directory and read it back, so it outlives its scratch tables."""
    return Scratch(df.sparkSession, "result").table(df)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override built-in Spark settings for actions run in the ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` overridden, without affecting jobs on the original."""
    return _create_sibling_session(
        spark, frozenset({**spark.conf.getAll, **settings}.items())
    )


@lru_cache(maxsize=8)
def _create_sibling_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    new_session = spark.newSession()
    for name, value in settings - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session, so ``settings`` apply to all DataFrames derived from it."""
    spark = df.sparkSession
    view = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, settings).table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def observe_metrics(df: DataFrame, *metrics: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that collects ``metrics`` during its first action.

    That action runs in a cloned session. In Spark 4.1, a session that has used an observation is
    no longer serializable, which prevents applying any fitted MLlib model from that session.
    """
    observation = Observation()
    return (
        with_session_settings(df, {}).observe(observation, *map(expr, metrics)),
        observation,
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags.

    All actions finish before this returns or raises, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few parameter or summary rows.

    Using Arrow gives a relation of known size that needs no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).where("false")
