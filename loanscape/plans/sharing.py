"""Publishing of stored tables for SQL clients and dashboards that do not use this library."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from loanscape.functions.measures import totals
from loanscape.ledger import CatalogLedger, StoredLedger
from loanscape.runtime import run_concurrently, materialize
from loanscape.schema import AMOUNT, DATE, HISTORY_TABLES, PERIOD, STORED_TABLES, TABLES
from loanscape.sources.files import FileSystem
from loanscape.sources.partitions import partitioned
from loanscape.sources.publication import Publication, validate_publication
from loanscape.sources.store import TableStore
from loanscape.sources.warehouse import commit_tables, open_warehouse, get_publication

_LOANS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 4


def publish_stored_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    folders: Mapping[str, str] | None = None,
    schema: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the six warehouse tables at stable paths and return control totals.

    Every later job that modifies the warehouse also updates ``folders`` (one per table, by default
    under ``published`` in the warehouse). They are registered as tables in the catalog ``schema``
    and as views with unqualified names. History tables are bucketed by loan number so they join
    without a shuffle; ``buckets`` defaults to one per million loans. Omitted options keep their
    previous values. Changing the folders or bucket count requires a different schema.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    previous = get_publication(store)
    defaults = previous or _default_publication(store)
    folders = _validate_folders(spark, {**defaults.folders, **(folders or {})})
    publication = Publication(
        folders, schema or defaults.schema, buckets or defaults.buckets
    )
    if publication != previous:
        partition_actions = {
            table: partial(partitioned, store, table) for table in HISTORY_TABLES
        }
        store.commit(replace=run_concurrently(spark, partition_actions).values())
        validate_publication(store, publication)
        commit_tables(store, publication=publication)
    CatalogLedger(spark, publication.schema).create_views()
    return materialize(compute_control_totals(spark, folders))


def compute_control_totals(
    spark: SparkSession, folders: Mapping[str, str]
) -> DataFrame:
    """Compute row counts, null counts and total due per table and period directly from files."""

    def compute_table_totals(table: str, folder: str) -> DataFrame:
        df = spark.read.schema(TABLES[table]).parquet(folder)
        null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
        if table != "loan_money":
            df = df.withColumn("borrowers_obligation", lit(None).cast(AMOUNT))
        has_periods = table in HISTORY_TABLES
        metrics = df.groupBy([PERIOD] if has_periods else []).agg(
            expr("count(*) AS n_rows"),
            expr(f"nvl(sum({null_count_expr}), 0) AS n_nulls"),
            *totals("total_due"),
        )
        return metrics.select(
            lit(table).alias("table_name"),
            col(PERIOD) if has_periods else lit(None).cast(DATE).alias(PERIOD),
            lit(folder).alias("path"),
            *("n_rows", "n_nulls", "total_due"),
        )

    return reduce(
        DataFrame.union, (compute_table_totals(*entry) for entry in folders.items())
    )


def _default_publication(store: TableStore) -> Publication:
    n_loans = StoredLedger(store).snapshot().rows("loans").count()
    return Publication(
        {table: f"{store.root}/published/{table}" for table in STORED_TABLES},
        f"ledger_{hashlib.sha256(store.root.encode()).hexdigest()[:12]}",
        max(n_loans // _LOANS_PER_BUCKET, _MIN_BUCKETS),
    )


def _validate_folders(
    spark: SparkSession, folders: Mapping[str, str]
) -> dict[str, str]:
    if unknown := set(folders) - set(STORED_TABLES):
        raise ValueError(
            f"{sorted(unknown)} are not stored tables; choose from {STORED_TABLES}"
        )
    paths = {
        table: FileSystem(spark, path).qualified(path)
        for table, path in folders.items()
    }
    if any(
        f"{path}/".startswith(f"{other}/")
        for path, other in permutations(paths.values(), 2)
    ):
        raise ValueError("every table needs a folder of its own, outside the others")
    return paths
