"""Register the stored tables' directories as external tables in the Spark catalog.

History tables are partitioned by period and bucketed by loan number, so reports can join loans
to their satellite tables and run windows over a loan's history without a shuffle. The tables are
external, so catalog operations never modify their data files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanscape.errors import LedgerError
from loanscape.schema import HISTORY_TABLES, PERIOD, TABLES

_BUCKET_COLUMN = "loan_number"

# By default Spark shuffles for a join on the loan key, as the bucket column is only part of it.
BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def is_bucketed_by_loan(spark: SparkSession, table_name: str) -> bool:
    """Return whether a catalog table is bucketed by loan number only."""
    columns = spark.catalog.listColumns(table_name)
    return [column.name for column in columns if column.isBucket] == [_BUCKET_COLUMN]


def is_registered(
    spark: SparkSession, schema: str, table: str, path: str, num_buckets: int
) -> bool:
    """Return whether ``schema.table`` is registered at ``path``. Raise on a conflicting table."""
    full_name = f"{_quote_identifier(schema)}.{table}"
    exists = spark.catalog.tableExists(full_name)
    if exists and spark.catalog.getTable(full_name).description != _build_table_comment(
        table, path, num_buckets
    ):
        raise LedgerError(
            f"{full_name} is another table already; choose another schema or drop it"
        )
    return exists


def register_table(
    spark: SparkSession, schema: str, table: str, path: str, num_buckets: int
) -> None:
    """Create the external table ``schema.table`` at ``path``, creating the schema if needed."""
    layout_clause = f"""PARTITIONED BY ({PERIOD})
        CLUSTERED BY ({_BUCKET_COLUMN}) SORTED BY ({_BUCKET_COLUMN}) INTO {num_buckets:d} BUCKETS"""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
    spark.sql(
        f"""CREATE TABLE {_quote_identifier(schema)}.{table} ({TABLES[table].toDDL()}) USING parquet
        {layout_clause if table in HISTORY_TABLES else ""}
        LOCATION {_quote_literal(path)} COMMENT {_quote_literal(_build_table_comment(table, path, num_buckets))}"""
    )


def refresh_table(spark: SparkSession, schema: str, table: str) -> None:
    """Sync the table's partitions with its directory and refresh the cached file listing."""
    full_name = f"{_quote_identifier(schema)}.{table}"
    if table in HISTORY_TABLES:
        spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(full_name)


def write_bucketed(df: DataFrame, schema: str, path: str, num_buckets: int) -> None:
    """Write history rows to a new directory, with one sorted file per period and bucket.

    Spark only supports bucketed writes to tables, so a temporary one is registered for the write.
    """
    temp_table = f"{_quote_identifier(schema)}.incoming_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, _BUCKET_COLUMN).write.partitionBy(PERIOD)
    try:
        writer.bucketBy(num_buckets, _BUCKET_COLUMN).sortBy(_BUCKET_COLUMN)
        writer.saveAsTable(temp_table, format="parquet", path=path)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _build_table_comment(table: str, path: str, num_buckets: int) -> str:
    return f"Published to {path}" + (
        f" in {num_buckets} buckets" if table in HISTORY_TABLES else ""
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
