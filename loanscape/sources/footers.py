"""Compute the maximum of a history column from Parquet footer statistics.

Spark pushes ``max`` down to the footers only with the V2 Parquet source and aggregate pushdown
enabled. Both are set in a cloned session, so other jobs are unaffected.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loanscape.runtime import clone_session
from loanscape.schema import PERIOD
from loanscape.sources.partitions import PartitionLayout

logger = logging.getLogger(__name__)

_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_date(
    spark: SparkSession, layout: PartitionLayout, schema: StructType, column: str
) -> date | None:
    """Return the maximum of a history table's date column, or None if it has no values.

    Spark looks up statistics by column position, which is guaranteed for files written by this
    library and easy to verify for a single file. For other directories, the footers provide a
    candidate that is confirmed by scanning the few row groups that can match or exceed it. Files
    without statistics fall back to a scan.
    """
    columns_match = all(
        _read_file_columns(spark, path) == schema.names for path in layout.plain
    )
    values = [
        _compute_max_date(
            spark, layout.plain, schema, column, positions_are_sure=columns_match
        )
    ]
    if column == PERIOD:
        values += layout.partitions.values()
    else:
        file_schema = StructType([field for field in schema if field.name != PERIOD])
        for written_by_store in (True, False):
            paths = [
                path
                for path in layout.partitions
                if ("/write=" in path) == written_by_store
            ]
            values.append(
                _compute_max_date(
                    spark,
                    paths,
                    file_schema,
                    column,
                    positions_are_sure=written_by_store,
                )
            )
    return max((value for value in values if value is not None), default=None)


def read_with_aggregate_pushdown(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet with aggregate pushdown, so simple min, max and count queries scan no rows."""
    reader = clone_session(spark, _PUSHDOWN_SETTINGS).read.schema(schema)
    return reader.option("recursiveFileLookup", True).parquet(*paths)


def _read_file_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return a Parquet file's column names in order, or None for a directory."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if not hadoop_path.getFileSystem(hadoop_conf).isFile(hadoop_path):
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    columns = (
        reader.readFooter(hadoop_conf, hadoop_path)
        .getFileMetaData()
        .getSchema()
        .getColumns()
    )
    return re.findall(r"\[([^][]*)\] ", columns.toString())


def _compute_max_date(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    column: str,
    positions_are_sure: bool,
) -> date | None:
    def collect_max(input_df: DataFrame) -> date | None:
        return input_df.selectExpr(f"max({column})").collect()[0][0]

    if not paths:
        return None
    df = read_with_aggregate_pushdown(spark, paths, schema)
    try:
        max_date = collect_max(df)
    except (Py4JJavaError, PySparkException):
        logger.info(
            "the footers do not tell the greatest %s; reading the column", column
        )
        max_date = None
    if max_date is not None and not positions_are_sure:
        max_date = collect_max(df.filter(col(column) >= max_date))
    # Any filter disables aggregate pushdown and forces Spark to scan the column.
    return (
        collect_max(df.filter(f"{column} IS NOT NULL"))
        if max_date is None
        else max_date
    )
