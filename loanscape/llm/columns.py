"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def make_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row of a batch.

    Arguments are converted to Python objects one row at a time. The UDF is marked
    non-deterministic so that Spark never copies it into a filter and evaluates it twice.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array(
            (function(*row) for row in rows), arrow_type, size=len(arrays[0])
        )

    return arrow_udf(apply, spark_type).asNondeterministic()
