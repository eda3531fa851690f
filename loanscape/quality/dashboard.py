"""Validation of dashboard data against reports recomputed from the stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NullType, NumericType

from loanscape.errors import MissingTableError, SchemaError
from loanscape.ledger import Snapshot
from loanscape.reports import KEYS, PAGES
from loanscape.sources.files import FileSystem
from loanscape.sources.store import TableStore


def open_dashboard(spark: SparkSession, location: str) -> Callable[[str], DataFrame]:
    """Return a report reader backed by one published version or plain ``<report>.parquet``."""
    store = TableStore(spark, location)
    fs = FileSystem(spark, location)

    def read_report(report: str) -> DataFrame:
        if report in store:
            return store.read(report)
        if not fs.exists(f"{location}/{report}.parquet"):
            raise MissingTableError(
                f"the dashboard in {location} lacks the report {report!r}"
            )
        return spark.read.parquet(f"{location}/{report}.parquet")

    return read_report


def dashboard_problems(
    dashboard: Callable[[str], DataFrame], snapshot: Snapshot
) -> dict[str, DataFrame]:
    """Map each report name to its :func:`diff_tables` result, which is empty on a match."""
    reports = {report.__name__: report for page in PAGES.values() for report in page}
    return {
        name: diff_tables(dashboard(name), report(snapshot), KEYS.get(report), name)
        for name, report in reports.items()
    }


def diff_tables(
    actual: DataFrame, expected: DataFrame, key: str | None, report: str
) -> DataFrame:
    """Return one row per 'missing' or 'extra' row and per 'different' value.

    Rows are matched on ``key``; without a key, a single row is expected. Comparison is null-safe,
    numbers compare by value regardless of type, and strings must match exactly. A duplicate key in
    ``actual`` is 'extra', and each column with a mismatch in any of its rows is also 'different'.
    Extra columns in ``actual`` are ignored; missing or incompatible ones raise ``SchemaError``.

    The two tables are unioned so that a single aggregation compares all columns.
    """
    _check_columns(actual, expected, report)
    keys = [key] if key else []

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        struct_expr = (
            f"struct({', '.join(f'{c} AS {c}' for c in expected.columns)}) AS {alias}"
        )
        df = df.selectExpr(*keys, struct_expr)
        # The aggregation needs this shuffle anyway; doing it here eliminates the report's sort.
        return df.repartition(*keys) if keys else df

    agg_exprs = [expr("count(shown) AS n_shown"), expr("count(expected) AS n_expected")]
    diff_exprs = [
        _build_diff_expr("n_shown = 0", "missing"),
        _build_diff_expr("n_shown > n_expected", "extra"),
    ]
    for field in expected.drop(*keys).schema:
        min_col, max_col, expected_col = (
            f"{field.name}_{suffix}" for suffix in ("least", "greatest", "right")
        )
        # Wrap the value in a struct so that min() sorts nulls first instead of ignoring them.
        wrapped_value = f"if(shown IS NULL, NULL, struct(shown.{field.name} AS value))"
        agg_exprs += [
            expr(f"min({wrapped_value}).value AS {min_col}"),
            expr(f"max(shown.{field.name}) AS {max_col}"),
            expr(f"max(expected.{field.name}) AS {expected_col}"),
        ]
        actual_value = f"if({min_col} <=> {expected_col}, {max_col}, {min_col})"
        is_mismatch = f"n_shown > 0 AND n_expected > 0 AND NOT ({actual_value} <=> {expected_col})"
        formatted_values = (
            _format_value(value, field.dataType)
            for value in (actual_value, expected_col)
        )
        diff_exprs.append(
            _build_diff_expr(
                is_mismatch, "different", f"'{field.name}'", *formatted_values
            )
        )

    unioned = pack_as_struct(actual, "shown").unionByName(
        pack_as_struct(expected, "expected"), allowMissingColumns=True
    )
    return (
        unioned.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(
            f"'{report}' AS report",
            f"string({key or 'NULL'}) AS row_key",
            f"inline(array_compact(array({', '.join(diff_exprs)})))",
        )
    )


def _check_columns(actual: DataFrame, expected: DataFrame, report: str) -> None:
    for field in expected.schema:
        if field.name not in actual.columns:
            raise SchemaError(f"the dashboard's {report} lacks the column {field.name}")
        dtypes = actual.schema[field.name].dataType, field.dataType
        both_numeric = all(isinstance(dtype, NumericType) for dtype in dtypes)
        if not both_numeric and dtypes[0] not in (field.dataType, NullType()):
            actual_type, expected_type = (dtype.simpleString() for dtype in dtypes)
            raise SchemaError(
                f"the dashboard's {report}.{field.name} is {actual_type}, not {expected_type}"
            )


def _build_diff_expr(
    condition: str,
    problem: str,
    column: str = "NULL",
    actual: str = "NULL",
    expected: str = "NULL",
) -> str:
    return f"""if({condition}, named_struct(
        'column_name', string({column}), 'problem', '{problem}',
        'shown', string({actual}), 'expected', string({expected})), NULL)"""


def _format_value(value: str, dtype: DataType) -> str:
    """Build a SQL expression that formats finite numbers with exactly six decimal places."""
    if isinstance(dtype, NumericType):
        return f"nvl(string(try_cast({value} AS DECIMAL(38, 6))), string({value}))"
    return value
