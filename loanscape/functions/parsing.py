"""SQL expressions that validate and cast the publisher's raw string values.

They are built as SQL strings because they are applied to 33 columns at once, where the Column API
would spend seconds on JVM calls before any row is read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import DataType, VarcharType

from loanscape.schema import AMOUNT, DATE, LEDGER_TYPES, PERIOD, RATE

# Values treated as null. Matching is case-sensitive and applies to the whole field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Integer digits that never overflow each type, even after rounding up. Raw rates are percentages.
_SAFE_DIGITS = {AMOUNT: 9, RATE: 2}
# Fast path: half of all balances are exactly this string and need no parsing.
_ZERO = "0.00"


@dataclass(frozen=True)
class DateStyle:
    """A source's date format: a strict regex, and SQL that converts ``{0}`` to year-month-day.

    Values are never parsed as timestamps, so the session time zone cannot shift a date.
    """

    pattern: str
    year_month_day: str


# 2024-07-31T00:00:00.000
API_DATES = DateStyle(r"\A(?!0000)\d{4}-\d\d-\d\dT00:00:00\.000\z", "{0}")
# 07/31/2024 12:00:00 AM, with a 24-hour time and a literal AM suffix
CSV_DATES = DateStyle(
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d AM\z",
    "concat(substr(substring_index({0}, '/', -1), 1, 4), '-',"
    " replace(substring_index({0}, '/', 2), '/', '-'))",
)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format constants as a list of SQL literals. They must not contain quotes or backslashes."""
    return ", ".join(f"'{value}'" for value in values)


def is_null_token(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is one of :data:`NULL_TOKENS`."""
    return f"{expr} IN ({to_sql_literals(NULL_TOKENS)})"


def try_parse_date(expr: str, style: DateStyle) -> str:
    """Build SQL that parses ``expr`` as a date; null if invalid or not in the exact format."""
    return f"if({expr} RLIKE r'{style.pattern}', {_convert(expr, DATE, style)}, NULL)"


def cast_to_staging_type(col_name: str, style: DateStyle) -> str:
    """Build SQL that casts a raw ledger column to its staging type.

    Assumes :func:`has_invalid_value` has validated the format. Only the period is revalidated,
    because jobs read it on its own to find the partitions that a delivery affects.
    """
    dtype = LEDGER_TYPES[col_name]
    if col_name == PERIOD:
        return try_parse_date(col_name, style)
    cast_expr = _convert(
        f"if({is_null_token(col_name)}, NULL, {col_name})", dtype, style
    )
    return (
        f"if({col_name} = '{_ZERO}', {_ZERO}, {cast_expr})"
        if dtype == AMOUNT
        else cast_expr
    )


def has_invalid_value(style: DateStyle) -> str:
    """Build a predicate: true if any of a row's 33 raw values is invalid, else false or null."""
    return " OR ".join(
        _is_invalid(name, dtype, style) for name, dtype in LEDGER_TYPES.items()
    )


def get_validation_errors(style: DateStyle) -> str:
    """Build SQL for an array of (column_name, problem, raw_value), one per invalid value in a row.

    Use it as ``if(has_invalid_value, get_validation_errors, NULL)``. Spark interprets higher-order
    functions, so in that form the checks compile to many short methods. On their own, whole-stage
    codegen would turn them into a single method too large for the JVM to compile.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in LEDGER_TYPES.items():
        columns_by_type[dtype].append(name)
    error_arrays = [
        f"""zip_with(array({to_sql_literals(names)}), array({", ".join(names)}), (name, raw) -> if(
            {_is_invalid("raw", dtype, style)},
            named_struct('column_name', name, 'problem', {_classify_error("raw", dtype)}, 'raw_value', raw),
            NULL))"""
        for dtype, names in columns_by_type.items()
    ]
    return f"array_compact(concat({', '.join(error_arrays)}))"


def _convert(expr: str, dtype: DataType, style: DateStyle) -> str:
    if dtype == DATE:
        return f"try_cast({style.year_month_day.format(expr)} AS DATE)"
    if dtype == AMOUNT:
        return f"try_cast({expr} AS {AMOUNT.simpleString()})"
    if dtype == RATE:
        # A percentage with scale 4 is a fraction with scale 6, so this rounds only once.
        return (
            f"CAST(try_cast({expr} AS DECIMAL(7, 4)) * 0.01 AS {RATE.simpleString()})"
        )
    return expr


def _is_number(expr: str, max_digits: int | None = None) -> str:
    """Build a predicate matching ASCII digits with an optional minus sign and fractional part."""
    return rf"{expr} RLIKE r'\A-?\d{{1,{max_digits or ''}}}+(?:\.\d++)?+\z'"


def _is_invalid(expr: str, dtype: DataType, style: DateStyle) -> str:
    """Build a predicate that checks whether ``expr`` is invalid for ``dtype``.

    Cheap checks run first: a short number cannot be out of range, nor a short string too long.
    """
    if isinstance(dtype, VarcharType):
        invalid = (
            f"octet_length({expr}) > {dtype.length} AND length({expr}) > {dtype.length}"
        )
    elif dtype == DATE:
        invalid = f"{expr} NOT RLIKE r'{style.pattern}' OR {_convert(expr, dtype, style)} IS NULL"
    else:
        trivially_valid = (
            f"{expr} = '{_ZERO}' OR {_is_number(expr, _SAFE_DIGITS[dtype])}"
        )
        in_range = f"{_convert(expr, dtype, style)} IS NOT NULL"
        invalid = f"NOT ({trivially_valid} OR {_is_number(expr)} AND {in_range})"
    # Rarely evaluated, so use a single literal rather than a list the planner has to traverse.
    null_tokens = f"split('{';'.join(NULL_TOKENS)}', ';')"
    return f"(({invalid}) AND NOT array_contains({null_tokens}, {expr}))"


def _classify_error(expr: str, dtype: DataType) -> str:
    """Build SQL that returns the error code for a value known to be invalid."""
    if isinstance(dtype, VarcharType):
        return "'too_long'"
    if dtype == DATE:
        return "'bad_date'"
    return f"if({_is_number(expr)}, 'out_of_range', 'bad_number')"
