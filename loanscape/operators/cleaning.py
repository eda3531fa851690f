"""Parse raw ledger text into the 33 typed staging columns.

The ``parse_*`` functions return every input row with its ID columns, the typed columns,
``reason`` and ``record``. The last two are null for valid rows. For invalid rows they hold the
rejection reason and the raw record, and the typed values are unreliable. Parsing API rows never
triggers a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, transform

from loanscape.errors import SchemaError
from loanscape.functions.csv_text import csv_fields, to_staging_name, to_staging_names
from loanscape.functions.parsing import (
    API_DATES,
    CSV_DATES,
    DateStyle,
    has_invalid_value,
    get_validation_errors,
    to_sql_literals,
    cast_to_staging_type,
)
from loanscape.schema import REQUIRED_COLUMNS, STAGING_COLUMNS

API_IDS = ("fetch_id", "row_id")
CSV_IDS = ("file_id", "record_no")

# Namibia's code "NA" looks like a null marker, so it is restored from the country name.
_NAMIBIA, _NAMIBIA_CODE = "Namibia", "NA"
_NAME_COLUMN_BY_CODE = {
    "country_code": "country",
    "guarantor_country_code": "guarantor",
}

_ROW_AS_JSON = f"to_json(struct({', '.join(STAGING_COLUMNS)}))"
_STAGING_NAMES = f"array({to_sql_literals(STAGING_COLUMNS)})"


def conform_columns(raw: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Select ``ids`` and the 33 ledger columns under their staging names, dropping the rest."""
    names = [name if name in ids else to_staging_name(name) for name in raw.columns]
    counts = Counter(names)
    missing = [name for name in (*ids, *STAGING_COLUMNS) if not counts[name]]
    colliding = [name for name in STAGING_COLUMNS if counts[name] > 1]
    if missing or colliding:
        raise SchemaError(f"missing columns: {missing}; colliding columns: {colliding}")
    return raw.toDF(*names).selectExpr(*ids, *STAGING_COLUMNS)


def parse_api_rows(api_rows: DataFrame, ids: Sequence[str] = API_IDS) -> DataFrame:
    """Parse API rows, which are already split into string columns."""
    return _parse(conform_columns(api_rows, ids), API_DATES, ids, _ROW_AS_JSON)


def parse_csv_records(
    records: DataFrame, layouts: DataFrame, date_style: DateStyle = CSV_DATES
) -> DataFrame:
    """Parse the data records of downloaded CSV files using each file's own header.

    ``layouts`` is the output of :func:`resolve_file_layouts`. It is joined to the records, so a
    large file is parsed by many tasks. Pass it as a materialized table so that Spark knows its
    size and can broadcast it when small enough, instead of shuffling the records.
    """
    with_fields = records.filter("record_no != 0").withColumn(
        "fields", csv_fields("record_text")
    )
    raw = with_fields.join(layouts, "file_id", "left").selectExpr(
        *CSV_IDS,
        "record_text",
        "if(positions IS NULL, 'no_header', header_problem) AS header_problem",
        *[
            f"get(fields, positions[{i}]) AS {name}"
            for i, name in enumerate(STAGING_COLUMNS)
        ],
    )
    return _parse(
        raw, date_style, CSV_IDS, "record_text", earlier_reason="header_problem"
    )


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return ``raw_names`` and normalized ``clean_names`` for each file that has a header."""
    header_records = records.filter("record_no = 0")
    raw_headers = header_records.select(
        "file_id", csv_fields("record_text").alias("raw_names")
    )
    return raw_headers.withColumn("clean_names", to_staging_names("raw_names"))


def resolve_file_layouts(
    records: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return staging column positions and any header errors for each file that has a header.

    ``aliases`` maps additional headers, such as publisher-specific ones, to staging names.
    """
    headers = extract_file_headers(records)
    if aliases:
        alias_pairs = [
            (to_staging_name(header), name) for header, name in aliases.items()
        ]
        alias_map = create_map(*(lit(text) for pair in alias_pairs for text in pair))
        resolved_names = transform(
            "clean_names", lambda name: coalesce(alias_map[name], name)
        )
        headers = headers.withColumn("clean_names", resolved_names)
    errors_expr = f"""transform({_STAGING_NAMES}, name ->
        CASE size(filter(clean_names, found -> found = name))
            WHEN 0 THEN concat('missing_column:', name)
            WHEN 1 THEN NULL
            ELSE concat('repeated_column:', name)
        END)"""
    return headers.selectExpr(
        "file_id",
        "size(clean_names) AS n_columns",
        f"transform({_STAGING_NAMES}, name -> int(array_position(clean_names, name)) - 1)"
        " AS positions",
        f"nullif(array_join({errors_expr}, ' '), '') AS header_problem",
    )


def find_domain_violations(api_rows: DataFrame) -> DataFrame:
    """Return one row per raw API value that is invalid for its staging type."""
    raw = _clear_overridden_codes(conform_columns(api_rows, ["row_id"]))
    errors_expr = f"if({has_invalid_value(API_DATES)}, {get_validation_errors(API_DATES)}, NULL) AS problems"
    # A plain inline would make Spark add a filter that runs all the checks a second time.
    violations = raw.selectExpr("row_id", errors_expr).selectExpr(
        "row_id", "inline_outer(problems)"
    )
    return violations.filter("problem IS NOT NULL")


def missing_required_reason() -> Column:
    """Build a rejection reason listing a row's null required columns; null if there are none."""
    reasons = [
        f"if({name} IS NULL, 'missing_required:{name}', NULL)"
        for name in REQUIRED_COLUMNS
    ]
    return F.expr(f"nullif(concat_ws(' ', {', '.join(reasons)}), '')")


def reject_incomplete(parsed: DataFrame) -> DataFrame:
    """Mark otherwise valid rows as rejected if they are missing a required value."""
    with_reason = parsed.withColumn(
        "reason", coalesce("reason", missing_required_reason())
    )
    record_expr = f"if(reason IS NULL, NULL, coalesce(record, {_ROW_AS_JSON}))"
    return with_reason.withColumn("record", F.expr(record_expr))


def filter_clean_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection reason."""
    return parsed.filter("reason IS NULL").drop("reason", "record")


def filter_complete_rows(staged: DataFrame) -> DataFrame:
    """Return the staging rows where all six required columns are non-null."""
    return staged.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def _clear_overridden_codes(raw: DataFrame) -> DataFrame:
    """Null out codes that the country name overrides so that they cannot fail validation."""
    return raw.withColumns(
        {
            code_col: F.expr(f"if({name_col} = '{_NAMIBIA}', NULL, {code_col})")
            for code_col, name_col in _NAME_COLUMN_BY_CODE.items()
        }
    )


def _parse(
    raw: DataFrame,
    date_style: DateStyle,
    ids: Sequence[str],
    record_expr: str,
    earlier_reason: str = "NULL",
) -> DataFrame:
    cast_exprs = {
        name: cast_to_staging_type(name, date_style) for name in STAGING_COLUMNS
    }
    for code_col, name_col in _NAME_COLUMN_BY_CODE.items():
        cast_exprs[code_col] = (
            f"if({name_col} = '{_NAMIBIA}', '{_NAMIBIA_CODE}', {cast_exprs[code_col]})"
        )
    errors_expr = f"transform({get_validation_errors(date_style)}, p -> concat(p.problem, ':', p.column_name))"
    # The error list is never empty, but nullif keeps the reason nullable. Otherwise Spark would
    # prune the list from a valid-row filter and fuse the other checks into one oversized method.
    reason_expr = (
        f"coalesce({earlier_reason}, nullif(array_join({errors_expr}, ' '), ''))"
    )
    rejection_expr = f"""if(
        {earlier_reason} IS NOT NULL OR {has_invalid_value(date_style)},
        named_struct('reason', {reason_expr}, 'record', {record_expr}),
        NULL)"""
    parsed = _clear_overridden_codes(raw).selectExpr(
        *ids,
        *[f"{expr} AS {name}" for name, expr in cast_exprs.items()],
        f"{rejection_expr} AS rejection",
    )
    return parsed.selectExpr(*ids, *STAGING_COLUMNS, "rejection.*")
