"""Data quality checks on raw CSV files and API fetches before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanscape.functions.parsing import is_null_token, to_sql_literals
from loanscape.operators.cleaning import (
    filter_clean_rows,
    extract_file_headers,
    resolve_file_layouts,
    parse_api_rows,
    parse_csv_records,
)
from loanscape.operators.periods import collect_periods
from loanscape.operators.shapes import fetch_shapes, file_shapes
from loanscape.runtime import Scratch
from loanscape.schema import API_COLUMNS, LOAN_KEY, PERIOD, STAGING_COLUMNS

MATCH_STATUSES = ("equal", "different", "csv_only", "api_only")


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Return the status of each header field, plus any missing staging columns, per file."""
    expected = f"array({to_sql_literals(STAGING_COLUMNS)})"
    present = f"""transform(clean_names, (name, i) -> named_struct(
        'position', i + 1,
        'raw_name', raw_names[i],
        'clean_name', name,
        'status', CASE
            WHEN NOT array_contains({expected}, name) THEN 'unknown'
            WHEN size(filter(clean_names, other -> other = name)) > 1 THEN 'repeated'
            ELSE 'ok'
        END))"""
    missing = f"""transform(array_except({expected}, clean_names), name -> named_struct(
        'position', int(NULL),
        'raw_name', string(NULL),
        'clean_name', name,
        'status', 'missing'))"""
    return (
        records.select("file_id")
        .distinct()
        .join(extract_file_headers(records), "file_id", "left")
        .withColumn("clean_names", expr("nvl(clean_names, array())"))
        .selectExpr("file_id", f"inline(concat({present}, {missing}))")
    )


def compute_delivery_shapes(
    records: DataFrame, api_rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute row and column counts for each file and fetch, before and after cleaning."""
    layouts = scratch.table(resolve_file_layouts(records))
    csv_shapes = file_shapes(parse_csv_records(records, layouts), layouts)
    return csv_shapes.union(fetch_shapes(parse_api_rows(api_rows))).drop("rejected_for")


def profile_columns(api_rows: DataFrame) -> DataFrame:
    """Profile nulls, null tokens and exact distinct counts per fetch and raw column.

    Value counts are pre-aggregated before the shuffle, and all metrics are derived from them.
    """
    unpivoted = api_rows.selectExpr(
        "fetch_id", f"posexplode(array({', '.join(API_COLUMNS)})) AS (position, raw)"
    )
    value_counts = unpivoted.groupBy("fetch_id", "position", "raw").agg(
        expr("count(*) AS n")
    )
    profile = (
        value_counts.selectExpr("*", f"if({is_null_token('raw')}, NULL, raw) AS value")
        .groupBy("fetch_id", "position")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(raw IS NULL, n, 0)) AS n_null"),
            expr("sum(if(raw IS NOT NULL AND value IS NULL, n, 0)) AS n_missing_words"),
            expr("count(value) AS n_distinct"),
            expr("max(length(value)) AS max_length"),
            expr("min(if(value IS NULL, NULL, struct(-n, value))).value AS top_value"),
        )
    )
    column_name_expr = f"array({to_sql_literals(API_COLUMNS)})[position] AS column_name"
    return profile.selectExpr("fetch_id", column_name_expr, *profile.columns[2:])


def compare_sources(
    records: DataFrame, api_rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign one of :data:`MATCH_STATUSES` to each loan key in the periods the CSV files cover.

    The sources match on a key when they have the same set of distinct cleaned rows for it. The
    API archive is much larger than the files, so it is filtered to their periods before parsing.
    """
    layouts = scratch.table(resolve_file_layouts(records))
    csv_df = _filter_keyed_rows(scratch.table(parse_csv_records(records, layouts)))
    period_strings = [
        f"{period.isoformat()}T00:00:00.000" for period in collect_periods(csv_df)
    ]
    api_df = _filter_keyed_rows(
        parse_api_rows(api_rows.filter(col(PERIOD).isin(period_strings)))
    )
    versions = (
        csv_df.selectExpr("*", "true AS from_csv")
        .union(api_df.selectExpr("*", "false"))
        .groupBy(*STAGING_COLUMNS)
        .agg(
            expr("bool_or(from_csv) AS in_csv"), expr("bool_or(NOT from_csv) AS in_api")
        )
    )
    status_expr = """CASE
        WHEN bool_and(in_csv AND in_api) THEN 'equal'
        WHEN NOT bool_or(in_api) THEN 'csv_only'
        WHEN NOT bool_or(in_csv) THEN 'api_only'
        ELSE 'different'
    END AS agreement"""
    return versions.groupBy(*LOAN_KEY).agg(expr(status_expr))


def count_match_statuses(key_statuses: DataFrame) -> DataFrame:
    """Count keys by match status for each period present in both sources."""
    count_exprs = [
        expr(f"count_if(agreement = '{status}') AS n_{status}")
        for status in MATCH_STATUSES
    ]
    in_both_sources = "n_equal + n_different > 0 OR n_csv_only > 0 AND n_api_only > 0"
    return key_statuses.groupBy(PERIOD).agg(*count_exprs).filter(in_both_sources)


def _filter_keyed_rows(parsed: DataFrame) -> DataFrame:
    return (
        filter_clean_rows(parsed).dropna(subset=LOAN_KEY).selectExpr(*STAGING_COLUMNS)
    )
