"""Tests that the dashboard audit detects every injected error and reports no false positives."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loanscape import ReportFilter, TableStore
from loanscape.errors import MissingTableError, SchemaError
from loanscape.plans.loading import load_batch
from loanscape.plans.publishing import audit_dashboard, publish_reports
from loanscape.quality.dashboard import diff_tables
from loanscape.runtime import create_small_df
from loanscape.sources.warehouse import create_warehouse
from tests.small_ledger import APRIL, APRIL_ROWS, MAY_ROWS
from tests.support import make_table_df, unordered


def collect_differences(
    spark, actual, expected, schema, actual_schema=None, key="k"
) -> list[tuple]:
    dfs = create_small_df(spark, actual, actual_schema or schema), create_small_df(
        spark, expected, schema
    )
    return unordered(diff_tables(*dfs, key, "report").drop("report"))


def test_diff_matches_exact_keys_with_null_safe_equality(spark):
    day = date(2024, 7, 31)
    actual = [(None, 1, None), ("a", None, day), ("B", 1, day), ("same", None, None)]
    expected = [(None, 2, None), ("a", -3, None), ("b", 1, day), ("same", None, None)]
    assert collect_differences(
        spark, actual, expected, "k string, n long, day date"
    ) == [
        (None, "n", "different", "1.000000", "2.000000"),
        ("B", None, "extra", None, None),
        ("a", "day", "different", "2024-07-31", None),
        ("a", "n", "different", None, "-3.000000"),
        ("b", None, "missing", None, None),
    ]


def test_numbers_are_compared_by_value_and_formatted_as_fixed_point(spark):
    actual = [(2021, 0.5), (2022, 1e12), (2023, 1e-4), (2024, float("nan"))]
    expected = [(year, Decimal("0.5") * (year == 2021)) for year, _ in actual]
    assert collect_differences(
        spark, actual, expected, "k int, x decimal(22,2)", "k long, x double"
    ) == [
        ("2022", "x", "different", "1000000000000.000000", "0.000000"),
        ("2023", "x", "different", "0.000100", "0.000000"),
        ("2024", "x", "different", "NaN", "0.000000"),
    ]


def test_duplicate_rows_are_reported_as_extra_without_masking_mismatches(spark):
    actual = [("a", "x"), ("a", "x"), ("b", "x"), ("b", None), ("c", "x"), ("c", "y")]
    assert collect_differences(
        spark, actual, [(key, "x") for key in "abc"], "k string, v string"
    ) == [
        ("a", None, "extra", None, None),
        ("b", None, "extra", None, None),
        ("b", "v", "different", None, "x"),
        ("c", None, "extra", None, None),
        ("c", "v", "different", "y", "x"),
    ]


@pytest.mark.parametrize(
    "shown, found",
    [
        ([("x",)], []),
        ([("x ",)], [(None, "v", "different", "x ", "x")]),
        ([], [(None, None, "missing", None, None)]),
    ],
)
def test_single_row_report_needs_no_key(spark, shown, found):
    assert collect_differences(spark, shown, [("x",)], "v string", key=None) == found


def test_audit_detects_stale_dashboard_after_next_load(spark, tmp_path):
    store = create_warehouse(spark, str(tmp_path / "in"))
    dashboard_dir = str(tmp_path / "dashboard")
    load_batch(store, make_table_df(spark, "import_data", APRIL_ROWS))
    publish_reports(spark, store.root, dashboard_dir)
    load_batch(store, make_table_df(spark, "import_data", MAY_ROWS))

    diffs = unordered(audit_dashboard(spark, store.root, dashboard_dir=dashboard_dir))
    assert {
        ("latest_period", None, "latest_eop", "different", "2024-04-30", "2024-05-31"),
        ("portfolio_kpis", None, "total_due", "different", "700.000000", "1090.000000"),
        ("loans_by_type", "SCL", "pct_of_total", "different", "0.500000", "0.200000"),
        ("loans_by_type", None, None, "missing", None, None),
        ("upcoming_maturities", "LN2", None, "extra", None, None),
    } < set(diffs)
    # When auditing as of April, only the latest approval year is stale, since it spans all periods.
    april_diffs_df = audit_dashboard(
        spark, store.root, dashboard_dir=dashboard_dir, period=APRIL
    )
    assert {diff[0] for diff in unordered(april_diffs_df)} == {"loans_year_to_date"}
    assert TableStore(spark, dashboard_dir).version == 1


def test_audit_reads_plain_parquet_and_validates_tables_and_schemas(
    spark, awkward, tmp_path
):
    filters = ReportFilter(year_from=2004)
    dashboard_dir = str(tmp_path)
    publish_reports(spark, awkward, f"{dashboard_dir}/edition", filters=filters)
    report_store = TableStore(spark, f"{dashboard_dir}/edition")
    with pytest.raises(MissingTableError, match="latest_period"):
        audit_dashboard(spark, awkward, dashboard_dir=dashboard_dir)

    for report in report_store.names():
        pq.write_table(
            report_store.read(report).toArrow(), tmp_path / f"{report}.parquet"
        )
    assert audit_dashboard(
        spark, awkward, dashboard_dir=dashboard_dir, filters=filters
    ).isEmpty()
    period_df = report_store.read("latest_period")
    for invalid_df in (
        period_df.drop("n_years"),
        period_df.withColumn("n_years", period_df.latest_eop),
    ):
        pq.write_table(invalid_df.toArrow(), tmp_path / "latest_period.parquet")
        with pytest.raises(SchemaError, match="n_years"):
            audit_dashboard(spark, awkward, dashboard_dir=dashboard_dir)
