"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from loanscape import Ledger, ReportFilter
from loanscape.analytics import exposure, history
from loanscape.operators.admission import classify_keys, deduplicate_api_rows
from loanscape.operators.assembly import assemble
from loanscape.operators.cleaning import (
    filter_clean_rows,
    resolve_file_layouts,
    parse_api_rows,
    parse_csv_records,
)
from loanscape.operators.keys import find_key_conflicts, count_conflict_versions
from loanscape.plans.maintenance import compact_warehouse
from loanscape.reports import PAGES, kpis, loans, saved_filters
from loanscape.schema import value_columns
from tests.support import count_started_jobs, get_query_plan


@pytest.fixture(scope="module")
def warehouse(spark, awkward, tmp_path_factory) -> Ledger:
    warehouse_path = str(tmp_path_factory.mktemp("partitioned"))
    compact_warehouse(spark, awkward, warehouse_path)
    return Ledger.open(spark, warehouse_path)


@pytest.fixture(autouse=True)
def as_if_large(setting):
    """Disable automatic broadcast joins so queries are planned as for large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize(
    "report",
    [report for page in PAGES.values() for report in page],
    ids=lambda r: r.__name__,
)
def test_report_prunes_to_one_period_and_does_not_force_broadcast(warehouse, report):
    plan = get_query_plan(report(warehouse.snapshot()))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "end_of_period" in line
    ]
    assert scans and all(
        re.search(r"PartitionFilters[^]]*2024-05-31", scan) for scan in scans
    )


def test_listing_warehouse_periods_triggers_no_spark_job(spark, awkward, tmp_path):
    compact_warehouse(spark, awkward, str(tmp_path))
    expected_periods = Ledger.open(spark, awkward).periods
    n_jobs = count_started_jobs(spark)
    ledger = Ledger.open(spark, str(tmp_path))
    assert (ledger.periods, ledger.snapshot().period) == (
        expected_periods,
        expected_periods[-1],
    )
    assert count_started_jobs(spark) == n_jobs


def test_selecting_one_kpi_prunes_scan_to_one_column(warehouse):
    plan = get_query_plan(kpis.portfolio_kpis(warehouse.snapshot()).select("total_due"))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<borrowers_obligation:decimal(12,2)>"
    ]


def test_loans_by_status_aggregates_without_sorting_input(warehouse):
    stages = get_query_plan(loans.loans_by_status(warehouse.snapshot())).split(
        "Exchange"
    )
    assert "HashAggregate" in stages[-1] and "Sort" not in stages[-1]


def test_year_filter_is_pushed_down_to_file_scan(warehouse):
    plan = get_query_plan(
        loans.loans_by_type(warehouse.snapshot(ReportFilter(year_from=2004)))
    )
    assert "GreaterThanOrEqual(board_approval_date,2004-01-01)" in plan


def test_saved_filters_use_equi_join_with_loans(spark, awkward):
    ledger = Ledger.open(spark, awkward)
    plan = get_query_plan(
        saved_filters.kpis_per_filter(ledger.snapshot(), ledger["report_filters"])
    )
    assert not re.search("NestedLoop|Cartesian", plan)


def test_parsing_api_rows_uses_no_shuffle_or_python_udf(spark, awkward):
    plan = get_query_plan(parse_api_rows(Ledger.open(spark, awkward)["api_rows"]))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_cleaning_codegen_stays_within_jit_method_size_limit(spark, awkward, setting):
    setting("spark.sql.adaptive.enabled", "false")
    ledger = Ledger.open(spark, awkward)
    api_df = parse_api_rows(ledger["api_rows"])
    csv_df = parse_csv_records(
        ledger["csv_records"], resolve_file_layouts(ledger["csv_records"])
    )
    for df in (
        csv_df,
        filter_clean_rows(api_df),
        deduplicate_api_rows(api_df, ["row_id"]),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) <= 8000


def test_deduplication_partially_aggregates_before_shuffle(spark, awkward):
    ledger = Ledger.open(spark, awkward)
    plan = get_query_plan(
        deduplicate_api_rows(parse_api_rows(ledger["api_rows"]), ["row_id"])
    )
    assert "partial_min_by" in plan and plan.count("Exchange") == 1


def test_classify_keys_shuffles_only_duplicate_key_rows(
    spark, awkward, scratch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1m")
    ledger = Ledger.open(spark, awkward)
    plan = get_query_plan(
        classify_keys(ledger["import_data"], ledger["loans"], scratch)
    )
    assert "Window" not in plan and plan.count("Exchange hashpartitioning") == 1
    shuffle_input = plan.partition("Exchange hashpartitioning")[2].partition(
        "LeftOuter"
    )[0]
    assert "partial_min" in shuffle_input and "GreaterThan(n_rows,1)" in shuffle_input


def test_key_conflict_check_shuffles_only_duplicate_key_rows(
    spark, awkward, scratch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    setting("spark.sql.debug.maxToStringFields", "100")
    ledger = Ledger.open(spark, awkward)
    assert "borrower#" not in get_query_plan(
        find_key_conflicts(ledger["import_data"], ledger)
    )
    plan_lines = get_query_plan(
        count_conflict_versions(ledger["import_data"], ledger, scratch)
    ).splitlines()
    (wide_shuffle_idx,) = (
        i
        for i, line in enumerate(plan_lines)
        if "Exchange" in line and "borrower#" in line
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", plan_lines[wide_shuffle_idx + 2])


def test_portfolio_as_of_reuses_join_sort_order(warehouse):
    plan = get_query_plan(history.portfolio_as_of(warehouse, warehouse.latest_period))
    after_join = plan.partition("SortMergeJoin")[0].rpartition("Exchange")[2]
    assert "partial_max_by" in after_join and "Sort [" not in after_join
    assert warehouse.history("loans", "loan_money").columns[:2] == [
        "end_of_period",
        "loan_number",
    ]


def test_top_loans_per_country_applies_group_limit_before_shuffle(warehouse):
    plan = get_query_plan(exposure.top_loans_per_country(warehouse.snapshot()))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_skewed_project_id_triggers_adaptive_skew_join(spark, awkward, setting):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "40")
    base_ledger = Ledger.open(spark, awkward)
    skewed_loans_df = spark.range(60_000, numPartitions=8).selectExpr(
        "DATE '2024-05-31' AS end_of_period",
        "concat('L', id) AS loan_number",
        "if(id % 3 = 0, 'P1', concat('P', id)) AS project_id",
        *(f"'EC' AS {name}" for name in value_columns("loans") if name != "project_id"),
    )
    wide_df = assemble(
        Ledger(
            lambda table: skewed_loans_df if table == "loans" else base_ledger[table]
        )
    )
    assert wide_df.collect()
    assert re.search(r"Join\(skew=true\) \[project_id", get_query_plan(wide_df))


def test_vintage_curves_sorts_only_join_inputs_in_join_stage(spark, awkward):
    plan = get_query_plan(history.vintage_curves(Ledger.open(spark, awkward)))
    after_joins = plan.partition("SortMergeJoin")[0].rpartition("Exchange")[2]
    assert "SortMergeJoin" in plan and "Sort" not in after_joins
    assert plan.count("Exchange") == 5


def test_status_spells_shuffles_once(warehouse):
    assert get_query_plan(history.status_spells(warehouse)).count("Exchange") == 1
