"""Test reports against hand-computed results, using a warehouse built by two real batch loads."""

from __future__ import annotations

from datetime import date

import pytest

from loanscape import Ledger, ReportFilter, TableStore
from loanscape.definitions import load_sql
from loanscape.plans.loading import load_batch
from loanscape.plans.publishing import publish_reports
from loanscape.reports import countries, details, kpis, loans
from loanscape.schema import HISTORY_TABLES
from loanscape.sources.warehouse import create_warehouse
from tests.small_ledger import APRIL, APRIL_ROWS, MAY, MAY_ROWS, make_loan_row
from tests.support import (
    make_table_df,
    run_duckdb_query,
    tuples,
    unordered,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> TableStore:
    store = create_warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for rows in (APRIL_ROWS, MAY_ROWS):
        load_batch(store, make_table_df(spark, "import_data", rows))
    return store


@pytest.fixture(scope="module")
def ledger(spark, warehouse) -> Ledger:
    return Ledger.open(spark, warehouse.root)


EXPECTED_RESULTS = {
    kpis.latest_period: [(MAY, 3)],
    kpis.portfolio_kpis: [(4600, 400, 2000, 2200, 820, 1090, 4, 0.545, 920, 0.0342)],
    loans.loans_year_to_date: [(5, 2024, 2, 1)],
    loans.loans_change_per_year: [
        (2020, 2, None, None, None),
        (2023, 1, 2, -1, -0.5),
        (2024, 2, 1, 1, 1.0),
    ],
    loans.loans_running_total: [(2020, 2, 2), (2023, 1, 3), (2024, 2, 5)],
    loans.loans_by_type: [("FSL", 3, 0.6), (None, 1, 0.2), ("SCL", 1, 0.2)],
    loans.loans_by_status_group: [("Ongoing", 3, 0.6), ("Finished", 2, 0.4)],
    loans.loans_by_status: [
        (status, 1, 0.2)
        for status in (None, "Fully Cancelled", "Fully Repaid", "Repaying", "Signed")
    ],
    countries.loans_by_country: [
        ("Ecuador", "EC", 2),
        ("Namibia", "NA", 2),
        ("France", "FR", 1),
    ],
    countries.countries_per_year: [(2020, 2), (2023, 1), (2024, 2)],
    countries.exposure_by_region: [
        ("AMERICAS", 1600, 420, 1090, 0.6813),
        ("AFRICA", 400, 400, 0, 0),
        (None, 0, 0, 0, 0),
    ],
    countries.exposure_by_country: [
        ("Ecuador", "EC", 1600, 420, 1090, 0.6813),
        ("Namibia", "NA", 400, 400, 0, 0),
        ("France", "FR", 0, 0, 0, 0),
    ],
    details.recent_approvals: [
        (
            "LN3",
            "FR",
            "Signed",
            "FSL",
            "Roads",
            2000,
            None,
            date(2024, 2, 29),
            None,
            None,
            None,
        )
    ],
    details.recent_disbursements: [("LN1", "EC", "Repaying", "FSL", 1000, APRIL)],
    details.upcoming_maturities: [
        ("LN4", "EC", None, "FSL", 500, MAY),
        ("LN1", "EC", "Repaying", "FSL", 580, date(2024, 8, 31)),
    ],
}


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_returns_expected_rows_in_order(ledger, report):
    assert tuples(report(ledger.snapshot())) == EXPECTED_RESULTS[report]


def test_dimensions_keep_first_loaded_values(ledger):
    assert dict(tuples(ledger["projects"]))["PR1"] == "Roads"
    assert unordered(ledger["countries"]) == [
        ("EC", "Ecuador", "AMERICAS", True),
        ("FR", "France", None, True),
        ("NA", "Namibia", "AFRICA", False),
    ]


def test_report_supports_earlier_period(ledger):
    assert kpis.portfolio_kpis(ledger.snapshot(period=APRIL)).first().total_due == 700


def test_share_is_relative_to_filtered_total(ledger):
    americas_snapshot = ledger.snapshot(ReportFilter(region="americas"))
    assert tuples(loans.loans_by_type(americas_snapshot)) == [("FSL", 2, 1.0)]


def test_filters_do_not_change_period_or_latest_year(ledger):
    pre_2024_snapshot = ledger.snapshot(ReportFilter(year_to=2023))
    assert tuples(loans.loans_year_to_date(pre_2024_snapshot)) == [(3, 2024, 0, 1)]
    assert tuples(kpis.latest_period(ledger.snapshot(ReportFilter(statuses=[])))) == [
        (MAY, 0)
    ]


def test_statuses_filter_rejects_bare_string():
    with pytest.raises(TypeError):
        ReportFilter(statuses="Signed")


def test_report_filter_selects_same_loans_as_saved_filters(spark, awkward):
    ledger = Ledger.open(spark, awkward)
    reference_rows = run_duckdb_query(awkward, load_sql("passing_loans")).to_pylist()
    for filter_id, *conditions in tuples(ledger["report_filters"]):
        actual_df = (
            ledger.snapshot(ReportFilter(*conditions))
            .rows("loans")
            .select("loan_number")
        )
        expected = sorted(
            (row["loan_number"],)
            for row in reference_rows
            if row["filter_id"] == filter_id
        )
        assert unordered(actual_df) == expected


def test_zero_disbursed_gives_null_kpi_but_divides_exposure_by_one(spark, tmp_path):
    rows = [make_loan_row("LN1", disbursed_amount=0, borrowers_obligation=5)]
    tables_path = write_tables(
        tmp_path, **dict.fromkeys((*HISTORY_TABLES, "countries"), rows)
    )
    snapshot = Ledger.open(spark, tables_path).snapshot()
    assert kpis.portfolio_kpis(snapshot).first().pct_due is None
    assert countries.exposure_by_country(snapshot).first().pct_due == 5.0


def test_republishing_overwrites_all_tables(spark, warehouse, tmp_path):
    april_manifest_df = publish_reports(
        spark, warehouse.root, str(tmp_path), period=APRIL
    )
    assert {row.end_of_period for row in april_manifest_df.collect()} == {APRIL}
    manifest_df = publish_reports(
        spark, warehouse.root, str(tmp_path), filters=ReportFilter(country="NAMIBIA")
    )
    report_store = TableStore(spark, str(tmp_path))
    assert manifest_df.count() == 15 and len(report_store.names()) == 16
    assert tuples(report_store.read("loans_by_country")) == [("Namibia", "NA", 2)]
    assert report_store.read("recent_approvals").toArrow().shape == (0, 11)
