"""Tests for the effects of maintenance jobs on the stored tables."""

from __future__ import annotations

import pytest

from loanscape import Ledger, TableStore
from loanscape.plans import maintenance
from loanscape.quality.queries import check_dimension_keys
from tests.small_ledger import APRIL, MAY, make_loan_row
from tests.support import (
    InjectedFailure,
    stop_at_write,
    collect_stored_rows,
    unordered,
    write_tables,
)

REQUESTS = [
    ("rekey", "used", "U2"),
    ("rekey", "idle", "I2"),
    ("rekey", "idle", "I3"),
    ("rekey", "spare", "I3"),
    ("rekey", "spare", "used"),
    ("rekey", "nobody", "N2"),
    ("rekey", "spare", None),
    ("delete", "used", None),
    ("delete", "spare", None),
]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    columns = ("change_id", "change_type", "old_project_id", "new_project_id")
    tables_dir = write_tables(
        tmp_path / "in",
        loans=[
            make_loan_row("A", APRIL, project_id="used", country_code="FR"),
            make_loan_row("A", MAY, project_id="used", guarantor_country_code="FR"),
        ],
        projects=[
            {"project_id": key, "project_name": key}
            for key in ("used", "idle", "spare")
        ],
        countries=[
            {"country_code": code, "country": code} for code in ("EC", "FR", "NA")
        ],
        project_changes=[
            dict(zip(columns, (n, *request))) for n, request in enumerate(REQUESTS)
        ],
    )
    return tables_dir, str(tmp_path / "out")


def collect_outcomes(ledger: Ledger, table: str) -> list[str]:
    return [
        outcome
        for _, outcome in unordered(ledger[table].select("change_id", "outcome"))
    ]


def test_country_rekey_cascades_to_both_foreign_keys_and_rejects_invalid_mappings(
    spark, folders
):
    codes = {"FR": "FX", "EC": "NA", "QQ": "QX", "NA": "FX"}
    maintenance.rekey_countries_cascade(spark, *folders, codes=codes)
    ledger = Ledger.open(spark, folders[1])
    assert collect_outcomes(ledger, "country_rekeys") == [
        "applied",
        "taken",
        "unknown",
        "superseded",
    ]
    foreign_keys_df = ledger["loans"].select("country_code", "guarantor_country_code")
    assert unordered(foreign_keys_df) == [("EC", "FX"), ("FX", None)]
    assert ("FX", "FR", None, None) in unordered(ledger["countries"])
    assert check_dimension_keys(spark, folders[1]).isEmpty()


def test_cascading_rekey_is_atomic_across_tables(spark, folders):
    with stop_at_write("loans"), pytest.raises(InjectedFailure):
        maintenance.rekey_projects_cascade(spark, *folders)
    original, after_failure = (
        collect_stored_rows(TableStore(spark, root)) for root in folders
    )
    assert after_failure == original

    maintenance.rekey_projects_cascade(spark, *folders)
    ledger = Ledger.open(spark, folders[1])
    assert unordered(ledger["projects"]) == [
        ("I2", "idle"),
        ("I3", "spare"),
        ("U2", "used"),
    ]
    assert collect_outcomes(ledger, "project_rekeys")[2:] == [
        "superseded",
        "applied",
        "taken",
        "unknown",
        "invalid",
    ]
    assert (
        ledger["loans"].count() == 2
        and check_dimension_keys(spark, folders[1]).isEmpty()
    )


def test_rekey_rewrites_only_affected_partitions(spark, folders, tmp_path):
    maintenance.compact_warehouse(spark, folders[0], str(tmp_path / "partitioned"))
    folders = str(tmp_path / "partitioned"), folders[1]
    assert maintenance.rekey_countries_cascade(
        spark, *folders, codes={"EC": "FR"}
    ).isEmpty()
    assert maintenance.rekey_countries_cascade(
        spark, *folders, codes={"NA": "XN"}
    ).isEmpty()
    assert not (tmp_path / "out" / "loans").exists()
    maintenance.rekey_countries_cascade(spark, *folders, codes={"EC": "XE"})
    assert [path.name for path in tmp_path.glob("out/loans/*/end_*")] == [
        f"end_of_period={MAY}"
    ]
    loans_df = Ledger.open(spark, folders[1])["loans"].select(
        "end_of_period", "country_code"
    )
    assert unordered(loans_df) == [(APRIL, "FR"), (MAY, "XE")]


def test_restricted_rekey_changes_only_projects_without_loans(spark, folders):
    maintenance.rekey_projects_restrict(spark, *folders)
    projects_df = Ledger.open(spark, folders[1])["projects"]
    assert unordered(projects_df) == [
        ("I2", "idle"),
        ("spare", "spare"),
        ("used", "used"),
    ]


def test_only_projects_without_loans_are_deleted(spark, folders):
    maintenance.delete_projects_guarded(spark, *folders)
    projects_df = Ledger.open(spark, folders[1])["projects"]
    assert unordered(projects_df) == [("idle", "idle"), ("used", "used")]


def test_purge_preserves_referenced_rows_and_is_idempotent(spark, awkward, tmp_path):
    first_run = maintenance.purge_unreferenced_rows(
        spark, awkward, str(tmp_path)
    ).collect()
    before, after = (
        collect_stored_rows(TableStore(spark, root))
        for root in (awkward, str(tmp_path))
    )
    assert after["loans"] == before["loans"]
    for summary in first_run:
        deleted_rows = set(before[summary.table_name]) - set(after[summary.table_name])
        assert len(deleted_rows) == summary.rows_deleted > 0

    second_run = maintenance.purge_unreferenced_rows(
        spark, awkward, str(tmp_path)
    ).collect()
    assert {summary.rows_deleted for summary in second_run} == {0}


def test_compaction_preserves_rows_and_references_no_source_files(
    spark, awkward, tmp_path
):
    maintenance.compact_warehouse(spark, awkward, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert collect_stored_rows(store) == collect_stored_rows(TableStore(spark, awkward))
    files = [file for table in store.names() for file in store.read(table).inputFiles()]
    assert all(str(tmp_path) in file for file in files)
