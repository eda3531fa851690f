"""Tests that loads store the same data when rerun, resumed after a failure or split into batches."""

from __future__ import annotations

import pytest

from loanscape import Ledger, TableStore
from loanscape.definitions import load_sql
from loanscape.plans.loading import (
    LoadCounts,
    load_batch,
    load_snapshot_strict,
    merge_countries,
)
from loanscape.plans.maintenance import compact_warehouse
from loanscape.plans.publishing import assemble_fact, refresh_and_report
from loanscape.plans.refreshing import backfill_warehouse, incremental_refresh
from loanscape.plans.restating import upsert_restated_balances
from loanscape.schema import HISTORY_TABLES, STORED_TABLES
from loanscape.sources.store import read_table
from loanscape.sources.warehouse import create_warehouse, open_warehouse
from tests.small_ledger import (
    APRIL,
    APRIL_ROWS,
    JUNE,
    MAY,
    MAY_ROWS,
    make_api_row,
    make_loan_row,
)
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    make_table_df,
    run_duckdb_query,
    stop_at_write,
    collect_stored_rows,
    tuples,
    unordered,
    write_tables,
)


def test_load_accounts_for_every_row_in_batch(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", **dict.fromkeys(STORED_TABLES, [make_loan_row("stored")])
    )
    store = open_warehouse(spark, tables_dir, str(tmp_path / "out"))
    batch = [
        *[make_loan_row("twice")] * 2,
        make_loan_row("stored", disbursed_amount=1),
        make_loan_row("clash", borrower=None),
        make_loan_row("clash", borrower=""),
        make_loan_row("partly"),
        make_loan_row("partly", project_id=None, disbursed_amount=None),
    ]
    counts = load_batch(store, make_table_df(spark, "import_data", batch)).counts
    assert counts == LoadCounts(accepted=2, repeated=1, skipped=1, quarantined=3)
    assert unordered(store.read("load_quarantine").select("loan_number", "reason")) == [
        *[("clash", "conflicting_key")] * 2,
        ("partly", "missing_required:project_id missing_required:disbursed_amount"),
    ]
    balances_df = store.read("loan_money").select("loan_number", "disbursed_amount")
    assert unordered(balances_df) == [
        ("partly", 1000),
        ("stored", 1000),
        ("twice", 1000),
    ]


def test_late_arriving_snapshot_preserves_latest_period_and_names(spark, tmp_path):
    store = create_warehouse(spark, str(tmp_path))
    for rows in (MAY_ROWS, APRIL_ROWS):
        load_batch(store, make_table_df(spark, "import_data", rows))
    assert Ledger(store.read).latest_period == MAY
    assert ("PR1", "Highways") in tuples(store.read("projects"))
    assert ("FR", "France", "EUROPE", True) in tuples(store.read("countries"))


def test_load_is_resumable_and_idempotent(spark, awkward, tmp_path):
    batch_df = read_table(spark, awkward, "import_data")
    baseline_store = open_warehouse(spark, awkward, str(tmp_path / "unbroken"))
    before = collect_stored_rows(baseline_store)
    load_batch(baseline_store, batch_df)
    after = collect_stored_rows(baseline_store)

    root = open_warehouse(spark, awkward, str(tmp_path / "stopped")).root
    with stop_at_write("loan_dates"), pytest.raises(InjectedFailure):
        load_batch(TableStore(spark, root), batch_df)
    committed_tables = ("loan_money", "loan_thirdparty")
    assert collect_stored_rows(TableStore(spark, root)) == before | {
        name: after[name] for name in committed_tables
    }

    for _ in range(2):
        load_batch(TableStore(spark, root), batch_df)
        assert collect_stored_rows(TableStore(spark, root)) == after


@pytest.mark.parametrize(
    "batch, n_stored", [(MAY_ROWS, 5), ([*MAY_ROWS, MAY_ROWS[0]], 0)]
)
def test_strict_load_is_atomic(spark, tmp_path, batch, n_stored):
    tables_dir = write_tables(tmp_path / "in", import_data=batch)
    output_dir = str(tmp_path / "out")
    results = load_snapshot_strict(spark, tables_dir, output_dir).collect()
    store = TableStore(spark, output_dir)
    assert {result.loaded for result in results} == {n_stored > 0}
    assert [store.read(table).count() for table in HISTORY_TABLES] == [n_stored] * 4
    expected_violations = [] if n_stored else [("repeated_key", "LN1")] * 2
    assert (
        tuples(store.read("load_violations").select("rule", "loan_number"))
        == expected_violations
    )


def test_strict_load_failing_at_any_table_commits_nothing_and_can_be_retried(
    spark, tmp_path
):
    tables_dir = write_tables(tmp_path / "in", import_data=MAY_ROWS)
    output_dir = str(tmp_path / "out")
    for table in STORED_TABLES:
        with stop_at_write(table), pytest.raises(InjectedFailure):
            load_snapshot_strict(spark, tables_dir, output_dir)
        assert not any(collect_stored_rows(TableStore(spark, output_dir)).values())
    assert load_snapshot_strict(spark, tables_dir, output_dir).first().loaded
    assert [
        read_table(spark, output_dir, table).count() for table in HISTORY_TABLES
    ] == [5] * 4


def test_failed_backfill_preserves_warehouse_and_reset_clears_it(spark, tmp_path):
    rows = [make_api_row(1), make_api_row(2, fetch_id=2)]
    tables_dir = write_tables(tmp_path / "in", api_rows=rows)
    output_dir = str(tmp_path / "out")
    backfill_warehouse(spark, tables_dir, output_dir)
    before = TableStore(spark, output_dir)
    for table in STORED_TABLES:
        with stop_at_write(table), pytest.raises(InjectedFailure):
            backfill_warehouse(spark, tables_dir, output_dir)
    assert TableStore(spark, output_dir).version == before.version
    assert before.read("loans").count() == 2

    create_warehouse(spark, output_dir)
    journal_df = incremental_refresh(spark, tables_dir, output_dir)
    assert tuples(journal_df.select("fetch_id", "n_inserted")) == [(1, 1), (2, 1)]


def test_failed_merge_leaves_table_unchanged(spark, awkward, tmp_path):
    with stop_at_write("countries"), pytest.raises(InjectedFailure):
        merge_countries(spark, awkward, str(tmp_path))
    actual_df, original_df = (
        read_table(spark, root, "countries") for root in (str(tmp_path), awkward)
    )
    assert unordered(actual_df) == unordered(original_df)


def test_resumed_per_fetch_refresh_matches_single_pass_refresh(
    spark, awkward, tmp_path
):
    single_pass_dir = str(tmp_path / "at_once")
    per_fetch_dir = str(tmp_path / "in_turn")
    incremental_refresh(spark, awkward, single_pass_dir)
    with stop_at_write("loans", after=2), pytest.raises(InjectedFailure):
        incremental_refresh(spark, awkward, per_fetch_dir, fetches_per_commit=1)
    assert read_table(spark, per_fetch_dir, "fetch_journal").count() == 2

    journal = incremental_refresh(
        spark, awkward, per_fetch_dir, fetches_per_commit=1
    ).toArrow()
    assert_same_rows(journal, run_duckdb_query(awkward, load_sql("fetch_journal")))
    assert collect_stored_rows(TableStore(spark, per_fetch_dir)) == collect_stored_rows(
        TableStore(spark, single_pass_dir)
    )
    n_rejected = sum(journal["n_rejected"].to_pylist())
    assert read_table(spark, per_fetch_dir, "fetch_quarantine").count() == n_rejected

    version = TableStore(spark, per_fetch_dir).version
    incremental_refresh(spark, awkward, per_fetch_dir)
    assert TableStore(spark, per_fetch_dir).version == version


def test_backfill_resolves_names_chronologically_and_registers_tables(spark, tmp_path):
    rows = [
        make_api_row(1, project_name="Later"),
        make_api_row(
            2,
            fetch_id=2,
            project_name="Earlier",
            end_of_period="2024-04-30T00:00:00.000",
        ),
    ]
    tables_dir = write_tables(tmp_path / "in", api_rows=rows)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        backfill_warehouse(spark, tables_dir, output_dir)
    names_df = spark.sql(
        "SELECT loan_number, project_name FROM loans NATURAL JOIN projects"
    )
    assert unordered(names_df) == [("LN1", "Earlier"), ("LN2", "Earlier")]


def test_refresh_resumes_after_backfilled_fetches(spark, tmp_path):
    rows = [make_api_row(1), make_api_row(2, project_id=None)]
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(tmp_path / "earlier", api_rows=rows)
    backfill_warehouse(spark, initial_dir, output_dir)
    assert incremental_refresh(spark, initial_dir, output_dir).isEmpty()
    updated_dir = write_tables(
        tmp_path / "later", api_rows=[*rows, make_api_row(3, fetch_id=2)]
    )
    assert tuples(incremental_refresh(spark, updated_dir, output_dir)) == [
        (2, 1, 0, 0, 1, 0, 0, JUNE)
    ]
    assert read_table(spark, output_dir, "fetch_quarantine").count() == 1


def test_end_to_end_job_recovers_after_failure(spark, awkward, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "report")
    with stop_at_write("exposure_by_region"), pytest.raises(InjectedFailure):
        refresh_and_report(spark, awkward, output_dir, warehouse_dir=warehouse_dir)
    loaded_rows = collect_stored_rows(TableStore(spark, warehouse_dir))
    report_df = refresh_and_report(
        spark, awkward, output_dir, warehouse_dir=warehouse_dir
    )
    assert_same_rows(
        report_df.toArrow(), run_duckdb_query(awkward, load_sql("refreshed_exposure"))
    )
    assert collect_stored_rows(TableStore(spark, warehouse_dir)) == loaded_rows


def test_balance_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    existing_rows = [make_loan_row("A", APRIL), make_loan_row("A"), make_loan_row("B")]
    batch = [
        make_loan_row("A", borrowers_obligation=None),
        make_loan_row("A", JUNE),
        make_loan_row("C", disbursed_amount=None),
    ]
    tables_dir = write_tables(
        tmp_path / "in", loan_money=existing_rows, import_data=batch
    )
    output_dir = tmp_path / "out"
    compact_warehouse(spark, tables_dir, str(tmp_path / "partitioned"))
    open_warehouse(spark, str(tmp_path / "partitioned"), str(output_dir))
    for expected in (["inserted", "updated"], ["unchanged"] * 2):
        outcomes = upsert_restated_balances(
            spark, tables_dir, str(output_dir)
        ).collect()
        assert sorted(row.outcome for row in outcomes) == expected

    store = TableStore(spark, str(output_dir))
    obligations_df = store.read("loan_money").select(
        "end_of_period", "loan_number", "borrowers_obligation"
    )
    assert unordered(obligations_df) == [
        (APRIL, "A", 590),
        (MAY, "A", None),
        (MAY, "B", 590),
        (JUNE, "A", 590),
    ]
    assert not list(output_dir.glob(f"loan_money/*/end_of_period={APRIL}"))
    assert store.read("balance_quarantine").first().loan_number == "C"


def test_assemble_fact_reports_unmatched_rows(spark, tmp_path):
    tables = dict.fromkeys(STORED_TABLES, [make_loan_row("A")])
    tables |= {
        "loans": [make_loan_row("A", project_id="lost")],
        "loan_dates": [make_loan_row("B")],
    }
    output_dir = str(tmp_path / "out")
    assert assemble_fact(
        spark, write_tables(tmp_path / "in", **tables), output_dir
    ).isEmpty()
    assert unordered(read_table(spark, output_dir, "unmatched_rows")) == [
        ("loan_dates", MAY, "A", "missing_satellite"),
        ("loan_dates", MAY, "B", "missing_loan"),
        ("projects", MAY, "A", "missing_dimension"),
    ]
