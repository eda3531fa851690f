"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanscape import TableStore
from loanscape.definitions import load_sql
from loanscape.errors import LedgerError
from loanscape.plans.refreshing import incremental_refresh
from loanscape.plans.withdrawing import withdraw_period
from loanscape.schema import STORED_TABLES
from loanscape.sources.partitions import period_of
from loanscape.sources.warehouse import create_warehouse
from loanscape.streaming import landing, loan_state, records
from tests.awkward_ledger import generate_edge_case_tables
from tests.small_ledger import APRIL, JUNE, MAY, make_api_row
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_shuffle_write_bytes,
    run_duckdb_query,
    stop_after_batch,
    stop_at_write,
    tuples,
    unordered,
)

MARCH = date(2024, 3, 31)
TABLES = generate_edge_case_tables(seed=1)
API_STREAMS = {
    "landed_period_totals": landing.stream_landing_refresh,
    "daily_deliveries": landing.stream_delivery_monitor,
    "period_totals": loan_state.stream_period_kpis,
    "current_loans": loan_state.stream_current_loans,
    "status_changes": loan_state.stream_status_changes,
}


def write_landing_file(input_dir: Path, table: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table's landing directory, spacing mtimes about a month apart."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_num = len(list(table_dir.iterdir())) + 1
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{file_num}.parquet")
    os.utime(table_dir / f"{file_num}.parquet", (file_num * 3e6, file_num * 3e6))


@pytest.mark.parametrize("statement", API_STREAMS)
def test_restart_after_commit_does_not_double_count(
    spark, awkward, tmp_path, statement
):
    job = API_STREAMS[statement]
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for table in STORED_TABLES:
        write_landing_file(input_dir, table, TABLES[table])
    write_landing_file(input_dir, "api_rows", TABLES["api_rows"][:100])
    write_landing_file(input_dir, "api_rows", TABLES["api_rows"][100:300])
    with stop_after_batch(1), pytest.raises(StreamingQueryException):
        job(spark, str(input_dir), output_dir, files_per_batch=1)

    write_landing_file(input_dir, "api_rows", TABLES["api_rows"][300:])
    result = job(spark, str(input_dir), output_dir, files_per_batch=1)
    assert_same_rows(result.toArrow(), run_duckdb_query(awkward, load_sql(statement)))


@pytest.mark.parametrize("statement", ["landed_period_totals", "status_changes"])
def test_redelivered_rows_are_deduplicated(spark, awkward, tmp_path, statement):
    for table in ("api_rows", "api_rows", *STORED_TABLES):
        write_landing_file(tmp_path, table, TABLES[table])
    result = API_STREAMS[statement](spark, str(tmp_path), files_per_batch=1)
    assert_same_rows(result.toArrow(), run_duckdb_query(awkward, load_sql(statement)))


@pytest.mark.parametrize(
    "statement", ["landed_period_totals", "period_totals", "status_changes"]
)
def test_result_is_independent_of_file_order(spark, awkward, tmp_path, statement):
    for table in STORED_TABLES:
        write_landing_file(tmp_path, table, TABLES[table])
    for offset in (2, 0, 1):
        write_landing_file(tmp_path, "api_rows", TABLES["api_rows"][offset::3])
    result = API_STREAMS[statement](spark, str(tmp_path), files_per_batch=1)
    assert_same_rows(result.toArrow(), run_duckdb_query(awkward, load_sql(statement)))


def test_landing_refresh_shuffles_full_rows_only_once(spark, tmp_path):
    # Use oversized random names that compress poorly so they dominate the shuffle size.
    names = [random.Random(n).randbytes(2000).hex() for n in range(300)]
    rows = [
        *(make_api_row(n, borrower=name) for n, name in enumerate(names)),
        make_api_row(300),
    ]
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for table in STORED_TABLES:
        write_landing_file(input_dir, table, [])
    write_landing_file(input_dir, "api_rows", [*rows, *rows[-2:]])
    bytes_before = get_shuffle_write_bytes(spark)
    landing.stream_landing_refresh(spark, str(input_dir), output_dir)
    assert (
        1 < (get_shuffle_write_bytes(spark) - bytes_before) / sum(map(len, names)) < 1.5
    )
    journal_df = TableStore(spark, output_dir).read("fetch_journal")
    assert tuples(journal_df.select("n_rows", "n_rejected", "n_inserted")) == [
        (301, 300, 1)
    ]


def test_late_arriving_rows_correct_status_changes(spark, awkward, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for rows in (
        TABLES["api_rows"][150:300],
        TABLES["api_rows"][300:],
        TABLES["api_rows"][:200],
    ):
        write_landing_file(input_dir, "api_rows", rows)
        result = loan_state.stream_status_changes(spark, str(input_dir), output_dir)
    assert_same_rows(
        result.toArrow(), run_duckdb_query(awkward, load_sql("status_changes"))
    )


def make_status_row(
    row_id: int, loan_number: str, period_end: date, status: str
) -> dict:
    period = f"{period_end}T00:00:00.000"
    return make_api_row(
        row_id, loan_number=loan_number, end_of_period=period, loan_status=status
    )


def test_status_changes_writes_only_changed_partitions(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    initial_rows = [
        *(
            make_status_row(n, "A", day, s)
            for n, day, s in ((10, MARCH, "a"), (20, APRIL, "b"))
        ),
        *(
            make_status_row(n, "B", day, s)
            for n, day, s in ((11, APRIL, "a"), (30, JUNE, "c"))
        ),
    ]

    def ingest_rows(rows: list[dict]) -> set[date]:
        """Stream the rows and return the periods whose partitions were written."""
        files_before = set(output_dir.glob("status_changes/*/*/*.parquet"))
        write_landing_file(input_dir, "api_rows", rows)
        loan_state.stream_status_changes(spark, str(input_dir), str(output_dir))
        new_files = set(output_dir.glob("status_changes/*/*/*.parquet")) - files_before
        return {period_of(file.parent.name) for file in new_files}

    assert ingest_rows(initial_rows) == {APRIL, JUNE}
    write_dirs = set(output_dir.glob("*/write=*"))
    assert (
        ingest_rows([*initial_rows, make_status_row(25, "A", MARCH, "restated")])
        == set()
    )
    assert set(output_dir.glob("*/write=*")) == write_dirs
    assert ingest_rows([make_status_row(21, "B", MAY, "b")]) == {MAY, JUNE}
    assert unordered(TableStore(spark, str(output_dir)).read("status_changes")) == [
        (20, "A", MARCH, APRIL, "a", "b"),
        (21, "B", APRIL, MAY, "a", "b"),
        (30, "B", MAY, JUNE, "b", "c"),
    ]


def test_current_loans_are_written_only_on_change(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    initial_rows = [
        make_status_row(1, "A", MAY, "a"),
        make_status_row(2, "B", MAY, "b"),
    ]
    for rows, expected_writes, expected_statuses in (
        (initial_rows, 1, "ab"),
        ([*initial_rows, make_status_row(3, "A", APRIL, "late")], 1, "ab"),
        ([make_status_row(4, "B", MAY, "c")], 2, "ac"),
        ([make_status_row(0, "C", MARCH, "d")], 3, "acd"),
    ):
        write_landing_file(input_dir, "api_rows", rows)
        current_df = loan_state.stream_current_loans(
            spark, str(input_dir), str(output_dir)
        )
        assert [row[5] for row in unordered(current_df)] == list(expected_statuses)
        assert len(list(output_dir.glob("current_loans/write=*"))) == expected_writes


def test_row_ids_are_retained_only_for_latest_fetch(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = create_warehouse(spark, str(tmp_path / "out")).root
    rows = [make_api_row(row_id, fetch_id=row_id // 3 + 1) for row_id in range(45)]
    for end, open_ids in ((20, [18, 19]), (43, [42]), (45, [42, 43, 44])):
        write_landing_file(input_dir, "api_rows", rows[:end])
        landing.stream_landing_refresh(spark, str(input_dir), output_dir)
        store = TableStore(spark, output_dir)
        assert [
            row_id for _, row_id in unordered(store.read("open_fetch_rows"))
        ] == open_ids
    journal_df = store.read("fetch_journal").select("fetch_id", "n_rows", "n_inserted")
    assert unordered(journal_df) == [(fetch_id, 3, 3) for fetch_id in range(1, 16)]

    withdraw_period(store, JUNE)
    write_landing_file(input_dir, "api_rows", rows)
    assert landing.stream_landing_refresh(spark, str(input_dir), output_dir).isEmpty()


def test_late_rows_for_closed_fetch_are_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = create_warehouse(spark, str(tmp_path / "out")).root
    on_time_rows = [
        make_api_row(1, project_id=None),
        make_api_row(5),
        make_api_row(9, fetch_id=2),
    ]
    late_rows = [
        make_api_row(2),
        make_api_row(3, project_id=None),
        make_api_row(7, loan_number="LN5"),
    ]
    for rows in (on_time_rows, late_rows + on_time_rows, late_rows):
        write_landing_file(input_dir, "api_rows", rows)
        landing.stream_landing_refresh(spark, str(input_dir), output_dir)
    store = TableStore(spark, output_dir)
    assert [entry[:5] for entry in unordered(store.read("fetch_journal"))] == [
        (1, 5, 2, 1, 2),
        (2, 1, 0, 0, 1),
    ]
    assert unordered(store.read("fetch_quarantine").select("row_id")) == [(1,), (3,)]


def test_fetch_has_one_journal_entry_across_batches_restarts_and_replays(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = create_warehouse(spark, str(tmp_path / "out")).root
    batch1 = [make_api_row(1), make_api_row(2, project_id=None)]
    batch2 = [make_api_row(3)]
    batch3 = [make_api_row(4)]

    def get_journal_and_quarantine_count() -> tuple:
        store = TableStore(spark, output_dir)
        entries = [entry[:5] for entry in tuples(store.read("fetch_journal"))]
        return entries, store.read("fetch_quarantine").count()

    for rows in (batch1, batch2, batch1):
        write_landing_file(input_dir, "api_rows", rows)
    with stop_after_batch(0), pytest.raises(StreamingQueryException):
        landing.stream_landing_refresh(
            spark, str(input_dir), output_dir, files_per_batch=1
        )
    assert "fetch_journal" not in TableStore(spark, output_dir)
    landing.stream_landing_refresh(spark, str(input_dir), output_dir, files_per_batch=1)
    assert get_journal_and_quarantine_count() == ([(1, 3, 1, 0, 2)], 1)

    write_landing_file(input_dir, "api_rows", batch3 + batch1)
    for job in (incremental_refresh, landing.stream_landing_refresh):
        job(spark, str(input_dir), output_dir)
        assert get_journal_and_quarantine_count() == ([(1, 4, 1, 0, 3)], 1)

    create_warehouse(spark, output_dir)
    landing.stream_landing_refresh(spark, str(input_dir), output_dir)
    assert get_journal_and_quarantine_count() == ([(1, 4, 1, 0, 3)], 1)


def test_state_is_not_rewritten_per_micro_batch(spark, tmp_path):
    for row_id in range(3):
        write_landing_file(tmp_path, "api_rows", [make_api_row(row_id)])
    output_dir = tmp_path / "out"
    result = loan_state.stream_current_loans(
        spark, str(tmp_path), str(output_dir), files_per_batch=1
    )
    assert result.count() == 3
    assert [path.parent.name for path in output_dir.glob("*/write=*")] == [
        "current_loans"
    ]


def test_complete_records_handles_out_of_order_rows_and_batch_failure(
    spark, awkward, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for seed, table in enumerate(("loans", "loan_money", "loan_thirdparty")):
        rows = random.Random(seed).sample(TABLES[table], len(TABLES[table]))
        for offset in range(3):
            write_landing_file(input_dir, table, rows[offset::3])
    with stop_at_write("complete_records", after=1), pytest.raises(
        StreamingQueryException
    ):
        records.stream_complete_records(
            spark, str(input_dir), output_dir, files_per_batch=1
        )

    result = records.stream_complete_records(
        spark, str(input_dir), output_dir, files_per_batch=1
    )
    assert_same_rows(
        result.toArrow(), run_duckdb_query(awkward, load_sql("complete_records"))
    )
    pending_df = TableStore(spark, output_dir).read("waiting_records")
    assert pending_df.join(
        result, ["end_of_period", "loan_number"], "left_semi"
    ).isEmpty()


def test_missing_checkpoint_raises_error(spark, awkward, tmp_path):
    TableStore(spark, str(tmp_path)).commit(notes={"current_loans_batch": 3})
    with pytest.raises(LedgerError, match="is gone"):
        loan_state.stream_current_loans(spark, awkward, str(tmp_path))


def test_empty_landing_directory_returns_empty_table_until_data_arrives(
    spark, awkward, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    (input_dir / "api_rows.parquet").mkdir(parents=True)
    assert loan_state.stream_current_loans(spark, str(input_dir), output_dir).isEmpty()
    write_landing_file(input_dir, "api_rows", TABLES["api_rows"])
    result = loan_state.stream_current_loans(spark, str(input_dir), output_dir)
    assert_same_rows(
        result.toArrow(), run_duckdb_query(awkward, load_sql("current_loans"))
    )
