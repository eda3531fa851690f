"""Test that withdrawal removes a period from table directories atomically and idempotently."""

from __future__ import annotations

import pytest

from loanscape import Ledger, TableStore
from loanscape.errors import LedgerError
from loanscape.plans.loading import load_batch
from loanscape.plans.withdrawing import withdraw_snapshot
from loanscape.schema import HISTORY_TABLES, STORED_TABLES
from tests.small_ledger import APRIL, JUNE, MAY, make_loan_row
from tests.support import (
    InjectedFailure,
    make_table_df,
    stop_at_write,
    collect_stored_rows,
    unordered,
    write_tables,
)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    history = [
        make_loan_row("april", APRIL),
        make_loan_row("may", MAY),
        make_loan_row("june", JUNE),
    ]
    tables = dict.fromkeys(HISTORY_TABLES, history) | {
        "loan_money": [*history, make_loan_row("orphan")]
    }
    return write_tables(tmp_path / "in", **tables), str(tmp_path / "out")


def test_withdrawn_snapshot_can_be_reloaded(spark, tmp_path):
    tables = dict.fromkeys(STORED_TABLES, [make_loan_row("A")]) | {
        "loans": [make_loan_row("A", APRIL), make_loan_row("A")]
    }
    tables["loan_money"] = [
        make_loan_row("A"),
        make_loan_row("orphan"),
        make_loan_row("A", JUNE),
    ]
    folders = write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    for _ in range(2):
        assert unordered(withdraw_snapshot(spark, *folders)) == [
            ("loan_dates", MAY, 1, 1, 0, APRIL),
            ("loan_money", MAY, 2, 2, 0, APRIL),
            ("loan_money", JUNE, 1, 0, 1, APRIL),
            ("loan_thirdparty", MAY, 1, 1, 0, APRIL),
            ("loans", APRIL, 1, 0, 1, APRIL),
            ("loans", MAY, 1, 1, 0, APRIL),
        ]
    corrected_df = make_table_df(
        spark, "import_data", [make_loan_row("A", disbursed_amount=7)]
    )
    assert load_batch(TableStore(spark, folders[1]), corrected_df).counts.accepted == 1
    snapshot = Ledger.open(spark, folders[1]).snapshot()
    assert unordered(
        snapshot.rows("loans", "loan_money").select("disbursed_amount")
    ) == [(7,)]
    withdraw_snapshot(spark, *folders)
    assert Ledger.open(spark, folders[1]).periods == [APRIL]


def test_direct_read_of_current_directories_excludes_withdrawn_rows(spark, folders):
    withdraw_snapshot(spark, *folders, period=MAY)
    store = TableStore(spark, folders[1])
    for table in HISTORY_TABLES:
        df = spark.read.option("recursiveFileLookup", True).parquet(
            *store.link(table).folders
        )
        assert unordered(df.select("loan_number")) == [("april",), ("june",)]


def test_withdrawal_drops_partition_without_rewriting_files(spark, folders):
    def get_data_files() -> set[str]:
        ledger = Ledger.open(spark, folders[1])
        return {file for table in HISTORY_TABLES for file in ledger[table].inputFiles()}

    withdraw_snapshot(spark, *folders, period=JUNE)
    files_before = get_data_files()
    withdraw_snapshot(spark, *folders, period=MAY)
    assert (
        get_data_files()
        == {file for file in files_before if f"={APRIL}/" in file}
        != set()
    )


def test_in_place_withdrawal_requires_period_and_is_idempotent(spark, folders):
    warehouse = folders[1]
    withdraw_snapshot(spark, *folders)
    with pytest.raises(LedgerError, match="name the period"):
        withdraw_snapshot(spark, warehouse, f"file:{warehouse}/")
    for expected_removed in (5, 0):
        counts = withdraw_snapshot(spark, warehouse, warehouse, period=MAY).collect()
        assert sum(row.rows_removed for row in counts) == expected_removed
        assert Ledger.open(spark, warehouse).periods == [APRIL]


def test_failed_withdrawal_is_atomic_and_retry_archives_rows_once(spark, folders):
    with stop_at_write("loan_dates"), pytest.raises(InjectedFailure):
        withdraw_snapshot(spark, *folders, period=MAY)
    input_rows, output_rows = (
        collect_stored_rows(TableStore(spark, folder)) for folder in folders
    )
    assert output_rows == input_rows

    for _ in range(2):
        withdraw_snapshot(spark, *folders, period=MAY)
    withdrawn_df = Ledger.open(spark, folders[1])["withdrawn_rows"]
    assert unordered(
        withdrawn_df.select("loan_number", "country_code", "disbursed_amount")
    ) == [
        ("may", "EC", 1000),
        ("orphan", None, 1000),
    ]
