"""Tests for atomic multi-table commits and job scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array

from loanscape import TableStore
from loanscape.errors import ConcurrentWriteError, LedgerError, MissingTableError
from loanscape.runtime import (
    Scratch,
    run_concurrently,
    observe_metrics,
    get_shared_folder,
)
from loanscape.schema import STORED_TABLES, TABLES
from loanscape.sources.partitions import period_of, without_periods
from loanscape.sources.warehouse import create_warehouse, open_warehouse
from tests.small_ledger import APRIL, MAY, make_loan_row
from tests.support import make_table_df, unordered


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    warehouse = create_warehouse(spark, str(tmp_path / "a warehouse"))
    warehouse.commit(
        append=[
            write_loans_part(
                warehouse, make_loan_row("A", APRIL), make_loan_row("B", MAY)
            )
        ]
    )
    return warehouse


def write_loans_part(store: TableStore, *rows: dict):
    return store.write(
        "loans", make_table_df(store.spark, "loans", rows), by_period=True
    )


def read_loan_numbers(store: TableStore) -> str:
    return "".join(
        row[0] for row in unordered(store.read("loans").select("loan_number"))
    )


def test_recreating_warehouse_resets_to_empty_tables_with_schema(spark, store):
    reset_store = create_warehouse(spark, store.root)
    for table in STORED_TABLES:
        assert reset_store.read(table).schema == TABLES[table]
        assert reset_store.read(table).isEmpty()


def test_written_rows_are_visible_only_after_commit(spark, store):
    part = write_loans_part(store, make_loan_row("C"))
    reader = TableStore(spark, store.root)
    store.commit(append=[part])
    assert (
        read_loan_numbers(reader),
        read_loan_numbers(TableStore(spark, store.root)),
    ) == ("AB", "ABC")


def test_replaced_folders_stay_readable_and_are_listed_as_superseded(spark, store):
    active_reader = TableStore(spark, store.root)
    assert store.superseded_folders() == []
    store.commit(replace=[without_periods(store, "loans", [APRIL])])
    assert [period_of(folder) for folder in store.superseded_folders()] == [APRIL]
    store.commit(replace=[write_loans_part(store, make_loan_row("C"))])
    assert (read_loan_numbers(store), read_loan_numbers(active_reader)) == ("C", "AB")
    assert len(store.superseded_folders()) == 1


def test_latest_version_is_found_for_any_commit_log_length(spark, tmp_path):
    for expected_version in range(18):
        store = TableStore(spark, str(tmp_path))
        assert store.version == expected_version
        store.commit()


def test_period_partition_can_be_overwritten_repeatedly(store):
    for loan_number in "CD":
        other_periods = without_periods(store, "loans", [MAY])
        store.commit(
            replace=[other_periods],
            append=[write_loans_part(store, make_loan_row(loan_number))],
        )
    assert read_loan_numbers(store) == "AD"


def test_modifying_warehouse_copy_leaves_original_unchanged(spark, store, tmp_path):
    store_copy = open_warehouse(spark, store.root, str(tmp_path / "copy"))
    other_periods = without_periods(store_copy, "loans", [APRIL])
    store_copy.commit(
        replace=[other_periods],
        append=[write_loans_part(store_copy, make_loan_row("C"))],
    )
    assert (
        read_loan_numbers(store_copy),
        read_loan_numbers(TableStore(spark, store.root)),
    ) == ("BC", "AB")


def test_warehouse_is_not_created_when_source_tables_are_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="loans"):
        open_warehouse(spark, str(tmp_path / "mistyped"), str(tmp_path / "copy"))
    assert not list(tmp_path.iterdir())


def test_stale_writer_raises_concurrent_write_error(spark, store):
    stale_writer = TableStore(spark, store.root)
    store.commit(notes={"first": True})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(notes={"second": True})
    assert TableStore(spark, store.root).notes == {"first": True}


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_tables(spark):
    other_df = Scratch(spark).table(spark.range(2))
    with Scratch(spark) as scratch:
        data_file = Path(urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path)
        assert (
            Path(urlparse(get_shared_folder(spark)).path) in data_file.parents
            and data_file.exists()
        )
    assert not data_file.parents[1].exists()
    assert other_df.count() == 2


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {1: lambda: 1 / 0, 2: lambda: counts.append(spark.range(5).count())}
        )
    assert counts == [5]


def test_observe_metrics_does_not_break_ml_models(spark):
    training_df = spark.range(5).select(
        array_to_vector(array("id")).alias("features"), "id"
    )
    observed_df, observation = observe_metrics(training_df, "sum(id) AS total")
    assert observed_df.count() == 5 and observation.get == {"total": 10}
    assert (
        len(
            LinearRegression(labelCol="id")
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 5
    )
