"""Test that published tables stay in sync for external readers across updates and failures."""

from __future__ import annotations

import itertools
import re
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from loanscape import Ledger, TableStore
from loanscape.analytics.history import (
    period_flows,
    portfolio_as_of,
    status_spells,
    vintage_curves,
)
from loanscape.errors import LedgerError
from loanscape.operators.assembly import assemble
from loanscape.plans import maintenance
from loanscape.plans.loading import load_batch
from loanscape.plans.publishing import assemble_fact
from loanscape.plans.refreshing import backfill_warehouse, incremental_refresh
from loanscape.plans.restating import upsert_restated_balances
from loanscape.plans.sharing import publish_stored_tables
from loanscape.plans.withdrawing import withdraw_period
from loanscape.quality.integrity import obligation_mismatches, report_reconciliation
from loanscape.reports import PAGES
from loanscape.schema import HISTORY_TABLES, SATELLITES, STORED_TABLES, TABLES
from loanscape.sources.catalog import BUCKET_JOIN_SETTINGS
from loanscape.sources.files import FileSystem
from loanscape.sources.warehouse import (
    create_warehouse,
    open_warehouse,
    get_publication,
)
from tests.small_ledger import APRIL, APRIL_ROWS, JUNE, MAY, MAY_ROWS, make_loan_row
from tests.support import (
    InjectedFailure,
    make_table_df,
    count_started_jobs,
    get_query_plan,
    collect_stored_rows,
    tuples,
    unordered,
)

LATE_AND_NEW_ROWS = [make_loan_row("late", APRIL, project_id="PR9"), *MAY_ROWS]


@pytest.fixture
def shared(tmp_path) -> Path:
    return tmp_path / "for everyone's use"


@pytest.fixture
def store(spark, tmp_path, shared) -> TableStore:
    """Return a published warehouse loaded with the April rows."""
    warehouse = create_warehouse(spark, str(tmp_path / "warehouse"))
    load_batch(warehouse, make_table_df(spark, "import_data", APRIL_ROWS))
    publish(spark, warehouse.root, warehouse.root, shared)
    return TableStore(spark, warehouse.root)


def publish(spark, tables_path: str, warehouse_path: str, shared: Path):
    folders = {table: str(shared / table) for table in STORED_TABLES}
    return publish_stored_tables(
        spark, tables_path, warehouse_path, folders=folders, buckets=2
    )


def list_data_files(shared: Path, *tables: str) -> set[Path]:
    return {path for table in tables for path in (shared / table).rglob("*.parquet")}


def read_published_rows(shared: Path) -> dict[str, list[tuple]]:
    """Read all Parquet files of each published table with DuckDB, as an external client would."""
    rows_by_table = dict.fromkeys(STORED_TABLES, [])
    with duckdb.connect() as conn:
        for table in STORED_TABLES:
            if files := list(map(str, list_data_files(shared, table))):
                arrow_table = conn.read_parquet(
                    files, hive_partitioning=True
                ).to_arrow_table()
                assert sorted(arrow_table.column_names) == sorted(TABLES[table].names)
                rows_by_table[table] = unordered(
                    arrow_table.select(TABLES[table].names)
                )
    return rows_by_table


def test_warehouse_write_jobs_update_published_tables(spark, awkward, tmp_path, shared):
    warehouse_path = str(tmp_path / "warehouse")
    publish(spark, awkward, warehouse_path, shared)
    published = read_published_rows(shared)
    assert published == collect_stored_rows(TableStore(spark, awkward))
    for job in (
        maintenance.rekey_projects_cascade,
        upsert_restated_balances,
        maintenance.purge_unreferenced_rows,
        incremental_refresh,
        backfill_warehouse,
    ):
        job(spark, awkward, warehouse_path)
        previous = published
        published = read_published_rows(shared)
        assert (
            previous
            != published
            == collect_stored_rows(TableStore(spark, warehouse_path))
        )


def test_load_only_appends_files_and_withdrawal_only_supersedes_files(
    spark, store, shared
):
    april_files = list_data_files(shared, *HISTORY_TABLES, "projects")
    load_batch(store, make_table_df(spark, "import_data", LATE_AND_NEW_ROWS))
    files_after_load = list_data_files(shared, *STORED_TABLES)
    assert april_files < files_after_load and read_published_rows(
        shared
    ) == collect_stored_rows(store)
    assert spark.sql("SELECT * FROM loans NATURAL JOIN loan_money").count() == 8

    withdraw_period(store, MAY)
    totals_df = publish(spark, store.root, store.root, shared)
    may_files = {path for path in files_after_load if str(MAY) in path.parent.name}
    assert list_data_files(shared, *STORED_TABLES) == files_after_load - may_files
    assert {path.name for path in list_data_files(shared, "_superseded")} > {
        p.name for p in may_files
    }
    assert unordered(spark.table("loans")) == collect_stored_rows(store)["loans"]
    money_totals_df = totals_df.filter("table_name = 'loan_money'").drop(
        "table_name", "path"
    )
    assert tuples(money_totals_df) == [(APRIL, 3, 6, 1290)]


def test_reports_join_without_shuffle_after_incremental_loads(spark, store, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for rows in (MAY_ROWS[:3], LATE_AND_NEW_ROWS):
        load_batch(store, make_table_df(spark, "import_data", rows))
    bucketed = Ledger.open(spark, f"catalog:{get_publication(store).schema}")
    n_jobs = count_started_jobs(spark)
    assert bucketed.periods == [APRIL, MAY] and count_started_jobs(spark) == n_jobs

    assert "Exchange" not in get_query_plan(bucketed.snapshot().rows(*HISTORY_TABLES))
    assert "Exchange" not in get_query_plan(status_spells(bucketed))
    for report in itertools.chain(*PAGES.values()):
        actual_df = report(bucketed.snapshot())
        assert not re.search(
            r"Exchange hashpartitioning\(loan_number", get_query_plan(actual_df)
        )
        assert tuples(actual_df) == tuples(
            report(Ledger(store.read).snapshot(period=MAY))
        )


def get_shuffle_keys(df) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((.*?)\)", re.sub(r"#\d+", "", get_query_plan(df))
    )


def test_history_joins_do_not_shuffle_bucketed_satellite_tables(spark, store, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    location = f"catalog:{get_publication(store).schema}"
    assert Ledger.open(spark, location).history(*HISTORY_TABLES).count() == 2
    load_batch(store, make_table_df(spark, "import_data", LATE_AND_NEW_ROWS))
    bucketed = Ledger.open(spark, location)
    unbucketed = Ledger(store.read)

    assert not get_shuffle_keys(bucketed.history(*HISTORY_TABLES))
    assert len(get_shuffle_keys(unbucketed.history(*HISTORY_TABLES))) == 4
    # Only the narrow loans rows are reshuffled, after a non-broadcast join to a dimension.
    for query, n_shuffles in {
        period_flows: 0,
        vintage_curves: 0,
        obligation_mismatches: 0,
        (lambda ledger: portfolio_as_of(ledger, MAY)): 0,
        report_reconciliation: 1,
        assemble: 1,
    }.items():
        actual_df = query(bucketed)
        assert (
            sum("loan_number" in keys for keys in get_shuffle_keys(actual_df))
            == n_shuffles
        ), query
        assert unordered(actual_df) == unordered(query(unbucketed))
    assert all(
        spark.conf.get(name) != value for name, value in BUCKET_JOIN_SETTINGS.items()
    )


def test_fact_table_is_written_from_bucketed_tables_without_shuffle(spark, store):
    load_batch(store, make_table_df(spark, "import_data", LATE_AND_NEW_ROWS))
    with mock.patch.object(
        TableStore, "write", autospec=True, side_effect=TableStore.write
    ) as spy:
        fact_df = assemble_fact(spark, f"catalog:{get_publication(store).schema}")
    written_dfs = {call.args[1]: call.args[2] for call in spy.call_args_list}
    assert not get_shuffle_keys(written_dfs["loan_fact"])
    assert fact_df.count() == 8 and unordered(fact_df) == unordered(
        assemble_fact(spark, store.root)
    )


def test_unbucketed_catalog_tables_use_regular_joins(spark, store):
    spark.sql("CREATE SCHEMA unbucketed")
    for table in HISTORY_TABLES:
        store.read(table).write.saveAsTable(
            f"unbucketed.{table}", partitionBy="end_of_period"
        )
    history_df = Ledger.open(spark, "catalog:unbucketed").history(*HISTORY_TABLES)
    assert history_df.sparkSession is spark and history_df.count() == 2


def test_update_preserves_referential_integrity_at_every_step(spark, store, shared):
    original_move = FileSystem.move
    loan_counts = set()

    def move_and_check_integrity(fs: FileSystem, path: str, target: str) -> None:
        original_move(fs, path, target)
        published = read_published_rows(shared)
        for table in SATELLITES:
            assert {row[:2] for row in published["loans"]} <= {
                row[:2] for row in published[table]
            }
        assert {row[5] for row in published["loans"]} <= {
            row[0] for row in published["projects"]
        }
        loan_counts.add(len(published["loans"]))

    with mock.patch.object(FileSystem, "move", move_and_check_integrity):
        load_batch(store, make_table_df(spark, "import_data", LATE_AND_NEW_ROWS))
        withdraw_period(store, APRIL)
    assert loan_counts == {2, 3, 8, 5}


def test_interrupted_update_is_completed_by_next_job(spark, store, shared):
    original_move = FileSystem.move

    def fail_after_moves(n_moves: int):
        move_counter = itertools.count()

        def move_or_fail(fs: FileSystem, path: str, target: str) -> None:
            if next(move_counter) >= n_moves:
                raise InjectedFailure(path)
            original_move(fs, path, target)

        return mock.patch.object(FileSystem, "move", move_or_fail)

    with fail_after_moves(1), pytest.raises(InjectedFailure):
        load_batch(
            store,
            make_table_df(
                spark, "import_data", [*LATE_AND_NEW_ROWS, make_loan_row("A", JUNE)]
            ),
        )
    for n_moves in (0, 2, 7, 9):
        with fail_after_moves(n_moves), pytest.raises(InjectedFailure):
            open_warehouse(spark, store.root, store.root)
    open_warehouse(spark, store.root, store.root)
    assert read_published_rows(shared) == collect_stored_rows(store)
    assert not list_data_files(shared, "_incoming")


def test_publish_rejects_folders_and_table_names_already_in_use(
    spark, awkward, tmp_path, shared
):
    warehouse_path = str(tmp_path / "warehouse")
    (shared / "projects").mkdir(parents=True)
    (shared / "projects" / "theirs.parquet").touch()
    with pytest.raises(LedgerError, match="theirs.parquet"):
        publish(spark, awkward, warehouse_path, shared)
    with pytest.raises(ValueError, match="of its own"):
        folders = {"loans": str(shared), "countries": str(shared / "countries")}
        publish_stored_tables(spark, awkward, warehouse_path, folders=folders)
    spark.sql("CREATE SCHEMA taken")
    spark.range(3).write.saveAsTable("taken.countries")
    with pytest.raises(LedgerError, match="another table"):
        publish_stored_tables(spark, awkward, warehouse_path, schema="taken")

    assert spark.table("taken.countries").count() == 3
    assert [path.name for path in shared.rglob("*.parquet")] == ["theirs.parquet"]
    assert get_publication(TableStore(spark, warehouse_path)) is None
    assert not publish_stored_tables(spark, awkward, warehouse_path).isEmpty()
