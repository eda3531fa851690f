"""Removal of an incorrectly loaded snapshot from history, so a corrected one can be loaded."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from loanscape.errors import LedgerError
from loanscape.ledger import Ledger, StoredLedger
from loanscape.operators.periods import filter_periods
from loanscape.quality.integrity import table_inventory
from loanscape.runtime import run_concurrently
from loanscape.schema import DATE, HISTORY_TABLES, LOAN_KEY, PERIOD
from loanscape.sources.partitions import without_periods, write_history
from loanscape.sources.store import TableStore
from loanscape.sources.warehouse import commit_tables, open_warehouse

WITHDRAWN = "withdrawn_rows"


def withdraw_snapshot(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    period: date | None = None,
) -> DataFrame:
    """Remove an incorrectly loaded period from history and return row counts per table and period.

    ``period`` defaults to the latest period in the source tables. It is required when modifying a
    warehouse in place, since each retry would otherwise remove another month.
    """
    source_store = TableStore(spark, tables_dir)
    if (
        period is None
        and output_dir
        and TableStore(spark, output_dir).root == source_store.root
    ):
        raise LedgerError(
            "name the period to withdraw; a retry would otherwise take another one"
        )
    before = Ledger.of({table: source_store.read(table) for table in HISTORY_TABLES})
    period = period or StoredLedger(source_store).latest_period
    store = open_warehouse(spark, tables_dir, output_dir)
    if period:
        withdraw_period(store, period)

    after = StoredLedger(store)
    remaining_counts = table_inventory(after, HISTORY_TABLES).withColumnRenamed(
        "n_rows", "n_left"
    )
    counts = table_inventory(before, HISTORY_TABLES).join(
        remaining_counts, ["table_name", PERIOD], "left"
    )
    return counts.selectExpr(
        "table_name",
        PERIOD,
        "n_rows AS rows_before",
        "n_rows - nvl(n_left, 0) AS rows_removed",
        "nvl(n_left, 0) AS rows_after",
    ).withColumn("latest_eop", lit(after.latest_period).cast(DATE))


def withdraw_period(store: TableStore, period: date) -> None:
    """Atomically drop one period's partitions from all four history tables.

    The removed rows are joined on the loan key and appended to ``withdrawn_rows`` with a
    timestamp, for comparison with the corrected extract. The operation is idempotent.
    """
    period_dfs = (
        filter_periods(store.read(table), [period]) for table in HISTORY_TABLES
    )
    records = reduce(lambda left, right: left.join(right, LOAN_KEY, "full"), period_dfs)
    records = records.withColumn("withdrawn_at", current_timestamp())
    actions = {
        table: partial(without_periods, store, table, [period])
        for table in HISTORY_TABLES
    }
    actions[WITHDRAWN] = partial(write_history, store, WITHDRAWN, records)
    *remaining_parts, withdrawn_part = run_concurrently(store.spark, actions).values()
    commit_tables(store, replace=remaining_parts, append=[withdrawn_part])
