"""Upserts of restated balances into stored history, which regular loads never update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanscape.operators.keys import deduplicate_by_loan_key
from loanscape.operators.periods import (
    cluster_by_period,
    filter_periods,
    collect_periods,
)
from loanscape.runtime import run_concurrently
from loanscape.schema import LOAN_KEY, TABLES, value_columns
from loanscape.sources.partitions import without_periods, write_history
from loanscape.sources.store import TableStore, read_table
from loanscape.sources.warehouse import commit_tables, open_warehouse

_COLUMNS = TABLES["loan_money"].names
_VALUES = f"struct({', '.join(value_columns('loan_money'))})"
_REQUIRED_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in (*LOAN_KEY, "disbursed_amount")
)


def upsert_restated_balances(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged balances into ``loan_money`` and return the outcome for each key."""
    store = open_warehouse(spark, tables_dir, output_dir)
    return upsert_balances(store, read_table(spark, tables_dir, "import_data"))


def upsert_balances(store: TableStore, batch: DataFrame) -> DataFrame:
    """Insert new balances and update changed ones in a single commit.

    Only periods with an updated balance are rewritten. Incomplete rows and conflicting rows for
    the same key are written to ``balance_quarantine``, and outcomes to ``balance_outcomes``.
    """
    balances = batch.selectExpr(*_COLUMNS)
    periods = collect_periods(balances)
    existing = filter_periods(store.read("loan_money"), periods)
    outcomes_part = store.write(
        "balance_outcomes",
        _classify_balances(balances.filter(_REQUIRED_NOT_NULL), existing),
    )
    outcomes = store.read_part(outcomes_part)

    updated = outcomes.filter("outcome = 'updated'")
    updated_periods = collect_periods(updated)
    unchanged = filter_periods(existing, updated_periods).join(
        updated, LOAN_KEY, "left_anti"
    )
    changed = outcomes.filter("outcome IN ('updated', 'inserted')").selectExpr(
        *_COLUMNS
    )
    merged = cluster_by_period(unchanged.unionByName(changed))
    parts = run_concurrently(
        store.spark,
        {
            "standing": lambda: without_periods(store, "loan_money", updated_periods),
            "balances": lambda: write_history(store, "loan_money", merged),
            "refused": lambda: store.write(
                "balance_quarantine", _get_rejected_balances(balances, outcomes)
            ),
        },
    )
    commit_tables(
        store,
        replace=[parts["standing"], parts["refused"], outcomes_part],
        append=[parts["balances"]],
    )

    committed = filter_periods(store.read("loan_money"), periods).selectExpr(
        *LOAN_KEY,
        "borrowers_obligation AS new_obligation",
        "disbursed_amount AS new_disbursed",
    )
    return outcomes.select(*LOAN_KEY, "outcome", "old_obligation").join(
        committed, LOAN_KEY, "left"
    )


def _classify_balances(balances: DataFrame, existing: DataFrame) -> DataFrame:
    old_values = existing.selectExpr(*LOAN_KEY, f"{_VALUES} AS old")
    outcome_expr = f"""CASE
        WHEN conflicting THEN 'conflict'
        WHEN old IS NULL THEN 'inserted'
        WHEN old = {_VALUES} THEN 'unchanged'
        ELSE 'updated'
    END AS outcome"""
    joined = deduplicate_by_loan_key(balances).join(old_values, LOAN_KEY, "left")
    return joined.selectExpr(
        *_COLUMNS, outcome_expr, "old.borrowers_obligation AS old_obligation"
    )


def _get_rejected_balances(balances: DataFrame, outcomes: DataFrame) -> DataFrame:
    incomplete = balances.filter(f"NOT ({_REQUIRED_NOT_NULL})")
    conflicting_keys = outcomes.filter("outcome = 'conflict'")
    conflicting_rows = balances.filter(_REQUIRED_NOT_NULL).join(
        conflicting_keys, LOAN_KEY, "left_semi"
    )
    return incomplete.withColumn("reason", lit("missing_required")).unionByName(
        conflicting_rows.withColumn("reason", lit("conflicting_key"))
    )
