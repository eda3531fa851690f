"""Referential integrity and balance consistency checks on the stored history.

Windows are partitioned by loan, and each loan has at most one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from loanscape.functions.measures import AMOUNTS, PRINCIPAL_DUE
from loanscape.ledger import Ledger
from loanscape.operators.joins import merge_join
from loanscape.operators.keys import PRESENCE_FLAGS, get_key_presence
from loanscape.operators.periods import date_literals
from loanscape.runtime import Scratch
from loanscape.schema import (
    HISTORY_TABLES,
    LOAN_KEY,
    PERIOD,
    SATELLITES,
    STORED_TABLES,
    TOTAL,
)

_RECONCILED = ("disbursed", "due", "repaid")

# Pairs of date columns where the first must be on or before the second.
_DATE_ORDER = (
    ("board_approval_date", "agreement_signing_date"),
    ("agreement_signing_date", "effective_date_most_recent"),
    ("effective_date_most_recent", "last_disbursement_date"),
    ("first_repayment_date", "last_repayment_date"),
    ("board_approval_date", PERIOD),
    ("last_disbursement_date", PERIOD),
)


def table_inventory(ledger: Ledger, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Count the rows in each stored table, per period for history tables."""
    table_dfs = [
        ledger[table].selectExpr(
            f"'{table}' AS table_name", PERIOD if table in HISTORY_TABLES else "NULL"
        )
        for table in tables
    ]
    unioned = reduce(DataFrame.union, table_dfs)
    return unioned.groupBy("table_name", PERIOD).agg(expr("count(*) AS n_rows"))


def find_satellite_key_violations(ledger: Ledger) -> DataFrame:
    """Find loans with a missing satellite row, and orphaned satellite rows."""
    stack_args = ", ".join(
        f"'{table}', {PRESENCE_FLAGS[table]}" for table in SATELLITES
    )
    return (
        get_key_presence(ledger)
        .selectExpr(
            *LOAN_KEY, "in_loans", f"stack(3, {stack_args}) AS (table_name, held)"
        )
        .filter("held != in_loans")
        .selectExpr(
            "table_name",
            *LOAN_KEY,
            "if(held, 'missing_loan', 'missing_satellite') AS problem",
        )
    )


def find_dimension_key_violations(ledger: Ledger, scratch: Scratch) -> DataFrame:
    """Find loan rows with an unknown project, country or guarantor; null guarantors are allowed.

    Missing keys are first identified among the distinct foreign keys. There are usually few, so
    the history can then be filtered by them without a shuffle.
    """
    join_keys = ["column_name", "missing_value"]
    fk_cols = ["project_id", "country_code", "guarantor_country_code"]
    foreign_keys = (
        ledger["loans"]
        .unpivot(LOAN_KEY, fk_cols, *join_keys)
        .filter("missing_value IS NOT NULL")
    )
    projects = ledger["projects"].selectExpr("'project_id'", "project_id")
    countries = ledger["countries"].selectExpr(
        "explode(array('country_code', 'guarantor_country_code'))", "country_code"
    )
    dimension_keys = projects.union(countries).toDF(*join_keys)
    missing = scratch.table(
        foreign_keys.select(*join_keys)
        .distinct()
        .join(dimension_keys, join_keys, "left_anti")
    )
    return foreign_keys.join(missing, join_keys, "left_semi").select(
        *LOAN_KEY, *join_keys
    )


def obligation_mismatches(ledger: Ledger) -> DataFrame:
    """Find obligations that do not equal the two amounts due plus the exchange adjustment."""
    return (
        ledger.history("loan_money", "loan_thirdparty")
        .selectExpr(
            *LOAN_KEY,
            "borrowers_obligation",
            f"{PRINCIPAL_DUE} + exchange_adjustment AS expected",
        )
        .selectExpr("*", "borrowers_obligation - expected AS difference")
        .transform(_filter_unbalanced)
    )


def find_commitment_mismatches(ledger: Ledger) -> DataFrame:
    """Find commitments that differ from the sum of cancelled, undisbursed and disbursed amounts."""
    sum_expr = "cancelled_amount + undisbursed_amount + disbursed_amount"
    return (
        ledger["loan_money"]
        .selectExpr(
            *LOAN_KEY, "original_principal_amount", f"{sum_expr} AS accounted_for"
        )
        .selectExpr("*", "original_principal_amount - accounted_for AS difference")
        .transform(_filter_unbalanced)
    )


def _filter_unbalanced(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``difference`` is nonzero, or null because an amount is missing."""
    problem_expr = "if(difference IS NULL, 'incomplete', 'mismatch') AS problem"
    return rows.filter("NOT difference <=> 0").selectExpr("*", problem_expr)


def find_misordered_dates(ledger: Ledger) -> DataFrame:
    """Find out-of-order date pairs per loan, with the first and last period affected.

    A violation that persists across snapshots is reported once.
    """
    stack_args = ", ".join(
        f"'{earlier}', '{later}', {earlier}, {later}" for earlier, later in _DATE_ORDER
    )
    stack_cols = ["first_column", "then_column", "first_date", "then_date"]
    return (
        ledger["loan_dates"]
        .filter(" OR ".join(f"{earlier} > {later}" for earlier, later in _DATE_ORDER))
        .selectExpr(
            *LOAN_KEY,
            f"stack({len(_DATE_ORDER)}, {stack_args}) AS ({', '.join(stack_cols)})",
        )
        .filter("first_date > then_date")
        .groupBy("loan_number", "first_column", "then_column")
        .agg(
            expr("max(datediff(first_date, then_date)) AS days_off"),
            F.min(PERIOD).alias("first_seen"),
            F.max(PERIOD).alias("last_seen"),
            expr("count(*) AS n_snapshots"),
        )
    )


def find_snapshot_gaps(ledger: Ledger) -> DataFrame:
    """Find each range of stored periods in which a loan is missing after its first appearance.

    Gaps are derived from adjacent rows, which avoids a cross join of loans and periods.
    """
    periods_array = f"CAST(array({date_literals(ledger.periods)}) AS ARRAY<DATE>)"
    sentinel_index = len(ledger.periods) + 1
    indexed_loans = ledger["loans"].selectExpr(
        "loan_number", f"int(array_position({periods_array}, {PERIOD})) AS place"
    )
    next_index = lead("place", 1, sentinel_index).over(
        Window.partitionBy("loan_number").orderBy("place")
    )
    return (
        indexed_loans.withColumn("next_place", next_index)
        .filter("next_place > place + 1")
        .selectExpr(
            "loan_number",
            f"element_at({periods_array}, place + 1) AS gap_from",
            f"element_at({periods_array}, next_place - 1) AS gap_to",
            "bigint(next_place - place - 1) AS n_periods",
            f"next_place < {sentinel_index} AS came_back",
        )
    )


def find_balance_spikes(ledger: Ledger, factor: int = 5) -> DataFrame:
    """Find obligations at least ``factor`` times higher, or lower, than both adjacent values."""
    loan_window = Window.partitionBy("loan_number").orderBy(PERIOD)
    adjacent_cols = "previous_obligation, next_obligation"
    direction_expr = f"""CASE
        WHEN borrowers_obligation >= {factor:d} * greatest({adjacent_cols}) THEN 'up'
        WHEN {factor:d} * borrowers_obligation <= least({adjacent_cols}) THEN 'down'
    END AS direction"""
    return (
        ledger["loan_money"]
        .filter("borrowers_obligation IS NOT NULL")
        .select(
            *LOAN_KEY,
            lag("borrowers_obligation").over(loan_window).alias("previous_obligation"),
            "borrowers_obligation",
            lead("borrowers_obligation").over(loan_window).alias("next_obligation"),
        )
        .filter("previous_obligation > 0 AND next_obligation > 0")
        .selectExpr("*", direction_expr)
        .filter("direction IS NOT NULL")
    )


def report_reconciliation(ledger: Ledger) -> DataFrame:
    """Compare the headline total with the country breakdown total per period and measure."""
    loans_with_country = (
        ledger["loans"]
        .join(ledger["countries"], "country_code", "left_semi")
        .selectExpr(*LOAN_KEY, "true AS has_country")
    )
    sales = ledger["loan_thirdparty"].selectExpr("*", "true AS has_sales")
    balances = (
        ledger["loan_money"]
        .transform(merge_join, sales, LOAN_KEY, "left")
        .transform(merge_join, loans_with_country, LOAN_KEY, "left")
    )
    agg_exprs = []
    for measure in _RECONCILED:
        total = f"sum({AMOUNTS[f'total_{measure}']})"
        agg_exprs.append(expr(f"{total} AS all_{measure}"))
        agg_exprs.append(
            expr(f"{total} FILTER (WHERE has_country AND has_sales) AS part_{measure}")
        )
    period_totals = balances.groupBy(PERIOD).agg(*agg_exprs)
    cast_total = f"CAST(nvl({{}}, 0) AS {TOTAL.simpleString()})".format
    stack_args = ", ".join(
        f"'{m}', {cast_total(f'all_{m}')}, {cast_total(f'part_{m}')}"
        for m in _RECONCILED
    )
    return (
        ledger.history("loans")
        .select(PERIOD)
        .distinct()
        .join(period_totals, PERIOD, "left")
        .selectExpr(PERIOD, f"stack(3, {stack_args}) AS (measure, headline, breakdown)")
        .selectExpr(
            "*",
            f"{cast_total('headline - breakdown')} AS difference",
            "headline = breakdown AS agrees",
        )
    )
