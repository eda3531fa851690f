"""Exposure analytics: guarantors, largest loans, concentration, projects and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, desc, expr, row_number

from loanscape.functions.arithmetic import fraction, sum_or_zero
from loanscape.functions.measures import HEADLINE_MEASURES, grand_totals, totals
from loanscape.functions.text import FINISHED_STATUSES, status_in
from loanscape.ledger import Ledger, Snapshot
from loanscape.operators.ordered import add_running_totals
from loanscape.runtime import Scratch
from loanscape.schema import LOAN_KEY, PERIOD, TOTAL

HAS_OBLIGATION = "borrowers_obligation > 0"


def guarantor_exposure(snapshot: Snapshot) -> DataFrame:
    """Return the amount each country guarantees, split into its own and foreign loans."""
    is_foreign = "country_code != guarantor_country_code"
    pair_totals = (
        snapshot.rows("loans", "loan_money")
        .filter("guarantor_country_code IS NOT NULL")
        .groupBy("guarantor_country_code", "country_code")
        .agg(expr("count(*) AS n_loans"), *totals("total_due"))
    )
    guarantors = pair_totals.groupBy("guarantor_country_code").agg(
        expr("sum(n_loans) AS n_loans"),
        sum_or_zero(expr(f"if({is_foreign}, NULL, total_due)")).alias("own_due"),
        sum_or_zero(expr(f"if({is_foreign}, total_due, NULL)")).alias("foreign_due"),
        expr(f"count_if({is_foreign}) AS n_foreign_countries"),
    )
    country_names = snapshot.ledger["countries"].selectExpr(
        "country_code AS guarantor_country_code", "country AS guarantor"
    )
    enriched = guarantors.join(country_names, "guarantor_country_code", "left")
    return enriched.selectExpr(
        "guarantor_country_code", "guarantor", *guarantors.columns[1:]
    )


def top_loans_per_country(snapshot: Snapshot, top_n: int = 5) -> DataFrame:
    """Return each country's ``top_n`` largest obligations and their share of its total debt.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its
    local top rows per country.
    """
    outstanding_loans = snapshot.rows("loans", "loan_money").filter(HAS_OBLIGATION)
    rank_window = Window.partitionBy("country_code").orderBy(
        desc("borrowers_obligation"), "loan_number"
    )
    return (
        outstanding_loans.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n:d}")
        .join(
            outstanding_loans.groupBy("country_code").agg(*totals("total_due")),
            "country_code",
        )
        .join(snapshot.ledger["projects"], "project_id", "left")
        .withColumn("share", fraction("borrowers_obligation", "total_due"))
        .selectExpr(
            "country_code",
            "place",
            "loan_number",
            "project_name",
            "borrowers_obligation",
            "share",
        )
    )


def exposure_concentration(ledger: Ledger, scratch: Scratch) -> DataFrame:
    """Compute the country-level Herfindahl index and loan-level inequality for each period.

    The Gini coefficient is defined over all pairs of loans, but can be computed from ranks: each
    obligation is added once per smaller loan and subtracted once per larger one.
    """
    outstanding_loans = ledger.history("loans", "loan_money").filter(HAS_OBLIGATION)
    ranked = add_running_totals(
        outstanding_loans.selectExpr(*LOAN_KEY, "country_code", "borrowers_obligation"),
        order=[desc("borrowers_obligation"), "loan_number"],
        amounts={"loans": "1", "due": "borrowers_obligation"},
        scratch=scratch,
        within=[PERIOD],
    )
    gini_weight = "CAST(overall_loans - 2 * running_loans + 1 AS DECIMAL(15, 0))"
    country_totals = ranked.groupBy(PERIOD, "country_code").agg(
        expr("count(*) AS n_loans"),
        *totals("total_due"),
        expr(f"sum(borrowers_obligation * {gini_weight}) AS spread"),
        expr(
            "count_if(5 * (running_due - borrowers_obligation) < 4 * overall_due) AS needed"
        ),
    )
    total_due_sql = "double(sum(total_due))"
    return country_totals.groupBy(PERIOD).agg(
        expr("sum(n_loans) AS n_loans"),
        *grand_totals("total_due"),
        expr(f"sum(pow(total_due, 2)) / pow({total_due_sql}, 2) AS country_hhi"),
        expr(f"double(sum(spread)) / (sum(n_loans) * {total_due_sql}) AS loan_gini"),
        expr("sum(needed) AS loans_for_80pct"),
    )


def project_summary(snapshot: Snapshot) -> DataFrame:
    """Summarise each project's loans, countries, approval dates, amounts and completion status."""
    summary = (
        snapshot.rows("loans", "loan_money", "loan_dates")
        .groupBy("project_id")
        .agg(
            expr("count(*) AS n_loans"),
            expr("array_sort(collect_set(country_code)) AS country_codes"),
            expr("min(board_approval_date) AS first_approval"),
            expr("max(board_approval_date) AS last_approval"),
            *totals(*HEADLINE_MEASURES),
            bool_and(status_in(FINISHED_STATUSES)).alias("finished"),
        )
    )
    enriched = summary.join(snapshot.ledger["projects"], "project_id", "left")
    return enriched.selectExpr("project_id", "project_name", *summary.columns[1:])


def audit_sample(snapshot: Snapshot, sample_size: int, scratch: Scratch) -> DataFrame:
    """Select a deterministic monetary-unit sample of loans at even intervals of the total owed.

    Sampling point k lies at (k - 1/2) / ``sample_size`` of the total, so one exact division gives
    the number of points up to any running total, without generating the points.
    """
    loan_columns = ["loan_number", "country_code", "borrowers_obligation"]
    outstanding_loans = (
        snapshot.rows("loans", "loan_money")
        .filter(HAS_OBLIGATION)
        .selectExpr(*loan_columns)
    )
    point_count_sql = (
        f"(({2 * sample_size:d} * ({{}}) + overall_due) DIV (2 * overall_due))".format
    )
    hits_sql = f"{point_count_sql('running_due')} - {point_count_sql('running_due - borrowers_obligation')}"
    return (
        add_running_totals(
            outstanding_loans, ["loan_number"], {"due": "borrowers_obligation"}, scratch
        )
        .select(
            *loan_columns,
            col("running_due").cast(TOTAL),
            expr(hits_sql).alias("n_hits"),
        )
        .filter("n_hits > 0")
    )
