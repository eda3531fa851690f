"""Loan schedule analytics: maturities, projected repayments and signing lags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, greatest, lower, when, year

from loanscape.functions.arithmetic import from_cents, sum_or_zero, to_cents
from loanscape.functions.measures import totals
from loanscape.ledger import Snapshot
from loanscape.operators.ordered import cumulative_histogram, percentile


def maturity_ladder(snapshot: Snapshot) -> DataFrame:
    """Return the amount due and weighted average interest rate by currency and maturity year."""
    overdue = when(
        col("last_repayment_date") < snapshot.day, col("borrowers_obligation")
    )
    interest_bearing_due = "sum(borrowers_obligation) FILTER (WHERE interest_rate != 0)"
    return (
        snapshot.rows("loan_money", "loans", "loan_dates")
        .filter("borrowers_obligation > 0")
        .groupBy(
            lower("currency_of_commitment").alias("currency"),
            year("last_repayment_date").alias("maturity_year"),
        )
        .agg(
            expr("count(*) AS n_loans"),
            *totals("total_due"),
            sum_or_zero(overdue).alias("overdue"),
            expr(
                f"double(sum(borrowers_obligation * interest_rate)) / double({interest_bearing_due})"
            ).alias("weighted_rate"),
        )
    )


def repayment_projection(snapshot: Snapshot) -> DataFrame:
    """Project repayments per country and year, assuming equal semi-annual instalments.

    Instalments are scheduled backwards from the last repayment date and truncated to whole
    cents, with the remainder added to the final one. To avoid a row per instalment, loans with
    the same schedule are aggregated first, then each schedule is exploded by year.
    """
    months_left = (
        "12 * (year(last_repayment_date) - year(earliest))"
        " + month(last_repayment_date) - month(earliest)"
    )
    first_in_range = "int(add_months(last_repayment_date, -6 * steps) >= earliest)"
    loans_df = (
        snapshot.rows("loan_money", "loan_dates", "loans")
        .filter((col("due_to_bank") > 0) & (col("last_repayment_date") > snapshot.day))
        .withColumn(
            "earliest", greatest(date_add(snapshot.day, 1), "first_repayment_date")
        )
        .withColumn("steps", expr(f"int(({months_left}) DIV 6)"))
        .withColumn("cents", to_cents("due_to_bank"))
        .withColumn("n", expr(f"greatest(steps + {first_in_range}, 1)"))
    )
    # Half-years are indexed so that year y has indices 2y and 2y + 1.
    last_half = expr(
        "2 * year(last_repayment_date) + int(month(last_repayment_date) > 6)"
    )
    schedules_df = loans_df.groupBy(
        "country_code", "n", last_half.alias("last_half")
    ).agg(
        expr("count(*) AS n_loans"),
        sum_or_zero(from_cents(expr("cents DIV n"))).alias("instalment"),
        sum_or_zero(from_cents(expr("cents % n"))).alias("remainder"),
    )
    due_years = "sequence(int((last_half - n + 1) DIV 2), int(last_half DIV 2))"
    n_in_year = "least(last_half, 2 * due_year + 1) - greatest(last_half - n + 1, 2 * due_year) + 1"
    amount = "in_year * instalment + if(due_year = last_half DIV 2, remainder, 0)"
    return (
        schedules_df.selectExpr("*", f"explode({due_years}) AS due_year")
        .withColumn("in_year", expr(n_in_year))
        .groupBy("country_code", "due_year")
        .agg(
            expr("sum(n_loans) AS n_loans"),
            expr("sum(in_year * n_loans) AS n_instalments"),
            sum_or_zero(expr(amount)).alias("amount"),
        )
    )


def signing_lags(snapshot: Snapshot) -> DataFrame:
    """Summarize days from approval to signing per approval year, with exact percentiles."""
    lags_df = snapshot.rows("loan_dates").selectExpr(
        "year(board_approval_date) AS year_approval",
        "datediff(agreement_signing_date, board_approval_date) AS lag",
    )
    counts_df = lags_df.groupBy("year_approval", "lag").count()
    histogram_df = counts_df.withColumn("days", expr("if(lag >= 0, lag, NULL)"))
    return (
        cumulative_histogram(histogram_df, ["year_approval"], "days")
        .groupBy("year_approval")
        .agg(
            expr("sum(if(lag IS NULL, count, 0)) AS n_unsigned"),
            expr("sum(if(lag < 0, count, 0)) AS n_negative"),
            expr("max(n_in_group) AS n_signed"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
            expr("max(days) AS max_days"),
        )
    )
