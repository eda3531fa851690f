"""Loan counts by approval year, type and status.

The unpartitioned windows here run after aggregation, over one row per year, type or status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, lit, lower, when

from loanscape.functions.arithmetic import fraction
from loanscape.functions.text import FINISHED_STATUSES, status_in
from loanscape.ledger import Snapshot


def loans_year_to_date(snapshot: Snapshot) -> DataFrame:
    """Return one row of loan counts: overall, in the latest approval year and in the year before.

    The latest year is the maximum over the full history, regardless of filters or the current
    date. It comes from Parquet footer statistics, so other periods are not scanned.
    """
    max_approval_date = snapshot.ledger.greatest("loan_dates", "board_approval_date")
    latest_year = lit(max_approval_date and max_approval_date.year).cast("int")
    ages = snapshot.rows("loan_dates").select(
        (latest_year - F.year("board_approval_date")).alias("age")
    )
    counts = ages.selectExpr(
        "count_if(age = 0) AS loans_ytd", "count_if(age = 1) AS loans_pytd"
    )
    total = snapshot.rows("loans").selectExpr("count(*)").scalar()
    return counts.select(
        total.alias("total_loans"), latest_year.alias("newest_year"), "*"
    )


def loans_change_per_year(snapshot: Snapshot) -> DataFrame:
    """Count loans per approval year, with the change from the nearest earlier year with loans."""
    prev_count = lag("total_loans").over(Window.orderBy("year_approval"))
    return (
        _count_by_approval_year(snapshot)
        .withColumn("previous_year", prev_count)
        .withColumn("abs_change", expr("total_loans - previous_year"))
        .withColumn("pct_change", fraction("abs_change", "previous_year"))
        .orderBy("year_approval")
    )


def loans_running_total(snapshot: Snapshot) -> DataFrame:
    """Count loans per approval year, with a running total."""
    running_total = F.sum("total_loans").over(Window.orderBy("year_approval"))
    yearly_counts = _count_by_approval_year(snapshot)
    return yearly_counts.withColumn("running_total", running_total).orderBy(
        "year_approval"
    )


def loans_by_type(snapshot: Snapshot) -> DataFrame:
    """Return the count and share of loans per type, ignoring case."""
    return _compute_label_shares(
        _count_by_exact_label(snapshot, "loan_type"), "loan_type"
    )


def loans_by_status(snapshot: Snapshot) -> DataFrame:
    """Return the count and share of loans per status, ignoring case."""
    return _compute_label_shares(
        _count_by_exact_label(snapshot, "loan_status"), "loan_status"
    )


def loans_by_status_group(snapshot: Snapshot) -> DataFrame:
    """Return the count and share of finished and ongoing loans; a null status counts as ongoing."""
    group = when(status_in(FINISHED_STATUSES), "Finished").otherwise("Ongoing")
    status_counts = _count_by_exact_label(snapshot, "loan_status")
    return _compute_label_shares(
        status_counts.withColumn("status_group", group), "status_group"
    )


def _count_by_approval_year(snapshot: Snapshot) -> DataFrame:
    year = F.year("board_approval_date").alias("year_approval")
    return (
        snapshot.rows("loan_dates").groupBy(year).agg(expr("count(*) AS total_loans"))
    )


def _count_by_exact_label(snapshot: Snapshot, label_col: str) -> DataFrame:
    """Count loans per case-sensitive label.

    Case variants are merged later, since a string ``min`` here would force a sort of all loans.
    """
    return (
        snapshot.rows("loans").groupBy(label_col).agg(expr("count(*) AS count_loans"))
    )


def _compute_label_shares(counts: DataFrame, label_col: str) -> DataFrame:
    """Merge case variants under the spelling that sorts first, and add each label's share."""
    merged = counts.groupBy(lower(label_col)).agg(
        F.min(label_col).alias(label_col), F.sum("count_loans").alias("count_loans")
    )
    return (
        merged.selectExpr(
            label_col, "count_loans", "sum(count_loans) OVER () AS all_loans"
        )
        .select(
            label_col,
            "count_loans",
            fraction("count_loans", "all_loans").alias("pct_of_total"),
        )
        .orderBy(desc("count_loans"), label_col)
    )
