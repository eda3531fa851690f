"""Loans and exposure by borrowing country and region.

Loans are aggregated by country code before the names are joined, so a country that holds much
of the portfolio does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, lower, year

from loanscape.functions.arithmetic import fraction
from loanscape.functions.measures import EXPOSURE_MEASURES, grand_totals, totals
from loanscape.ledger import Snapshot


def loans_by_country(snapshot: Snapshot) -> DataFrame:
    """Count loans per borrowing country in the ``countries`` table, largest first."""
    counts = (
        snapshot.rows("loans")
        .groupBy("country_code")
        .agg(expr("count(*) AS total_loans"))
    )
    return (
        counts.join(snapshot.ledger["countries"], "country_code")
        .select("country", "country_code", "total_loans")
        .orderBy(desc("total_loans"), "country", "country_code")
    )


def countries_per_year(snapshot: Snapshot) -> DataFrame:
    """Count the distinct countries granted loans in each approval year."""
    return (
        snapshot.rows("loans", "loan_dates")
        .groupBy(year("board_approval_date").alias("year_approval"))
        .agg(count_distinct("country_code").alias("distinct_countries"))
        .orderBy("year_approval")
    )


def exposure_by_country(snapshot: Snapshot) -> DataFrame:
    """Return disbursed, repaid and outstanding amounts per borrowing country, largest first."""
    exposure = _country_totals(snapshot).selectExpr(
        "country", "country_code", *EXPOSURE_MEASURES
    )
    return _add_share_due(exposure).orderBy(
        desc("total_disbursed"), "country", "country_code"
    )


def exposure_by_region(snapshot: Snapshot) -> DataFrame:
    """Return disbursed, repaid and outstanding amounts per region.

    Regions are grouped case-insensitively, and nulls form their own group.
    """
    exposure = (
        _country_totals(snapshot)
        .groupBy(lower("region"))
        .agg(F.min("region").alias("region"), *grand_totals(*EXPOSURE_MEASURES))
        .selectExpr("region", *EXPOSURE_MEASURES)
    )
    return _add_share_due(exposure).orderBy(desc("total_disbursed"), "region")


def _country_totals(snapshot: Snapshot) -> DataFrame:
    loans = snapshot.rows("loans", "loan_money", "loan_thirdparty")
    totals_by_code = loans.groupBy("country_code").agg(*totals(*EXPOSURE_MEASURES))
    return totals_by_code.join(snapshot.ledger["countries"], "country_code")


def _add_share_due(exposure: DataFrame) -> DataFrame:
    """Add ``pct_due``: the amount due divided by the amount disbursed, or by 1 if that is zero."""
    divisor = expr("if(total_disbursed = 0, 1, total_disbursed)")
    return exposure.withColumn("pct_due", fraction("total_due", divisor))
