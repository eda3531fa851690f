"""Dashboard header and portfolio KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, year

from loanscape.functions.arithmetic import fraction, rounded_quotient
from loanscape.functions.measures import totals
from loanscape.ledger import Snapshot
from loanscape.schema import AMOUNT

_BALANCES = (
    "total_commitment",
    "total_cancelled",
    "total_disbursed",
    "total_undisbursed",
)


def latest_period(snapshot: Snapshot) -> DataFrame:
    """Return one row with the snapshot date and the number of distinct approval years."""
    return snapshot.rows("loan_dates").select(
        snapshot.day.alias("latest_eop"),
        count_distinct(year("board_approval_date")).alias("n_years"),
    )


def portfolio_kpis(snapshot: Snapshot) -> DataFrame:
    """Return one row with the ten portfolio KPIs.

    Eight come from a single scan of the balances, without shuffling the rows. The two that need
    another table are scalar subqueries, so selecting one KPI reads only the data it needs. The
    average interest rate excludes zeros, which mark loans without a fixed rate.
    """
    total_repaid = snapshot.rows("loan_money", "loan_thirdparty").agg(
        *totals("total_repaid")
    )
    project_count = snapshot.rows("loans").agg(count_distinct("project_id"))
    aggregates = snapshot.rows("loan_money").agg(
        *totals(*_BALANCES, "total_due"),
        count("original_principal_amount").alias("n_commitments"),
        F.sum("interest_rate").alias("rate_sum"),
        count_if(col("interest_rate") != 0).alias("n_rates"),
    )
    mean_commitment = rounded_quotient(col("total_commitment"), col("n_commitments"), 2)
    return aggregates.select(
        *_BALANCES,
        total_repaid.scalar().alias("total_repaid"),
        "total_due",
        project_count.scalar().alias("count_projects"),
        fraction("total_due", "total_disbursed").alias("pct_due"),
        mean_commitment.cast(AMOUNT).alias("avg_orig_p_amount"),
        fraction("rate_sum", "n_rates").alias("avg_int_rate"),
    )
