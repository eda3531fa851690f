"""Forecast disbursements for open loans from the historical median of their peer group.

Loans are bucketed into peer groups by share disbursed, days since the last disbursement and days
until closing. The median is used because it minimizes absolute error. If a group has too few
loans, the forecast falls back to coarser groups by dropping trailing features one at a time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanscape.ledger import Ledger, Snapshot
from loanscape.models.shared import publish_estimates
from loanscape.operators.ordered import cumulative_histogram, percentile
from loanscape.runtime import Scratch
from loanscape.sources.store import TableStore

_PROGRESS = "greatest(disbursed_amount, 0) / (greatest(disbursed_amount, 0) + undisbursed_amount)"
_DAYS_IDLE = "datediff(day, nvl(last_disbursement_date, board_approval_date))"
_DAYS_TO_CLOSE = "greatest(datediff(closed_date_most_recent, day), 0)"
# Bucketed features, most predictive first. Square roots give finer buckets near zero.
_BANDS = (
    f"ceil(8 * sqrt({_PROGRESS}))",
    f"greatest(least({_DAYS_IDLE} DIV 125, 3), 0)",
    f"if(closed_date_most_recent IS NULL, -1, least(floor(sqrt({_DAYS_TO_CLOSE} / 90)), 6))",
)
_MIN_PEERS = 8
# Number of steps used to quantize shares of the undisbursed amount.
_STEPS = 1000


def disbursement_forecast(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 6,
) -> DataFrame:
    """Backtest a forecast made ``months`` before the latest period against actual disbursements.

    ``disbursement_forecast_report`` compares the model error with an always-zero baseline.
    """
    ledger = Ledger.open(spark, tables_dir)
    latest_period = max(ledger.periods, default=None)
    cutoff = _find_lookback_period(ledger.periods, latest_period, months)
    store = TableStore.for_job(spark, output_dir, "models")
    with Scratch(spark) as scratch:
        horizon = _months_between(cutoff, latest_period) if cutoff else months
        backtest = _add_drawn_amount(
            forecast(ledger, cutoff, horizon, scratch), ledger, latest_period
        ).selectExpr(
            "loan_number",
            "day AS cutoff",
            "undisbursed_amount",
            "drawn AS actual",
            "predicted",
        )
        return publish_estimates(
            store, "disbursement_forecast", backtest, forecast_errors
        )


def forecast(
    ledger: Ledger, cutoff: date | None, months: int, scratch: Scratch
) -> DataFrame:
    """Return loans open at ``cutoff`` with ``predicted`` disbursements over the next ``months``.

    Trains on a window of the same length ending at the cutoff and reads no later data. A shorter
    history is extrapolated to the horizon; with no history, the forecast is zero.
    """
    prior_periods = [period for period in ledger.periods if cutoff and period < cutoff]
    train_start = _find_lookback_period(prior_periods, cutoff, months) or min(
        prior_periods, default=None
    )
    horizon_ratio = (
        months / max(_months_between(train_start, cutoff), 1) if train_start else 1.0
    )
    outcomes = _add_drawn_amount(_get_open_loans(ledger, train_start), ledger, cutoff)
    medians = scratch.table(_compute_median_shares(outcomes))

    loans = _get_open_loans(ledger, cutoff)
    matched_groups = _explode_peer_groups(loans.select("bands").distinct()).join(
        medians, "peers"
    )
    best_matches = matched_groups.groupBy("bands").agg(
        expr("max_by(share, size(peers)) AS share")
    )
    share_expr = f"1 - pow(1 - nvl(share, 0) / {_STEPS}, {horizon_ratio}D)"
    predicted = expr(f"double(undisbursed_amount) * ({share_expr})")
    return (
        loans.join(best_matches, "bands", "left")
        .withColumn("predicted", predicted)
        .drop("bands")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the model and zero-baseline total absolute errors and their ratio."""
    errors = forecasts.selectExpr(
        "count(actual) AS n_loans",
        "sum(abs(predicted - actual)) AS model_error",
        "double(sum(abs(actual))) AS zero_error",
    )
    return errors.selectExpr("*", "try_divide(model_error, zero_error) AS error_ratio")


def _get_open_loans(ledger: Ledger, period: date | None) -> DataFrame:
    snapshot = Snapshot(ledger, period)
    bands = expr(f"CAST(array({', '.join(_BANDS)}) AS ARRAY<INT>) AS bands")
    return (
        snapshot.rows("loan_money")
        .filter("undisbursed_amount > 0")
        .join(snapshot.rows("loan_dates"), "loan_number", "left")
        .withColumn("day", snapshot.day)
        .select("loan_number", "day", "disbursed_amount", "undisbursed_amount", bands)
    )


def _add_drawn_amount(
    loans: DataFrame, ledger: Ledger, period: date | None
) -> DataFrame:
    """Add ``drawn``, the further amount disbursed by ``period``; null if absent in that period."""
    later_snapshot = Snapshot(ledger, period).rows("loan_money")
    balances = later_snapshot.selectExpr(
        "loan_number", "disbursed_amount AS later_amount"
    )
    drawn = expr("later_amount - disbursed_amount")
    return loans.join(balances, "loan_number", "left").withColumn("drawn", drawn)


def _compute_median_shares(outcomes: DataFrame) -> DataFrame:
    share_expr = f"int(round({_STEPS} * least(greatest(drawn / undisbursed_amount, 0), 1))) AS share"
    band_counts = (
        outcomes.filter("drawn IS NOT NULL").groupBy("bands", expr(share_expr)).count()
    )
    peer_counts = (
        _explode_peer_groups(band_counts)
        .groupBy("peers", "share")
        .agg(expr("sum(count) AS count"))
    )
    return (
        cumulative_histogram(peer_counts, ["peers"], "share")
        .filter(f"n_in_group >= {_MIN_PEERS} OR size(peers) = 0")
        .groupBy("peers")
        .agg(percentile("share", 50).alias("share"))
    )


def _explode_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``peers`` group, from all loans to the most specific."""
    band_prefixes = ", ".join(
        f"slice(bands, 1, {depth})" for depth in range(len(_BANDS) + 1)
    )
    return df.selectExpr("*", f"explode(array({band_prefixes})) AS peers")


def _months_between(start: date, end: date) -> int:
    return 12 * (end.year - start.year) + end.month - start.month


def _find_lookback_period(
    periods: list[date], end: date | None, months: int
) -> date | None:
    """Return the latest period at least ``months`` calendar months before ``end``."""
    return max(
        (p for p in periods if end and _months_between(p, end) >= months), default=None
    )
