"""Portfolio and loan changes across snapshots.

Windows here are either partitioned by loan, with at most one row per period, or run over
pre-aggregated rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    expr,
    lag,
    lead,
    lit,
    max_by,
)

from loanscape.functions.arithmetic import fraction, sum_or_zero
from loanscape.functions.measures import AMOUNTS, HEADLINE_MEASURES, totals
from loanscape.functions.text import lowercase_column
from loanscape.ledger import Ledger, Snapshot
from loanscape.operators.picking import last_per_key
from loanscape.schema import LOAN_KEY, PERIOD, TOTAL, value_columns

_FLOWS = {
    "disbursed_flow": "disbursed_amount",
    "repaid_flow": "repaid_to_bank",
    "cancelled_flow": "cancelled_amount",
}


def kpi_history(ledger: Ledger) -> DataFrame:
    """Return headline KPIs per period, with period-over-period and year-over-year debt changes."""
    counts = (
        ledger["loans"]
        .groupBy(PERIOD)
        .agg(
            expr("count(*) AS total_loans"),
            expr("count(DISTINCT project_id) AS count_projects"),
        )
    )
    balances = ledger["loan_money"].groupBy(PERIOD).agg(*totals(*HEADLINE_MEASURES))
    month_index = expr(f"12 * year({PERIOD}) + month({PERIOD})")
    prior_period_due = lag("total_due").over(Window.orderBy(PERIOD))
    prior_year_due = max_by("total_due", PERIOD).over(
        Window.orderBy(month_index).rangeBetween(-12, -12)
    )
    metrics = {
        "pct_due": fraction("total_due", "total_disbursed"),
        "due_change": (col("total_due") - prior_period_due).cast(TOTAL),
        "due_change_year": (col("total_due") - prior_year_due).cast(TOTAL),
    }
    return counts.join(balances, PERIOD, "left").withColumns(metrics).orderBy(PERIOD)


def period_flows(ledger: Ledger) -> DataFrame:
    """Sum amounts disbursed, repaid and cancelled since each loan's previous row, per country."""
    loan_window = _loan_history_window()
    deltas = ledger.history("loans", "loan_money").select(
        PERIOD,
        "country_code",
        lag(PERIOD).over(loan_window).alias("since"),
        *(
            (col(balance) - lag(balance).over(loan_window)).alias(flow)
            for flow, balance in _FLOWS.items()
        ),
    )
    return (
        deltas.filter("since IS NOT NULL")
        .groupBy(PERIOD, "country_code")
        .agg(
            expr("count(*) AS n_loans"),
            expr("count_if(disbursed_flow > 0) AS n_disbursing"),
            *(sum_or_zero(flow).alias(flow) for flow in _FLOWS),
        )
    )


def status_transitions(ledger: Ledger) -> DataFrame:
    """Count transitions between lower-cased loan statuses, including self-transitions."""
    loan_window = _loan_history_window()
    transitions = _get_normalized_statuses(ledger).select(
        "loan_number",
        lag(PERIOD).over(loan_window).alias("since"),
        lag("loan_status").over(loan_window).alias("from_status"),
        col("loan_status").alias("to_status"),
    )
    counts = (
        transitions.filter("since IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            expr("count(*) AS n_moves"), expr("count(DISTINCT loan_number) AS n_loans")
        )
        .withColumn("leaving", F.sum("n_moves").over(Window.partitionBy("from_status")))
    )
    return counts.withColumn("share", fraction("n_moves", "leaving")).drop("leaving")


def status_spells(ledger: Ledger) -> DataFrame:
    """Collapse each loan's consecutive rows with the same lower-cased status into date ranges."""
    loan_window = _loan_history_window()
    status = col("loan_status")
    is_spell_start = lag(PERIOD).over(loan_window).isNull() | ~status.eqNullSafe(
        lag(status).over(loan_window)
    )
    spells = (
        _get_normalized_statuses(ledger)
        .withColumn("starts", is_spell_start.cast("int"))
        .withColumn("spell_no", F.sum("starts").over(loan_window).cast("int"))
        .groupBy("loan_number", "spell_no", "loan_status")
        .agg(
            F.min(PERIOD).alias("valid_from"),
            F.max(PERIOD).alias("last_seen"),
            expr("count(*) AS n_snapshots"),
        )
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("loan_number").orderBy("spell_no")
    )
    return spells.select(
        *spells.columns[:-1], next_start.alias("valid_to"), "n_snapshots"
    )


def snapshot_changes(earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Return loans added, removed or changed between two snapshots, with the changed columns."""
    columns = sorted(value_columns("loans") + value_columns("loan_money"))

    def select_records(snapshot: Snapshot, alias: str) -> DataFrame:
        loans = snapshot.rows("loans").join(
            snapshot.rows("loan_money"), "loan_number", "left"
        )
        return loans.selectExpr(
            "loan_number", f"struct({', '.join(columns)}) AS {alias}"
        )

    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
    )
    return (
        select_records(earlier, "old")
        .join(select_records(later, "new"), "loan_number", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "loan_number",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
            " AS change_kind",
            f"if(old IS NULL OR new IS NULL, array(), array_compact(array({changed_columns_sql})))"
            " AS changed_columns",
            "old.borrowers_obligation AS old_obligation",
            "new.borrowers_obligation AS new_obligation",
        )
    )


def exposure_bridge(earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Break down the change in each country's amount owed between two snapshots.

    The components always sum to the change: ``other`` is the residual after new loans, removed
    loans, disbursements, repayments and exchange adjustments. A loan that changes country counts
    as removed from one and added to the other. Only ``loans`` determines which loans exist, and a
    delta counts only if both balances are non-null, so a missing amount shows only in ``other``.
    """

    def select_balances(snapshot: Snapshot, alias: str) -> DataFrame:
        amounts_sql = (
            "borrowers_obligation AS due, disbursed_amount, repaid_to_bank, repaid_third_party,"
            " exchange_adjustment"
        )
        return (
            snapshot.rows("loans")
            .join(snapshot.rows("loan_money"), "loan_number", "left")
            .join(snapshot.rows("loan_thirdparty"), "loan_number", "left")
            .selectExpr(
                "loan_number", "country_code", f"struct({amounts_sql}) AS {alias}"
            )
        )

    def delta_sql(column: str) -> str:
        return f"nvl(new.{column} - old.{column}, 0)"

    components = {
        "entered": "if(old IS NULL, new.due, 0)",
        "departed": "if(new IS NULL, -old.due, 0)",
        "disbursed": delta_sql("disbursed_amount"),
        "repaid": f"-{delta_sql('repaid_to_bank')} - {delta_sql('repaid_third_party')}",
        "revalued": delta_sql("exchange_adjustment"),
    }
    amounts = {"opening_due": "old.due", **components, "closing_due": "new.due"}
    residual = expr(" - ".join(["closing_due", "opening_due", *components])).cast(TOTAL)
    return (
        select_balances(earlier, "old")
        .join(select_balances(later, "new"), ["loan_number", "country_code"], "full")
        .groupBy("country_code")
        .agg(
            *(sum_or_zero(expr(amount)).alias(name) for name, amount in amounts.items())
        )
        .select(
            "country_code",
            "opening_due",
            *components,
            residual.alias("other"),
            "closing_due",
        )
    )


def vintage_curves(ledger: Ledger) -> DataFrame:
    """Compute disbursed and cancelled shares by approval year and loan age in years.

    Only each loan's latest snapshot at a given age is used, so that balances are not
    summed across periods.
    """
    measures = ("total_commitment", "total_disbursed", "total_cancelled")
    year_diff_sql = f"year({PERIOD}) - year(board_approval_date)"
    age_sql = f"{year_diff_sql} - int(add_months(board_approval_date, 12 * ({year_diff_sql})) > {PERIOD})"
    records = ledger.history("loan_money", "loan_dates", "loans")
    with_age = records.filter("original_principal_amount > 0").selectExpr(
        *LOAN_KEY,
        "year(board_approval_date) AS year_approval",
        f"{age_sql} AS age_years",
        *(AMOUNTS[name] for name in measures),
    )
    # The join spreads a loan's periods across partitions, so without repartitioning, map-side
    # deduplication would sort every row but drop few.
    with_age = with_age if ledger.is_bucketed else with_age.repartition("loan_number")
    return (
        last_per_key(with_age, ["loan_number", "age_years"], [PERIOD])
        .groupBy("year_approval", "age_years")
        .agg(expr("count(*) AS n_loans"), *totals(*measures))
        .withColumn("disbursed_share", fraction("total_disbursed", "total_commitment"))
        .withColumn("cancelled_share", fraction("total_cancelled", "total_commitment"))
        .drop("total_disbursed", "total_cancelled")
    )


def portfolio_as_of(ledger: Ledger, as_of_date: date) -> DataFrame:
    """Return each loan's latest record on or before ``as_of_date``, regardless of its age."""
    state_columns = [
        "country_code",
        "loan_status",
        "disbursed_amount",
        "borrowers_obligation",
    ]
    history = ledger.history("loans", "loan_money").filter(col(PERIOD) <= as_of_date)
    latest_records = last_per_key(
        history.selectExpr(*LOAN_KEY, *state_columns), ["loan_number"], [PERIOD]
    )
    age_days = datediff(lit(as_of_date), PERIOD).alias("age_days")
    return latest_records.select("loan_number", PERIOD, age_days, *state_columns)


def stalled_loans(snapshot: Snapshot, months: int = 12) -> DataFrame:
    """Find loans with undisbursed funds whose disbursed balance has not changed for ``months``."""
    loan_columns = [
        "loan_number",
        "country_code",
        "loan_status",
        "disbursed_amount",
        "undisbursed_amount",
    ]
    undisbursed_loans = snapshot.rows("loans", "loan_money").filter(
        "undisbursed_amount > 0"
    )
    history = (
        snapshot.ledger["loan_money"]
        .filter(col(PERIOD) <= snapshot.day)
        .selectExpr(*LOAN_KEY, "disbursed_amount AS past_amount")
    )
    last_differing_period = F.max(
        expr(f"if(past_amount <=> disbursed_amount, NULL, {PERIOD})")
    )
    return (
        undisbursed_loans.selectExpr(*loan_columns)
        .join(history, "loan_number")
        .withColumn(
            "last_differed",
            last_differing_period.over(Window.partitionBy("loan_number")),
        )
        .filter(f"last_differed IS NULL OR {PERIOD} > last_differed")
        .groupBy(*loan_columns)
        .agg(F.min(PERIOD).alias("unchanged_since"))
        .filter(col("unchanged_since") <= add_months(snapshot.day, -months))
    )


def _loan_history_window() -> WindowSpec:
    return Window.partitionBy("loan_number").orderBy(PERIOD)


def _get_normalized_statuses(ledger: Ledger) -> DataFrame:
    return ledger["loans"].select(*LOAN_KEY, lowercase_column("loan_status"))
