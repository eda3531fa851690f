"""Loan-level detail reports.

Date ranges are relative to the snapshot date and inclusive at both ends. Adding months
preserves the day of the month, clamped to the last day of a shorter month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, desc

from loanscape.functions.measures import PRINCIPAL_DUE
from loanscape.ledger import Snapshot

_LOAN = ("loan_number", "country_code", "loan_status", "loan_type")


def recent_approvals(snapshot: Snapshot, months: int = 3) -> DataFrame:
    """Return loans approved in the past ``months`` months, newest first."""
    return (
        _get_loans_in_date_range(snapshot, "board_approval_date", -months, 0)
        .join(snapshot.ledger["projects"], "project_id")
        .selectExpr(
            *_LOAN,
            "project_name",
            "original_principal_amount",
            "interest_rate",
            "board_approval_date",
            "first_repayment_date",
            "agreement_signing_date",
            "effective_date_most_recent",
        )
        .orderBy(desc("board_approval_date"), desc("loan_number"))
    )


def recent_disbursements(snapshot: Snapshot, months: int = 1) -> DataFrame:
    """Return loans last disbursed in the past ``months`` months, newest first.

    ``disbursed_amount`` is the cumulative balance, not the amount of the last disbursement.
    """
    return (
        _get_loans_in_date_range(snapshot, "last_disbursement_date", -months, 0)
        .selectExpr(*_LOAN, "disbursed_amount", "last_disbursement_date")
        .orderBy(desc("last_disbursement_date"), desc("loan_number"))
    )


def upcoming_maturities(snapshot: Snapshot, months: int = 3) -> DataFrame:
    """Return loans of any status that mature in the next ``months`` months, soonest first."""
    return (
        _get_loans_in_date_range(snapshot, "last_repayment_date", 0, months)
        .selectExpr(*_LOAN, f"{PRINCIPAL_DUE} AS total_due", "last_repayment_date")
        .orderBy("last_repayment_date", "loan_number")
    )


def loan_list(snapshot: Snapshot) -> DataFrame:
    """Return every loan in the snapshot with its country and approval date, for drill-downs."""
    loans = snapshot.rows("loans", "loan_dates")
    return loans.join(snapshot.ledger["countries"], "country_code").selectExpr(
        "loan_number",
        "country_code",
        "country",
        "region",
        "borrower",
        "project_id",
        "loan_type",
        "loan_status",
        "board_approval_date",
    )


def _get_loans_in_date_range(
    snapshot: Snapshot, date_col: str, start_offset: int, end_offset: int
) -> DataFrame:
    """Return full loan records with ``date_col`` between two month offsets from the snapshot date.

    The most selective table comes first in the join order.
    """
    bounds = [add_months(snapshot.day, months) for months in (start_offset, end_offset)]
    records = snapshot.rows("loan_dates", "loans", "loan_money", "loan_thirdparty")
    return records.filter(col(date_col).between(*bounds))
