"""Seven synthetic ledger rows in two snapshots, small enough to verify every report by hand."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

from loanscape.schema import (
    API_COLUMNS,
    DATE,
    LEDGER_TYPES,
    STAGING_COLUMNS,
    TEXT_LIMITS,
)

APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 30)

_PARTIES_CSV = """
end_of_period,loan_number,region,country_code,country,guarantor_country_code,guarantor
2024-04-30,LN1,AMERICAS,EC,Ecuador,EC,Ecuador
2024-04-30,LN2,AFRICA,NA,Namibia,FR,France
2024-05-31,LN1,AMERICAS,EC,Ecuador,,
2024-05-31,LN2,AFRICA,NA,Namibia,FR,France
2024-05-31,LN3,EUROPE,FR,France,,
2024-05-31,LN4,AMERICAS,EC,Ecuador,,
2024-05-31,LN5,AFRICA,NA,Namibia,,
"""
_TERMS_CSV = """
loan_type,loan_status,interest_rate,project_id,project_name,original_principal_amount
FSL,Repaying,0.05,PR1,Roads,1000
SCL,Fully Repaid,0,PR2,Water,500
FSL,Repaying,0.05,PR1,Highways,1000
SCL,Fully Repaid,0,PR2,Water,500
FSL,Signed,,PR1,Highways,2000
FSL,,0.0425,PR3,Grid,800
,Fully Cancelled,0.01,PR4,Port,300
"""
_BALANCES_CSV = """
cancelled_amount,undisbursed_amount,disbursed_amount,repaid_to_bank,due_to_bank
0,0,1000,300,650
100,0,400,400,0
0,0,1000,400,550
100,0,400,400,0
0,2000,0,0,0
0,200,600,100,500
300,0,0,0,0
"""
_DUES_CSV = """
exchange_adjustment,borrowers_obligation,repaid_third_party,due_third_party
0,700,0,50
0,0,0,0
10,590,20,30
0,0,0,0
0,0,0,0
0,500,,0
0,0,0,0
"""
_DATES_CSV = """
board_approval_date,last_repayment_date,last_disbursement_date
2020-06-01,2024-08-31,2024-04-30
2020-01-15,2024-05-30,2021-01-01
2020-06-01,2024-08-31,2024-04-30
2020-01-15,2024-05-30,2021-01-01
2024-02-29,2024-09-01,
2024-02-28,2024-05-31,2024-04-29
2023-12-31,,
"""


def _parse_value(column: str, text: str) -> object:
    if not text or column in TEXT_LIMITS:
        return text or None
    return date.fromisoformat(text) if LEDGER_TYPES[column] == DATE else Decimal(text)


def _parse_rows() -> list[dict]:
    blocks = [
        block.strip().splitlines()
        for block in (_PARTIES_CSV, _TERMS_CSV, _BALANCES_CSV, _DUES_CSV, _DATES_CSV)
    ]
    header, *rows = (",".join(parts).split(",") for parts in zip(*blocks))
    return [
        {name: _parse_value(name, text) for name, text in zip(header, row)}
        for row in rows
    ]


APRIL_ROWS = _parse_rows()[:2]
MAY_ROWS = _parse_rows()[2:]


def make_loan_row(number: str, period: date = MAY, **overrides: object) -> dict:
    """Build a complete staging row with optional column overrides."""
    return {**MAY_ROWS[0], "loan_number": number, "end_of_period": period, **overrides}


def make_api_row(row_id: int, fetch_id: int = 1, **overrides: str | None) -> dict:
    """Build a valid, complete raw API row; ``overrides`` are keyed by staging column name."""
    raw_values = {
        "end_of_period": "2024-06-30T00:00:00.000",
        "loan_number": f"LN{row_id}",
        "country_code": "EC",
        "project_id": "PR1",
        "disbursed_amount": "1",
        "board_approval_date": "2020-06-01T00:00:00.000",
        **overrides,
    }
    return {
        "row_id": row_id,
        "fetch_id": fetch_id,
        "fetched_at": datetime(2024, 7, 1, tzinfo=UTC),
        "page_no": 1,
        **{
            api_name: raw_values.get(name)
            for name, api_name in zip(STAGING_COLUMNS, API_COLUMNS)
        },
    }
