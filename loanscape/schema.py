"""Column names, types and keys of the ledger's tables.

The ledger has one row per loan and month end. Its amounts are balances as of that date, so they
can be summed within a period but never across periods.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

AMOUNT = DecimalType(12, 2)
RATE = DecimalType(7, 6)
TOTAL = DecimalType(22, 2)
DATE = DateType()

PERIOD = "end_of_period"
LOAN_KEY = [PERIOD, "loan_number"]

# The 33 ledger columns in the publisher's order, with their database types.
LEDGER_TYPES: dict[str, DataType] = {
    "end_of_period": DATE,
    "loan_number": VarcharType(10),
    "region": VarcharType(50),
    "country_code": VarcharType(2),
    "country": VarcharType(50),
    "borrower": VarcharType(100),
    "guarantor_country_code": VarcharType(2),
    "guarantor": VarcharType(50),
    "loan_type": VarcharType(5),
    "loan_status": VarcharType(50),
    "interest_rate": RATE,
    "currency_of_commitment": VarcharType(50),
    "project_id": VarcharType(10),
    "project_name": VarcharType(100),
    "original_principal_amount": AMOUNT,
    "cancelled_amount": AMOUNT,
    "undisbursed_amount": AMOUNT,
    "disbursed_amount": AMOUNT,
    "repaid_to_bank": AMOUNT,
    "due_to_bank": AMOUNT,
    "exchange_adjustment": AMOUNT,
    "borrowers_obligation": AMOUNT,
    "sold_third_party": AMOUNT,
    "repaid_third_party": AMOUNT,
    "due_third_party": AMOUNT,
    "loans_held": AMOUNT,
    "first_repayment_date": DATE,
    "last_repayment_date": DATE,
    "agreement_signing_date": DATE,
    "board_approval_date": DATE,
    "effective_date_most_recent": DATE,
    "closed_date_most_recent": DATE,
    "last_disbursement_date": DATE,
}

STAGING_COLUMNS = list(LEDGER_TYPES)
TEXT_LIMITS = {
    name: dtype.length
    for name, dtype in LEDGER_TYPES.items()
    if isinstance(dtype, VarcharType)
}
REQUIRED_COLUMNS = [
    "end_of_period",
    "loan_number",
    "country_code",
    "project_id",
    "disbursed_amount",
    "board_approval_date",
]

# The six columns that have different names in the publisher's API.
API_COLUMN_ALIASES = {
    "borrowers_obligation": "borrower_s_obligation",
    "sold_third_party": "sold_3rd_party",
    "repaid_third_party": "repaid_3rd_party",
    "due_third_party": "due_3rd_party",
    "effective_date_most_recent": "effective_date_most_recent_",
    "closed_date_most_recent": "closed_date_most_recent_",
}
API_COLUMNS = [API_COLUMN_ALIASES.get(name, name) for name in STAGING_COLUMNS]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def build_ledger_schema(*names: str) -> StructType:
    """Build a schema for the given ledger columns, mapping varchar types to strings."""
    return build_schema(
        **{
            name: StringType() if name in TEXT_LIMITS else LEDGER_TYPES[name]
            for name in names
        }
    )


STAGING = build_ledger_schema(*STAGING_COLUMNS)

SATELLITES = ("loan_money", "loan_dates", "loan_thirdparty")
HISTORY_TABLES = ("loans", *SATELLITES)
STORED_TABLES = (*HISTORY_TABLES, "projects", "countries")

TABLES: dict[str, StructType] = {
    "loans": build_ledger_schema(
        *LOAN_KEY,
        "borrower",
        "country_code",
        "guarantor_country_code",
        "project_id",
        "loan_type",
        "loan_status",
    ),
    "loan_money": build_ledger_schema(
        *LOAN_KEY,
        "currency_of_commitment",
        "interest_rate",
        "original_principal_amount",
        "cancelled_amount",
        "undisbursed_amount",
        "disbursed_amount",
        "repaid_to_bank",
        "due_to_bank",
        "exchange_adjustment",
        "borrowers_obligation",
        "loans_held",
    ),
    "loan_dates": build_ledger_schema(
        *LOAN_KEY,
        "board_approval_date",
        "agreement_signing_date",
        "first_repayment_date",
        "last_repayment_date",
        "effective_date_most_recent",
        "closed_date_most_recent",
        "last_disbursement_date",
    ),
    "loan_thirdparty": build_ledger_schema(
        *LOAN_KEY, "sold_third_party", "repaid_third_party", "due_third_party"
    ),
    "projects": build_ledger_schema("project_id", "project_name"),
    "countries": build_ledger_schema("country_code", "country", "region").add(
        "is_guarantor", BooleanType()
    ),
    "import_data": STAGING,
    "api_rows": build_schema(
        row_id=LongType(),
        fetch_id=LongType(),
        fetched_at=TimestampType(),
        page_no=IntegerType(),
        **dict.fromkeys(API_COLUMNS, StringType()),
    ),
    "csv_records": build_schema(
        file_id=LongType(), record_no=LongType(), record_text=StringType()
    ),
    "project_changes": build_schema(
        change_id=LongType(),
        change_type=StringType(),
        old_project_id=StringType(),
        new_project_id=StringType(),
    ),
    "borrower_archive": StructType(
        [
            *build_schema(entry_id=LongType()),
            *build_ledger_schema(*LOAN_KEY, "country_code", "borrower"),
        ]
    ),
    "report_filters": build_schema(
        filter_id=LongType(),
        year_from=IntegerType(),
        year_to=IntegerType(),
        region=StringType(),
        country=StringType(),
        statuses=ArrayType(StringType()),
        loan_types=ArrayType(StringType()),
    ),
}


def value_columns(table: str) -> list[str]:
    """Return the columns of a history table, excluding the loan key."""
    return [name for name in TABLES[table].names if name not in LOAN_KEY]
