"""Generate a small random ledger dominated by edge cases.

All values, including the deliberately corrupted ones, are synthetic test data. They are drawn from
small pools, so nulls, ties, duplicates, key collisions and dangling references occur naturally.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from loanscape.schema import (
    AMOUNT,
    API_COLUMNS,
    DATE,
    HISTORY_TABLES,
    LEDGER_TYPES,
    RATE,
    REQUIRED_COLUMNS,
    STAGING_COLUMNS,
)

STORED_PERIODS = [
    date.fromisoformat(day)
    for day in (
        "2023-04-30",
        "2023-05-15",
        "2023-05-31",
        "2023-11-30",
        "2024-04-30",
        "2024-05-31",
    )
]
NEW_PERIODS = [
    date(2023, 10, 31),
    date(2024, 5, 31),
    date(2024, 6, 30),
    date(2024, 7, 31),
]
LOANS = [f"L{number}" for number in range(70)] + ["", "l1", "L1 ", "Ł𝟙"]
CODES = ["EC", "EC", "EC", "NA", "XN", "ec", "FR", "ZZ", "É", ""]
PROJECTS = [f"P{number}" for number in range(30)] + ["p1", ""]

_REGION = "Latin America and Caribbean"
_STATUSES = [
    "Repaying",
    "REPAYING",
    "Signed",
    "Fully Repaid",
    "fully repaid ",
    "Terminated",
]
_NEW_IDS = [*PROJECTS[20:], *"ABCDEF", "N1", "N2", "N" * 11, None]
_VOLATILE_COLUMNS = ["loan_status", "borrowers_obligation"]
_NAMES = [
    "Roads",
    "roads",
    " Roads ",
    'A "B", C',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "#1",
]
_TEXT_VALUES = {
    "region": [_REGION, _REGION.upper(), "Áfrika", "ÁFRIKA ", ""],
    "country": ["Ecuador", "ECUADOR", "Namibia", "namibia", "Côte d'Or", "NULL"],
    "guarantor": ["Ecuador", "Namibia", "France", ""],
    "borrower": [
        *(
            "Port Trust",
            "PORT  TRUST ",
            "Port Trsut",
            "Port Trus",
            "Pórt Trust",
            "a",
            "ab",
            "𝟙b",
        ),
        *("", " ", *(f"Agency {letter * 3}" for letter in "bcdefghijklmnopqrstuvwxyz")),
    ],
    "loan_type": ["FSL", "fsl", "FSL ", "SCL", ""],
    "loan_status": _STATUSES,
    "currency_of_commitment": ["USD", "usd", "NA", "€"],
    "project_name": [*_NAMES, "河川𝟙", "NULL", "", '"'],
    "country_code": CODES,
    "guarantor_country_code": CODES,
    "project_id": PROJECTS[8:],
}
_AMOUNTS = [
    "0",
    "0",
    "0.01",
    "-5.50",
    "57",
    "100",
    "100",
    "500",
    "800",
    "1000.03",
    "9999999999.99",
]
_RATES = ["0", "0.0425", "0.000001", "-0.01", "9.999999"]
_DAYS = [
    *(
        "1999-12-31",
        "2004-01-01",
        "2023-12-31",
        "2024-02-28",
        "2024-02-29",
        "2024-04-29",
    ),
    *(
        "2024-04-30",
        "2024-05-31",
        "2024-06-01",
        "2024-08-31",
        "2024-09-01",
        "2024-11-30",
    ),
    *("2024-12-01", "2025-02-28", "2027-08-31", "2030-05-31"),
]
_RAW_NUMBERS = [
    *(
        "1.005",
        "-1.005",
        "0.004999",
        "007",
        "-0",
        "999.99995",
        "999.99994",
        "9999999999.995",
    ),
    *("9999999999.994", "1e3", "+1", " 1", "1\n", "1.", ".5", "1,000", "٣"),
    *("9" * 60, "NaN", "-nan"),
]
_RAW_DATES = [
    *("2023-02-29T00:00:00.000", "2024-02-29T00:00:00.000", "2024-02-29T00:00:01.000"),
    *(
        "2024-2-29T00:00:00.000",
        "2024-02-29",
        "2024-02-29T00:00:00.000\n",
        "2/29/2023 12:00:00 AM",
    ),
    *(
        "2/9/2024 23:5:59 AM",
        "2/9/2024 24:00:00 AM",
        "02/09/2024 01:00:00 PM",
        "2/9/24 0:0:0 AM",
    ),
    *("13/01/2024 12:00:00 AM", "1500-03-01T00:00:00.000", "None", ""),
]
_RAW_TEXT = ["x" * 101, "𝟙𝟙", "ABC", "N/A", "na", "#N/A N/A", " ", ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_history(rng),
        "projects": [
            {"project_id": key, "project_name": _value(rng, "project_name")}
            for key in PROJECTS[:24]
        ],
        "countries": [
            {
                "country_code": "EC",
                "country": "ECUADOR",
                "region": _TEXT_VALUES["region"][0],
            },
            {
                "country_code": "ec",
                "country": "Ecuador",
                "region": _TEXT_VALUES["region"][1],
            },
            {
                "country_code": "NA",
                "country": "Namibia",
                "region": "Áfrika",
                "is_guarantor": False,
            },
            {"country_code": "XN", "is_guarantor": True},
            {"country_code": "QQ", "country": "Unused"},
        ],
        "import_data": _generate_incoming_rows(rng, 150),
        "api_rows": _generate_api_rows(rng, seed),
        "csv_records": _generate_csv_records(rng, seed),
        "project_changes": [
            {
                "change_id": change_id,
                "change_type": rng.choice(
                    ["rekey", "rekey", "rekey", "delete", "Rekey"]
                ),
                "old_project_id": rng.choice([*PROJECTS, "N1", "N2", None]),
                "new_project_id": rng.choice(_NEW_IDS),
            }
            for change_id in rng.sample(range(500), 90)
        ],
        "report_filters": [
            _generate_filter_set(rng, filter_id) for filter_id in range(25)
        ],
        "borrower_archive": [
            {
                **_generate_row(rng),
                "entry_id": entry_id,
                "end_of_period": date(2020 + entry_id % 3, 12, 31),
            }
            for entry_id in range(200)
        ],
    }


def _value(rng: random.Random, column: str) -> object:
    data_type = LEDGER_TYPES[column]
    if column not in REQUIRED_COLUMNS and rng.random() < 0.12:
        return None
    if data_type == DATE:
        return date.fromisoformat(rng.choice(_DAYS))
    if data_type in (AMOUNT, RATE):
        return Decimal(rng.choice(_AMOUNTS if data_type == AMOUNT else _RATES))
    return rng.choice(_TEXT_VALUES.get(column, LOANS))


def _generate_row(rng: random.Random) -> dict:
    return {name: _value(rng, name) for name in STAGING_COLUMNS}


def _generate_history(rng: random.Random) -> dict[str, list[dict]]:
    tables = {table: [] for table in HISTORY_TABLES}
    for loan in LOANS:
        row = _generate_row(rng)
        for period in [*STORED_PERIODS, date(2024, 6, 30)]:
            changed_columns = rng.sample(STAGING_COLUMNS + _VOLATILE_COLUMNS * 6, 2)
            row = row | {name: _value(rng, name) for name in changed_columns}
            row |= {"end_of_period": period, "loan_number": loan}
            for table, rows in tables.items():
                probability = (
                    0.9 if period in STORED_PERIODS else 0.3 * (table != "loans")
                )
                if rng.random() < probability:
                    rows.append(row)
    return tables


def _generate_incoming_rows(rng: random.Random, size: int) -> list[dict]:
    rows = []
    for _ in range(size):
        row = _generate_row(rng) | {"end_of_period": rng.choice(NEW_PERIODS)}
        if rng.random() < 0.15:
            row |= dict.fromkeys(rng.sample(REQUIRED_COLUMNS, rng.randint(1, 2)))
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _to_raw_fields(
    rng: random.Random, row: dict, date_format: str
) -> dict[str, str | None]:
    fields = {}
    for name, data_type in LEDGER_TYPES.items():
        value = row[name]
        if rng.random() < 0.02:
            fields[name] = rng.choice(
                {DATE: _RAW_DATES, AMOUNT: _RAW_NUMBERS, RATE: _RAW_NUMBERS}.get(
                    data_type, _RAW_TEXT
                )
            )
        elif value is None:
            fields[name] = None
        elif data_type == DATE:
            fields[name] = value.strftime(date_format)
        else:
            fields[name] = f"{value * 100:f}" if data_type == RATE else str(value)
    return fields


def _generate_api_rows(rng: random.Random, seed: int) -> list[dict]:
    rows = _generate_incoming_rows(random.Random(seed), 60) + _generate_incoming_rows(
        rng, 300
    )
    return [
        {
            "row_id": 3 * index,
            "fetch_id": index // 100,
            "fetched_at": datetime(2024, 7, 9, 23, tzinfo=UTC)
            + timedelta(minutes=11 * index),
            "page_no": index % 3,
            **dict(
                zip(
                    API_COLUMNS,
                    _to_raw_fields(rng, row, "%Y-%m-%dT00:00:00.000").values(),
                )
            ),
        }
        for index, row in enumerate(rows)
    ]


def _generate_csv_records(rng: random.Random, seed: int) -> list[dict]:
    shuffled_columns = rng.sample(
        [*STAGING_COLUMNS, "Notes, etc", ""], len(STAGING_COLUMNS) + 2
    )
    files = [
        (STAGING_COLUMNS, _generate_incoming_rows(random.Random(seed), 60)),
        (shuffled_columns, _generate_incoming_rows(rng, 40)),
        (STAGING_COLUMNS[1:], _generate_incoming_rows(rng, 3)),
        ([*STAGING_COLUMNS, "region"], _generate_incoming_rows(rng, 3)),
        (STAGING_COLUMNS, []),
    ]
    records = [{"file_id": 9, "record_no": 1, "record_text": "a,file,without,a,header"}]
    for file_id, (columns, rows) in enumerate(files):
        api_column_names = dict(zip(STAGING_COLUMNS, API_COLUMNS))
        lines = [
            [
                api_column_names.get(name, name).replace("_", " ").title()
                for name in columns
            ]
        ]
        for row in rows:
            fields = _to_raw_fields(rng, row, "%m/%d/%Y 12:00:00 AM")
            line = [*(fields.get(name) for name in columns), "beyond the header"]
            lines.append(
                line[: rng.choice([len(line), len(columns), len(columns), 31])]
            )
        records += [
            {
                "file_id": file_id,
                "record_no": record_no,
                "record_text": format_csv_line(line),
            }
            for record_no, line in enumerate(lines)
        ]
    return records


def format_csv_line(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_filter_set(rng: random.Random, filter_id: int) -> dict:
    choices = {
        "year_from": [2004, 2024, 2031],
        "year_to": [1999, 2024],
        "region": ["latin america AND caribbean", "áfrika", "áfrika "],
        "country": ["ecuador", "Namibia", "Nowhere"],
        "statuses": [
            [],
            [None],
            ["repaying", "REPAYING", None],
            ["Signed", "Fully Repaid"],
        ],
        "loan_types": [["fsl"], ["SCL", "FSL", ""]],
    }
    filters = {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.3
    }
    return {"filter_id": filter_id, **filters}
