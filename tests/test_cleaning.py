"""Tests for field-level cleaning rules. The malformed values are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from loanscape.errors import SchemaError
from loanscape.functions.csv_text import csv_fields, to_staging_name, to_staging_names
from loanscape.functions.parsing import NULL_TOKENS
from loanscape.operators.cleaning import (
    resolve_file_layouts,
    parse_api_rows,
    parse_csv_records,
)
from loanscape.runtime import create_small_df
from loanscape.schema import STAGING_COLUMNS
from tests.awkward_ledger import format_csv_line
from tests.small_ledger import make_api_row
from tests.support import make_table_df, tuples

VALID_CASES = [
    ("loans_held", "0", 0),
    ("loans_held", "-1.005", Decimal("-1.01")),
    ("loans_held", "0." + "4" * 80, Decimal("0.44")),
    ("loans_held", "0" * 80 + "7", 7),
    ("loans_held", "9999999999.994", Decimal("9999999999.99")),
    ("interest_rate", "4.25", Decimal("0.0425")),
    ("interest_rate", "3.14165", Decimal("0.031417")),
    ("interest_rate", "0.000049999999", 0),
    ("interest_rate", "-999.99994", Decimal("-9.999999")),
    ("end_of_period", "2024-02-29T00:00:00.000", date(2024, 2, 29)),
    ("country_code", "𝟙𝟙", "𝟙𝟙"),
    ("borrower", " na ", " na "),
    *(
        (name, token, None)
        for name in ("country_code", "loans_held")
        for token in NULL_TOKENS
    ),
]
INVALID_CASES = [
    *(
        ("loans_held", text, "bad_number")
        for text in ("1e3", "+1", " 1", "1\n", "1.", ".5", "٣")
    ),
    ("loans_held", "9999999999.995", "out_of_range"),
    ("loans_held", "-" + "9" * 4000, "out_of_range"),
    ("interest_rate", "999.99995", "out_of_range"),
    ("end_of_period", "2023-02-29T00:00:00.000", "bad_date"),
    ("end_of_period", "2024-02-29T00:00:01.000", "bad_date"),
    ("end_of_period", "2024-2-29T00:00:00.000", "bad_date"),
    ("end_of_period", " 2024-2-29T00:00:00.000", "bad_date"),
    ("end_of_period", "2024-02-2 T00:00:00.000", "bad_date"),
    ("end_of_period", "0000-01-01T00:00:00.000", "bad_date"),
    ("end_of_period", "2024-02-29T00:00:00.000\n", "bad_date"),
    ("country_code", "EC ", "too_long"),
]
HEADER = ",".join(STAGING_COLUMNS)
FIELD_STRATEGY = st.text(' ,"\\\r\né#a', max_size=5)


def parse_api_overrides(spark, overrides: list[dict]) -> list[dict]:
    rows = [make_api_row(row_id, **fields) for row_id, fields in enumerate(overrides)]
    return (
        parse_api_rows(make_table_df(spark, "api_rows", rows))
        .orderBy("row_id")
        .toArrow()
        .to_pylist()
    )


def make_csv_records(*files: list[str]) -> list[dict]:
    return [
        {"file_id": file_id, "record_no": record_no, "record_text": text}
        for file_id, lines in enumerate(files)
        for record_no, text in enumerate(lines)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_values_and_rejects_invalid_values_with_reason(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    rows = parse_api_overrides(
        spark, [{name: text} for name, text, _ in VALID_CASES + INVALID_CASES]
    )
    for (name, text, expected), row in zip(VALID_CASES, rows):
        assert (row[name], row["reason"]) == (expected, None), text
    for (name, text, reason), row in zip(INVALID_CASES, rows[len(VALID_CASES) :]):
        assert row["reason"] == f"{reason}:{name}", text
        assert json.loads(row["record"])[name] == text


def test_namibia_country_code_is_derived_from_name(spark):
    rows = parse_api_overrides(
        spark,
        [
            {"country": "Namibia", "country_code": "NA"},
            {"country": "Namibia", "country_code": "too long"},
            {"country": "NAMIBIA", "country_code": "NA", "guarantor": "Namibia"},
        ],
    )
    actual = [
        (row["country_code"], row["guarantor_country_code"], row["reason"])
        for row in rows
    ]
    assert actual == [("NA", None, None), ("NA", None, None), (None, "NA", None)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-999, 999, places=7), min_size=30, max_size=60))
def test_numbers_round_half_away_from_zero(spark, numbers):
    rows = parse_api_overrides(
        spark, [{"loans_held": f"{n:f}", "interest_rate": f"{n:f}"} for n in numbers]
    )
    for number, row in zip(numbers, rows):
        assert row["loans_held"] == number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row["interest_rate"] == (number / 100).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )


def test_csv_dates_parse_month_first_with_24_hour_time(spark):
    cases = {
        "02/01/2024 12:00:00 AM": date(2024, 2, 1),
        "2/9/2024 23:5:59 AM": date(2024, 2, 9),
        "02/30/2024 12:00:00 AM": "bad_date:end_of_period",
        "02/01/2024 01:00:00 PM": "bad_date:end_of_period",
        "02/01/2024 24:00:00 AM": "bad_date:end_of_period",
        "02/01/24 12:00:00 AM": "bad_date:end_of_period",
    }
    records_df = make_table_df(spark, "csv_records", make_csv_records([HEADER, *cases]))
    rows = (
        parse_csv_records(records_df, resolve_file_layouts(records_df))
        .orderBy("record_no")
        .collect()
    )
    assert [row.reason or row.end_of_period for row in rows] == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(FIELD_STRATEGY, min_size=2), min_size=40, max_size=60))
def test_csv_fields_round_trip(spark, records):
    lines_df = create_small_df(
        spark, [(format_csv_line(fields),) for fields in records], "line string"
    )
    assert [
        fields for (fields,) in tuples(lines_df.select(csv_fields("line")))
    ] == records


def test_csv_and_api_headers_normalize_to_same_staging_names(spark):
    cases = {
        "Borrower's Obligation": "borrowers_obligation",
        "BORROWER_S_OBLIGATION": "borrowers_obligation",
        "Sold 3rd Party": "sold_third_party",
        "Closed Date (Most Recent)": "closed_date_most_recent",
        "closed_date_most_recent_": "closed_date_most_recent",
        "Region ": "region_",
    }
    headers_df = create_small_df(spark, [(list(cases),)], "headers array<string>")
    assert headers_df.select(to_staging_names("headers")).first()[0] == list(
        cases.values()
    )
    assert [to_staging_name(header) for header in cases] == list(cases.values())


def test_alias_resolves_publisher_specific_header(spark):
    header = HEADER.replace("due_to_bank", "Due to Lender")
    records_df = make_table_df(spark, "csv_records", make_csv_records([header]))
    assert (
        resolve_file_layouts(records_df).first().header_problem
        == "missing_column:due_to_bank"
    )
    assert (
        resolve_file_layouts(records_df, {"DUE TO LENDER": "due_to_bank"})
        .first()
        .header_problem
        is None
    )


def test_missing_or_colliding_column_raises_schema_error(spark):
    api_df = make_table_df(spark, "api_rows", [make_api_row(1)])
    with pytest.raises(SchemaError, match="region"):
        parse_api_rows(api_df.drop("region"))
    with pytest.raises(SchemaError, match="due_third_party"):
        parse_api_rows(api_df.selectExpr("*", "'1' AS `Due Third Party`"))
