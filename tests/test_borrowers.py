"""Tests for borrower entity resolution. The institutions and their misspellings are fictional."""

from __future__ import annotations

import pytest

from loanscape import TableStore
from loanscape.analytics.queries import borrower_master
from tests.small_ledger import APRIL, MAY, make_loan_row
from tests.support import run_duckdb_query, tuples, write_tables

# One tuple per loan: the borrower name in April, then the name in May if it differs.
BORROWERS = [
    *[("Harbour Water Authority",)] * 3,
    ("HARBOUR  WATER AUTHORITY ",),
    ("Harbour Watre Authority",),
    ("Harbour Water Auth",),
    ("Harbour Water Authority, Treasury Department",),
    ("Valley Water Authority",),
    ("Valley Water Authoriyt",),
    *[("Ministry of Finance",), ("Ministry of Fisheries",)] * 2,
    ("Ministry of Fi",),
    ("School District 1",),
    ("School District 2",),
    ("ABC",),
    ("ABD",),
    *[("Royal Railways", "National Rail Company")] * 2,
    ("Coastal Power Board", "Ministry of Finance"),
    ("Upland Roads Agency", "Toll Bridge Trust"),
    ("Upland Roads Agency",),
    (None,),
]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory) -> TableStore:
    rows = [
        make_loan_row("abroad", country_code="FR", borrower="Harbour Watre Authority")
    ]
    for i, names in enumerate(BORROWERS):
        rows.append(make_loan_row(f"L{i}", APRIL, borrower=names[0]))
        rows.append(make_loan_row(f"L{i}", MAY, borrower=names[-1]))
    base_dir = tmp_path_factory.mktemp("borrowers")
    tables_dir = write_tables(base_dir / "in", loans=rows, loan_money=rows)
    borrower_master(spark, tables_dir, str(base_dir / "out"))
    return TableStore(spark, str(base_dir / "out"))


def test_links_name_variants_without_false_matches(resolved):
    linked_df = resolved.read("borrower_aliases").filter("link != 'same'")
    harbour = "Harbour Water Authority"
    assert set(
        tuples(linked_df.select("country_code", "name", "institution", "link"))
    ) == {
        ("EC", "harbour watre authority", harbour, "typo"),
        ("EC", "harbour water auth", harbour, "cut_off"),
        ("EC", "harbour water authority, treasury department", harbour, "department"),
        ("EC", "valley water authoriyt", "Valley Water Authority", "typo"),
        ("EC", "royal railways", "National Rail Company", "former_name"),
    }


def test_institution_totals_include_all_aliases(resolved):
    harbour_df = resolved.read("institutions").filter(
        "institution = 'Harbour Water Authority'"
    )
    assert tuples(harbour_df) == [
        ("EC", "Harbour Water Authority", 4, APRIL, MAY, 7, 7 * 590)
    ]


def test_loans_with_borrower_names_are_counted_exactly_once(spark, awkward):
    expected = run_duckdb_query(
        awkward,
        """SELECT count(*), sum(borrowers_obligation)
        FROM loans LEFT JOIN loan_money USING (end_of_period, loan_number)
        WHERE trim(borrower) <> '' AND end_of_period = DATE '2024-05-31'""",
    )
    actual = borrower_master(spark, awkward).selectExpr(
        "sum(n_loans)", "sum(total_due)"
    )
    assert tuples(actual) == tuples(expected)
