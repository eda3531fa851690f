"""Tests for borrower lineage across periods. Institution names and misspellings are synthetic."""

from __future__ import annotations

import random
import string
from datetime import date

import pytest

from loanscape import Ledger
from loanscape.analytics.lineage import trace_lineage
from loanscape.analytics.queries import borrower_lineage, loan_transfers
from loanscape.runtime import Scratch
from tests.small_ledger import APRIL, MAY, make_loan_row
from tests.support import tuples, write_tables

Y20, Y21, Y22 = (date(year, 12, 31) for year in (2020, 2021, 2022))
PERIODS = [Y20, Y21, Y22, APRIL, MAY]
NAMES = {
    "a": "Royal Railways",
    "b": "National Rail Company",
    "c": "Harbour Water Authority",
    "d": "Ministry of Finance",
    "e": "Ministry of Fisheries",
    "A": "ROYAL  RAILWAYS ",
    "B": "National Rail Compnay",
    "C": "Harbor Water Auth",
    "D": "Ministry of Fi",
    "_": "  ",
    "?": None,
}
# Loan histories by country, one character per period: a key in NAMES, or "." for a missing row.
HISTORIES = {
    "R1": ["aabbb", "aAbBb", "a?.bb", "aa_bb"],
    "R2": ["abccc", "abccc", "a.ccc"],
    "R3": ["aaabb", "aaabb", "aaacc", "adddd"],
    "M1": ["aaccc", "aaccc", "bbccc"],
    "M2": ["aaddd", "aaddd", "ddddd"],
    "S1": ["abbbb", "abbbb", "accdd", "accdd"],
    "T1": ["aaddd", "ddddd", "cbbcc", "ccccc", "bbbbb"],
    "N1": ["dDddd", "eeeDe", "cCccc", "ccccc", "aa...", "...bb"],
}


def write_histories(output_dir, histories, extra_archive_rows=()) -> str:
    """Write the loans and archive tables from ``(country, loan_number, {period: borrower})`` tuples."""
    rows = [
        make_loan_row(loan_number, period, country_code=country, borrower=borrower)
        for country, loan_number, borrowers in histories
        for period, borrower in borrowers.items()
    ]
    archive_rows = [
        *(row for row in rows if row["end_of_period"] < APRIL),
        *extra_archive_rows,
    ]
    return write_tables(
        output_dir,
        loans=[row for row in rows if row["end_of_period"] >= APRIL],
        borrower_archive=[
            {**row, "entry_id": entry_id} for entry_id, row in enumerate(archive_rows)
        ],
    )


def collect_lineage(spark, tables_dir: str) -> list[list[tuple]]:
    with Scratch(spark) as scratch:
        return [
            sorted(tuples(df))
            for df in trace_lineage(Ledger.open(spark, tables_dir), scratch)
        ]


@pytest.fixture(scope="module")
def by_hand(spark, tmp_path_factory) -> list[list[tuple]]:
    histories = [
        (
            code,
            f"{code}-{n}",
            {period: NAMES[key] for period, key in zip(PERIODS, keys) if key != "."},
        )
        for code, loans in HISTORIES.items()
        for n, keys in enumerate(loans)
    ]
    duplicate_entries = [
        make_loan_row("N1-3", period, country_code="N1", borrower=NAMES[key])
        for period, key in [(Y21, "a"), (Y21, "c"), (Y21, "?"), (MAY, "a")]
    ]
    return collect_lineage(
        spark,
        write_histories(tmp_path_factory.mktemp("hand"), histories, duplicate_entries),
    )


def test_distinguishes_renames_mergers_and_splits(by_hand):
    a, b, c, d = map(NAMES.get, "abcd")
    assert by_hand[0] == sorted(
        [
            ("R1", a, b, Y21, Y22, "renamed", 4, b),
            ("R2", a, b, Y20, Y21, "renamed", 2, c),
            ("R2", b, c, Y21, Y22, "renamed", 2, c),
            ("R3", a, b, Y22, APRIL, "renamed", 2, b),
            ("M1", a, c, Y21, Y22, "merged", 2, c),
            ("M1", b, c, Y21, Y22, "merged", 1, c),
            ("M2", a, d, Y21, Y22, "merged", 2, d),
            ("S1", a, b, Y20, Y21, "split", 2, b),
            ("S1", a, c, Y20, Y21, "split", 2, d),
            ("S1", c, d, Y22, APRIL, "renamed", 2, d),
        ]
    )


def test_only_isolated_borrower_changes_are_transfers(by_hand):
    a, b, c, d = map(NAMES.get, "abcd")
    assert by_hand[1] == sorted(
        [
            ("R3-2", "R3", a, c, Y22, APRIL),
            ("R3-3", "R3", a, d, Y20, Y21),
            ("T1-0", "T1", a, d, Y21, Y22),
            ("T1-2", "T1", c, b, Y20, Y21),
            ("T1-2", "T1", b, c, Y22, APRIL),
        ]
    )


def test_detects_injected_changes_despite_random_misspellings_and_gaps(spark, tmp_path):
    rng = random.Random(5)
    periods = [*(date(year, 12, 31) for year in range(2013, 2023)), APRIL, MAY]

    def generate_name() -> str:
        return (
            "".join(rng.choices(string.ascii_lowercase, k=11)).title()
            + " Water Authority"
        )

    def corrupt_name(name: str) -> str | None:
        index = rng.randrange(len(name))
        return rng.choice(
            [
                name.upper(),
                f" {name}",
                name[:index] + name[index + 1 :],
                name[:15],
                None,
            ]
        )

    histories, expected = [], set()
    cardinalities = {"renamed": (1, 1), "merged": (2, 1), "split": (1, 2), None: (1, 0)}
    for change_type in rng.choices(list(cardinalities), k=120):
        old_names, new_names = (
            [generate_name() for _ in range(n)] for n in cardinalities[change_type]
        )
        change_date = rng.choice(periods[3:-2])
        for old, new in (
            (old, new) for old in old_names for new in new_names or old_names
        ):
            expected |= {(old, new, change_type)} if change_type else set()
            for _ in range(rng.randint(4, 7)):
                borrowers = {
                    d: old if d < change_date else new
                    for d in periods
                    if rng.random() > 0.05
                }
                borrowers = {
                    d: corrupt_name(n) if rng.random() < 0.08 else n
                    for d, n in borrowers.items()
                }
                histories.append(("EC", f"L{len(histories)}", borrowers))

    successions, transfers = collect_lineage(
        spark, write_histories(tmp_path, histories)
    )
    assert {(row[1], row[2], row[5]) for row in successions} == expected
    assert transfers == []


def test_edge_case_and_empty_tables_produce_no_duplicate_changes(
    spark, awkward, tmp_path
):
    transfers = tuples(loan_transfers(spark, awkward))
    assert len({(row[0], row[5]) for row in transfers}) == len(transfers) > 0
    assert all(
        old != new and before < after for _, _, old, new, before, after in transfers
    )
    assert borrower_lineage(spark, write_tables(tmp_path)).isEmpty()
