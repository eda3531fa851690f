"""Denormalize the six stored tables back into the 33-column staging schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanscape.ledger import Ledger
from loanscape.operators.joins import merge_join
from loanscape.schema import HISTORY_TABLES, STAGING_COLUMNS


def assemble(ledger: Ledger) -> DataFrame:
    """Return complete loan rows in the staging schema, plus the borrower's ``is_guarantor`` flag.

    Loans are inner-joined to the three satellite tables, projects and countries. Guarantors are
    left-joined, so an unmatched guarantor code yields a null guarantor name.

    Joins on skewed keys run first, while rows are narrow and adaptive execution can split the
    partitions. The wide joins that follow share one even partitioning by loan key. Bucketed
    satellite tables are never shuffled; the loans are partitioned to match them.
    """
    countries = ledger["countries"]
    guarantors = countries.selectExpr(
        "country_code AS guarantor_country_code", "country AS guarantor"
    )
    # Bucketed loans keep their partitioning as long as the projects table is broadcast.
    join_fn = type(countries).join if ledger.is_bucketed else merge_join
    enriched_loans = (
        join_fn(ledger.history("loans"), ledger["projects"], "project_id")
        .join(countries, "country_code")
        .join(guarantors, "guarantor_country_code", "left")
    )
    tables = {table: ledger[table] for table in HISTORY_TABLES} | {
        "loans": enriched_loans
    }
    return (
        Ledger.of(tables)
        .history(*HISTORY_TABLES)
        .selectExpr(*STAGING_COLUMNS, "is_guarantor")
    )
