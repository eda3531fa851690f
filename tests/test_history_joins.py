"""Tests that tables that grow with the ledger are never broadcast, regardless of file size."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrame

from loanscape import Ledger
from loanscape.analytics.exposure import exposure_concentration
from loanscape.analytics.history import period_flows, portfolio_as_of, vintage_curves
from loanscape.analytics.sketches import commitment_quantiles
from loanscape.operators.assembly import assemble
from loanscape.quality.integrity import obligation_mismatches, report_reconciliation
from tests.small_ledger import MAY
from tests.support import get_query_plan


@pytest.fixture
def ledger(spark, awkward, setting) -> Ledger:
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    return Ledger.open(spark, awkward)


def find_broadcast_joins(df: DataFrame, join_key: str) -> list[str]:
    """Execute ``df`` and return the broadcast joins on ``join_key`` in its initial and final AQE plans."""
    assert df.collect()
    return [
        line
        for line in get_query_plan(df).splitlines()
        if "BroadcastHashJoin" in line and join_key in line
    ]


def test_quantiles_do_not_broadcast_history(ledger):
    assert not find_broadcast_joins(commitment_quantiles(ledger), "loan_number")


def test_wide_table_broadcasts_only_countries(ledger):
    wide_df = assemble(ledger)
    assert not find_broadcast_joins(wide_df, "loan_number") + find_broadcast_joins(
        wide_df, "project_id"
    )
    # The country and guarantor joins each appear in both the initial and the final plan.
    assert len(find_broadcast_joins(wide_df, "country_code")) == 4


def test_obligation_check_does_not_broadcast_history(ledger):
    assert not find_broadcast_joins(obligation_mismatches(ledger), "loan_number")


def test_concentration_does_not_broadcast_history(ledger, scratch):
    with mock.patch.object(scratch, "table", wraps=scratch.table) as table_spy:
        exposure_concentration(ledger, scratch)
    (joined_df,) = table_spy.call_args.args
    assert not find_broadcast_joins(joined_df, "loan_number")


def test_concentration_ranks_loans_without_broadcast(ledger, scratch):
    assert not find_broadcast_joins(exposure_concentration(ledger, scratch), "range")


def test_period_flows_do_not_broadcast_history(ledger):
    assert not find_broadcast_joins(period_flows(ledger), "loan_number")


def test_reconciliation_does_not_broadcast_history(ledger):
    assert not find_broadcast_joins(report_reconciliation(ledger), "loan_number")


def test_vintage_curves_do_not_broadcast_history(ledger):
    assert not find_broadcast_joins(vintage_curves(ledger), "loan_number")


def test_portfolio_as_of_does_not_broadcast_history(ledger):
    assert not find_broadcast_joins(portfolio_as_of(ledger, MAY), "loan_number")
