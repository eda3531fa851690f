"""Tests that compare sketches with exact results and evaluate models on held-out loans."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from loanscape.analytics.queries import (
    approx_commitment_quantiles,
    approx_distinct_projects,
)
from loanscape.models.cancellation import cancellation_risk
from loanscape.models.drawdown import disbursement_forecast
from loanscape.models.rates import estimate_missing_rates
from loanscape.models.segments import loan_segments
from loanscape.models.shared import fit_feature_encoder
from loanscape.schema import HISTORY_TABLES
from loanscape.sources.store import read_table
from tests.awkward_ledger import generate_edge_case_tables
from tests.small_ledger import MAY, make_loan_row
from tests.support import get_sample_tables_dir, run_duckdb_query, tuples, write_tables

SHARE_COLUMNS = ["cancelled_share", "undisbursed_share", "due_share"]


@pytest.fixture(params=["sample", "awkward"])
def tables(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_sample_tables_dir("sf0.1")


def to_pandas_by_loan(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("loan_number").sort_index()


def write_modified_ledger(output_dir, table: str, predicate, **overrides) -> str:
    """Write the edge-case ledger, applying ``overrides`` to rows of ``table`` that match ``predicate``."""
    table_rows = generate_edge_case_tables(seed=1)
    table_rows[table] = [
        row | overrides if predicate(row) else row for row in table_rows[table]
    ]
    return write_tables(output_dir, **table_rows)


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = run_duckdb_query(
        tables,
        """SELECT country_code, end_of_period, count(*), count(DISTINCT project_id),
            count(DISTINCT loan_number)
        FROM loans GROUP BY CUBE (country_code, end_of_period)""",
    )
    estimates = {
        row[:2]: row[2:] for row in tuples(approx_distinct_projects(spark, tables))
    }
    assert len(estimates) == exact.num_rows
    for country, period, n_rows, *distinct_counts in tuples(exact):
        assert estimates[country, period][0] == n_rows
        assert estimates[country, period][1:] == pytest.approx(
            distinct_counts, rel=0.05
        )


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(spark, tables):
    groups = run_duckdb_query(
        tables,
        """SELECT end_of_period, lower(loan_type), list_sort(list(original_principal_amount))
        FROM loans NATURAL JOIN loan_money WHERE original_principal_amount IS NOT NULL
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in tuples(approx_commitment_quantiles(spark, tables))
    }
    assert len(estimates) == groups.num_rows
    for period, loan_type, amounts in tuples(groups):
        n, *quantiles = estimates[period, loan_type]
        assert n == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - 0.01 * n - 1 <= probability * n <= max_rank + 0.01 * n + 1


def test_cancellation_risk_ranks_held_out_loans(spark, tmp_path):
    scores = to_pandas_by_loan(
        cancellation_risk(spark, get_sample_tables_dir("sf0.1"), str(tmp_path))
    )
    holdout = scores[scores.split == "test"]
    positives, negatives = (
        holdout.risk[holdout.was_cancelled == label].values for label in (True, False)
    )
    auc = np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)
    assert auc > 0.7
    report_df = read_table(spark, str(tmp_path), "cancellation_risk_report")
    assert report_df.where("split = 'test'").first().roc_area == pytest.approx(
        auc, abs=1e-3
    )


def test_cancellation_risk_trains_only_on_older_loans(spark, awkward, tmp_path):
    scores = to_pandas_by_loan(cancellation_risk(spark, awkward))
    assert scores.risk.between(0, 1).all() and scores.risk.nunique() > 1
    recent = set(scores.index[scores.split != "train"])
    modified_dir = write_modified_ledger(
        tmp_path, "loans", lambda row: row["loan_number"] in recent, loan_status=None
    )
    rescored = to_pandas_by_loan(cancellation_risk(spark, modified_dir))
    assert rescored.risk.values == pytest.approx(scores.risk.values)


def test_estimated_rates_outperform_mean_baseline(spark, tmp_path):
    rates = to_pandas_by_loan(
        estimate_missing_rates(spark, get_sample_tables_dir("sf0.01"), str(tmp_path))
    )
    assert rates.estimated_rate.notna().all()
    known_rates = rates.known_rate.dropna().astype(float)
    mae = (rates.estimated_rate - known_rates).abs().mean()
    assert mae < 0.25 * (known_rates - known_rates.mean()).abs().mean()
    report = read_table(spark, str(tmp_path), "rate_estimates_report").first()
    assert report.model_error == pytest.approx(mae)


def test_known_rate_does_not_leak_into_its_own_estimate(spark, awkward, tmp_path):
    before = to_pandas_by_loan(estimate_missing_rates(spark, awkward))
    loan_number = before.known_rate.first_valid_index()
    modified_dir = write_modified_ledger(
        tmp_path,
        "loan_money",
        lambda row: row["loan_number"] == loan_number,
        interest_rate=Decimal(5),
    )
    abs_diff = (
        to_pandas_by_loan(estimate_missing_rates(spark, modified_dir)) - before
    ).estimated_rate.abs()
    assert abs_diff[loan_number] < 1e-9 < abs_diff.max()


def test_forecast_outperforms_zero_baseline(spark, tmp_path):
    loans = to_pandas_by_loan(
        disbursement_forecast(spark, get_sample_tables_dir("sf0.1"), str(tmp_path))
    )
    actual = loans.actual.dropna().astype(float)
    error_ratio = (loans.predicted - actual).abs().sum() / actual.abs().sum()
    assert error_ratio < 0.5
    report = read_table(spark, str(tmp_path), "disbursement_forecast_report").first()
    assert report.error_ratio == pytest.approx(error_ratio)


def test_forecast_ignores_data_after_cutoff(spark, awkward, tmp_path):
    before = to_pandas_by_loan(disbursement_forecast(spark, awkward))
    cutoff = date(2023, 11, 30)
    assert set(before.cutoff) == {cutoff}
    assert before.predicted.between(0, before.undisbursed_amount.astype(float)).all()
    modified_dir = write_modified_ledger(
        tmp_path,
        "loan_money",
        lambda row: row["end_of_period"] > cutoff,
        disbursed_amount=10**9,
    )
    after = to_pandas_by_loan(disbursement_forecast(spark, modified_dir))
    assert after.predicted.equals(before.predicted) and not after.actual.equals(
        before.actual
    )


def test_five_segments_explain_most_of_the_variance(spark):
    loans = to_pandas_by_loan(loan_segments(spark, get_sample_tables_dir("sf0.01")))
    within_cluster_sse = (
        (loans[SHARE_COLUMNS] - loans.groupby("segment").transform("mean")) ** 2
    ).values.sum()
    assert set(loans.segment) == set(range(5))
    assert (
        within_cluster_sse
        < 0.1 * ((loans[SHARE_COLUMNS] - loans[SHARE_COLUMNS].mean()) ** 2).values.sum()
    )


def test_low_variance_shares_still_produce_five_segments(spark, tmp_path):
    rows = [make_loan_row(f"L{n}", cancelled_amount=Decimal(n) / 10) for n in range(50)]
    tables_dir = write_tables(tmp_path, **dict.fromkeys(HISTORY_TABLES, rows))
    assert set(to_pandas_by_loan(loan_segments(spark, tables_dir)).segment) == set(
        range(5)
    )


def test_encoder_creates_one_feature_per_category(spark):
    df = spark.range(5000).selectExpr("array(string(id)) AS traits")
    assert len(fit_feature_encoder(df).transform(df).first().features) == 5000


def test_segmentation_clips_shares_and_groups_identical_loans(spark, awkward):
    loans = to_pandas_by_loan(loan_segments(spark, awkward))
    expected = run_duckdb_query(
        awkward,
        f"""SELECT least(greatest(borrowers_obligation / original_principal_amount, 0), 1)
        FROM loans NATURAL JOIN loan_money
        WHERE end_of_period = DATE '{MAY}' AND original_principal_amount > 0
            AND cancelled_amount + undisbursed_amount + borrowers_obligation IS NOT NULL
        ORDER BY loan_number""",
    )
    assert list(loans.due_share) == pytest.approx(expected[0].to_pylist())
    assert (loans.groupby(SHARE_COLUMNS).segment.nunique() == 1).all()


@pytest.mark.parametrize(
    "model",
    [cancellation_risk, estimate_missing_rates, disbursement_forecast, loan_segments],
)
def test_model_handles_empty_ledger(spark, tmp_path, model):
    assert model(spark, write_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "model", [cancellation_risk, estimate_missing_rates, loan_segments]
)
def test_model_handles_identical_loans(spark, tmp_path, model):
    rows = [
        make_loan_row(f"L{n}", board_approval_date=date(1990, 1, 1)) for n in range(20)
    ]
    result = to_pandas_by_loan(
        model(spark, write_tables(tmp_path, **dict.fromkeys(HISTORY_TABLES, rows)))
    )
    assert len(result) == 20 and result.notna().all(axis=None)
