"""Impute missing interest rates with a ridge regression on approval date and loan terms."""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from loanscape.ledger import Snapshot
from loanscape.models.shared import (
    LOAN_TERMS,
    SIZE_BUCKET,
    join_loan_attributes,
    publish_estimates,
    fit_feature_encoder,
    build_feature_tokens,
)
from loanscape.runtime import Scratch, run_concurrently
from loanscape.sources.store import TableStore

_FOLDS = 4
# Ridge penalty, expressed as the number of zero-effect pseudo-observations per feature.
_SHRINKAGE = 1.0
# Approximate standard deviation of the rates, which the solver divides the penalty by.
_RATE_SPREAD = 0.03
# The coarser date buckets provide a fallback for years with no known rates.
_FEATURES = {
    **LOAN_TERMS,
    "size": f"{SIZE_BUCKET} DIV 2",
    "year": "year(board_approval_date)",
    "three_years": "year(board_approval_date) DIV 3",
    "decade": "year(board_approval_date) DIV 10",
}


def estimate_missing_rates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a rate for every loan, including those whose stored rate is zero or null.

    ``rate_estimates_report`` compares the model error on known rates with a mean baseline.
    """
    store = TableStore.for_job(spark, output_dir, "models")
    with Scratch(spark) as scratch:
        estimates = estimate_rates(Snapshot.open(spark, tables_dir), scratch)
        return publish_estimates(store, "rate_estimates", estimates, estimate_errors)


def estimate_rates(snapshot: Snapshot, scratch: Scratch) -> DataFrame:
    """Return each loan's known and estimated rate; the estimate is null without training data.

    Loans are assigned to folds by a hash of the loan number and predicted out of fold. This keeps
    a loan's own rate from leaking into its estimate, so the reported error is out of sample.
    """
    loans = scratch.table(
        join_loan_attributes(snapshot).select(
            "loan_number",
            expr("if(interest_rate = 0, NULL, interest_rate) AS known_rate"),
            expr(f"int(pmod(xxhash64(loan_number), {_FOLDS})) AS fold"),
            build_feature_tokens(_FEATURES).alias("traits"),
        )
    )
    training_groups = scratch.table(
        loans.filter("known_rate IS NOT NULL")
        .groupBy("fold", "traits")
        .agg(expr("count(*) AS count"), expr("double(avg(known_rate)) AS label"))
    )
    labeled_counts = dict(training_groups.groupBy("fold").sum("count").collect())
    train_counts = {
        fold: sum(labeled_counts.values()) - labeled_counts.get(fold, 0)
        for fold in range(_FOLDS)
    }

    estimate = lit(None).cast("double")
    if labeled_counts:
        encoder = fit_feature_encoder(training_groups)
        encoded = encoder.transform(training_groups)
        loans = encoder.transform(loans)
        fit_tasks = {
            fold: partial(_fit_excluding_fold, encoded, fold, n)
            for fold, n in train_counts.items()
            if n
        }
        for fold, model in run_concurrently(
            training_groups.sparkSession, fit_tasks
        ).items():
            loans = model.transform(loans)
            estimate = when(col("fold") == fold, col(f"without_{fold}")).otherwise(
                estimate
            )
    return loans.select("loan_number", "known_rate", estimate.alias("estimated_rate"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the MAE on known rates for the model and for a mean baseline."""
    mean_rate = estimates.selectExpr("double(avg(known_rate))").scalar()
    return estimates.withColumn("mean_rate", mean_rate).selectExpr(
        "count(known_rate) AS n_known",
        "count(*) - count(known_rate) AS n_filled",
        "avg(abs(estimated_rate - known_rate)) AS model_error",
        "avg(abs(mean_rate - known_rate)) AS mean_error",
    )


def _fit_excluding_fold(
    cells: DataFrame, fold: int, n_loans: int
) -> LinearRegressionModel:
    regression = LinearRegression(
        weightCol="count",
        predictionCol=f"without_{fold}",
        regParam=_RATE_SPREAD * _SHRINKAGE / n_loans,
        standardization=False,
        solver="l-bfgs",
    )
    return regression.fit(cells.filter(f"fold != {fold}"))
