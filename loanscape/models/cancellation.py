"""Predict loan cancellation with logistic regression on features known at approval."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, when, year

from loanscape.functions.text import CANCELLED_STATUSES, status_in
from loanscape.ledger import Snapshot
from loanscape.models.shared import (
    LOAN_TERMS,
    SIZE_BUCKET,
    join_loan_attributes,
    publish_estimates,
    fit_feature_encoder,
    build_feature_tokens,
)
from loanscape.runtime import Scratch
from loanscape.sources.store import TableStore

# Test split age range in years. Older loans are used for training; newer ones are only scored.
_TEST_AGES = (3, 10)
# L2 penalty: a feature needs support from several cancellations to affect the predicted risk.
_SHRINKAGE = 8.0


def cancellation_risk(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a cancellation model on older loans and score all loans.

    ``cancellation_risk_report`` holds the ROC AUC and Brier score per split.
    """
    store = TableStore.for_job(spark, output_dir, "models")
    with Scratch(spark) as scratch:
        scores = score_loans(Snapshot.open(spark, tables_dir), scratch)
        return publish_estimates(store, "cancellation_risk", scores, score_quality)


def score_loans(snapshot: Snapshot, scratch: Scratch) -> DataFrame:
    """Fit on 'train' only and return each loan's split, outcome and cancellation probability."""
    age = year(snapshot.day) - year("board_approval_date")
    min_test_age, max_test_age = _TEST_AGES
    split = (
        when(age > max_test_age, "train")
        .when(age >= min_test_age, "test")
        .otherwise("score")
    )
    # Thermometer-encode loan size (one token per bucket reached) so its effect changes gradually.
    sizes = expr(
        f"transform(sequence(16, greatest({SIZE_BUCKET}, 16)), step -> concat('size>=', step))"
    )
    feature_exprs = {
        **LOAN_TERMS,
        "guaranteed": "guarantor_country_code IS NOT NULL",
        "sized": f"{SIZE_BUCKET} IS NOT NULL",
    }
    loans_df = scratch.table(
        join_loan_attributes(snapshot).select(
            "loan_number",
            split.alias("split"),
            status_in(CANCELLED_STATUSES).alias("was_cancelled"),
            concat(build_feature_tokens(feature_exprs), sizes).alias("traits"),
        )
    )
    label = expr("double(was_cancelled) AS label")
    train_df = scratch.table(
        loans_df.filter("split = 'train'").groupBy("traits", label).count()
    )
    sizes = train_df.selectExpr("nvl(sum(count), 0)", "nvl(sum(count * label), 0)")
    n_loans, n_cancelled = sizes.first()

    if 0 < n_cancelled < n_loans:
        encoder = fit_feature_encoder(train_df)
        regression = LogisticRegression(
            weightCol="count",
            regParam=_SHRINKAGE / n_loans,
            standardization=False,
            tol=1e-4,
        )
        loans_df = regression.fit(encoder.transform(train_df)).transform(
            encoder.transform(loans_df)
        )
        risk = vector_to_array("probability")[1]
    else:
        # Fall back to a smoothed base rate when the training set has fewer than two classes.
        risk = lit((n_cancelled + 1) / (n_loans + 2))
    return loans_df.select("loan_number", "split", "was_cancelled", risk.alias("risk"))


def score_quality(scores: DataFrame) -> DataFrame:
    """Compute loan counts, Brier score and ROC AUC per split. AUC rounds risks to four decimals."""
    risk_bins_df = scores.groupBy("split", F.round("risk", 4).alias("level")).agg(
        expr("count_if(was_cancelled) AS cancelled"),
        expr("count_if(NOT was_cancelled) AS kept"),
        expr("sum(pow(risk - double(was_cancelled), 2)) AS squared_error"),
    )
    cumulative_negatives = F.sum("kept").over(
        Window.partitionBy("split").orderBy("level")
    )
    mann_whitney_u = "sum(cancelled * (kept_so_far - kept / 2))"
    return (
        risk_bins_df.withColumn("kept_so_far", cumulative_negatives)
        .groupBy("split")
        .agg(
            expr("sum(cancelled + kept) AS n_loans"),
            expr("sum(cancelled) AS n_cancelled"),
            expr(
                f"try_divide({mann_whitney_u}, double(sum(cancelled)) * sum(kept)) AS roc_area"
            ),
            expr("sum(squared_error) / sum(cancelled + kept) AS brier_score"),
        )
    )
