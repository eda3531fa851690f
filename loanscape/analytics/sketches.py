"""Approximate distinct counts and quantiles from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from loanscape.functions.arithmetic import from_cents, to_cents
from loanscape.functions.text import lowercase_column
from loanscape.ledger import Ledger
from loanscape.schema import AMOUNT, PERIOD

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most 1 / _RANK_ACCURACY of the group's row count.
_RANK_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def id_sketches(loans_df: DataFrame) -> DataFrame:
    """Return row counts and HyperLogLog sketches of project and loan IDs per country and period.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return loans_df.groupBy("country_code", PERIOD).agg(
        expr("count(*) AS n_rows"),
        hll_sketch_agg(xxhash64("project_id"), _SKETCH_BITS).alias("project_sketch"),
        hll_sketch_agg(xxhash64("loan_number"), _SKETCH_BITS).alias("loan_sketch"),
    )


def distinct_estimates(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct counts over a cube of country and period."""
    return sketches_df.cube("country_code", PERIOD).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("project_sketch")).alias("approx_projects"),
        hll_sketch_estimate(hll_union_agg("loan_sketch")).alias("approx_loans"),
    )


def commitment_quantiles(ledger: Ledger) -> DataFrame:
    """Estimate the median and upper percentiles of loan size per period and lowercased loan type.

    The sketch stores doubles, which represent whole cents exactly, so each estimate is an amount
    that occurs in the data.
    """
    cents = to_cents("original_principal_amount")
    quantiles_df = (
        ledger.history("loans", "loan_money")
        .filter("original_principal_amount IS NOT NULL")
        .groupBy(PERIOD, lowercase_column("loan_type"))
        .agg(
            expr("count(*) AS n_loans"),
            percentile_approx(cents, list(_QUANTILES.values()), _RANK_ACCURACY).alias(
                "cents"
            ),
        )
    )
    quantile_columns = {
        name: from_cents(col("cents")[i]).cast(AMOUNT)
        for i, name in enumerate(_QUANTILES)
    }
    return quantiles_df.withColumns(quantile_columns).drop("cents")
