"""Feature engineering and output helpers shared by the models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscape.ledger import Snapshot
from loanscape.sources.store import TableStore

logger = logging.getLogger(__name__)

# Loan features that are available at approval time.
LOAN_TERMS = {
    "country": "country_code",
    "region": "lower(region)",
    "type": "lower(loan_type)",
    "currency": "lower(currency_of_commitment)",
}
# Log2 bucket of the principal; null unless the principal is positive.
SIZE_BUCKET = "int(log2(original_principal_amount))"


def join_loan_attributes(snapshot: Snapshot) -> DataFrame:
    """Return the snapshot's loans that have balances and dates, with the region if available."""
    loans = snapshot.rows("loans", "loan_money", "loan_dates")
    return loans.join(snapshot.ledger["countries"], "country_code", "left")


def build_feature_tokens(features: Mapping[str, str]) -> Column:
    """Build an array of ``name=value`` tokens, treating null as its own category."""
    tokens = [
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features.items()
    ]
    return F.expr(f"array({', '.join(tokens)})")


def fit_feature_encoder(df: DataFrame) -> CountVectorizerModel:
    """Fit a one-hot encoder from ``traits`` tokens to ``features``; unseen tokens are ignored."""
    return CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=2**31 - 1
    ).fit(df)


def publish_estimates(
    store: TableStore,
    table: str,
    estimates: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite ``table`` and ``<table>_report``, log the small report and return the estimates."""
    estimates_part = store.write(table, estimates)
    report_part = store.write(
        f"{table}_report", build_report(store.read_part(estimates_part))
    )
    store.commit(replace=[estimates_part, report_part])
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %s",
            table,
            [row.asDict() for row in store.read_part(report_part).collect()],
        )
    return store.read(table)
