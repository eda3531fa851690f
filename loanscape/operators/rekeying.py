"""Classify and apply requests to update or delete the keys of a dimension table.

Rekey requests have the columns ``change_id``, ``old_key`` and ``new_key``. They are validated
against the input tables and applied in a single pass, so chained rekeys are not resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from loanscape.operators.picking import first_per_key
from loanscape.runtime import Scratch
from loanscape.schema import PERIOD, TEXT_LIMITS


def get_project_rekey_requests(changes: DataFrame) -> DataFrame:
    """Extract the rekey requests from ``project_changes``."""
    return changes.filter("change_type = 'rekey'").selectExpr(
        "change_id", "old_project_id AS old_key", "new_project_id AS new_key"
    )


def classify_cascade_rekeys(
    requests: DataFrame, dimension: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Add an ``outcome`` to each request, for rekeys that cascade to the loans.

    Valid requests are deduplicated by old key, then by new key, keeping the lowest ``change_id``.
    """
    validated = scratch.table(
        _validate_requests(requests, dimension, key, referenced="false")
    )
    valid = validated.filter("refusal IS NULL").select(
        "change_id", "old_key", "new_key"
    )
    first_per_old_key = first_per_key(valid, ["old_key"], ["change_id"])
    accepted = first_per_old_key.groupBy("new_key").agg(
        F.min("change_id").alias("change_id")
    )
    return _add_outcome(validated, accepted)


def classify_restricted_rekeys(
    requests: DataFrame,
    dimension: DataFrame,
    key: str,
    loans: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Add ``n_references`` and ``outcome`` to each request, rejecting changes to referenced keys.

    A request is applied only if it is the first valid one for both its old key and its new key.
    """
    ref_counts = loans.groupBy(col(key).alias("old_key")).agg(
        expr("count(*) AS n_references")
    )
    key_refs = ref_counts.join(requests.select("old_key").distinct(), "old_key")
    enriched = requests.join(scratch.table(key_refs), "old_key", "left").fillna(
        0, ["n_references"]
    )
    validated = scratch.table(
        _validate_requests(enriched, dimension, key, referenced="n_references > 0")
    )
    request_keys = validated.filter("refusal IS NULL").selectExpr(
        "change_id", "posexplode(array(old_key, new_key)) AS (side, claimed)"
    )
    first_ids = request_keys.groupBy("side", "claimed").agg(
        F.min("change_id").alias("change_id")
    )
    return _add_outcome(
        validated, first_ids.groupBy("change_id").count().filter("count = 2")
    )


def classify_deletes(
    changes: DataFrame, projects: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return one row per project to delete, marked 'unknown', 'blocked' by a loan or 'deleted'."""
    requests = (
        changes.filter("change_type = 'delete' AND old_project_id IS NOT NULL")
        .groupBy(col("old_project_id").alias("project_id"))
        .agg(expr("count(*) AS n_requests"))
    )
    ref_counts = loans.groupBy("project_id").agg(
        expr("count(*) AS n_references"), F.max(PERIOD).alias("last_referenced")
    )
    existing = projects.selectExpr("project_id", "true AS stored")
    return (
        requests.join(ref_counts, "project_id", "left")
        .join(existing, "project_id", "left")
        .selectExpr(
            "project_id",
            "n_requests",
            "nvl(n_references, 0) AS n_references",
            "last_referenced",
            """CASE
                WHEN stored IS NULL THEN 'unknown'
                WHEN n_references > 0 THEN 'blocked'
                ELSE 'deleted'
            END AS outcome""",
        )
    )


def apply_rekeys(df: DataFrame, column: str, outcomes: DataFrame) -> DataFrame:
    """Update ``column`` from the applied requests; ``old_<column>`` is set on changed rows only."""
    old_col = f"old_{column}"
    applied = outcomes.filter("outcome = 'applied'").selectExpr(
        f"old_key AS {old_col}", "new_key"
    )
    joined = df.join(applied, expr(f"{column} = {old_col}"), "left")
    return joined.withColumn(column, coalesce("new_key", column)).drop("new_key")


def _validate_requests(
    requests: DataFrame, dimension: DataFrame, key: str, referenced: str
) -> DataFrame:
    """Add ``refusal``: the first per-request check that fails, or null if all pass."""
    known_keys = dimension.selectExpr(f"{key} AS old_key", "true AS known")
    taken_keys = dimension.selectExpr(f"{key} AS new_key", "true AS taken")
    rejection_expr = f"""CASE
        WHEN old_key IS NULL OR new_key IS NULL OR length(new_key) > {TEXT_LIMITS[key]}
            THEN 'invalid'
        WHEN known IS NULL THEN 'unknown'
        WHEN {referenced} THEN 'referenced'
        WHEN taken THEN 'taken'
    END AS refusal"""
    joined = requests.join(known_keys, "old_key", "left").join(
        taken_keys, "new_key", "left"
    )
    return joined.selectExpr(*requests.columns, rejection_expr)


def _add_outcome(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    applied = accepted.selectExpr("change_id", "'applied' AS outcome")
    joined = validated.join(applied, "change_id", "left")
    outcome = expr("coalesce(refusal, outcome, 'superseded')")
    return joined.withColumn("outcome", outcome).drop("refusal")
