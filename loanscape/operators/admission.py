"""Validate and deduplicate staged rows before loading them into the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from loanscape.ledger import Ledger
from loanscape.operators.cleaning import (
    filter_complete_rows,
    missing_required_reason,
    reject_incomplete,
)
from loanscape.operators.keys import (
    PRESENCE_FLAGS,
    deduplicate_by_loan_key,
    find_key_conflicts,
)
from loanscape.operators.picking import first_per_key
from loanscape.runtime import Scratch
from loanscape.schema import LOAN_KEY, PERIOD, STAGING_COLUMNS

STRICT_RULES = (
    "missing_required",
    "repeated_key",
    "stored_key",
    "project_conflict",
    "country_conflict",
)


def classify_keys(batch: DataFrame, loans: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate the complete rows by loan key, adding ``n_rows`` and a ``verdict``.

    The verdict is 'conflict' if the key's rows differ, 'skipped' if it exists in ``loans`` and
    'accepted' otherwise. A key-only pass finds duplicate and existing keys. As long as that set
    is small, it acts as a lookup for the wide rows, and only duplicates are shuffled and compared.
    """
    complete_rows = filter_complete_rows(batch)
    keys = complete_rows.selectExpr(*LOAN_KEY, "false AS stored").union(
        loans.selectExpr(*LOAN_KEY, "true")
    )
    colliding_keys = scratch.table(
        keys.groupBy(*LOAN_KEY)
        .agg(expr("count_if(NOT stored) AS n_rows"), expr("any(stored) AS stored"))
        .filter("n_rows > 1 OR n_rows = 1 AND stored")
    )
    unique_rows = complete_rows.join(colliding_keys, LOAN_KEY, "left").filter(
        "nvl(n_rows, 1) = 1"
    )
    unique_rows = unique_rows.withColumns({"n_rows": lit(1), "conflicting": lit(False)})
    deduplicated = deduplicate_by_loan_key(
        complete_rows.join(colliding_keys.filter("n_rows > 1").drop("n_rows"), LOAN_KEY)
    )
    verdict = "CASE WHEN conflicting THEN 'conflict' WHEN stored THEN 'skipped' ELSE 'accepted' END"
    combined = deduplicated.unionByName(unique_rows)
    return combined.selectExpr(*STAGING_COLUMNS, "n_rows", f"{verdict} AS verdict")


def get_rejected_rows(batch: DataFrame, classified_keys: DataFrame) -> DataFrame:
    """Return the batch's incomplete and conflicting rows, each with a rejection ``reason``."""
    incomplete = batch.withColumn("reason", missing_required_reason()).filter(
        "reason IS NOT NULL"
    )
    conflict_keys = classified_keys.filter("verdict = 'conflict'")
    conflicting = filter_complete_rows(batch).join(conflict_keys, LOAN_KEY, "left_semi")
    return incomplete.unionByName(
        conflicting.withColumn("reason", lit("conflicting_key"))
    )


def deduplicate_api_rows(parsed: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep the first valid, complete row per loan key by ``order``, plus all rejected API rows.

    Each rejected row gets a surrogate key with a null period. It can then pass through the same
    aggregation and downstream joins on the key, so the text is parsed only once.
    """
    key_exprs = {
        PERIOD: expr(f"if(reason IS NULL, {PERIOD}, NULL)"),
        "loan_number": expr("if(reason IS NULL, loan_number, string(row_id))"),
    }
    return first_per_key(
        reject_incomplete(parsed).withColumns(key_exprs), LOAN_KEY, order
    )


def find_strict_violations(
    batch: DataFrame, ledger: Ledger, scratch: Scratch
) -> DataFrame:
    """Return each staged row once per rule in :data:`STRICT_RULES` that it violates.

    Violating keys are materialized first so that, when few, they act as lookups for the batch.
    """
    key_conflicts = find_key_conflicts(batch, ledger).selectExpr(
        *LOAN_KEY,
        "n_rows > 1 AS repeated_key",
        f"{' OR '.join(PRESENCE_FLAGS.values())} AS stored_key",
    )
    project_conflicts = _find_conflicting_new_keys(
        batch, ledger["projects"], "project_id", "project_name"
    )
    country_conflicts = _find_conflicting_new_keys(
        batch, ledger["countries"], "country_code", "country, region"
    )
    flagged = batch.withColumn(
        "missing_required", missing_required_reason().isNotNull()
    )
    for join_key, violating_keys in (
        (LOAN_KEY, key_conflicts),
        (
            "project_id",
            project_conflicts.withColumnRenamed("ambiguous", "project_conflict"),
        ),
        (
            "country_code",
            country_conflicts.withColumnRenamed("ambiguous", "country_conflict"),
        ),
    ):
        flagged = flagged.join(scratch.table(violating_keys), join_key, "left")
    violation_exprs = ", ".join(f"if({rule}, '{rule}', NULL)" for rule in STRICT_RULES)
    return flagged.selectExpr(
        f"explode(array_compact(array({violation_exprs}))) AS rule", *STAGING_COLUMNS
    )


def _find_conflicting_new_keys(
    batch: DataFrame, existing: DataFrame, key: str, value_cols: str
) -> DataFrame:
    """Return the keys absent from ``existing`` that have conflicting values within the batch."""
    flagged_keys = batch.groupBy(key).agg(
        expr(f"count(DISTINCT struct({value_cols})) > 1 AS ambiguous")
    )
    return flagged_keys.filter("ambiguous").join(existing, key, "left_anti")
