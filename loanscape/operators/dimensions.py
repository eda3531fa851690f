"""Merge staged rows into the project and country dimensions. Existing names are never updated.

Multiple batches can be merged in one pass: ``batch_order`` is a SQL expression giving the load
order of the rows, and the result is the same as merging the batches sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanscape.operators.picking import first_per_key, nulls_last
from loanscape.schema import LOAN_KEY

SINGLE_BATCH_ORDER = "0"


def find_new_projects(
    projects: DataFrame, staged: DataFrame, batch_order: str = SINGLE_BATCH_ORDER
) -> DataFrame:
    """Return new projects, taking each name from the lowest loan key in its earliest batch."""
    candidates = staged.filter("project_id IS NOT NULL").selectExpr(
        "project_id", "project_name", f"{batch_order} AS turn", *LOAN_KEY
    )
    deduplicated = first_per_key(
        candidates, ["project_id"], ["turn", *nulls_last(*LOAN_KEY, "project_name")]
    )
    return deduplicated.drop(*LOAN_KEY).join(projects, "project_id", "left_anti")


def upsert_countries(
    countries: DataFrame, staged: DataFrame, batch_order: str = SINGLE_BATCH_ORDER
) -> DataFrame:
    """Return the full country table after upserting ``staged``, with ``origin`` and ``turn``.

    For a new code, borrower rows take precedence over guarantor rows in the same batch, since
    the latter have no region. ``is_guarantor`` is set for every guarantor and is never cleared.
    """
    candidates = staged.selectExpr(
        f"{batch_order} AS turn",
        *LOAN_KEY,
        """stack(2,
            false, country_code, country, region,
            true, guarantor_country_code, guarantor, NULL
        ) AS (guarantees, country_code, country, region)""",
    ).filter("country_code IS NOT NULL")
    sort_exprs = ", ".join(
        ["turn", "guarantees", *nulls_last(*LOAN_KEY, "country", "region")]
    )
    incoming = candidates.groupBy("country_code").agg(
        expr(f"min(struct({sort_exprs})) AS offer"),
        expr("bool_or(guarantees) AS guarantees"),
    )
    merged = countries.selectExpr("*", "true AS stored").join(
        incoming, "country_code", "full"
    )
    return merged.selectExpr(
        "country_code",
        "if(stored, country, offer.country) AS country",
        "if(stored, region, offer.region) AS region",
        "CASE WHEN guarantees THEN true WHEN stored THEN is_guarantor ELSE false END"
        " AS is_guarantor",
        "CASE WHEN stored THEN 'stored' WHEN offer.guarantees THEN 'guarantor' ELSE 'borrower' END"
        " AS origin",
        "if(stored, NULL, offer.turn) AS turn",
    )
