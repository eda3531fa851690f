"""Graph analytics: project renumbering chains, shared-borrower groups and guarantee chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from loanscape.functions.arithmetic import sum_or_zero
from loanscape.functions.measures import totals
from loanscape.ledger import Ledger, Snapshot
from loanscape.operators.graphs import (
    connected_components,
    follow_chains,
    shortest_paths,
)
from loanscape.operators.picking import first_per_key
from loanscape.operators.rekeying import get_project_rekey_requests
from loanscape.runtime import Scratch


def project_chains(ledger: Ledger, scratch: Scratch) -> DataFrame:
    """Resolve each renumbered project to its final id, or flag its chain as cyclic.

    The first request for an old id determines its new id.
    """
    requests = get_project_rekey_requests(ledger["project_changes"]).dropna()
    edges = first_per_key(requests, ["old_key"], ["change_id"])
    chains = follow_chains(
        edges.selectExpr("old_key AS node", "new_key AS target"), scratch
    )
    n_loans = count_distinct("loan_number").alias("n_loans")
    loan_counts = ledger["loans"].groupBy(col("project_id").alias("node")).agg(n_loans)
    return chains.join(loan_counts, "node", "left").selectExpr(
        "node AS project_id",
        "end AS final_project_id",
        "int(hops) AS n_hops",
        "end IS NULL AS is_cyclic",
        "nvl(n_loans, 0) AS n_loans",
    )


def connected_borrowers(ledger: Ledger, scratch: Scratch) -> DataFrame:
    """Group projects into connected components by shared borrower, with each group's total debt.

    Each of a borrower's projects is linked to its lowest project id. This gives the same
    components as linking every pair, with only one edge per project.
    """
    borrower_key = ["country_code", "name"]
    project_borrowers = scratch.table(
        ledger["loans"]
        .select("project_id", "country_code", "borrower")
        .distinct()
        .selectExpr("project_id", "country_code", "trim(lower(borrower)) AS name")
    )
    named_borrowers = project_borrowers.filter("name != ''")
    hub_projects = scratch.table(
        named_borrowers.groupBy(*borrower_key).agg(F.min("project_id").alias("b"))
    )
    edges = named_borrowers.join(hub_projects, borrower_key).selectExpr(
        "project_id AS a", "b"
    )
    components = connected_components(edges, scratch).toDF("project_id", "component")

    latest_loans = ledger.snapshot().rows("loans", "loan_money")
    members = scratch.table(
        project_borrowers.select("project_id")
        .distinct()
        .join(components, "project_id", "left")
        .join(
            latest_loans.groupBy("project_id").agg(*totals("total_due")),
            "project_id",
            "left",
        )
        .selectExpr(
            "project_id", "nvl(component, project_id) AS component", "total_due"
        )
    )
    group_stats = members.groupBy("component").agg(
        expr("min(project_id) AS group_id"),
        expr("count(*) AS group_projects"),
        sum_or_zero("total_due").alias("group_due"),
    )
    enriched = members.join(scratch.table(group_stats), "component")
    return enriched.selectExpr("project_id", *group_stats.columns[1:])


def guarantee_reach(snapshot: Snapshot, scratch: Scratch) -> DataFrame:
    """Find every country that a borrower's default could reach through chains of guarantees."""
    edges = snapshot.rows("loans").selectExpr(
        "country_code AS source", "guarantor_country_code AS target"
    )
    return shortest_paths(edges, scratch).toDF("country_code", "reached_code", "n_hops")
