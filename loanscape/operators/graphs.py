"""Join-based graph algorithms that converge in a logarithmic number of iterations.

Each iteration is checkpointed to a scratch table. This truncates the lineage, so losing an
executor costs at most the current iteration. Adjacency lists are never collected, so a
high-degree node is only a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loanscape.runtime import Scratch


def follow_chains(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each chain of (``node``, ``target``) edges to its terminal node.

    Each node must have at most one outgoing edge. Returns ``node``, ``end`` and ``hops``; the
    last two are null for paths that enter a cycle.

    Pointer jumping doubles the length of unresolved paths on each iteration. A chain has a node
    at every distance from its end, so if an iteration resolves no path, only cycles remain.
    """
    edges = scratch.table(edges)
    non_terminal_nodes = edges.selectExpr("node AS target", "true AS linked")
    paths = scratch.table(
        edges.join(non_terminal_nodes, "target", "left").selectExpr(
            "node", "target", "1L AS hops", "linked IS NULL AS ended"
        )
    )
    resolved = paths.filter("ended")
    while all(paths.selectExpr("count_if(ended)", "count_if(NOT ended)").first()):
        unresolved = paths.filter("NOT ended")
        successors = resolved.union(unresolved).toDF(
            "target", "further", "more_hops", "then_ended"
        )
        paths = scratch.table(
            unresolved.join(successors, "target").selectExpr(
                "node",
                "further AS target",
                "hops + more_hops AS hops",
                "then_ended AS ended",
            )
        )
        resolved = resolved.union(paths.filter("ended"))
    cyclic = paths.filter("NOT ended").selectExpr("node", "NULL", "NULL")
    return resolved.selectExpr("node", "target AS end", "hops").union(cyclic)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the (``a``, ``b``) edges with its ``component``, a member's ID.

    Nodes with no edge to another node are omitted. Applies randomized contraction until no edges
    remain; see Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    edges = scratch.table(_deduplicate_edges(edges))
    contractions = []
    while not edges.isEmpty():
        merge_targets = _find_merge_targets(edges, len(contractions), scratch)
        merged = edges.join(merge_targets.toDF("a", "of_a"), "a").join(
            merge_targets.toDF("b", "of_b"), "b"
        )
        edges = scratch.table(
            _deduplicate_edges(merged.selectExpr("of_a AS a", "of_b AS b"))
        )
        contractions.append(merge_targets)

    labels = edges.toDF("node", "component")
    for merge_targets in reversed(contractions):
        labels = merge_targets.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).selectExpr("node", "nvl(component, leader) AS component")
    return labels


def shortest_paths(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Each iteration extends the paths at the current maximum length by all known paths, doubling
    that length.
    """
    edges = edges.filter("source != target").distinct()
    paths = scratch.table(edges.selectExpr("source", "target", "1 AS hops"))
    max_hops = 1
    while not (frontier := paths.filter(f"hops = {max_hops}")).isEmpty():
        extended = (
            frontier.selectExpr("source", "target AS via")
            .join(paths.toDF("via", "target", "hops"), "via")
            .filter("source != target")
            .selectExpr("source", "target", f"hops + {max_hops} AS hops")
        )
        min_hops = F.min("hops").alias("hops")
        paths = scratch.table(
            paths.union(extended).groupBy("source", "target").agg(min_hops)
        )
        max_hops *= 2
    return paths


def _find_merge_targets(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Return the node that each ``node`` is contracted into.

    The target is its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever
    hashes lower. The two-hop lookahead collapses a star of any size in one iteration, and
    reseeding the hash on each iteration shrinks long paths by a constant factor.
    """
    min_neighbour_expr = expr(
        f"min(struct(xxhash64(other, {seed}) AS rank, other AS id)) AS favourite"
    )
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = scratch.table(neighbours.groupBy("node").agg(min_neighbour_expr))
    two_hops = min_neighbours.join(
        min_neighbours.toDF("via", "next"), expr("favourite.id = via")
    )
    return scratch.table(
        two_hops.selectExpr("node", "least(favourite, next).id AS leader")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
