"""Fuzzy name matching with equi-joins, avoiding an all-pairs comparison within each scope."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from loanscape.runtime import Scratch

_VARIANTS_PER_TASK = 2_000_000


def find_fuzzy_matches(names: DataFrame, scope: str, scratch: Scratch) -> DataFrame:
    """Return all pairs of distinct ``name`` values in a scope with an edit distance of 1 or 2.

    Two such names become equal when at most two characters are deleted from each (Bocek, Hunt
    and Stiller, "Fast similarity search in large dictionaries", 2007). Joining on these deletion
    variants finds every match without pairing names that merely share a common word. A name of n
    characters has about n * n / 2 variants, each shuffled as a hash and an id. Only variants shared
    by several names reach the self-join, and Spark splits any skewed partitions.
    """
    indexed = scratch.table(
        names.selectExpr(scope, "name", "monotonically_increasing_id() AS id")
    )
    variants = generate_deletion_variants(indexed, scope)
    shared = scratch.table(
        variants.groupBy("form").count().filter("count > 1").select("form")
    )
    variant_index = scratch.table(variants.join(shared, "form", "left_semi"))
    candidates = (
        variant_index.toDF("form", "id_a")
        .join(variant_index.toDF("form", "id_b"), "form")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.join(indexed.toDF(scope, "one", "id_a"), "id_a")
        .join(indexed.toDF(scope, "other", "id_b"), [scope, "id_b"])
        .selectExpr(
            scope,
            "least(one, other) AS name_a",
            "greatest(one, other) AS name_b",
            "levenshtein(one, other, 2) AS distance",
        )
        .filter("distance > 0")
    )


def generate_deletion_variants(names: DataFrame, scope: str) -> DataFrame:
    """Return each distinct ``form`` per ``id``: a hash of its name with up to two deletions."""
    # Deleting just past the end is a no-op, which yields the variants with zero or one deletion.
    return (
        names.repartition(_estimate_task_count(names), "id")
        .selectExpr("*", "explode(sequence(1, length(name) + 1)) AS i")
        .selectExpr(scope, "id", "i", "overlay(name, '', i, 1) AS rest")
        .selectExpr(scope, "id", "rest", "explode(sequence(i, length(rest) + 1)) AS j")
        .selectExpr(f"xxhash64({scope}, overlay(rest, '', j, 1)) AS form", "id")
        .distinct()
    )


def find_prefix_matches(
    names: DataFrame, scope: str, min_prefix: int, min_suffix: int
) -> DataFrame:
    """Pair each ``name`` with every longer ``full_name`` in its scope that starts with it."""
    prefixes = (
        names.filter(f"length(name) >= {min_prefix + min_suffix}")
        .selectExpr(
            scope,
            "name AS full_name",
            f"explode(sequence({min_prefix}, length(name) - {min_suffix})) AS kept",
        )
        .selectExpr(scope, "left(full_name, kept) AS name", "full_name")
    )
    return prefixes.hint("merge").join(names, [scope, "name"], "left_semi")


def _estimate_task_count(names: DataFrame) -> int:
    """Estimate the task count from the number of variants, which file size does not reflect."""
    n_variants = names.selectExpr("nvl(sum(pow(length(name) + 2, 2) / 2), 0)").first()[
        0
    ]
    parallelism = names.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_variants / _VARIANTS_PER_TASK), parallelism)
