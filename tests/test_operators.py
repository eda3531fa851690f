"""Tests that compare the distributed operators with brute-force Python implementations."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal
from fractions import Fraction

from loanscape.functions.arithmetic import fraction
from loanscape.operators.graphs import (
    connected_components,
    follow_chains,
    shortest_paths,
)
from loanscape.operators.ordered import add_running_totals
from loanscape.operators.spelling import find_fuzzy_matches
from loanscape.runtime import create_small_df
from tests.support import tuples, unordered


def test_fractions_round_ties_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [(57, 800), (-57, 800), (57, -800), (1090, 1600), (10**19, 1), (1, 3)]
    pairs += [
        (Decimal("499999999999999.99"), 10**19),
        (Decimal("500000000000000.00"), 10**19),
    ]
    pairs += [
        (rng.randint(-(10**6), 10**6), rng.choice([16, 800, 20000, 7]))
        for _ in range(300)
    ]
    df = create_small_df(
        spark, [*pairs, (1, 0), (None, 1)], "a decimal(22,2), b decimal(22,2)"
    )

    def round_half_up(value: Fraction) -> float:
        return (
            (1 if value > 0 else -1) * int(abs(value) * 10**4 + Fraction(1, 2)) / 10**4
        )

    expected = [(round_half_up(Fraction(a) / b),) for a, b in pairs]
    assert tuples(df.select(fraction("a", "b"))) == [*expected, (None,), (None,)]


def test_running_totals_span_range_partitions_of_skewed_group(spark, setting, scratch):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "13")
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), position, rng.randint(-9, 99)) for position in range(600)
    ]
    expected = []
    for _, members in itertools.groupby(sorted(rows), lambda row: row[0]):
        group = list(members)
        running_sums = list(itertools.accumulate(amount for *_, amount in group))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(group, running_sums)
        ]

    df = create_small_df(spark, rows, "part string, place int, amount int")
    result_df = add_running_totals(
        df, ["place"], {"sum": "amount"}, scratch, within=["part"]
    )
    assert (
        unordered(result_df.select(*df.columns, "running_sum", "overall_sum"))
        == expected
    )


def test_follow_chains_matches_sequential_traversal(spark, scratch):
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(70)}
    edges |= {node: rng.randrange(100, 330) for node in range(100, 300)}
    edges |= {400: 400, 401: 400, 402: 403, 403: 404, 404: 402}

    def traverse(start: int) -> tuple:
        node = start
        for hops in range(1, len(edges) + 1):
            node = edges[node]
            if node not in edges:
                return start, node, hops
        return start, None, None

    result_df = follow_chains(
        create_small_df(spark, edges.items(), "node int, target int"), scratch
    )
    assert unordered(result_df) == [traverse(node) for node in sorted(edges)]


def test_connected_components_handles_long_paths_and_hubs(spark, scratch):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(120)] + [
        (200, leaf) for leaf in range(201, 300)
    ]
    edges += [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(170)
    ] + [(700, 700)]
    expected: set[frozenset] = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in expected if component & edge}
        expected = expected - overlapping | {edge.union(*overlapping)}

    labels = tuples(
        connected_components(create_small_df(spark, edges, "a int, b int"), scratch)
    )
    components = {
        label: frozenset(n for n, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert set(components.values()) == expected
    assert len(labels) == sum(map(len, expected))
    assert all(label in members for label, members in components.items())


def test_shortest_paths_match_breadth_first_search(spark, scratch):
    rng = random.Random(5)
    edges = [(node, (node + 1) % 23) for node in range(23)]
    edges += [(rng.randrange(20, 50), rng.randrange(20, 50)) for _ in range(40)]
    expected = []
    for source in {source for source, _ in edges}:
        visited = frontier = {source}
        for hops in range(1, 50):
            frontier = {
                target for start, target in edges if start in frontier
            } - visited
            visited = visited | frontier
            expected += [(source, target, hops) for target in frontier]

    result_df = shortest_paths(
        create_small_df(spark, edges, "source int, target int"), scratch
    )
    assert unordered(result_df) == sorted(expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_matching_has_no_false_negatives_or_positives(spark, scratch):
    rng = random.Random(6)
    names = {
        (rng.choice("XY"), "".join(rng.choices("abé𝟙", k=rng.randint(1, 7))))
        for _ in range(300)
    }
    long_name = "".join(rng.choices("abc ", k=98))
    names |= {
        ("X", name)
        for name in (long_name, f"x{long_name}y", f"{long_name[1:]}z", "a" * 100)
    }
    expected = [
        (left_scope, left, right, distance)
        for (left_scope, left), (right_scope, right) in itertools.combinations(
            sorted(names), 2
        )
        if left_scope == right_scope and (distance := edit_distance(left, right)) <= 2
    ]
    result_df = find_fuzzy_matches(
        create_small_df(spark, names, "scope string, name string"), "scope", scratch
    )
    assert unordered(result_df) == expected
