"""Tests for SimHash fingerprints, Golay blocking keys and duplicate groups against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscape.llm.golay import generate_fuzzy_keys, find_nearby_codewords
from loanscape.llm.queries import near_duplicates
from loanscape.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    SMALL_SCALE,
    make_documents_df,
    plan_of,
    generate_prose,
    collect_records,
    sample,
)
from tests.support import get_sample_tables_dir, unordered


def brute_force_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles if s]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], bits, min(doc_ids, default=None))
        for row, bits, doc_ids in zip(rows, fingerprints, member_ids)
    ]


def get_blocking_keys(bits: int) -> set[int]:
    signed = np.array([bits], np.uint64).view(np.int64)
    return {key for keys, _ in generate_fuzzy_keys(signed) for key in keys.tolist()}


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \t",
        "One",
        "É a b\x0bC",
        "a b c d e",
        "x y " * 9,
        generate_prose(1, 70_000),
    ],
    ids=range(8),
)
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text) % 2**64 == brute_force_fingerprint(text)


def test_each_word_has_one_or_six_nearby_codewords():
    codewords = find_nearby_codewords(np.arange(1 << 11))
    assert np.bincount((codewords >= 0).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.binary(min_size=8, max_size=8),
    st.lists(st.integers(0, 63), min_size=3, max_size=4),
)
def test_fingerprints_within_four_bits_share_a_blocking_key(seed, flipped):
    bits = xxhash.xxh64_intdigest(seed)
    assert get_blocking_keys(bits) & get_blocking_keys(
        bits ^ sum(1 << bit for bit in set(flipped))
    )


def test_blocking_keys_of_unrelated_fingerprints_rarely_collide():
    fingerprints = np.frombuffer(np.random.default_rng(0).bytes(8 * 10_000), np.int64)
    keys = np.concatenate([keys for keys, _ in generate_fuzzy_keys(fingerprints)])
    assert len(keys) - len(np.unique(keys)) < 500


def test_near_duplicates_match_brute_force_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_groups(rows)
    ]
    assert unordered(
        near_duplicates(spark, get_sample_tables_dir(SMALL_SCALE))
    ) == sorted(expected)


def test_groups_many_near_duplicates_with_small_tiles_and_edge_cases(spark):
    words = generate_prose(2, 120).split()
    variants = (
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(300)
    )
    rows = [
        *enumerate(variants),
        (300, None),
        (301, ""),
        (302, "  "),
        (301, ""),
        (None, "no id"),
    ]
    docs = make_documents_df(spark, rows, "fingerprint", "key", "component_id")
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in collect_records(near_duplicate_groups(docs, tile_side=8))
    ]
    assert sorted(actual, key=str) == sorted(brute_force_groups(rows), key=str)
    assert len({bits for _, bits, component_id in actual if component_id == 0}) > 100


def test_deduplication_keeps_one_document_per_group(spark, setting):
    text = generate_prose(3, 800)
    other_text = generate_prose(4, 50)
    rows = [
        (5, text),
        (2, text.upper()),
        (9, f"{text} more"),
        (7, other_text),
        (7, other_text),
        (None, "x"),
    ]
    rows += [(7, text), (None, other_text)]
    docs = make_documents_df(spark, rows, "copy", "text_hash")
    expected = [(None, "x"), (2, text.upper()), (7, other_text)]
    deduplicated_df = drop_near_duplicates(docs)
    assert unordered(deduplicated_df) == [(*row, "extra", "extra") for row in expected]
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert plan_of(deduplicated_df.select("*")).count("Exchange") == 2
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(docs, max_distance=5)
