"""Test benchmark overlap detection against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from loanscape.llm.decontamination import find_benchmark_overlap, is_contaminated
from loanscape.llm.queries import benchmark_overlap
from loanscape.runtime import create_small_df
from tests.llm.support import (
    SMALL_SCALE,
    make_documents_df,
    plan_of,
    collect_records,
    sample,
)
from tests.support import get_sample_tables_dir, tuples, unordered

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    texts: list[str | None], items: list[tuple], window_size: int
) -> list[tuple]:
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            item_ids = windows.setdefault(
                tuple(words[start : start + window_size]), set()
            )
            item_ids.add("" if item_id is None else str(item_id))
    results = []
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


def test_sample_documents_are_scanned_without_a_shuffle(spark):
    docs = sorted(sample("documents"), key=lambda row: row["doc_id"])
    items = [tuple(item.values()) for item in sample("benchmark")]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < n_hit >= n_words / 20,
        )
        for n_words, n_hit, ids in brute_force_contamination(
            [doc["text"] for doc in docs], items, 13
        )
    ]
    actual = benchmark_overlap(spark, get_sample_tables_dir(SMALL_SCALE))
    assert [row[1:6] for row in unordered(actual)] == expected
    assert any(row[-1] for row in expected) and "Exchange" not in plan_of(actual)


@pytest.mark.parametrize("max_windows", [10_000, 120])
def test_overlapping_and_short_windows_with_edge_case_rows(spark, max_windows):
    rng = random.Random(5)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "B", "é", "É", "c1", "😀"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    many_words = " ".join(f"w{i}" for i in range(200))
    items = [(item_id, generate_text(rng.randint(2, 9))) for item_id in range(30)]
    items += [
        (40, None),
        (41, "?!"),
        (None, "lonely"),
        items[0],
        (100, many_words),
        (101, "w0"),
    ]
    texts = [generate_text(40) for _ in range(30)] + [
        None,
        "",
        "so LONELY",
        generate_text(50_000),
    ]
    texts += [" ".join(reversed(many_words.split())), "unlonely"]
    rows = [*enumerate(texts), (0, texts[0])]

    docs = make_documents_df(spark, rows, "overlap")
    benchmark = create_small_df(spark, items, ITEMS_SCHEMA)
    actual = find_benchmark_overlap(docs, benchmark, window=4, max_windows=max_windows)
    expected = zip(
        rows, brute_force_contamination([text for _, text in rows], items, 4)
    )
    columns = ["doc_id", "overlap.n_words", "overlap.n_hit", "overlap.item_ids"]
    assert unordered(actual.select(columns)) == sorted(
        (row[0], *overlap) for row, overlap in expected
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Intro. WHAT -- is\ttwo+two? Nothing… It is four!"
    schema = "item_id string, question string, answer string"
    benchmark = create_small_df(
        spark, [("q", "What is two, two?", "it is four")], schema
    )
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, [(None, text)]),
        benchmark,
        item_texts=["question", "answer"],
    )
    spans = collect_records(overlap_df)[0]["overlap"]["spans"]
    assert [text[s["start"] : s["end"]] for s in spans] == [
        "WHAT -- is\ttwo+two",
        "It is four",
    ]


def test_contamination_threshold_and_empty_inputs(spark):
    docs = make_documents_df(
        spark, enumerate(["hit" + " x" * 19, "hit" + " x" * 20, ""])
    )
    benchmark = create_small_df(spark, [(1, "hit")], ITEMS_SCHEMA)

    def get_contamination_flags(docs, benchmark) -> list[tuple]:
        overlap_df = find_benchmark_overlap(docs, benchmark)
        return tuples(overlap_df.select(is_contaminated(col("overlap"))))

    assert get_contamination_flags(docs, benchmark) == [(True,), (False,), (False,)]
    assert get_contamination_flags(docs, benchmark.limit(0)) == [(False,)] * 3
    assert get_contamination_flags(docs.limit(0), benchmark) == []
