"""Test collocation mining over sorted streams against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscape.definitions import load_sql
from loanscape.llm import collocations, count_streams, queries
from loanscape.llm.collocations import PhraseRules, mine_collocations
from loanscape.llm.count_streams import StreamLayout
from loanscape.llm.ngram_runs import Run
from loanscape.llm.words import split_words, iter_text_chunks
from loanscape.runtime import create_small_df
from tests.llm.support import sample, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_tables_dir, tuples, unordered

IDENTITY_BYTE_TABLE = bytes(range(256))


def brute_force_collocations(rows: list[tuple], rules: PhraseRules) -> list[tuple]:
    counts_by_language: dict[str, Counter] = {}
    for lang, text in rows:
        counts = counts_by_language.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = tuple(re.findall("[^ \t]+", clause))
            counts[()] += len(words)
            for length in range(1, rules.max_words + 1):
                counts.update(
                    words[i : i + length] for i in range(len(words) - length + 1)
                )

    results = []
    for lang, freqs in counts_by_language.items():
        candidates = {
            phrase
            for phrase, count in freqs.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        nested = {
            longer[start : start + length]
            for longer in candidates
            for length in range(2, len(longer))
            for start in range(len(longer) - length + 1)
            if 100 * freqs[longer]
            >= rules.nested_percent * freqs[longer[start : start + length]]
        }
        scored_rows = []
        for phrase in candidates - nested:
            count, split_counts = freqs[phrase], [
                (freqs[phrase[:k]], freqs[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                1_000_000 * count * count // (left * right)
                for left, right in split_counts
            ]
            score = min(scores)
            scored_rows.append(
                (
                    " ".join(phrase),
                    count,
                    *split_counts[scores.index(score)],
                    freqs[()],
                    score,
                )
            )
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row)
            for rank, row in enumerate(scored_rows[: rules.top], start=1)
        ]
    return sorted(results)


def make_run(texts: list[str], order: int = 3) -> Run:
    groups = pa.array(["g"] * len(texts))
    return Run.of_texts(
        split_words(pa.array(texts), IDENTITY_BYTE_TABLE), groups, order
    )


def test_sample_documents_match_brute_force(spark):
    rows = [(row["lang"], row["text"]) for row in sample("documents", "sf0.01")]
    actual = queries.collocations(spark, get_sample_tables_dir("sf0.01"))
    assert unordered(actual) == brute_force_collocations(rows, PhraseRules())
    assert {
        data_type for name, data_type in actual.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}


def test_larger_sample_matches_reference_sql(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql("best_collocations")).to_arrow_table()
    assert max(expected["rank"].to_pylist()) == PhraseRules().top
    assert_same_rows(queries.collocations(spark, tables_dir).toArrow(), expected)


def test_edge_case_rows_with_small_runs_and_multiple_passes(spark):
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "a\x01",
        "a-",
        "b",
        "É",
        "é",
        "～",
        "😀",
        " ",
        "x y z",
        "c,",
        "\td\r",
    ]
    languages = [None, "und", "", "en", "e n"]
    rows = [
        (rng.choice(languages), " ".join(rng.choices(words, k=n))) for n in range(60)
    ]
    rows += [
        ("en", None),
        ("fr", ""),
        (None, "?!"),
        ("de", "la " * 50_000),
        rows[59],
        rows[59],
    ]
    docs = create_small_df(spark, rows, "lang string, text string")
    docs = with_conflicting_columns(docs, "key", "group", "count", "phrase", "rank")

    rules = PhraseRules(max_words=4, min_count=2, top=400)
    actual = mine_collocations(docs, rules, StreamLayout(run_records=150, fan_out=4))
    assert unordered(actual) == brute_force_collocations(rows, rules)
    assert mine_collocations(docs.limit(0)).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x01 \n", max_size=30).map("a{}".format), min_size=1),
    st.integers(1, 9),
)
def test_splitting_and_merging_runs_preserves_counts(texts, stride):
    boundaries = make_run(texts).marks(stride, longest=6)
    blocks_by_range = {}
    for chunk in iter_text_chunks(pa.table({"text": texts}).to_batches(3), n_bytes=20):
        for range_id, block in make_run(chunk["text"].to_pylist()).cut(boundaries):
            blocks_by_range.setdefault(range_id, []).append(
                Run.unpacked(pa.scalar(block.packed()))
            )
    actual = Counter()
    for blocks in blocks_by_range.values():
        for row in pa.concat_tables(Run.merged(blocks).ngrams(1)).to_pylist():
            actual[tuple(row["key"].decode().split()[1:])] += row["count"]

    lines = [line.split() for text in texts for line in text.split("\n")]
    windows = [line[i : i + 3] for line in lines for i in range(len(line))]
    assert actual == Counter(
        tuple(window[:n]) for window in windows for n in range(len(window) + 1)
    )


def test_sorts_records_too_long_to_pack_into_one_integer():
    words = [f"w{number}" for number in random.Random(1).sample(range(3000), 3000)]
    longest_ngrams = list(make_run([" ".join(words)] * 2, order=8).ngrams(2))[
        -1
    ].to_pylist()
    expected = sorted(words[i : i + 8] for i in range(len(words) - 7))
    assert [row["key"].decode().split()[1:] for row in longest_ngrams] == expected


def test_phrases_with_skewed_prefix_span_multiple_ranges(spark):
    keys = spark.range(40_000).selectExpr(
        "binary(if(id % 3 = 0, 'g the ', 'g ') || id) AS key"
    )
    boundaries = count_streams._sample_range_boundaries(
        keys, StreamLayout(run_records=1000)
    )
    assert (
        sum(boundary.startswith(b"g the ") for boundary in boundaries)
        >= len(boundaries) // 4
        >= 10
    )


def test_scores_stay_exact_beyond_64_bits_and_top_k_keeps_highest(spark):
    count, left_count = 3 * 10**15, 9 * 10**15
    rows = [
        ("g", ["p", f"q{n}"], count, [left_count + n * 10**12, count + 1], 0)
        for n in range(500)
    ]
    schema = "group string, words array<string>, count long, parts array<long>, extension long"
    scored = collocations._score_candidates(
        create_small_df(spark, rows, schema), PhraseRules()
    )
    top_scores = (
        collocations._top_k_per_language(scored, 500, top=2)
        .orderBy("rank")
        .select("score")
    )
    assert tuples(top_scores) == [
        (10**6 * count * count // ((left_count + n * 10**12) * (count + 1)),)
        for n in (0, 1)
    ]
