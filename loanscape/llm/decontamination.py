"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Each sliding window of words in the benchmark's questions and answers is a pattern. The
automaton is broadcast and each text is scanned once, so the corpus is never shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, repeat

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from loanscape.llm.columns import make_row_udf
from loanscape.runtime import Scratch, materialize

OVERLAP_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<start: bigint, end: bigint>>>"
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(byte for byte in range(128) if not _WORD.match(chr(byte)))
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Encoding each word as one symbol makes the automaton six times smaller than a character-level one.
# Words share symbols to limit branching per state, so matches are verified against the words.
_SYMBOLS = string.ascii_letters + string.digits
_UNKNOWN_WORD = " "

_Matcher = tuple[dict[bytes, str], ahocorasick.Automaton]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    max_windows: int = 200_000,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column ``output`` with the overlap between each ``text`` and the benchmark.

    The struct has ``n_words``; ``n_hit``, the number of words covered by any matched window; the
    ``item_ids`` of those windows, sorted as strings; and the matched ``spans`` in the original
    text, in code points with the end exclusive.

    ``benchmark`` has an ``item_id`` and the ``item_texts`` columns, such as question and answer.
    A text shorter than ``window`` words forms a single window. Null and empty texts have no words,
    a null item id is treated as the empty string, and duplicate items count once. All document
    rows, including duplicates, keep their columns; an existing ``output`` column is replaced. Empty
    input returns no rows. Texts are scanned whole, so task memory is linear in the longest text.

    Each automaton holds at most ``max_windows`` windows, at about 1.5 kB each in every Python
    worker. Larger benchmarks give the same result but need one scan per automaton.
    """
    spark = docs.sparkSession

    def add_overlap(
        df: DataFrame, windows: Iterable[tuple], earlier: Column
    ) -> DataFrame:
        matcher = spark.sparkContext.broadcast(_build_matcher(windows))
        overlap_udf = make_row_udf(
            partial(_compute_overlap, matcher=matcher), OVERLAP_TYPE
        )
        return df.withColumn(output, overlap_udf("text", earlier))

    window_batches = batched(
        _iter_benchmark_windows(benchmark, item_texts, window), max_windows
    )
    result = add_overlap(docs, next(window_batches, ()), lit(None).cast(OVERLAP_TYPE))
    if not (batch := next(window_batches, None)):
        return result
    with Scratch(spark) as scratch:
        while batch:
            result = add_overlap(scratch.replace_all(result), batch, col(output))
            batch = next(window_batches, None)
        return materialize(result)


def is_contaminated(overlap: Column, max_words_per_hit: int = 20) -> Column:
    """Check that there is a match covering at least one in ``max_words_per_hit`` words overall."""
    return (overlap["n_hit"] > 0) & (
        max_words_per_hit * overlap["n_hit"] >= overlap["n_words"]
    )


def _tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMALIZATION_TABLE).split()


def _iter_benchmark_windows(
    benchmark: DataFrame, columns: Sequence[str], window: int
) -> Iterator[tuple]:
    """Yield each window's words and item id, reading the benchmark one partition at a time."""
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id_col, explode(array(*columns)))
    for item_id, text in items.toLocalIterator():
        if words := _tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                yield words[start : start + window], item_id


def _build_matcher(windows: Iterable[tuple]) -> _Matcher:
    """Build a word-to-symbol map and an automaton from patterns to (length, {window: item ids})."""
    symbols: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    for words, item_id in windows:
        pattern = "".join(
            symbols.setdefault(word, _SYMBOLS[len(symbols) % len(_SYMBOLS)])
            for word in words
        )
        if pattern not in automaton:
            automaton.add_word(pattern, (len(words), {}))
        automaton.get(pattern)[1].setdefault(b" ".join(words), set()).add(item_id)
    automaton.make_automaton()
    return symbols, automaton


def _compute_overlap(
    text: str | None, earlier: dict | None, matcher: Broadcast[_Matcher]
) -> tuple:
    """Compute one text's benchmark overlap and merge it with the result of earlier scans."""
    words = _tokenize(text)
    item_ids, word_ranges = set(), []
    for first, last, matched_ids in _find_matches(words, *matcher.value):
        item_ids |= matched_ids
        word_ranges.append((first, last))

    spans = []
    if word_ranges:
        offsets = [word.span() for word in _WORD.finditer(text)]
        spans = [
            (offsets[first][0], offsets[last][1])
            for first, last in _merge_ranges(word_ranges)
        ]
    if earlier:
        item_ids.update(earlier["item_ids"])
        spans = _merge_ranges(
            [*spans, *((span["start"], span["end"]) for span in earlier["spans"])]
        )
    n_hit = sum(len(_tokenize(text[start:end])) for start, end in spans)
    return len(words), n_hit, sorted(item_ids), spans


def _find_matches(
    words: list[bytes], symbols: dict[bytes, str], automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, set[str]]]:
    """Yield the first word index, last word index and item ids of each window match."""
    if not symbols:
        return
    encoded = "".join(map(symbols.get, words, repeat(_UNKNOWN_WORD)))
    for last, (length, item_ids_by_window) in automaton.iter(encoded):
        first = last - length + 1
        if item_ids := item_ids_by_window.get(b" ".join(words[first : last + 1])):
            yield first, last, item_ids


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
