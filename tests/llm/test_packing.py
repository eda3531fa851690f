"""Test tokenization against direct tokenizer output, and packing against best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanscape.llm import tokenizing
from loanscape.llm.packing import assemble_sequences, pack_pieces
from loanscape.llm.queries import packed_documents
from loanscape.llm.tokenizing import tokenize_into_chunks
from loanscape.runtime import create_small_df
from tests.llm.support import (
    SMALL_SCALE,
    make_documents_df,
    generate_prose,
    collect_records,
    sample,
    with_conflicting_columns,
)
from tests.support import get_sample_tables_dir, unordered

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def expected_pieces(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = np.array(ids[start : start + max_length], "<u4")
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed: list[dict], capacity: int) -> int:
    """Return the sequence count, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_piece_token_ids_match_tokenizer_output(spark, name, word_by_word):
    texts = [None, "", " \n", "It's 42 ~ a~b ~~", "e ́ é ΟΔΟΣ İ x\x1fy   😀"]
    texts += [
        "a<|endoftext|>b <|startoftext|>",
        "a " * 15,
        "a " * 16,
        generate_prose(1, 30_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = make_documents_df(spark, rows, "ids", "length")
    tokenizer_path = get_tokenizer_path(name)
    actual = tokenize_into_chunks(
        docs, tokenizer_path, max_length=16, word_by_word=word_by_word
    )
    assert [tuple(row.values()) for row in collect_records(actual)] == expected_pieces(
        rows, tokenizer_path, 16
    )
    assert tokenize_into_chunks(docs.limit(0), tokenizer_path).count() == 0


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_WORDS_REMEMBERED", 50)
    monkeypatch.setattr(tokenizing, "_WORDS_KEPT", 20)
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    cache = {}
    word_encoder = tokenizing._WordEncoder(tokenizer_json, cache)
    text_encoder = tokenizing._TextEncoder(tokenizer_json)
    for texts in ([generate_prose(seed % 4, 40)] for seed in range(12)):
        assert (
            word_encoder.encode(texts) == text_encoder.encode(texts)
            and len(cache) <= 90
        )


def test_sample_packing_efficiency_is_close_to_best_fit_decreasing(spark):
    packed = collect_records(
        packed_documents(spark, get_sample_tables_dir(SMALL_SCALE))
    )
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in expected_pieces(rows, get_tokenizer_path(), 2048)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in packed) == sorted(expected)
    assert (
        count_sequences(packed, 2048)
        <= best_fit_decreasing([p[3] for p in expected], 2048) + 1
    )


def test_pieces_use_best_fit_and_fall_back_on_conflict(spark):
    lengths = {
        "a": 70,
        "b": 60,
        "c": 55,
        "d": 90,
        "wins": 30,
        "moves_on": 29,
        "small": 10,
    }
    rows = [(ord(name[0]), 0, length, name) for name, length in lengths.items()]
    packed = collect_records(
        pack_pieces(create_small_df(spark, rows, f"{PIECES_SCHEMA}, name string"), 100)
    )
    seq_ids = {piece["name"]: piece["sequence_id"] for piece in packed}
    assert (seq_ids["wins"], seq_ids["moves_on"], seq_ids["small"]) == (
        seq_ids["a"],
        seq_ids["b"],
        seq_ids["d"],
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, setting):
    rng = random.Random(2)
    lengths = [1] * 1000 + [rng.randint(1, 64) for _ in range(2000)]
    pieces = create_small_df(
        spark, [(doc_id, 0, n) for doc_id, n in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = pack_pieces(pieces, 64)
    assert count_sequences(collect_records(packed), 64) <= 1.005 * best_fit_decreasing(
        lengths, 64
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert unordered(pack_pieces(pieces.repartition(3), 64)) == unordered(packed)


def test_packs_and_assembles_edge_case_pieces(spark):
    rows = [(1, 0, 4, b"abcd"), (1, 0, 4, b"abcd"), (None, None, 8, b"12345678")]
    rows += [(2, 0, None, b""), (3, 0, 0, b""), (4, 0, 9, b"too long!")]
    pieces = create_small_df(spark, rows, f"{PIECES_SCHEMA}, ids binary")
    packed = pack_pieces(with_conflicting_columns(pieces, "Item", "offset", "size"), 8)
    unassigned = packed.filter("sequence_id IS NULL").select("doc_id", "Item", "size")
    assert unordered(unassigned) == [(doc_id, "extra", "extra") for doc_id in (2, 3, 4)]
    sequences = assemble_sequences(packed).drop("sequence_id")
    assert unordered(sequences) == [(b"12345678", [0]), (b"abcdabcd", [0, 4])]
    assert pack_pieces(pieces.limit(0), 8).count() == 0
