"""Executor-side functions that extract n-grams, count them and score texts from the counts.

A corpus has several n-grams per word, so one Spark row per n-gram would be mostly overhead. Whole
texts are instead batched into a ``chunk``, whose distinct n-grams are shuffled as one block per
``bucket``. A bucket is a hash range and returns only the totals for each block, in the same order.
Sorted by bucket, these totals (``answers``) therefore align with the chunk's sorted n-grams.

When too many buckets would make the blocks tiny, an intermediate aggregation stage is added. Each
``relay`` sums some of a coarse bucket's blocks and looks up totals in finer buckets, like a chunk.

N-grams are identified by a 64-bit hash. Each full text is also hashed and counted like an n-gram,
which gives its number of copies.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

BLOCKS_SCHEMA = "bucket long, chunk long, ngrams binary, counts binary"
TOTALS_SCHEMA = "bucket long, chunk long, totals binary"

_ASCII_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_OTHER_SEPARATOR_OR_MARK = re.compile(r"[^\x00-\x7F\w]")
# An odd multiplier: 2^64 divided by the golden ratio, as a signed integer.
_HASH_MULTIPLIER = -0x61C8864680B583EB

Batches = Iterator[pa.RecordBatch]


def hash_words(text: str | None) -> bytes:
    """Return an 8-byte hash for each lowercased token of letters, combining marks and digits."""

    def replace_separator(match: re.Match) -> str:
        return match[0] if unicodedata.category(match[0]).startswith("M") else " "

    normalized = _OTHER_SEPARATOR_OR_MARK.sub(replace_separator, (text or "").lower())
    words = normalized.encode().translate(_ASCII_SEPARATORS_TO_SPACES).split()
    return b"".join(map(xxhash.xxh64_digest, words))


def chunks(docs: Batches, chunk_words: int) -> Batches:
    """Batch texts into rows of ``doc_ids``, ``lengths`` and hashed ``words``; no text is split."""
    ids, texts, size = [], [], 0

    def build_chunk() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_ids": pa.array(
                    [[doc_id.as_py() for doc_id in ids]], pa.list_(ids[0].type)
                ),
                "lengths": [[len(text) // 8 for text in texts]],
                "words": [_compress_array(np.frombuffer(b"".join(texts), "<i8"))],
            }
        )

    for batch in docs:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append(hash_words(text.as_py()))
            size += len(texts[-1]) // 8 + 1
            if size >= chunk_words:
                yield build_chunk()
                ids, texts, size = [], [], 0
    if ids:
        yield build_chunk()


def counted_blocks(rows: Batches, order: int, n_buckets: int, wanted: range) -> Batches:
    """Pre-aggregate n-gram counts per chunk so that frequent n-grams do not become hot keys."""
    for batch in rows:
        for chunk, lengths, words in zip(
            batch["chunk"], batch["lengths"], batch["words"]
        ):
            keys = np.concatenate(
                _compute_hash_keys(
                    _decompress_array(words), lengths.values.to_numpy(), order
                )
            )
            buckets = _assign_buckets(keys, n_buckets)
            in_range = (buckets >= wanted.start) & (buckets < wanted.stop)
            ngrams, counts = np.unique(keys[in_range], return_counts=True)
            if len(ngrams):
                yield _build_blocks(chunk, ngrams, counts, n_buckets)


def bucket_totals(blocks: pa.Table) -> pa.Table:
    """Aggregate one partition of the counts and join the totals to each ``is_scored`` block."""
    ngrams, counts, sizes = _unpack_blocks(blocks)
    return _build_totals_table(blocks, _sum_by_key(ngrams, counts), sizes)


def rebucket_blocks(blocks: pa.Table, n_buckets: int) -> pa.Table:
    """Aggregate one relay's blocks and repartition them into finer buckets."""
    ngrams, counts, _ = _unpack_blocks(blocks)
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return pa.table(
        _build_blocks(
            blocks["relay"][0], distinct, np.bincount(inverse, counts), n_buckets
        )
    )


def relayed_totals(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the totals returned to a relay back to the blocks it aggregated."""
    ngrams, _, sizes = _unpack_blocks(blocks)
    return _build_totals_table(
        blocks,
        _concat_bucket_totals(answers)[np.unique(ngrams, return_inverse=True)[1]],
        sizes,
    )


def chunk_scores(
    chunk: pa.Table,
    answers: pa.Table,
    order: int,
    backoff: float,
    min_count: int,
    corpus_words: int,
    in_corpus: bool,
) -> pa.Table:
    """Compute the ``log_score`` of each text.

    If ``in_corpus``, scoring is leave-one-out: the text and its duplicates are first subtracted
    from the corpus counts.
    """
    lengths = chunk["lengths"][0].values.to_numpy()
    keys = _compute_hash_keys(_decompress_array(chunk["words"][0]), lengths, order)
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    text_indices, *ngram_indices = np.split(
        inverse, np.cumsum([len(part) for part in keys])[:-1]
    )
    totals = _concat_bucket_totals(answers)

    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = _positions(lengths)
    n_copies = (totals[text_indices] * in_corpus)[text_ids]
    n_other_words = np.maximum(corpus_words - n_copies * lengths[text_ids], 1)
    scores = 1 / n_other_words
    counts = np.zeros_like(text_ids)
    for context_len, idx in enumerate(ngram_indices):
        ends = np.flatnonzero(positions >= context_len)
        # The context is the (n-1)-gram that ends at the previous word.
        context_freq = counts[ends - 1] if context_len else n_other_words
        fallback = scores[ends] * backoff if context_len else scores
        freq = totals[idx] - n_copies[ends] * _sum_by_key(
            text_ids[ends] * len(totals) + idx
        )
        scores[ends] = np.where(
            freq >= min_count, freq / np.maximum(context_freq, 1), fallback
        )
        counts[ends] = freq
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_words": lengths,
            "log_score": np.bincount(text_ids, np.log(scores), len(lengths)).astype(
                float
            ),
        }
    )


def _build_blocks(
    chunk: pa.Scalar, ngrams: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets, starts = np.unique(_assign_buckets(ngrams, n_buckets), return_index=True)
    return pa.record_batch(
        {
            "bucket": buckets,
            "chunk": pa.repeat(chunk, len(buckets)),
            "ngrams": [_compress_array(part) for part in np.split(ngrams, starts[1:])],
            "counts": [_compress_array(part) for part in np.split(counts, starts[1:])],
        }
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the n-grams, their counts (zero for non-corpus blocks) and the size of each block."""
    ngrams = [_decompress_array(block) for block in blocks["ngrams"]]
    sizes = [len(part) for part in ngrams]
    counts = np.concatenate([_decompress_array(block) for block in blocks["counts"]])
    return (
        np.concatenate(ngrams),
        counts * np.repeat(blocks["is_corpus"].to_numpy(), sizes),
        sizes,
    )


def _build_totals_table(
    blocks: pa.Table, totals: np.ndarray, sizes: list[int]
) -> pa.Table:
    totals = np.split(totals, np.cumsum(sizes)[:-1])
    scored_idx = np.flatnonzero(blocks["is_scored"].to_numpy())
    compressed = pa.array((_compress_array(totals[i]) for i in scored_idx), pa.binary())
    return (
        blocks.select(["bucket", "chunk"])
        .take(scored_idx)
        .append_column("totals", compressed)
    )


def _concat_bucket_totals(answers: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_decompress_array(block) for block in answers.sort_by("bucket")["totals"]]
    )


def _compute_hash_keys(
    words: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the full-text hashes, then the n-gram hashes for each length from 1 to ``order``."""
    texts = np.split(words, np.cumsum(lengths)[:-1])
    keys = [
        np.frombuffer(
            b"".join(xxhash.xxh64_digest(t.tobytes(), 1) for t in texts), "<i8"
        )
    ]
    ngrams = np.zeros_like(words)
    positions = _positions(lengths)
    for context_len in range(order):
        ngrams = np.roll(ngrams, 1) * _HASH_MULTIPLIER + words
        keys.append(ngrams[positions >= context_len])
    return keys


def _positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each word within its text."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition signed hashes into equal-width buckets, numbered in ascending order."""
    return ((hashes >> 32) + (1 << 31)) * n_buckets >> 32


def _sum_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return, per element, the sum of ``counts`` for its key, or the key's frequency if omitted."""
    group_ids, _ = pd.factorize(keys)
    return np.bincount(group_ids, counts).astype(np.int64)[group_ids]


def _compress_array(values: np.ndarray) -> bytes:
    raw_bytes = values.astype("<i8", copy=False).tobytes()
    return len(raw_bytes).to_bytes(8) + pa.compress(raw_bytes, "zstd", asbytes=True)


def _decompress_array(block: pa.BinaryScalar) -> np.ndarray:
    buffer = memoryview(block.as_buffer())
    return np.frombuffer(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "zstd"), "<i8"
    )
