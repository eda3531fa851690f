"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE, _LINE_FEED = b" \n"


@dataclass(frozen=True)
class TokenizedTexts:
    """Parallel arrays of each word's ``vocabulary`` index, text index and line index, in order."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    texts: np.ndarray
    lines: np.ndarray


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``n_bytes`` of ``text``, without splitting any text."""
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], n_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def split_words(
    texts: pa.ChunkedArray | pa.Array, translation: bytes
) -> TokenizedTexts:
    """Apply the byte ``translation`` table, then split on spaces and line feeds."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*encoded, b""]).translate(translation), np.uint8)
    is_line_end = data == _LINE_FEED
    in_word = ~is_line_end & (data != _SPACE)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T

    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()

    def assign_segment_ids(segment_ends: np.ndarray) -> np.ndarray:
        n_words = np.diff(np.searchsorted(starts, segment_ends), prepend=0)
        return np.repeat(np.arange(len(segment_ends), dtype=np.int32), n_words)

    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    segment_ids = assign_segment_ids(text_ends), assign_segment_ids(
        np.flatnonzero(is_line_end)
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), *segment_ids)
