"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_DOCUMENT_BATCH_SIZE = 64
_WORD_BATCH_SIZE = 256
_WORDS_REMEMBERED, _WORDS_KEPT = 650_000, 500_000
_WORD_SEPARATOR = "~"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (binary, see ``ID_TYPE``). Only a document's last chunk can
    be shorter. A null or empty text yields only ``end_id``. Every row is tokenized, including
    duplicates and rows with a null id. Columns other than ``doc_id`` and ``text`` are ignored.

    ``tokenizer_file`` uses the ``tokenizers`` package format and is read only on the driver.
    Set ``word_by_word`` if the tokenizer splits on whitespace and discards it. The output is the
    same, but each distinct word is tokenized once and cached, which is several times faster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse their copy of a broadcast, so the word cache persists across tasks.
    shipped = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, {} if word_by_word else None)
    )
    tokenize = partial(
        _tokenize_batches, shipped=shipped, max_length=max_length, end_id=end_id
    )
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(text, '') AS text")
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class _TextEncoder:
    """Encoder that converts texts to serialized token ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class _WordEncoder(_TextEncoder):
    """Encoder that concatenates per-word token ids from a bounded cache."""

    def __init__(self, tokenizer_json: str, word_cache: dict[bytes, bytes]):
        super().__init__(tokenizer_json)
        self._known = word_cache
        self._separator = self._ids(_WORD_SEPARATOR)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if len(self._known) > _WORDS_REMEMBERED:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(self._known) - _WORDS_KEPT):
                self._known.popitem()
        words_per_text = [text.encode().split() for text in texts]
        uncached_words = set(chain.from_iterable(words_per_text)).difference(
            self._known
        )
        for words in batched(uncached_words, _WORD_BATCH_SIZE):
            self._known.update(
                zip(words, self._encode_words([word.decode() for word in words]))
            )
        return [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Tokenize words in one call, or one at a time if the separator token is ambiguous."""
        ids = self._ids("".join(f"{word} {_WORD_SEPARATOR} " for word in words))
        ends = (
            np.flatnonzero(np.isin(ids, self._separator)) * ID_TYPE.itemsize
        ).tolist()
        if len(self._separator) != 1 or len(ends) != len(words):
            return super().encode(words)
        id_bytes = ids.tobytes()
        starts = [0, *(end + ID_TYPE.itemsize for end in ends)]
        return [id_bytes[start:end] for start, end in zip(starts, ends)]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    shipped: Broadcast[tuple[str, dict[bytes, bytes] | None]],
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer_json, word_cache = shipped.value
    encoder = (
        _TextEncoder(tokenizer_json)
        if word_cache is None
        else _WordEncoder(tokenizer_json, word_cache)
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    long = pa.int64()
    chunk_type = pa.struct(
        {
            "doc_id": long,
            "piece": pa.int32(),
            "start": long,
            "length": long,
            "ids": pa.binary(),
        }
    )
    for batch in batches:
        for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            doc_batch = batch.slice(offset, _DOCUMENT_BATCH_SIZE).to_pydict()
            chunks = [
                (doc_id, *chunk)
                for doc_id, ids in zip(
                    doc_batch["doc_id"], encoder.encode(doc_batch["text"])
                )
                for chunk in _chunk_token_ids(
                    np.frombuffer(ids + end_bytes, ID_TYPE), max_length
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))


def _chunk_token_ids(
    ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    for chunk_index, start in enumerate(range(0, len(ids), max_length)):
        chunk = ids[start : start + max_length]
        yield chunk_index, start, len(chunk), chunk.tobytes()
