"""Build, split and merge sorted runs of n-gram counts for an external sort.

A record is a group, such as a language, followed by the words starting at one position in a text,
up to the n-gram order or the end of the line. Once sorted, records that share an n-gram prefix are
adjacent, so one record per word covers all n-gram lengths. Words are compared as bytes rather than
by hash, so all counts are exact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanscape.llm.words import TokenizedTexts

_BYTES = pa.large_binary()


@dataclass(frozen=True)
class Run:
    """Sorted, distinct records. Each is a column of ``ids``, indexing into the sorted ``words``."""

    words: pa.LargeBinaryArray
    ids: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of_texts(tokens: TokenizedTexts, groups: pa.Array, order: int) -> Run:
        """Build a run from tokenized texts; ``groups`` has one name per text, without spaces."""
        n_words = len(tokens.ids)
        pad_id = len(tokens.vocabulary)
        ids = np.full((order + 1, n_words), pad_id, np.int32)
        ids[0] = pad_id + 1 + tokens.texts
        for offset in range(min(order, n_words)):
            same_line = tokens.lines[offset:] == tokens.lines[: n_words - offset]
            ids[offset + 1, : n_words - offset] = np.where(
                same_line, tokens.ids[offset:], pad_id
            )
        vocab = pa.concat_arrays(
            [tokens.vocabulary, pa.array([b""], _BYTES), groups.cast(_BYTES)]
        )
        return _build_sorted_run(vocab, ids, np.ones(n_words, np.int64))

    @staticmethod
    def merged(runs: Sequence[Run]) -> Run:
        """Merge the runs into one, summing the counts of duplicate records."""
        offsets = np.cumsum([0, *(len(run.words) for run in runs)], dtype=np.int32)
        return _build_sorted_run(
            pa.concat_arrays([run.words for run in runs]),
            np.concatenate(
                [run.ids + offset for run, offset in zip(runs, offsets)], axis=1
            ),
            np.concatenate([run.counts for run in runs]),
        )

    @staticmethod
    def unpacked(serialized: pa.BinaryScalar) -> Run:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        words, ids, counts = pa.ipc.open_stream(
            serialized.as_buffer(), options=options
        ).read_all()
        counts = counts[0].values.to_numpy().astype(np.int64)
        ids = ids[0].values.to_numpy().astype(np.int32).reshape(-1, len(counts))
        return Run(pc.split_pattern(words, " ")[0].values, ids, counts)

    def packed(self) -> bytes:
        def downcast(values: np.ndarray) -> pa.ListArray:
            return _to_list_array(
                pa.array(values.ravel().astype(np.min_scalar_type(values.max())))
            )

        words = pc.binary_join(_to_list_array(self.words), pa.scalar(b" ", _BYTES))
        row = pa.table(
            [words, downcast(self.ids), downcast(self.counts)],
            ["words", "ids", "counts"],
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
            writer.write(row)
        return sink.getvalue().to_pybytes()

    def __len__(self) -> int:
        return len(self.counts)

    def marks(self, stride: int, longest: int) -> list[bytes]:
        """Sample the prefix of every ``stride``-th record as a candidate partition boundary."""
        start = np.random.default_rng(int(self.ids.sum())).integers(stride)
        return [
            b" ".join(self._record(i))[:longest]
            for i in range(start, len(self), stride)
        ]

    def cut(self, boundaries: Sequence[bytes]) -> Iterator[tuple[int, Run]]:
        """Split the run at ``boundaries`` and yield each non-empty partition with its index."""
        split_keys = sorted(boundary.split(b" ") for boundary in boundaries)
        split_points = [
            bisect_left(range(len(self)), key, key=self._record) for key in split_keys
        ]
        for partition_id, (start, stop) in enumerate(
            pairwise([0, *split_points, len(self)])
        ):
            if start < stop:
                used_ids, ids = np.unique(self.ids[:, start:stop], return_inverse=True)
                ids = ids.reshape(len(self.ids), -1)
                yield partition_id, Run(
                    self.words.take(used_ids), ids, self.counts[start:stop]
                )

    def ngrams(self, min_count: int) -> Iterator[pa.Table]:
        """Yield one table per length of the n-grams that reach ``min_count`` or are ``at_edge``.

        Edge n-grams are kept because they may continue in an adjacent partition. The ``key`` is the
        group and the words, each followed by a space. Length 0 holds each group's total word count.
        """
        is_new_prefix = np.zeros(len(self), bool)
        is_word = pc.binary_length(self.words).to_numpy() > 0
        for length, last_words in enumerate(self.ids):
            is_new_prefix |= np.diff(last_words, prepend=-1) != 0
            starts = np.flatnonzero(is_new_prefix)
            counts = np.add.reduceat(self.counts, starts)
            at_edge = (starts == 0) | (starts == starts[-1])
            mask = (at_edge | (counts >= min_count)) & is_word[last_words[starts]] | (
                length == 0
            )
            fields = [
                self.words.take(ids) for ids in self.ids[: length + 1, starts[mask]]
            ]
            keys = pc.binary_join_element_wise(*fields, *pa.array([b"", b" "], _BYTES))
            columns = [keys.cast(pa.binary()), counts[mask], at_edge[mask]]
            lengths = np.full(len(keys), length, np.int32)
            yield pa.table([*columns, lengths], ["key", "count", "at_edge", "length"])

    def _record(self, index: int) -> list[bytes]:
        return [self.words[word_id].as_py() for word_id in self.ids[:, index].tolist()]


def _build_sorted_run(words: pa.Array, ids: np.ndarray, counts: np.ndarray) -> Run:
    encoded = words.dictionary_encode()
    vocab_order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(vocab_order), np.int32)
    ranks[vocab_order] = np.arange(len(vocab_order))
    ids = ranks[encoded.indices.to_numpy()][ids]

    # Build an integer sort key with one digit per word; dense-rank the keys before they overflow.
    keys = np.cumsum(np.bincount(ids[0]) > 0)[ids[0]]
    for digits in ids[1:]:
        if keys.max() >= np.iinfo(np.int64).max // len(ranks):
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(ranks) + digits
    sort_order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
    counts = np.add.reduceat(counts[sort_order], starts)
    return Run(
        encoded.dictionary.take(vocab_order),
        ids.take(sort_order[starts], axis=1),
        counts,
    )


def _to_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
