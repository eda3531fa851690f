"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12, 7) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one
codeword, and within distance 4 of one or six. Each codeword has a 12-bit index. It follows that

- words at most two bits apart share a codeword within distance 4, namely the one nearest to a
  word halfway between them;
- for two words one bit apart, the even-weight word needs only its nearest codeword.

A fingerprint is split into three segments. Suppose two fingerprints differ in at most four bits. If
one segment matches exactly, another differs in at most two bits, and a key combines the matching
segment with a codeword of the other. If none matches, two segments differ in one bit each and the
third in at most two, and a key combines three codewords. Fingerprints within distance 4 therefore
always share one of their roughly 120 keys, each over 30 bits long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# Bit offset and width of each segment; segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_NO_CODEWORD = -1


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's codewords within distance 4, nearest first, padded to six with -1."""
    errors = _ERRORS_BY_SYNDROME[_compute_syndromes(words)]
    return np.where(
        errors == _NO_CODEWORD, _NO_CODEWORD, (words[:, None] ^ errors) >> _CHECK_BITS
    )


def generate_fuzzy_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of keys paired with their corresponding signed 64-bit fingerprints."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    # Flag the codewords that are only needed to match a segment two bits away.
    two_bit_masks = [
        (np.bitwise_count(s) % 2 == 0)[:, None] & (np.arange(6) > 0) for s in segments
    ]

    for table_id, (exact, fuzzy) in enumerate(permutations(range(3), 2), start=1):
        is_needed = codewords[fuzzy] != _NO_CODEWORD
        if fuzzy != (exact + 1) % 3:
            # If both other segments differ in two bits, the one after `exact` covers the pair.
            is_needed &= ~two_bit_masks[fuzzy]
        row, i = np.nonzero(is_needed)
        yield _pack_key(
            table_id, segments[exact][row], codewords[fuzzy][row, i]
        ), fingerprints[row]

    # In a three-codeword key, at most one codeword covers a two-bit difference.
    a, b, c = (
        np.where(nearby == _NO_CODEWORD, np.int8(2), mask)
        for nearby, mask in zip(codewords, two_bit_masks)
    )
    row, i, j, k = np.nonzero(
        a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :] < 2
    )
    prefix = codewords[0][row, i] << _INDEX_BITS | codewords[1][row, j]
    yield _pack_key(0, prefix, codewords[2][row, k]), fingerprints[row]


def _pack_key(table_id: int, prefix: np.ndarray, codeword: np.ndarray) -> np.ndarray:
    return (table_id << 2 * _INDEX_BITS | prefix) << _INDEX_BITS | codeword


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Build a table of error patterns up to four bits, one row per syndrome, ordered by weight."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    rows: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _compute_syndromes(np.array(patterns))):
        rows[syndrome].append(pattern)
    return np.array([row + [_NO_CODEWORD] * (6 - len(row)) for row in rows], np.int32)


_ERRORS_BY_SYNDROME = _build_syndrome_table()
