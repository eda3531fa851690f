"""One-bit quantization of rotated vectors, with guaranteed bounds on inner products.

Based on Gao and Long, "RaBitQ" (2024): a vector is randomly rotated and encoded as the sign bits of
the result. Its alignment, the length of its projection onto the code, is stored alongside. A query
is quantized to a few bit planes, so its inner product with a code takes only a few popcounts.

By Cauchy-Schwarz, the error in the inner product is at most the residual norm times the query norm,
and likewise for the query's quantization error. This bound always holds, but a single code leaves a
residual of 60% of the vector's norm, so the residual is re-encoded under a few further rotations.

Instead of a dense matrix, a rotation uses a few rounds of random sign flips, permutations and block
Hadamard transforms, following Ailon and Chazelle (2006). Its size and cost scale with the dimension
rather than its square.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

_QUERY_BITS = 6
# Widen intervals by this fraction of the product of the norms, well above floating-point error.
_ROUNDING_MARGIN = 1e-9
_WORD_BITS = 64
# Orthogonal and symmetric, so it is its own inverse.
_HADAMARD_MATRIX = reduce(
    np.kron, [np.array([[1.0, 1.0], [1.0, -1.0]])] * 6
) / math.sqrt(_WORD_BITS)


@dataclass(frozen=True)
class Rotation:
    """An orthogonal transform of padded vectors, stored as a permutation and signs per round."""

    orders: np.ndarray
    signs: np.ndarray

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        for permutation, signs in zip(self.orders, self.signs):
            vectors = _hadamard_transform(vectors[:, permutation] * signs)
        return vectors

    def turn_back(self, vectors: np.ndarray) -> np.ndarray:
        for permutation, signs in zip(self.orders[::-1], self.signs[::-1]):
            vectors = (_hadamard_transform(vectors) * signs)[:, np.argsort(permutation)]
        return vectors


Rotations = Sequence[Rotation]


def random_rotations(dimensions: int, n_codes: int, seed: int) -> Rotations:
    """Generate one rotation per code, with two more rounds than needed to mix all components."""
    rng = np.random.default_rng(seed)
    width = dimensions + -dimensions % _WORD_BITS
    indices = np.tile(np.arange(width), (math.ceil(math.log(width, _WORD_BITS)) + 2, 1))
    return [
        Rotation(
            rng.permuted(indices, axis=1), rng.choice(np.int8([-1, 1]), indices.shape)
        )
        for _ in range(n_codes)
    ]


@dataclass(frozen=True)
class Codes:
    """Quantized vectors: each code's packed ``bits`` and alignment, plus the residual norm."""

    bits: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, rotations: Rotations) -> Codes:
        residuals = _pad_vectors(vectors)
        bits = []
        alignments = []
        margins = _ROUNDING_MARGIN * np.linalg.norm(residuals, axis=1)
        for rotation in rotations:
            rotated = rotation.turn(residuals)
            direction = np.where(rotated > 0, 1, -1) / np.sqrt(rotated.shape[1])
            bits.append(_pack_bits(rotated > 0))
            alignments.append(np.sum(rotated * direction, axis=1))
            residuals = residuals - rotation.turn_back(
                alignments[-1][:, None] * direction
            )
        residual_norms = np.linalg.norm(residuals, axis=1) + margins
        return Codes(
            np.stack(bits, axis=1), np.stack(alignments, axis=1), residual_norms
        )


class QueryPlanes:
    """Query bit planes, rotated to match each code and quantized to odd multiples of half a step."""

    def __init__(self, queries: np.ndarray, rotations: Rotations):
        queries, midpoint = _pad_vectors(queries), (2**_QUERY_BITS - 1) / 2
        rotated = np.stack([rotation.turn(queries) for rotation in rotations])
        steps = np.abs(rotated).max(axis=2, keepdims=True) / midpoint
        levels = np.rint(rotated / np.where(steps > 0, steps, 1) + midpoint).astype(
            np.int32
        )
        self._lengths = np.linalg.norm(rotated[0], axis=1)
        self._errors = np.linalg.norm(rotated - (levels - midpoint) * steps, axis=2).T
        self._planes = [_pack_bits(levels >> plane & 1) for plane in range(_QUERY_BITS)]
        self._halved_sums = (levels - midpoint).sum(axis=2, keepdims=True) / 2
        self._middle = midpoint
        self._scales = 2 * steps / np.sqrt(queries.shape[1])

    def intervals(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each vector."""
        estimates = np.zeros((len(self._lengths), len(codes.residuals)))
        for code_index, bits in enumerate(codes.bits.transpose(1, 0, 2)):
            masked_level_sums = np.zeros(estimates.shape, np.int32)
            for plane in reversed(self._planes):
                masked_level_sums *= 2
                for query_words, code_words in zip(plane[code_index].T, bits.T):
                    masked_level_sums += np.bitwise_count(
                        query_words[:, None] & code_words
                    )
            centred = masked_level_sums - self._middle * np.bitwise_count(bits).sum(
                axis=1
            )
            projections = self._scales[code_index] * (
                centred - self._halved_sums[code_index]
            )
            estimates += projections * codes.alignments[:, code_index]
        error_bounds = (
            np.outer(self._lengths, codes.residuals) + self._errors @ codes.alignments.T
        )
        return estimates - error_bounds, estimates + error_bounds


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % _WORD_BITS)]
    )


def _hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    return (vectors.reshape(-1, _WORD_BITS) @ _HADAMARD_MATRIX).reshape(vectors.shape)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(np.uint64)
