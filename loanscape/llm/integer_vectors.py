"""Convert integer vectors to NumPy matrices and compute exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

INT64_INFO = np.iinfo(np.int64)
_COMPONENTS_PER_BATCH = 1 << 20


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a zero-padded int64 matrix with one row per vector."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    value_mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def pair_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the inner product of each pair of indexed rows, clamped to the int64 range.

    Falls back to arbitrary-precision Python integers when int64 arithmetic could overflow.
    """
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (left, right)
    ]
    if max_abs[0] * max_abs[1] * left.shape[1] >= 2.0**62:
        left, right = left.astype(object), right.astype(object)
    products = np.empty(len(left_indices), np.int64)
    batch_size = max(_COMPONENTS_PER_BATCH // max(left.shape[1], 1), 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        batch_products = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
        products[batch] = np.clip(batch_products, INT64_INFO.min, INT64_INFO.max)
    return products
