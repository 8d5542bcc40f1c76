"""Exact arithmetic on integer vectors stored as bit planes.

Plane ``i`` holds bit ``i`` of every component in two's complement, packed 64 components per word. Its weight is
``2**i``, negated for the top plane, which holds the sign bits. A dot product is the sum, over all pairs of planes, of
the product of their weights and the popcount of their bitwise AND.

Plane arrays have the axes (vector, plane, word).
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


def bit_depths(values: np.ndarray) -> np.ndarray:
    """Return the number of planes needed for each row of integer-valued floats, including the sign plane."""
    return np.frexp(np.where(values < 0, -1 - values, values).max(axis=1))[1] + 1


def pack_bit_planes(values: np.ndarray, depth: int) -> np.ndarray:
    """Pack rows of integers, given as floats or Python ints, into bit planes. The last word is zero-padded."""
    num_rows, num_dims = values.shape
    bits = np.zeros((num_rows, depth, num_dims + -num_dims % WORD_BITS), bool)
    int_values = (
        values.astype(np.int64)
        if depth < WORD_BITS
        else np.frompyfunc(int, 1, 1)(values)
    )
    for plane in range(depth):
        bits[:, plane, :num_dims] = int_values >> plane & 1
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def signed_bit_counts(planes: np.ndarray) -> np.ndarray:
    """Count the set bits across vectors for each plane and component. Counts for the sign plane are negated."""
    counts = np.unpackbits(planes.view(np.uint8), axis=2, bitorder="little").sum(
        axis=0, dtype=np.int64
    )
    counts[-1] *= -1
    return counts


def squared_distances(planes: np.ndarray, other_planes: np.ndarray) -> np.ndarray:
    """Return the matrix of squared Euclidean distances, using Python ints if int64 could overflow."""
    upper_bound = (
        planes.shape[2] * WORD_BITS * 4 ** max(planes.shape[1], other_planes.shape[1])
    )
    dtype = np.int64 if upper_bound < 2**63 else object
    dot_products = _dot(planes[:, None], other_planes[None], dtype)
    return (
        _dot(planes, planes, dtype)[:, None]
        - 2 * dot_products
        + _dot(other_planes, other_planes, dtype)
    )


def _dot(left: np.ndarray, right: np.ndarray, dtype: type) -> np.ndarray:
    left_weights = _plane_weights(left.shape[-2], dtype)
    right_weights = _plane_weights(right.shape[-2], dtype)
    return sum(
        weight
        * (
            np.bitwise_count(left[..., plane, None, :] & right)
            .sum(axis=-1)
            .astype(dtype)
            @ right_weights
        )
        for plane, weight in enumerate(left_weights)
    )


def _plane_weights(depth: int, dtype: type) -> np.ndarray:
    return np.array(
        [*(2**plane for plane in range(depth - 1)), -(2 ** (depth - 1))], dtype
    )
