"""Exact cosine similarity between the vectors in a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barloom.llm.components import find_local_roots

# A partial result for a node, such as from one tile: its link count there and the root of its local component.
LINKS_SCHEMA = "node binary, root binary, links long"

_ROWS_PER_PRODUCT = 1024


def tile_pair_mask(
    block: np.ndarray, low_block: np.ndarray, high_block: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs to compare in this tile rather than in another tile of the same bucket."""
    return (
        ~np.eye(len(block), dtype=bool)
        if low_block[0] == high_block[0]
        else block[:, None] != block
    )


def link_tile(
    tile: pa.RecordBatch, candidates: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Link similar candidate pairs. Return counts and a spanning forest as ``LINKS_SCHEMA`` rows, never the pairs."""
    matrix = to_scaled_matrix(tile["vector"])
    dot_products = matrix @ matrix.T
    norms = np.sqrt(dot_products.diagonal())
    adjacency = np.triu(
        candidates & (dot_products / np.outer(norms, norms) >= threshold)
    )
    roots = find_local_roots(len(adjacency), *adjacency.nonzero())
    links = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
    return pa.record_batch(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": links}
    ).filter(links > 0)


def group_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield chunks of row indices whose vectors have the same dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield from np.array_split(indices, math.ceil(len(indices) / _ROWS_PER_PRODUCT))


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
