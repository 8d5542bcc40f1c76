"""BagMinHash (Ertl, 2018): signatures whose components match with probability equal to the weighted Jaccard similarity.

Each text is a bag of word shingles weighted by count. Conceptually, there is one unit-rate Poisson process per
shingle and weight level, from 1 up to its count. Each point is assigned to a random signature component, and each
component stores its earliest arrival time. Two bags share exactly the processes of their common levels, and every
process is equally likely to produce the first point, so the estimate is unbiased.

There are two optimizations. Levels are grouped into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, with one
process per range and a level sampled for each point, so a count of n needs only log n processes. Points are also
generated in time order, so a process stops once it exceeds its signature's maximum, usually at its first point.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from barloom.llm.batches import concat_ranges, run_start_mask, mix64

# State increment of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_POINTS_PER_DRAW = 2**16
_COLUMNS_PER_PRODUCT = 4096


class ShingleBag(NamedTuple):
    shingles: np.ndarray
    counts: np.ndarray


def build_shingle_bag(text: bytes, shingle_words: int) -> ShingleBag:
    """Lowercase the text, split on whitespace and count hashed shingles. Short or blank text yields one shingle."""
    words = text.decode(errors="replace").lower().split()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = shingles * _STEP + hashes[offset : offset + len(shingles)]
    return ShingleBag(*np.unique(shingles, return_counts=True))


def bag_to_set(bag: ShingleBag) -> np.ndarray:
    """Expand a bag into a set with one element per shingle occurrence, preserving intersection sizes."""
    return np.repeat(bag.shingles, bag.counts) + concat_ranges(bag.counts).astype(
        np.uint64
    )


def compute_signatures(bags: Sequence[ShingleBag], signature_size: int) -> np.ndarray:
    """Return one row of ``signature_size`` components per bag. Each row is independent of the other bags."""
    shingles, counts = map(np.concatenate, zip(*bags))
    num_ranges = np.frexp(counts - 1)[1] + 1
    exponents = concat_ranges(num_ranges)
    lower_bounds = (1 << exponents) >> 1
    processes = _PoissonProcesses(
        bags=np.repeat(
            np.repeat(np.arange(len(bags)), [len(bag.counts) for bag in bags]),
            num_ranges,
        ),
        seeds=mix64(np.repeat(shingles, num_ranges) + exponents.astype(np.uint64)),
        levels=(1 << exponents) - lower_bounds,
        held_levels=np.repeat(counts, num_ranges) - lower_bounds,
        times=np.zeros(len(exponents)),
    )
    signatures = np.full((len(bags), signature_size), np.inf)
    num_drawn = 0
    while len(processes.bags):
        num_points = max(1, num_drawn // 2)
        chunk_size = max(1, _POINTS_PER_DRAW // num_points)
        for start in range(0, len(processes.bags), chunk_size):
            processes.where(slice(start, start + chunk_size)).advance(
                signatures, num_drawn, num_points
            )
        num_drawn += num_points
        processes = processes.where(
            np.flatnonzero(processes.times < signatures.max(axis=1)[processes.bags])
        )
    return signatures


def pairwise_weighted_jaccard(bags: Sequence[ShingleBag]) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of every pair of bags: sum(min counts) / sum(max counts).

    Bags are expanded into sets of shingle occurrences, so intersection sizes can be computed as a matrix product.
    """
    sizes = np.array([bag.counts.sum() for bag in bags])
    elements = bag_to_set(ShingleBag(*map(np.concatenate, zip(*bags))))
    order = elements.argsort()
    is_start = run_start_mask(elements[order])
    is_shared = ~(is_start & np.append(is_start[1:], True))
    bag_ids = np.repeat(np.arange(len(bags)), sizes)[order[is_shared]]
    columns = np.cumsum(is_start[is_shared]) - 1
    intersections = np.zeros((len(bags), len(bags)))
    num_columns = int(is_start[is_shared].sum())
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        chunk = slice(*columns.searchsorted([start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(bags), min(_COLUMNS_PER_PRODUCT, num_columns - start)), np.float32
        )
        incidence[bag_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


class _PoissonProcesses(NamedTuple):
    """One Poisson process per shingle and range of ``levels``. The bag contains only the lowest ``held_levels``."""

    bags: np.ndarray
    seeds: np.ndarray
    levels: np.ndarray
    held_levels: np.ndarray
    times: np.ndarray

    def where(self, selector: np.ndarray | slice) -> _PoissonProcesses:
        return _PoissonProcesses(*(column[selector] for column in self))

    def advance(self, signatures: np.ndarray, offset: int, count: int) -> None:
        """Draw the next ``count`` points per process, updating ``signatures`` with those whose level is in the bag."""
        wait_bits = mix64(
            self.seeds
            + np.arange(offset + 1, offset + count + 1, dtype=np.uint64)[:, None]
            * _STEP
        )
        mark_bits = mix64(wait_bits)
        times = (
            self.times
            - np.cumsum(np.log(((wait_bits >> 11) + 1) * 2.0**-53), axis=0)
            / self.levels
        )
        signature_size = signatures.shape[1]
        flat_indices = self.bags * signature_size + (
            (mark_bits >> 32).view(np.int64) * signature_size >> 32
        )
        in_bag = mark_bits.view(np.int64) & (self.levels - 1) < self.held_levels
        np.minimum.at(
            signatures.reshape(-1),
            flat_indices.ravel(),
            np.where(in_bag, times, np.inf).ravel(),
        )
        self.times[:] = times[-1]
