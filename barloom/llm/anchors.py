"""Content-defined anchors: identical substrings select the same anchors regardless of their position.

A window's anchor is its minimizer, the short n-gram in it with the smallest hash. Identical windows have identical
anchors, and a run of adjacent windows shares one, so the whole run can be shuffled to a task as a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barloom.llm.batches import run_start_mask, mix64, sliding_word_view

# Maximum number of windows per run, so that a bitmask with one bit per window fits in a long.
MAX_RUN_LENGTH = 64

_SLICE_BYTES = 2**16
_INDEX_MASK = 2**32 - 1
# An odd multiplier: 2**64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor and belong to the same text."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    anchor_starts: np.ndarray

    def where(self, selector: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(column[selector] for column in self))


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[AnchorRuns]:
    """Group the windows of the texts delimited by ``offsets`` into runs, one slice of ``data`` at a time."""
    ngram_size = max(window - MAX_RUN_LENGTH + 1, (window + 2) // 3)
    for base in range(0, len(data) - window + 1, _SLICE_BYTES):
        hashes = _hash_ngrams(data[base : base + _SLICE_BYTES + window - 1], ngram_size)
        argmins = sliding_argmin(hashes, window - ngram_size + 1)
        is_run_start = run_start_mask(argmins)
        text_boundaries = np.concatenate([offsets, offsets - window + 1]) - base
        is_run_start[
            text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(argmins))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, base + starts, side="right") - 1
        counts = np.diff(starts, append=len(argmins))
        argmins = argmins[starts]
        runs = AnchorRuns(
            rows,
            base + starts,
            counts,
            mix64(hashes[argmins]).view(np.int64),
            base + argmins,
        )
        yield runs.where(runs.starts + window <= offsets[rows + 1])


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    keys = hashes & ~np.uint64(_INDEX_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _INDEX_MASK).view(np.int64)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    num_ngrams = len(data) - ngram_size + 1
    words = sliding_word_view(np.pad(data, (0, 7)), "<u8") & (
        2 ** (8 * min(ngram_size, 8)) - 1
    )
    words *= _MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        hashes += words[offset : offset + num_ngrams]
        hashes *= _MULTIPLIER
    return hashes
