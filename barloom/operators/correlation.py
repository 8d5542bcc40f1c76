"""Pairwise correlations between instruments in the same sector.

To avoid a self-join, each instrument's observations are collected into one vector, whose length is bounded
by the calendar. Each sector is hash-partitioned into tiles of instruments, and a task multiplies the matrices
of two tiles. This bounds the work per task regardless of sector size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_micros,
    xxhash64,
)

# Approximate number of instruments per tile.
TILE_SIZE = 128

# A variance below this fraction of the sum of squares suffers from catastrophic cancellation and is recomputed.
_CANCELLATION_TOLERANCE = 1e-5
# Treat values as constant if their relative range is within this tolerance, to allow for floating-point error.
_CONSTANT_TOLERANCE = 1e-13


def correlate_within_sectors(
    df: DataFrame,
    value_col: str,
    instruments: DataFrame,
    min_shared: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of ``value_col`` for same-sector pairs sharing at least ``min_shared`` buckets.

    The correlation is null if either side is constant over those buckets.
    """
    pairs_df = _group_by_tile_pair(
        df, value_col, instruments, min_shared, tile_size
    ).applyInArrow(
        lambda vectors: _build_correlation_table(vectors, min_shared),
        "one string, other string, sector string, shared_bars long, correlation double",
    )
    sorted_symbols = least("one", "other").alias("symbol_a"), greatest(
        "one", "other"
    ).alias("symbol_b")
    return pairs_df.select(*sorted_symbols, "sector", "shared_bars", "correlation")


def build_sector_correlation_graph(
    df: DataFrame,
    value_col: str,
    instruments: DataFrame,
    min_shared: int,
    min_correlation: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build the graph of pairs with a correlation of at least ``min_correlation``, without emitting every edge.

    Each tile pair yields one row per connected ``symbol``, with its local degree (``links``) and its local
    component's representative (``peer``). The symbol-to-peer edges preserve the full graph's connected components.
    """
    return _group_by_tile_pair(
        df, value_col, instruments, min_shared, tile_size
    ).applyInArrow(
        lambda vectors: _summarize_links(vectors, min_shared, min_correlation),
        "symbol string, links long, peer string",
    )


def _group_by_tile_pair(
    df: DataFrame,
    value_col: str,
    instruments: DataFrame,
    min_shared: int,
    tile_size: int,
) -> GroupedData:
    members_df = instruments.where(col("sector").isNotNull()).select("symbol", "sector")
    tile_counts_df = members_df.groupBy("sector").agg(
        ceil(count("*") / tile_size).alias("_tiles")
    )
    observation = struct(
        unix_micros("date_time").alias("time"), col(value_col).alias("value")
    )
    return (
        df.where(col(value_col).isNotNull())
        .groupBy("symbol")
        .agg(collect_list(observation).alias("readings"))
        .where(size("readings") >= min_shared)
        .join(members_df.join(tile_counts_df, "sector"), "symbol")
        .withColumn("tile", pmod(xxhash64("symbol"), col("_tiles")))
        .withColumn("_partner", explode(sequence(lit(0), col("_tiles") - 1)))
        .withColumns(
            {
                "left_tile": least("tile", "_partner"),
                "right_tile": greatest("tile", "_partner"),
            }
        )
        .groupBy("sector", "left_tile", "right_tile")
    )


def _build_correlation_table(vectors: pa.Table, min_shared: int) -> pa.Table:
    i, j, shared_counts, correlation = _correlate_tiles(vectors, min_shared)
    return pa.table(
        {
            "one": vectors["symbol"].take(i),
            "other": vectors["symbol"].take(j),
            "sector": vectors["sector"].take(i),
            "shared_bars": shared_counts.astype(np.int64),
            "correlation": pa.array(correlation, from_pandas=True),
        }
    )


def _summarize_links(
    vectors: pa.Table, min_shared: int, min_correlation: float
) -> pa.Table:
    i, j, _, correlation = _correlate_tiles(vectors, min_shared)
    is_edge = correlation >= min_correlation
    src = np.r_[i[is_edge], j[is_edge]]
    dst = np.r_[j[is_edge], i[is_edge]]
    # Label connected components by propagating the minimum row index along edges until convergence.
    labels = np.arange(len(vectors))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    nodes, degrees = np.unique(src, return_counts=True)
    symbols = vectors["symbol"]
    return pa.table(
        {
            "symbol": symbols.take(nodes),
            "links": degrees,
            "peer": symbols.take(labels[nodes]),
        }
    )


def _correlate_tiles(
    vectors: pa.Table, min_shared: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices, the shared bucket count and the correlation (or NaN) per pair assigned to these tiles."""
    values = _as_matrix(vectors["readings"].combine_chunks())
    is_present = ~np.isnan(values)
    means = np.nansum(values, axis=1) / np.maximum(is_present.sum(axis=1), 1)
    centred = np.where(is_present, values - means[:, None], 0.0)
    weights = is_present.astype(float)
    # Entry [i, j] sums over the buckets that instruments i and j share.
    shared_counts = weights @ weights.T
    sums = centred @ weights.T
    sum_squares = centred**2 @ weights.T

    tile_ids = vectors["tile"].to_numpy()
    is_same_tile = vectors["left_tile"][0] == vectors["right_tile"][0]
    i, j = np.nonzero(
        np.triu(
            (shared_counts >= min_shared)
            & ((tile_ids[:, None] != tile_ids) | is_same_tile),
            1,
        )
    )
    sum_sq_dev = sum_squares - sums**2 / np.maximum(shared_counts, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (
            (centred @ centred.T - sums * sums.T / shared_counts)
            / np.sqrt(sum_sq_dev * sum_sq_dev.T)
        )[i, j]
    is_unstable = (
        sum_sq_dev
        <= _CANCELLATION_TOLERANCE * sum_squares
        + _CONSTANT_TOLERANCE * (np.nan_to_num(values) ** 2 @ weights.T)
    )
    for pair_idx in np.flatnonzero(is_unstable[i, j] | is_unstable[j, i]):
        correlation[pair_idx] = _stable_correlation(values[[i[pair_idx], j[pair_idx]]])
    return i, j, shared_counts[i, j], np.clip(correlation, -1, 1)


def _as_matrix(observations: pa.ListArray) -> np.ndarray:
    """Pivot to an instrument-by-bucket matrix with NaN for missing values, keeping only shared buckets."""
    flattened = observations.flatten()
    _, bucket_idx, counts = np.unique(
        flattened.field("time").to_numpy(), return_inverse=True, return_counts=True
    )
    row_idx = observations.value_parent_indices().to_numpy()
    col_idx = np.cumsum(counts > 1) - 1
    is_shared = counts[bucket_idx] > 1
    values = np.full((len(observations), col_idx[-1] + 1), np.nan)
    values[row_idx[is_shared], col_idx[bucket_idx[is_shared]]] = flattened.field(
        "value"
    ).to_numpy()[is_shared]
    return values


def _stable_correlation(pair: np.ndarray) -> float:
    pair = pair[:, ~np.isnan(pair).any(axis=0)]
    is_constant = np.ptp(pair, axis=1) <= _CONSTANT_TOLERANCE * np.abs(pair).max(axis=1)
    return np.nan if is_constant.any() else np.corrcoef(pair)[0, 1]
