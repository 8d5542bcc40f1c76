"""Compute each instrument's normal band of tick-to-tick returns by iterative sigma clipping.

Rescanning all returns on every iteration would take dozens of passes. Instead, each pass aggregates a
symbol's returns into a fine-grained histogram with exact moments per bin, and clips that histogram. This
is exact as long as the clipping bounds fall between bins. When a bound falls inside a bin, only that
symbol needs another pass, with bins that are narrowest at its new bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    signum,
    var_pop,
    when,
)

from barloom.operators.joins import lookup_join
from barloom.operators.quotes import segment_quotes
from barloom.operators.segments import Segments, drop_padding_rows
from barloom.storage import stage

_BAND_SCHEMA = """
    symbol string, move_count long, rounds int, kept_count long,
    move_stddev double, lowest_move double, highest_move double, settled boolean
"""


def sigma_clip_returns(
    ticks: DataFrame, sigmas: float, min_moves: int, resolution: int = 4_096
) -> DataFrame:
    """Summarize each symbol's moves after clipping until all are within ``sigmas`` standard deviations of the mean.

    A move is the log return between two consecutive quotes.

    Args:
        resolution: histogram bins per factor of e in a move's magnitude. Affects the number of passes, not the result.
    """
    clip = partial(_run_clipping_pass, sigmas=sigmas, resolution=resolution)
    valid_ticks, segments = segment_quotes(ticks)
    moves = _moves(valid_ticks, segments).withColumns(
        {name: lit(0) for name in ("_origin", "move_count", "rounds")}
    )
    # Short series reuse the window's partitioning. Only the histograms of long series are shuffled.
    bands = stage(
        clip(segments.short_series(moves), segments.pieces.keys).union(
            clip(segments.long_series(moves))
        )
    )

    move = col("move")
    min_move = col("lowest_move")
    max_move = col("highest_move")
    converged_bands = bands.where("settled")
    pending_moves = None
    while not (pending_bands := bands.where(~col("settled"))).isEmpty():
        if pending_moves is None:
            pending_ticks = lookup_join(
                valid_ticks, pending_bands, "symbol", spread_by="seq", how="left_semi"
            )
            pending_moves = stage(
                _moves(pending_ticks, segments).select("symbol", "move", "seq")
            )
        remaining_moves = (
            lookup_join(
                pending_moves, pending_bands, "symbol", spread_by="seq", how="inner"
            )
            .where(move.between(min_move, max_move))
            .withColumn(
                "_origin",
                when(move - min_move < max_move - move, min_move).otherwise(max_move),
            )
        )
        bands = stage(clip(remaining_moves))
        converged_bands = converged_bands.union(bands.where("settled"))
    return converged_bands.where(col("move_count") >= min_moves).drop("settled")


def _moves(ticks: DataFrame, segments: Segments) -> DataFrame:
    log_return = log(col("price") / segments.pieces.previous("price"))
    return drop_padding_rows(
        segments.overlapping(ticks, before=1).withColumn("move", log_return)
    ).where(isnotnull("move"))


def _run_clipping_pass(
    moves: DataFrame,
    keys: Sequence[str] = ("symbol",),
    *,
    sigmas: float,
    resolution: int,
) -> DataFrame:
    """Narrow each symbol's band as far as possible using one log-scale histogram centered on ``_origin``."""
    offset = col("move") - col("_origin")
    bin_key = signum(offset), floor(log(F.abs(offset)) * resolution)
    bins = moves.groupBy(*keys, "move_count", "rounds", *bin_key).agg(
        count("*").alias("count"),
        avg("move").alias("mean"),
        var_pop("move").alias("variance"),
        F.min("move").alias("low"),
        F.max("move").alias("high"),
    )
    return bins.groupBy(*keys).applyInArrow(
        lambda histogram: _clip_histogram(histogram, sigmas), _BAND_SCHEMA
    )


def _clip_histogram(histogram: pa.Table, sigmas: float) -> pa.Table:
    """Drop outlier bins until the band converges (``settled``) or a clipping bound falls inside a bin."""
    bins = np.array(
        [
            histogram[name].to_numpy()
            for name in ("count", "mean", "variance", "low", "high")
        ]
    )
    total_count = histogram["move_count"][0].as_py() or int(bins[0].sum())
    iterations = histogram["rounds"][0].as_py()
    while True:
        counts, means, variances, lows, highs = bins
        sample_size = counts.sum()
        min_move = lows.min()
        max_move = highs.max()
        mean = counts @ means / sample_size
        stddev = (
            np.sqrt(counts @ (variances + (means - mean) ** 2) / (sample_size - 1))
            if min_move < max_move
            else 0.0
        )
        lower_bound = mean - sigmas * stddev
        upper_bound = mean + sigmas * stddev
        outlier_mask = (lows < lower_bound) | (highs > upper_bound)
        converged = bool(min_move == max_move or not outlier_mask.any())
        if converged:
            break
        iterations += 1
        if (outlier_mask & (highs >= lower_bound) & (lows <= upper_bound)).any():
            min_move = max(min_move, lower_bound)
            max_move = min(max_move, upper_bound)
            break
        bins = bins[:, ~outlier_mask]
    return pa.table(
        {
            "symbol": histogram["symbol"][:1],
            "move_count": [total_count],
            "rounds": pa.array([iterations], pa.int32()),
            "kept_count": [int(sample_size)],
            "move_stddev": [stddev],
            "lowest_move": [min_move],
            "highest_move": [max_move],
            "settled": [converged],
        }
    )
