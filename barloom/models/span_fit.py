"""Select the exponential moving average (EMA) span that best forecasts each instrument's next bar range."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct


def fit_range_spans(bars: DataFrame, longest_span: int, min_bars: int) -> DataFrame:
    """Grid-search spans up to ``longest_span`` for the lowest mean absolute error on each symbol's relative ranges.

    The search is vectorized across spans, so the bars are shuffled once rather than once per span. Each symbol's
    ranges are collected into a single array, whose length is bounded by the calendar.
    """
    high, low = col("high"), col("low")
    observation = struct("date_time", ((high - low) / (high + low)).alias("range"))
    return (
        bars.where((low > 0) & (low <= high))
        .groupBy("symbol")
        .agg(sort_array(collect_list(observation))["range"].alias("ranges"))
        .where(size("ranges") >= min_bars)
        .mapInArrow(
            lambda batches: _select_best_spans(batches, longest_span),
            "symbol string, bar_count long, best_span int, mean_error double, forecast double",
        )
    )


def _select_best_spans(
    batches: Iterator[pa.RecordBatch], longest_span: int
) -> Iterator[pa.RecordBatch]:
    spans = np.arange(1, longest_span + 1, dtype=np.int32)
    for batch in batches:
        sorted_batch = batch.take(
            np.argsort(-batch["ranges"].value_lengths().to_numpy())
        )
        lengths = sorted_batch["ranges"].value_lengths().to_numpy().astype(np.int64)
        emas, errors = _evaluate_emas(
            sorted_batch["ranges"].flatten().to_numpy(), lengths, 2 / (spans + 1)
        )
        best_idx = np.arange(len(batch)), errors.argmin(axis=1)
        yield pa.record_batch(
            {
                "symbol": sorted_batch["symbol"],
                "bar_count": lengths,
                "best_span": spans[best_idx[1]],
                "mean_error": errors[best_idx] / np.maximum(lengths - 1, 1),
                "forecast": emas[best_idx],
            }
        )


def _evaluate_emas(
    values: np.ndarray, lengths: np.ndarray, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final EMA and total absolute error per series and span. Series must be concatenated longest first."""
    offsets = np.cumsum(lengths) - lengths
    emas = np.repeat(values[offsets, None], len(alphas), axis=1)
    errors = np.zeros_like(emas)
    for step in range(1, lengths[0]):
        active_count = np.count_nonzero(lengths > step)
        residuals = values[offsets[:active_count] + step, None] - emas[:active_count]
        errors[:active_count] += np.abs(residuals)
        emas[:active_count] += alphas * residuals
    return emas, errors
