"""Versioned trailing windows for series whose bars can arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from barloom.operators.price_paths import find_first_hit_indices
from barloom.operators.walks import split_into_small_batches
from barloom.settings import SERIES_KEY

_VERSIONS_SCHEMA = "symbol string, timeframe string, date_time timestamp, since long, window array<timestamp>"


def build_window_versions(bars: DataFrame, length: int) -> DataFrame:
    """Return every version of each ``revised`` bar's ``window`` (timestamps, newest first), valid from ``since``.

    A bar exists from its arrival sequence number, ``born``. Its arrival creates its own window and updates those of
    the next ``length - 1`` existing bars, so each bar adds at most ``length`` versions regardless of arrival order.
    Each series is collected into a single array, whose length is bounded by the calendar.
    """
    sorted_bars = sort_array(
        collect_list(struct("date_time", "born", "revised"))
    ).alias("bars")
    return (
        bars.groupBy(*SERIES_KEY)
        .agg(sorted_bars)
        .mapInArrow(partial(_list_versions, length=length), _VERSIONS_SCHEMA)
    )


def _list_versions(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_into_small_batches(batches):
        bars, series_idx = (
            batch["bars"].flatten(),
            batch["bars"].value_parent_indices().to_numpy(),
        )
        times = bars.field("date_time")
        is_revised = bars.field("revised").to_numpy(zero_copy_only=False)
        arrival_ranks, revised_idx = np.unique(bars.field("born"), return_inverse=True)[
            1
        ], np.flatnonzero(is_revised)
        last_idx = len(bars) - 1
        prev_idx = last_idx - _find_next_existing_bars(
            arrival_ranks[::-1], last_idx - revised_idx, length - 1
        )
        neighbours = np.column_stack(
            [
                _find_next_existing_bars(arrival_ranks, revised_idx, length - 1)[
                    :, ::-1
                ],
                revised_idx,
                prev_idx,
            ]
        )
        in_series = (
            np.append(series_idx, -1)[neighbours] == series_idx[revised_idx, None]
        )
        for offset in range(length):
            is_changed = (
                in_series[:, offset]
                & np.append(is_revised, False)[neighbours[:, offset]]
            )
            window_idx, is_present = (
                matrix[is_changed, offset : offset + length]
                for matrix in (neighbours, in_series)
            )
            windows = pa.ListArray.from_arrays(
                np.append(0, is_present.sum(axis=1).cumsum()),
                times.take(window_idx[is_present]),
            )
            keys = {
                name: batch[name].take(series_idx[revised_idx[is_changed]])
                for name in SERIES_KEY
            }
            valid_from = bars.field("born").take(revised_idx[is_changed])
            yield pa.record_batch(
                {
                    **keys,
                    "date_time": times.take(window_idx[:, 0]),
                    "since": valid_from,
                    "window": windows,
                }
            )


def _find_next_existing_bars(
    arrival_ranks: np.ndarray, bar_idx: np.ndarray, count: int
) -> np.ndarray:
    """Return indices of the next ``count`` bars present at each bar's arrival, padded with ``len(arrival_ranks)``."""
    bar_ranks = arrival_ranks[bar_idx]
    matches = [bar_idx]
    for _ in range(count):
        matches.append(
            find_first_hit_indices(
                arrival_ranks,
                np.minimum(matches[-1] + 1, len(arrival_ranks)),
                lambda _, min_rank: min_rank <= bar_ranks,
            )
        )
    return np.column_stack(matches)[:, 1:]
