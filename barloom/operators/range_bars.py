"""Range bars, which close once the price has covered a given range.

Each bar boundary depends on the previous one, back to the first tick of the series. A long series is
processed in parallel despite this dependency, in three steps:

1. Each segment builds a *transition table* (the ``outcomes`` column): its end state for every tick that
   could close the bar it inherits. Only a new high or low can close a bar, so the table is small.
2. The tables are composed in a tree, a few at a time. A top-down pass then gives each segment its
   actual start state, and no task processes more than a few tables.
3. Each segment builds its own bars, and Spark merges the partial bars that span segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from barloom.functions.numbers import floor_divide
from barloom.operators.price_paths import ThresholdPredicate, find_first_hit_indices
from barloom.operators.quotes import segment_quotes
from barloom.operators.segments import SEGMENT, SEQUENCE
from barloom.operators.series import Series
from barloom.operators.walks import map_series
from barloom.storage import stage

_SEGMENT_KEY = ["symbol", SEGMENT]
# State at the start of a series: the number of closed bars, and the high and low of the open bar.
_INITIAL_STATE = {"closed": 0, "open_high": -math.inf, "open_low": math.inf}
_TRANSITION_TABLES_PER_TASK = 16

_TRANSITION_SCHEMA = (
    f"symbol string, {SEGMENT} long, stretch long, outcomes array<array<double>>"
)
_START_STATE_SCHEMA = (
    f"symbol string, {SEGMENT} long, closed long, open_high double, open_low double"
)
_PARTIAL_BAR_SCHEMA = """
    symbol string, bar_number long, part long, first_ts timestamp, last_ts timestamp,
    open double, high double, low double, close double, tick_count long
"""


def build_range_bars(ticks: DataFrame, ratio: float) -> DataFrame:
    """Group each symbol's valid ticks into bars that close on the first tick where ``high >= low * ratio``."""

    def hits_threshold(high, low):
        return high >= low * ratio

    valid_df, segments = segment_quotes(ticks)
    segmented_df = segments.assign(valid_df)
    segment_series = segments.pieces
    row_count = segments.row_count
    if segments.is_cut:
        long_series_df = segments.long_series(segmented_df)
        transitions_df = map_series(
            long_series_df,
            segment_series,
            lambda batches: _build_transition_batches(batches, hits_threshold),
            _TRANSITION_SCHEMA,
            row_count,
        )
        segmented_df = segmented_df.join(
            _compute_start_states(
                transitions_df, segments.most_segments, hits_threshold
            ),
            _SEGMENT_KEY,
            "left",
        )

    partial_bars_df = map_series(
        segmented_df,
        segment_series,
        lambda batches: _build_partial_bars(batches, hits_threshold),
        _PARTIAL_BAR_SCHEMA,
        row_count,
    )
    bars_df = partial_bars_df.groupBy("symbol", "bar_number").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        min_by("open", "part").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "part").alias("close"),
        F.sum("tick_count").alias("tick_count"),
    )
    return bars_df.withColumn("finished", hits_threshold(col("high"), col("low")))


def _compute_start_states(
    transitions_df: DataFrame, max_segments: int, hits_threshold: ThresholdPredicate
) -> DataFrame:
    """Compute each segment's start state, recursively treating each group of segments as one parent segment."""
    group_series = Series(["symbol", "group"], [SEGMENT, "stretch"])
    grouped_df = transitions_df.withColumn(
        "group", floor_divide(col(SEGMENT), _TRANSITION_TABLES_PER_TASK)
    )
    if max_segments > _TRANSITION_TABLES_PER_TASK:
        grouped_df = stage(grouped_df)
        composed_df = map_series(
            grouped_df,
            group_series,
            lambda batches: _compose_group_transitions(batches, hits_threshold),
            _TRANSITION_SCHEMA,
        )
        parent_states_df = _compute_start_states(
            composed_df,
            math.ceil(max_segments / _TRANSITION_TABLES_PER_TASK),
            hits_threshold,
        )
        grouped_df = grouped_df.join(
            parent_states_df.withColumnRenamed(SEGMENT, "group"),
            list(group_series.keys),
        )
    return map_series(
        grouped_df,
        group_series,
        lambda batches: _propagate_start_states(batches, hits_threshold),
        _START_STATE_SCHEMA,
    )


def _build_transition_batches(
    batches: Iterator[pa.RecordBatch], hits_threshold: ThresholdPredicate
) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(batches):
        transitions = _compute_transitions(batch["price"].to_numpy(), hits_threshold)
        keys = {name: batch[name][:1] for name in _SEGMENT_KEY}
        yield pa.record_batch(
            {**keys, "stretch": [batch_idx], "outcomes": [transitions]}
        )


def _compute_transitions(
    prices: np.ndarray, hits_threshold: ThresholdPredicate
) -> list[np.ndarray]:
    """Build a transition table with an entry for each price that could close an inherited open bar.

    The five arrays hold the running high and low at that price, the resulting number of bars closed
    over all the prices, and the high and low of the bar left open at the end.
    """
    count = len(prices)
    ends = find_first_hit_indices(prices, np.arange(count + 1), hits_threshold)
    high = np.maximum.accumulate(prices)
    low = np.minimum.accumulate(prices)
    # Only a new high or low can close a bar, and an inherited bar closes no later than a new one would.
    is_new_extreme = np.r_[True, (high[1:] > high[:-1]) | (low[1:] < low[:-1])]
    close_idx = np.flatnonzero(is_new_extreme[: ends[0] + 1])

    # Use pointer doubling to find the last bar reached from every start.
    num_closed = np.zeros(count + 1)
    last_start = np.arange(count + 1)
    num_closed[ends < count], last_start[ends < count] = 1, ends[ends < count] + 1
    for _ in range(count.bit_length()):
        num_closed = num_closed + num_closed[last_start]
        last_start = last_start[last_start]

    open_highs = np.r_[np.maximum.accumulate(prices[::-1])[::-1], -np.inf][last_start]
    open_lows = np.r_[np.minimum.accumulate(prices[::-1])[::-1], np.inf][last_start]
    next_start = close_idx + 1
    return [
        high[close_idx],
        low[close_idx],
        num_closed[next_start] + 1,
        open_highs[next_start],
        open_lows[next_start],
    ]


def _apply_transitions(
    states: Sequence[np.ndarray],
    transitions: Sequence[np.ndarray],
    hits_threshold: ThresholdPredicate,
) -> list[np.ndarray]:
    """Map start states to end states. A state is the number of closed bars and the open bar's high and low."""
    (num_closed, high, low), (highs, lows, closed_counts, open_highs, open_lows) = (
        states,
        transitions,
    )
    first = np.zeros(len(num_closed), np.int64)
    last = len(highs) - 1
    for bit in reversed(range(len(highs).bit_length())):
        probe = np.minimum(first + (1 << bit) - 1, last)
        first = np.where(
            hits_threshold(
                np.maximum(highs[probe], high), np.minimum(lows[probe], low)
            ),
            first,
            probe + 1,
        )
    closes_bar = first <= last
    close_idx = np.minimum(first, last)
    return [
        num_closed + np.where(closes_bar, closed_counts[close_idx], 0),
        np.where(closes_bar, open_highs[close_idx], np.maximum(high, highs[last])),
        np.where(closes_bar, open_lows[close_idx], np.minimum(low, lows[last])),
    ]


def _compose_group_transitions(
    batches: Iterator[pa.RecordBatch], hits_threshold: ThresholdPredicate
) -> Iterator[pa.RecordBatch]:
    """Compose a group's transition tables into one, treating the group as a single segment."""
    composed = None
    for batch in batches:
        for transitions in _iter_transition_tables(batch):
            composed = (
                transitions
                if composed is None
                else _compose_transitions(composed, transitions, hits_threshold)
            )
    keys = {"symbol": batch["symbol"][:1], SEGMENT: batch["group"][:1]}
    yield pa.record_batch({**keys, "stretch": [0], "outcomes": [composed]})


def _compose_transitions(
    earlier: list[np.ndarray],
    later: list[np.ndarray],
    hits_threshold: ThresholdPredicate,
) -> list[np.ndarray]:
    highs = np.maximum(later[0], earlier[0][-1])
    lows = np.minimum(later[1], earlier[1][-1])
    prev_highs = np.r_[earlier[0][-1], highs[:-1]]
    prev_lows = np.r_[earlier[1][-1], lows[:-1]]
    can_close = ((highs > prev_highs) | (lows < prev_lows)) & ~hits_threshold(
        prev_highs, prev_lows
    )
    updated_earlier = [
        *earlier[:2],
        *_apply_transitions(earlier[2:], later, hits_threshold),
    ]
    return [
        np.r_[first, second[can_close]]
        for first, second in zip(updated_earlier, [highs, lows, *later[2:]])
    ]


def _propagate_start_states(
    batches: Iterator[pa.RecordBatch], hits_threshold: ThresholdPredicate
) -> Iterator[pa.RecordBatch]:
    """Apply a group's transition tables in order and yield the state at the start of each segment."""
    for batch_idx, batch in enumerate(batches):
        if batch_idx == 0:
            state = np.array(_get_start_state(batch))[:, None]
        start_states = []
        for transitions in _iter_transition_tables(batch):
            start_states.append(state)
            state = _apply_transitions(state, transitions, hits_threshold)
        num_closed, high, low = np.hstack(start_states)
        columns = [
            *batch.select(_SEGMENT_KEY).columns,
            num_closed.astype(np.int64),
            high,
            low,
        ]
        yield pa.record_batch(columns, [*_SEGMENT_KEY, *_INITIAL_STATE]).filter(
            batch["stretch"].to_numpy() == 0
        )


def _iter_transition_tables(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    return (
        [column.values.to_numpy() for column in transitions.values]
        for transitions in batch["outcomes"]
    )


def _build_partial_bars(
    batches: Iterator[pa.RecordBatch], hits_threshold: ThresholdPredicate
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's bars. The first and last bar of each batch may be partial."""
    for batch_idx, batch in enumerate(batches):
        if batch_idx == 0:
            num_closed, high, low = _get_start_state(batch)
        prices = batch["price"].to_numpy()
        stops = _find_bar_ends(prices, high, low, hits_threshold)
        yield _build_bar_batch(
            batch, np.unique(np.r_[0, stops, len(prices)]), num_closed + 1
        )
        if len(stops):
            num_closed = num_closed + len(stops)
            high = -math.inf
            low = math.inf
            prices = prices[stops[-1] :]
        high = prices.max(initial=high)
        low = prices.min(initial=low)


def _find_bar_ends(
    prices: np.ndarray, high: float, low: float, hits_threshold: ThresholdPredicate
) -> np.ndarray:
    """Return the exclusive end index of each closed bar, given the high and low of the inherited open bar."""
    running_range = np.maximum(np.maximum.accumulate(prices), high), np.minimum(
        np.minimum.accumulate(prices), low
    )
    stops = np.flatnonzero(hits_threshold(*running_range))[:1] + 1
    sentinel = len(prices) + 1
    if len(stops):
        # ``next_stop`` maps each stop to the next. Every iteration doubles the known stops and the jump length.
        next_stop = np.append(
            find_first_hit_indices(prices, np.arange(sentinel), hits_threshold) + 1,
            sentinel,
        )
        while stops[-1] < sentinel:
            stops = np.append(stops, next_stop[stops])
            next_stop = next_stop[next_stop]
    return stops[stops < sentinel]


def _get_start_state(batch: pa.RecordBatch) -> list[float]:
    has_state = "closed" in batch.schema.names and batch["closed"][0].is_valid
    return [
        batch[name][0].as_py() if has_state else default
        for name, default in _INITIAL_STATE.items()
    ]


def _build_bar_batch(
    ticks: pa.RecordBatch, boundaries: np.ndarray, first_bar_number: int
) -> pa.RecordBatch:
    starts = boundaries[:-1]
    prices = ticks["price"].to_numpy()
    first = ticks.take(starts)
    last = ticks.take(boundaries[1:] - 1)
    return pa.record_batch(
        {
            "symbol": first["symbol"],
            "bar_number": first_bar_number + np.arange(len(starts)),
            "part": first[SEQUENCE],
            "first_ts": first["ts"],
            "last_ts": last["ts"],
            "open": first["price"],
            "high": np.maximum.reduceat(prices, starts),
            "low": np.minimum.reduceat(prices, starts),
            "close": last["price"],
            "tick_count": np.diff(boundaries),
        }
    )
