"""Find when a price first touches an upper or lower barrier around its entry price.

Window functions cannot express this, so each segment of ticks is searched with NumPy. Spark splits long
series into segments and routes any query left unresolved by its own segment to the one that resolves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit

from barloom.functions.times import bucket_number
from barloom.operators.quotes import segment_quotes
from barloom.operators.segments import SEGMENT
from barloom.operators.walks import map_series
from barloom.storage import stage

# Tests whether a price range's high and low reach a threshold. Must be monotonic: once true, it stays true.
ThresholdPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Sorts a query before the ticks with the same timestamp.
_MIN_TICK_SEQ = -(2**63)
_PATH_SCHEMA = f"symbol string, {SEGMENT} long, start timestamp, entry_price double, touch_ts timestamp, touch_price double"


def find_first_touches(
    starts: DataFrame, ticks: DataFrame, up: float, down: float, horizon: timedelta
) -> DataFrame:
    """For each ``symbol`` and ``start``, find the first tick to reach ``up`` or ``down`` times the entry price.

    Returns the starts that have a tick within the horizon, with that first tick's ``entry_price``, and
    ``touch_ts`` and ``touch_price`` if a barrier is touched within the horizon. Paths may overlap freely: a
    start is searched in its own segment and at most one more, and is never joined to individual ticks.
    """
    valid_df, segments = segment_quotes(ticks)
    segmented_df = segments.assign(valid_df, copies_matter=False)
    query_columns = {"ts": col("start"), "seq": lit(_MIN_TICK_SEQ)}

    def search_segments(queries: DataFrame, segment_ticks: DataFrame) -> DataFrame:
        merged_df = segment_ticks.unionByName(
            queries.drop("start"), allowMissingColumns=True
        )
        return map_series(
            merged_df,
            segments.pieces,
            lambda batches: _find_touches(batches, up, down, horizon),
            _PATH_SCHEMA,
        )

    # A segment ends with a tick, so the first tick at or after a start is in the start's own segment.
    queries_df = starts.withColumns(
        {**query_columns, "entry_price": lit(None).cast("double")}
    )
    paths_df = search_segments(
        segments.assign(queries_df, copies_matter=False), segmented_df
    )
    if not segments.is_cut:
        return paths_df.drop(SEGMENT)

    paths_df = stage(paths_df)
    long_series_df = segments.long_series(segmented_df)
    forwarded_df = _advance_to_candidate_segment(
        paths_df.where(isnull("touch_ts")), long_series_df, up, down, horizon
    )
    combined_df = paths_df.unionByName(
        search_segments(forwarded_df.withColumns(query_columns), long_series_df)
    )
    touch_columns = [F.max(name).alias(name) for name in ("touch_ts", "touch_price")]
    return combined_df.groupBy("symbol", "start", "entry_price").agg(*touch_columns)


def find_first_hit_indices(
    prices: np.ndarray, starts: np.ndarray, hits_threshold: ThresholdPredicate
) -> np.ndarray:
    """For each start, return the first index where the running high and low hit the threshold, or ``len(prices)``.

    The search is vectorized over all starts using a segment tree of highs and lows. It ascends past
    increasingly large blocks that miss the threshold, then descends into the block that hits it.
    """
    highs, lows = [prices], [prices]
    while len(highs[-1]) > 1:
        highs.append(np.maximum(highs[-1][:-1:2], highs[-1][1::2]))
        lows.append(np.minimum(lows[-1][:-1:2], lows[-1][1::2]))
    levels = list(range(len(highs))) if len(prices) else []

    positions = starts.astype(np.int64)
    high = np.full(len(positions), -np.inf)
    low = np.full(len(positions), np.inf)
    for step, level in enumerate(levels + levels[::-1]):
        block = positions >> level
        is_eligible = (
            (block << level == positions)
            & (block < len(highs[level]))
            & ((block & 1 == 1) | (step >= len(levels)))
        )
        block = np.where(is_eligible, block, 0)
        new_high = np.maximum(high, highs[level][block])
        new_low = np.minimum(low, lows[level][block])
        can_skip = is_eligible & ~hits_threshold(new_high, new_low)
        high = np.where(can_skip, new_high, high)
        low = np.where(can_skip, new_low, low)
        positions = positions + can_skip * (1 << level)
    return positions


def _advance_to_candidate_segment(
    paths: DataFrame, ticks: DataFrame, up: float, down: float, horizon: timedelta
) -> DataFrame:
    """Assign each path to the first later segment that reaches one of its barriers and may be within the horizon."""
    segment_ranges_df = ticks.groupBy("symbol", col(SEGMENT).alias("_later")).agg(
        bucket_number(F.min("ts"), horizon).alias("_period"),
        F.max("price").alias("_high"),
        F.min("price").alias("_low"),
    )
    period = bucket_number("start", horizon)
    entry_price = col("entry_price")
    hits_barrier = (col("_high") >= entry_price * up) | (
        col("_low") <= entry_price * down
    )
    return (
        paths.withColumn("_period", explode(array(period, period + 1)))
        .join(segment_ranges_df, ["symbol", "_period"])
        .where((col("_later") > col(SEGMENT)) & hits_barrier)
        .groupBy("symbol", "start", "entry_price")
        .agg(F.min("_later").alias(SEGMENT))
    )


def _find_touches(
    batches: Iterator[pa.RecordBatch], up: float, down: float, horizon: timedelta
) -> Iterator[pa.RecordBatch]:
    """Resolve a segment's queries (the rows with a null price) against its ticks."""
    pending = []
    for batch in batches:
        ticks = batch.filter(batch["price"].is_valid())
        queries = pa.concat_batches([*pending, batch.filter(batch["price"].is_null())])
        if len(queries):
            queries, touch_idx, is_unresolved = _resolve_path_queries(
                queries, ticks, up, down, horizon
            )
            yield _build_path_batch(queries, ticks.take(touch_idx), ~is_unresolved)
            pending = [queries.filter(is_unresolved)]
    for queries in pending:
        yield _build_path_batch(
            queries, queries.take(pa.nulls(len(queries), pa.int64())), True
        )


def _resolve_path_queries(
    queries: pa.RecordBatch,
    ticks: pa.RecordBatch,
    up: float,
    down: float,
    horizon: timedelta,
) -> tuple[pa.RecordBatch, pa.Array, np.ndarray]:
    """Return the queries with entry prices, their touch indices, and a mask of those that later ticks may resolve."""
    prices = ticks["price"].to_numpy()
    times = ticks["ts"].to_numpy()
    starts = queries["ts"].to_numpy()
    start_idx = np.searchsorted(times, starts)
    stop_idx = np.searchsorted(times, starts + np.timedelta64(horizon))
    entry_prices = queries["entry_price"].to_numpy(zero_copy_only=False)
    entry_prices = np.where(
        np.isnan(entry_prices) & (start_idx < stop_idx),
        np.append(prices, np.nan)[start_idx],
        entry_prices,
    )
    touch_idx = find_first_hit_indices(
        prices,
        start_idx,
        lambda high, low: (high >= entry_prices * up) | (low <= entry_prices * down),
    )
    priced_queries = queries.drop_columns("entry_price").append_column(
        "entry_price", pa.array(entry_prices, from_pandas=True)
    )
    return (
        priced_queries,
        pa.array(touch_idx, mask=touch_idx >= stop_idx),
        np.minimum(touch_idx, stop_idx) == len(prices),
    )


def _build_path_batch(
    queries: pa.RecordBatch, touches: pa.RecordBatch, is_resolved: np.ndarray | bool
) -> pa.RecordBatch:
    """Build a batch of the resolved queries that have an entry price, with their touch time and price."""
    columns = [
        *queries.select(["symbol", SEGMENT, "ts", "entry_price"]).columns,
        touches["ts"],
        touches["price"],
    ]
    paths = pa.record_batch(
        columns, ["symbol", SEGMENT, "start", "entry_price", "touch_ts", "touch_price"]
    )
    return paths.filter(
        queries["entry_price"].is_valid().to_numpy(zero_copy_only=False) & is_resolved
    )
