"""Aggregate quotes into OHLC bars and downsample bars to longer intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from barloom.functions.times import EPOCH, time_bucket
from barloom.operators.segments import SEQUENCE
from barloom.operators.totals import MergeableAggregate, aggregate_by
from barloom.settings import PRICES

BAR_VALUES = [*PRICES, "tick_count"]
# The columns a stored bar needs so that late ticks can be merged into it; see ``price_aggregates``.
PARTIAL_BAR_SCHEMA = """
    open double, high double, low double, close double,
    opening struct<ts: timestamp, seq: long, price: double>,
    closing struct<ts: timestamp, seq: long, price: double>
"""


def aggregate_bars(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group of quotes into one bar, with the timestamps of its first and last quote.

    The quotes must have a ``SEQUENCE``, as added by :func:`barloom.operators.quotes.ordered_quotes`. Ordering
    by a single numeric column lets Spark use hash aggregation instead of sorting the quotes again.
    """
    return quotes.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *_ordered_ohlc_columns(SEQUENCE, ["price"] * 4),
        count("*").alias("tick_count"),
    )


def build_time_bars(
    quotes: DataFrame, width: timedelta | Column, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Build a bar with :func:`aggregate_bars` for each key and UTC time bucket that has a quote."""
    bucketed_df = quotes.withColumn("date_time", time_bucket("ts", width))
    return aggregate_bars(bucketed_df, [*keys, "date_time"]).drop("first_ts", "last_ts")


def merge_partial_bars(
    partial_bars: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial bars from :func:`build_time_bars`, ordering each bar's parts by ``order_by``."""
    tick_count = F.sum("tick_count").alias("tick_count")
    return partial_bars.groupBy(*keys, "date_time").agg(
        *_ordered_ohlc_columns(order_by, PRICES), tick_count
    )


def build_price_bars(ticks: DataFrame, width: timedelta) -> DataFrame:
    """Build each symbol's OHLC bars, without a tick count, directly from valid ticks.

    Duplicate ticks do not affect prices, so each task pre-aggregates its own ticks and only bars are shuffled.
    """
    aggregated_df = aggregate_by(
        ticks,
        ["symbol", time_bucket("ts", width).alias("date_time")],
        price_aggregates(),
    )
    return add_open_and_close(aggregated_df).select("symbol", "date_time", *PRICES)


def downsample_bars(
    bars: DataFrame,
    width: timedelta | Column,
    keys: Sequence[str] = ("symbol",),
    summed: Sequence[str] = (),
    origin: datetime = EPOCH,
) -> DataFrame:
    """Downsample bars into buckets that each span a whole number of bars, summing the ``summed`` columns."""
    bucketed_df = bars.withColumns(
        {
            "_start": col("date_time"),
            "date_time": time_bucket("date_time", width, origin),
        }
    )
    sums = [F.sum(name).alias(name) for name in summed]
    return bucketed_df.groupBy(*keys, "date_time").agg(
        *_ordered_ohlc_columns("_start", PRICES), *sums
    )


def price_aggregates() -> dict[str, MergeableAggregate]:
    """Return a bar's price aggregates. The first and last ticks are kept as structs so partial bars can be merged."""
    tick = struct("ts", "seq", "price")
    return {
        "opening": MergeableAggregate.min(tick),
        "high": MergeableAggregate.max("price"),
        "low": MergeableAggregate.min("price"),
        "closing": MergeableAggregate.max(tick),
    }


def bar_aggregates() -> dict[str, MergeableAggregate]:
    """Return :func:`price_aggregates` plus the tick count."""
    return {**price_aggregates(), "tick_count": MergeableAggregate.count()}


def add_open_and_close(aggregated_df: DataFrame) -> DataFrame:
    """Add ``open`` and ``close`` from the first and last ticks stored by :func:`price_aggregates`."""
    return aggregated_df.withColumns(
        {"open": col("opening.price"), "close": col("closing.price")}
    )


def _ordered_ohlc_columns(order_by: str, source_columns: Sequence[str]) -> list[Column]:
    open_column, high_column, low_column, close_column = source_columns
    prices = (
        min_by(open_column, order_by),
        F.max(high_column),
        F.min(low_column),
        max_by(close_column, order_by),
    )
    return [price.alias(name) for price, name in zip(prices, PRICES)]
