"""Tick- and minute-level indicators for skewed data, where one series can hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from barloom.functions.formulas import ema_step, fast_k, typical_price
from barloom.functions.times import bucket_number, shift_timestamp, time_bucket
from barloom.operators.indicators import (
    add_cci_from_window_columns,
    add_fast_k,
    add_stochastic,
    nullify_non_finite_indicators,
)
from barloom.operators.joins import asof_join
from barloom.operators.quotes import QUOTE_COLUMNS, segment_quotes, filter_valid_ticks
from barloom.operators.rollup import (
    add_open_and_close,
    build_price_bars,
    price_aggregates,
)
from barloom.operators.segments import SEGMENT, Segments, drop_padding_rows
from barloom.operators.series import SYMBOL_BARS, Series
from barloom.operators.smoothing import add_segmented_ema
from barloom.operators.totals import MergeableAggregate, aggregate_by
from barloom.settings import INDICATORS, DEFAULT_PERIODS, Periods, Timeframe
from barloom.storage import stage


def add_quote_emas(ticks: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add an ``ema<span>`` column for each span, computed over each symbol's full quote history."""
    quotes, segments = segment_quotes(ticks)
    return add_segmented_ema(
        quotes, "price", {f"ema{span}": span for span in spans}, segments, gaps=False
    )


def trailing_range(ticks: DataFrame, duration: timedelta) -> DataFrame:
    """Compute each quote's Fast %K from the high and low of the trailing ``duration``, with inclusive bounds.

    Quotes with the same timestamp share a window, so they are pre-aggregated per segment and joined back to
    their window. The segment salts the join key to spread out hot timestamps.

    A sliding frame would rescan the whole window for every timestamp. With time bucketed by ``duration``, a
    window is a prefix of the current bucket plus a suffix of the previous one. Each aggregate row therefore gets
    a copy shifted forward by ``duration``, which reduces the window to two running aggregates within one bucket:
    one over the original rows up to the timestamp, and one over the shifted copies from that timestamp onward.
    """
    range_aggregates = {
        "count": MergeableAggregate.count(),
        "high": MergeableAggregate.max("price"),
        "low": MergeableAggregate.min("price"),
    }

    def add_shifted_copies(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_echo", explode(lit([False, True])))
            .withColumn(
                "ts",
                when(col("_echo"), shift_timestamp("ts", duration)).otherwise(
                    col("ts")
                ),
            )
            .withColumn("_period", bucket_number("ts", duration))
        )

    def build_partial_aggregates(
        prefix: str, shifted: bool
    ) -> dict[str, MergeableAggregate]:
        factories = {
            "count": MergeableAggregate.sum,
            "high": MergeableAggregate.max,
            "low": MergeableAggregate.min,
        }
        return {
            f"{prefix}_{name}": factory(when(col("_echo") == shifted, col(name)))
            for name, factory in factories.items()
        }

    quotes, quote_segments = segment_quotes(ticks)
    salted_quotes = quote_segments.assign(quotes).withColumnRenamed(SEGMENT, "_salt")
    join_keys = ["symbol", "_salt", "ts"]
    time_segments = Segments.of(
        add_shifted_copies(quotes), Series(["symbol"], ["ts"])
    ).within("_period")
    partials = time_segments.running(
        add_shifted_copies(aggregate_by(salted_quotes, join_keys, range_aggregates)),
        build_partial_aggregates("own", False),
        build_partial_aggregates("echo", True),
    )
    window_columns = {
        "window_ticks": col("own_count") + coalesce("echo_count", lit(0)),
        "highest": greatest("own_high", "echo_high"),
        "lowest": least("own_low", "echo_low"),
    }
    window_stats = (
        partials.where(~col("_echo"))
        .withColumns(window_columns)
        .select(*join_keys, *window_columns)
    )
    fastk = fast_k("price", "highest", "lowest").alias("fastk")
    return salted_quotes.join(window_stats.hint("merge"), join_keys).select(
        "seq", "symbol", "ts", *window_columns, fastk
    )


def forming_bars(
    ticks: DataFrame, width: timedelta, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the in-progress bar and its indicators after every quote.

    All quotes in a bar depend on the same completed bars, so that state is computed once per bar.
    Each quote then needs only a running high and low and some row-level arithmetic.
    """
    length = max(periods.cci_short, periods.cci_long)
    quotes, segments = segment_quotes(ticks)
    bucketed, segments = quotes.withColumn(
        "date_time", time_bucket("ts", width)
    ), segments.within("date_time")
    aggregates = price_aggregates()
    bar_keys = ["symbol", "date_time"]
    extrema = ("high", "low")
    running_extrema = {
        name: aggregates[name].aggregate.over(segments.pieces.ordered)
        for name in extrema
    }
    running_bars = (
        segments.assign(bucketed)
        .withColumns(running_extrema)
        .withColumnRenamed("price", "close")
    )

    # Aggregate once by bar and segment to get both the full bars and the high and low carried into each segment.
    partial_bars = aggregate_by(
        segments.assign(bucketed, copies_matter=False), [*bar_keys, SEGMENT], aggregates
    ).repartition("symbol")
    prior_extrema = [
        aggregates[name]
        .merge(name)
        .over(segments.across.before)
        .alias(f"_{name}_before")
        for name in extrema
    ]
    bars = (
        partial_bars.withColumn("_part", struct(SEGMENT, *prior_extrema))
        .groupBy(*bar_keys)
        .agg(
            collect_list("_part").alias("_parts"),
            *[
                aggregate.merge(name).alias(name)
                for name, aggregate in aggregates.items()
            ],
        )
    )
    prior_state = _prior_bar_state(add_open_and_close(bars), periods, length).select(
        "*", inline("_parts")
    )
    # Joining on the segment keys avoids reshuffling the quotes and keeps a skewed bar split across tasks.
    merged_extrema = {
        name: aggregates[name].combine(col(name), col(f"_{name}_before"))
        for name in extrema
    }
    joined = running_bars.join(prior_state, list(segments.pieces.keys)).withColumns(
        merged_extrema
    )

    raw_fastk = fast_k(
        "close", greatest("high", "_earlier_high"), least("low", "_earlier_low")
    )
    fastk = when(col("_place") >= periods.k_period, raw_fastk)
    slowd = ema_step(col("_slowd"), fastk, periods.d_period, col("_gap"))
    typical_columns = [f"_typical{i}" for i in range(length)]
    indicators = add_cci_from_window_columns(
        joined.withColumns({"slowd": slowd, typical_columns[0]: typical_price()}),
        typical_columns,
        periods,
    )
    return indicators.select(
        "seq", "symbol", "date_time", "high", "low", "close", *INDICATORS
    )


def segmented_stochastic(
    ticks: DataFrame, width: timedelta, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute Fast %K and Slow %D in segments, for fine-grained bars whose series may be too long for one task."""
    bars = stage(build_price_bars(filter_valid_ticks(ticks), width).drop("open"))
    segments = Segments.of(bars, SYMBOL_BARS)
    padded = segments.overlapping(bars, before=periods.k_period - 1)
    with_fastk = drop_padding_rows(
        add_fast_k(padded, periods.k_period, segments.pieces)
    )
    smoothed = add_segmented_ema(
        with_fastk, "fastk", {"slowd": periods.d_period}, segments
    )
    return smoothed.select("symbol", "date_time", "fastk", "slowd")


def join_indicators_asof(
    ticks: DataFrame, writes: DataFrame, timeframe: Timeframe
) -> DataFrame:
    """As-of join each quote to the indicators of the latest bar written by the quote's timestamp.

    A later write to an older bar does not override a newer bar.
    """
    matched = asof_join(
        filter_valid_ticks(ticks).select(*QUOTE_COLUMNS),
        writes.where(col("timeframe") == timeframe.label),
        ["symbol"],
        row_order=("ts", "seq"),
        event_order=("updated_at", "write_id"),
        best=struct("date_time", "write_id", *INDICATORS),
    )
    match_columns = [f"match.{name}" for name in ["write_id", "date_time", *INDICATORS]]
    return nullify_non_finite_indicators(matched.select(*QUOTE_COLUMNS, *match_columns))


def _prior_bar_state(bars: DataFrame, periods: Periods, length: int) -> DataFrame:
    """Compute the state that each bar's indicators need from the preceding bars."""
    row_number = col("_place")
    completed_bars = add_stochastic(bars, periods, SYMBOL_BARS.in_place).withColumns(
        {
            "_place": F.row_number().over(SYMBOL_BARS.ordered),
            "_typical": typical_price(),
        }
    )
    if periods.k_period > 1:
        prior_window = SYMBOL_BARS.ordered.rowsBetween(1 - periods.k_period, -1)
        high = F.max("high").over(prior_window)
        low = F.min("low").over(prior_window)
    else:
        high = low = lit(None).cast("double")
    return completed_bars.select(
        *["symbol", "date_time", "_parts", row_number],
        high.alias("_earlier_high"),
        low.alias("_earlier_low"),
        SYMBOL_BARS.previous("slowd").alias("_slowd"),
        (
            row_number
            - F.max(when(isnotnull("fastk"), row_number)).over(SYMBOL_BARS.before)
        ).alias("_gap"),
        *[
            SYMBOL_BARS.previous("_typical", i).alias(f"_typical{i}")
            for i in range(1, length)
        ],
    )
