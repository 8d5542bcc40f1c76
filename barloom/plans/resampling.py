"""Resampling and gap filling to build alternative bar types for the indicators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    from_utc_timestamp,
    lit,
    sequence,
    split,
    struct,
    timestamp_micros,
    try_make_timestamp,
)

from barloom.functions.numbers import floor_divide
from barloom.functions.times import elapsed_micros, micros, timeframe_width, utc_date
from barloom.operators.bars import drop_incomplete_bars
from barloom.operators.calendar import find_gap_days
from barloom.operators.joins import asof_join, lookup_join
from barloom.operators.quotes import (
    QUOTE_COLUMNS,
    ordered_quotes,
    segment_quotes,
    filter_valid_ticks,
)
from barloom.operators.rollup import (
    BAR_VALUES,
    aggregate_bars,
    merge_partial_bars,
    build_time_bars,
)
from barloom.operators.segments import SEGMENT
from barloom.operators.series import SYMBOL_BARS, Series
from barloom.settings import PRICES

SeriesTransform = Callable[[DataFrame, Series], DataFrame]


def _identity(bars: DataFrame, _: Series) -> DataFrame:
    return bars


def minute_bars(
    ticks: DataFrame,
    widths: Sequence[int],
    *,
    on_whole: SeriesTransform = _identity,
    on_split: SeriesTransform = _identity,
) -> DataFrame:
    """Build bars for each of the given widths, in minutes, with a single shuffle of the ticks.

    There are about as many bars as ticks, so they are built in the task that sorted the ticks. Only the bars of
    symbols split across tasks are shuffled again, to merge partial bars that span a segment boundary.

    Args:
        on_whole: transform applied to series contained in a single task. Windows over the series passed to it
            need no shuffle.
        on_split: the equivalent transform for the series of split symbols, which may be arbitrarily long.
    """
    quotes, segments = segment_quotes(ticks)
    quotes_by_width = segments.assign(quotes).withColumn(
        "width_minutes", explode(lit(sorted(set(widths))))
    )
    series = SYMBOL_BARS.within("width_minutes")
    width = col("width_minutes") * micros(timedelta(minutes=1))
    keys = series.keys
    if not segments.is_cut:
        return on_whole(build_time_bars(quotes_by_width, width, keys), series.in_place)
    partial_bars = build_time_bars(quotes_by_width, width, [*keys, SEGMENT])
    merged_bars = merge_partial_bars(
        segments.deal(segments.long_series(partial_bars), *keys, "date_time"),
        keys,
        SEGMENT,
    )
    unsplit_bars = on_whole(
        segments.short_series(partial_bars), series.within(SEGMENT).in_place
    )
    return unsplit_bars.drop(SEGMENT).unionByName(on_split(merged_bars, series))


def bars_by_local_day(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build daily bars in each instrument's time zone, falling back to UTC if it is missing or invalid."""
    time_zones = instruments.where(_is_zone_name(col("time_zone"))).select(
        "symbol", "time_zone"
    )
    with_time_zone = lookup_join(
        ordered_quotes(ticks), time_zones, "symbol", spread_by="seq"
    ).fillna("UTC", ["time_zone"])
    with_local_date = with_time_zone.withColumn(
        "local_date", utc_date(from_utc_timestamp("ts", col("time_zone")))
    )
    keys = ["symbol", "local_date", "time_zone"]
    return aggregate_bars(with_local_date, keys).select(
        *keys, *BAR_VALUES, "first_ts", "last_ts"
    )


def bars_by_tick_count(ticks: DataFrame, ticks_per_bar: int) -> DataFrame:
    """Build bars of ``ticks_per_bar`` ticks, ignoring day boundaries and gaps. A symbol's last bar may have fewer."""
    quotes, segments = segment_quotes(ticks)
    numbered = segments.numbered(quotes, "_place")
    bucketed = numbered.withColumn(
        "bar_number", floor_divide(col("_place") - 1, ticks_per_bar) + 1
    )
    return aggregate_bars(bucketed, ["symbol", "bar_number"])


def converted_bars(
    ticks: DataFrame, instruments: DataFrame, width: timedelta, max_rate_age: timedelta
) -> DataFrame:
    """Build currency-converted bars, multiplying each tick's price by the as-of rate of its instrument's currency pair.

    Ticks with no currency pair, or no rate within ``max_rate_age``, are dropped.
    """
    quotes = filter_valid_ticks(ticks).select(*QUOTE_COLUMNS)
    fx_pairs = instruments.where(col("fx_symbol").isNotNull()).select(
        "symbol", "fx_symbol"
    )
    fx_symbols = fx_pairs.select(col("fx_symbol").alias("symbol")).distinct()
    rates = lookup_join(quotes, fx_symbols, "symbol", spread_by="seq", how="left_semi")
    matched = asof_join(
        lookup_join(quotes, fx_pairs, "symbol", spread_by="seq", how="inner"),
        rates.withColumnRenamed("symbol", "fx_symbol"),
        ["fx_symbol"],
        row_order=("ts", "seq"),
        event_order=("ts", "seq"),
        best=struct("ts", "seq", "price"),
    )
    with_fresh_rate = matched.where(
        elapsed_micros("match.ts", "ts") <= micros(max_rate_age)
    )
    converted = with_fresh_rate.withColumn("price", col("price") * col("match.price"))
    return build_time_bars(converted, width, ["symbol", "fx_symbol"]).select(
        "symbol", "date_time", "fx_symbol", *BAR_VALUES
    )


def fill_gaps(
    bars: DataFrame, instruments: DataFrame, closures: DataFrame
) -> DataFrame:
    """Drop incomplete bars and forward-fill missing buckets on trading days with flat bars at the last close."""
    complete_bars = drop_incomplete_bars(bars)
    filled_bars = (
        find_gap_days(complete_bars, instruments, closures)
        .where(~col("closed"))
        .withColumn("_bucket", explode(sequence("first_bucket", "last_bucket")))
        .withColumn("date_time", timestamp_micros(col("_bucket") * timeframe_width()))
        .withColumns(dict.fromkeys(PRICES, col("close")))
        .select(*complete_bars.columns)
    )
    return complete_bars.withColumn("is_filled", lit(False)).unionByName(
        filled_bars.withColumn("is_filled", lit(True))
    )


def _is_zone_name(zone: Column) -> Column:
    """Check that ``zone`` is an IANA time zone supported by Spark. Spark alone would also accept offsets and 'PST'."""
    is_iana_zone = array_contains(
        split(lit(" ".join(sorted(available_timezones()))), " "), zone
    )
    sample_timestamp_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return is_iana_zone & try_make_timestamp(*sample_timestamp_parts, zone).isNotNull()
