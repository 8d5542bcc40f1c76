"""Data quality and reconciliation checks for the bar, quote and indicator tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from barloom.functions.times import DAY, time_bucket, utc_date, utc_month
from barloom.operators.bars import add_asset_class, drop_incomplete_bars, is_complete
from barloom.operators.calendar import find_gap_days
from barloom.operators.quotes import segment_quotes
from barloom.operators.rollup import downsample_bars
from barloom.operators.series import BAR_SERIES
from barloom.settings import BAR_KEY, PRICES, SERIES_KEY, Timeframe


def control_totals(bars: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute control totals for reconciling two copies of a bar history, grouped by series and ``extra_keys``.

    ``price_sum`` covers all four prices. It is exact if they are decimals, and null if all are missing.
    """
    null_count = reduce(add, [count_if(isnull(name)) for name in PRICES])
    price_sum = reduce(add, [coalesce(F.sum(name), lit(0)) for name in PRICES])
    return bars.groupBy(*SERIES_KEY, *extra_keys).agg(
        count("*").alias("bar_count"),
        F.min("date_time").alias("first_bar"),
        F.max("date_time").alias("last_bar"),
        null_count.alias("null_prices"),
        when(null_count < len(PRICES) * count("*"), price_sum.cast("double")).alias(
            "price_sum"
        ),
    )


def store_coverage(
    catalog: DataFrame, bars: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Report how completely the indicator table covers the bars of each series in the catalog.

    ``holes`` counts bars with no indicator row between the earliest and latest stored rows, ``pending``
    counts bars after the latest stored row, and ``orphans`` counts indicator rows with no matching bar.
    """
    has_bar = col("_has_bar")
    has_indicator = col("_has_row")
    date_time = col("date_time")
    earliest_stored = col("_oldest")
    latest_stored = col("_newest")
    stored_time = when(has_indicator, date_time)
    series_window = BAR_SERIES.whole
    tagged_keys = bars.select(*BAR_KEY, lit(True).alias("_bar")).union(
        indicators.select(*BAR_KEY, lit(False))
    )
    coverage = (
        tagged_keys.repartition(*SERIES_KEY)
        .groupBy(*BAR_KEY)
        .agg(bool_or("_bar").alias("_has_bar"), bool_or(~col("_bar")).alias("_has_row"))
        .withColumns(
            {
                "_oldest": F.min(stored_time).over(series_window),
                "_newest": F.max(stored_time).over(series_window),
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(has_bar).alias("bar_count"),
            count_if(has_indicator).alias("stored_count"),
            F.max(when(has_bar, date_time)).alias("newest_bar"),
            F.max(latest_stored).alias("newest_stored"),
            count_if(
                ~has_indicator & date_time.between(earliest_stored, latest_stored)
            ).alias("holes"),
            count_if(latest_stored.isNull() | (date_time > latest_stored)).alias(
                "pending"
            ),
            count_if(~has_bar).alias("orphans"),
        )
    )
    return (
        catalog.select(*SERIES_KEY)
        .distinct()
        .join(coverage, SERIES_KEY, "left")
        .fillna(0)
    )


def find_unexplained_gaps(
    bars: DataFrame, instruments: DataFrame, closures: DataFrame
) -> DataFrame:
    """Find consecutive bars with buckets missing between them on a trading day. Windows silently span these gaps."""
    bucket_count = col("last_bucket") - col("first_bucket") + 1
    is_closed = col("closed")
    return (
        find_gap_days(bars.select(*BAR_KEY), instruments, closures)
        .groupBy(*SERIES_KEY, col("date_time").alias("previous_bar"), "next_bar")
        .agg(
            F.sum(when(is_closed, 0).otherwise(bucket_count)).alias("missing_buckets"),
            F.sum(when(is_closed, bucket_count).otherwise(0)).alias("closed_buckets"),
        )
        .where(col("missing_buckets") > 0)
    )


def bar_quality(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count the bars that cleaning drops and the suspect ones it keeps, per timeframe, asset class and month."""
    high = col("high")
    low = col("low")
    is_valid = is_complete()
    has_null = reduce(or_, map(isnull, PRICES))
    metric_conditions = {
        "bar_count": lit(True),
        "null_bars": has_null,
        "zero_bars": ~has_null & ~is_valid,
        "kept_bars": is_valid,
        "negative_bars": is_valid & (least(*PRICES) < 0),
        "inverted_bars": is_valid & (high < low),
        "outside_bars": is_valid
        & ((greatest("open", "close") > high) | (least("open", "close") < low)),
        "flat_bars": is_valid & (high == low),
    }
    symbol_counts = bars.groupBy(
        *SERIES_KEY, utc_month("date_time").alias("month_start")
    ).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ]
    )
    affected_symbols = count_if(col("kept_bars") < col("bar_count"))
    return (
        add_asset_class(symbol_counts, instruments)
        .groupBy("timeframe", "asset_class", "month_start")
        .agg(
            *[F.sum(name).alias(name) for name in metric_conditions],
            affected_symbols.alias("affected_symbols"),
        )
    )


def reconcile_timeframes(six_hour_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Find days where the daily bar does not match the rollup of the 6-hour bars. Requires exact prices."""

    def downsample_to_daily(bars: DataFrame, alias: str) -> DataFrame:
        return downsample_bars(
            drop_incomplete_bars(bars).withColumn("bars", lit(1)), DAY, summed=["bars"]
        ).alias(alias)

    differences = {
        f"{name}_diff": col(f"daily.{name}") - col(f"parts.{name}") for name in PRICES
    }
    status = (
        when(isnull("daily.bars"), "no_daily")
        .when(isnull("parts.bars"), "no_6h")
        .when(
            reduce(or_, [difference != 0 for difference in differences.values()]),
            "differs",
        )
    )
    joined = downsample_to_daily(six_hour_bars, "parts").join(
        downsample_to_daily(daily_bars, "daily"), ["symbol", "date_time"], "full"
    )
    return joined.select(
        "symbol",
        utc_date("date_time").alias("bar_date"),
        status.alias("status"),
        coalesce("parts.bars", lit(0)).cast("int").alias("bars_6h"),
        *[difference.alias(name) for name, difference in differences.items()],
    ).where(isnotnull("status"))


def reconcile_ticks(
    ticks: DataFrame, bars: DataFrame, timeframe: Timeframe
) -> DataFrame:
    """Find cleaned bars with at least one quote outside their high-low range.

    Each bar is replicated to every segment that contains its quotes, so the quotes are shuffled only once
    and a bar with many quotes is processed by multiple tasks.
    """
    valid_ticks, segments = segment_quotes(ticks)
    segments = segments.within("date_time")
    bar_keys = ["symbol", "date_time"]
    price = col("price")
    segment_keys = list(segments.pieces.keys)
    bucketed = valid_ticks.withColumn("date_time", time_bucket("ts", timeframe.width))
    ranges = drop_incomplete_bars(bars).select(*bar_keys, "high", "low")
    if segments.is_cut:
        ranges = (
            segments.assign(bucketed, copies_matter=False)
            .select(*segment_keys)
            .distinct()
            .join(ranges, bar_keys)
        )
    return (
        segments.assign(bucketed)
        .join(ranges, segment_keys)
        .groupBy(*bar_keys)
        .agg(
            count("*").alias("tick_count"),
            count_if(price > col("high")).alias("ticks_above"),
            count_if(price < col("low")).alias("ticks_below"),
            F.max(price).alias("tick_high"),
            F.min(price).alias("tick_low"),
        )
        .where(col("ticks_above") + col("ticks_below") > 0)
    )
