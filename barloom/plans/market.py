"""Views of the stored indicators across instruments and timeframes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    last,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    row_number,
    signum,
    struct,
    when,
)

from barloom.functions.formulas import OVERBOUGHT, OVERSOLD
from barloom.functions.numbers import is_finite
from barloom.functions.times import shift_timestamp, timeframe_width
from barloom.operators.bars import add_asset_class
from barloom.operators.indicators import nullify_non_finite_indicators
from barloom.operators.median import median_by
from barloom.operators.rolling import rolling_mean
from barloom.operators.series import Series
from barloom.operators.totals import MergeableAggregate
from barloom.settings import DAILY, INDICATORS, SERIES_KEY, SIX_HOURS

_MIDLINE = 50
# A rank error of 1 in 1,000.
_QUANTILE_ACCURACY = 1_000


def screen_instruments(
    indicators: DataFrame, instruments: DataFrame, places: int
) -> DataFrame:
    """Return the top and bottom ``places`` instruments by latest Slow %D in each asset class and timeframe."""
    latest_values = [
        max_by(name, "date_time").alias(name) for name in ("date_time", "slowd", "cci9")
    ]
    latest = (
        nullify_non_finite_indicators(indicators)
        .groupBy(*SERIES_KEY)
        .agg(*latest_values)
        .where(isnotnull("slowd"))
    )
    ranking = Series(["timeframe", "asset_class", "side"], ["_merit", "symbol"])
    return (
        add_asset_class(latest, instruments)
        .withColumn("side", explode(lit(["high", "low"])))
        .withColumn(
            "_merit", when(col("side") == "high", -col("slowd")).otherwise(col("slowd"))
        )
        .withColumn("place", row_number().over(ranking.ordered))
        .where(col("place") <= places)
        .select(*ranking.keys, "place", "symbol", "date_time", "slowd", "cci9")
    )


def breadth(indicators: DataFrame, instruments: DataFrame, smoothing: int) -> DataFrame:
    """Compute market breadth, overbought and oversold counts, and median Slow %D per asset class and bar."""
    slowd = col("slowd")
    asset_class_series = Series(["asset_class", "timeframe"], ["date_time"])
    counts = {
        "members": MergeableAggregate.count(),
        "overbought": MergeableAggregate.count(slowd > OVERBOUGHT),
        "oversold": MergeableAggregate.count(slowd < OVERSOLD),
    }
    enriched = add_asset_class(indicators.where(is_finite(slowd)), instruments)
    return (
        median_by(enriched, [*asset_class_series.keys, "date_time"], "slowd", counts)
        .withColumnRenamed("median", "median_slowd")
        .withColumn("breadth", (col("overbought") - col("oversold")) / col("members"))
        .withColumn(
            f"breadth_sma{smoothing}",
            rolling_mean("breadth", smoothing, asset_class_series),
        )
    )


def join_last_completed_day(indicators: DataFrame) -> DataFrame:
    """As-of join each 6-hour row to the latest daily row that closed at or before the end of the 6-hour bar."""
    is_daily = col("timeframe") == DAILY.label
    by_end_time = Series(["symbol"], ["_ends", "_intraday"])
    daily_values = struct(
        col("date_time").alias("daily_time"),
        *[col(n).alias(f"daily_{n}") for n in ("slowd", "cci9")],
    )
    direction = signum(col("slowd") - _MIDLINE) + signum(
        col("_day.daily_slowd") - _MIDLINE
    )
    agreement = (
        when(direction == 2, "up")
        .when(direction == -2, "down")
        .when(direction.isNotNull(), "mixed")
    )
    return (
        nullify_non_finite_indicators(
            indicators.where(col("timeframe").isin(SIX_HOURS.label, DAILY.label))
        )
        .withColumns(
            {
                "_ends": shift_timestamp("date_time", timeframe_width()),
                "_intraday": ~is_daily,
            }
        )
        .withColumn(
            "_day", last(when(is_daily, daily_values), True).over(by_end_time.so_far)
        )
        .where("_intraday")
        .select(
            "symbol",
            "date_time",
            "slowd",
            "cci9",
            "_day.*",
            agreement.alias("agreement"),
        )
    )


def quantile_bands(
    indicators: DataFrame, instruments: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each indicator per asset class and timeframe, using mergeable sketches."""
    keys = ["asset_class", "timeframe", "indicator_name"]
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        add_asset_class(indicators, instruments)
        .unpivot(["asset_class", "timeframe"], INDICATORS, "indicator_name", "value")
        .where(is_finite("value"))
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("_estimates"),
        )
        .select(
            *keys,
            "value_count",
            explode("_estimates").alias("percent_point", "estimate"),
        )
        .select(*keys, "percent_point", "value_count", "estimate")
    )
