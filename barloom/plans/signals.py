"""Per-series trading signals derived from indicators, and their subsequent price outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from barloom.functions.formulas import (
    CCI_EXTREME,
    OVERBOUGHT,
    OVERSOLD,
    INDICATOR_DECIMALS,
    rounded_stochastic_zone,
    stochastic_zone,
)
from barloom.functions.numbers import finite_or_null
from barloom.operators.bars import drop_incomplete_bars, filter_positive_bars
from barloom.operators.indicators import add_stochastic, add_stored_cci
from barloom.operators.median import median_by
from barloom.operators.price_paths import find_first_touches
from barloom.operators.series import BAR_SERIES
from barloom.operators.totals import MergeableAggregate
from barloom.settings import BAR_KEY, SERIES_KEY, DEFAULT_PERIODS, Periods
from barloom.storage import stage

CUSTOMARY_LEVELS = {
    "slowd": (OVERSOLD, OVERBOUGHT),
    "cci3": (0,),
    "cci9": (-CCI_EXTREME, CCI_EXTREME),
}


def level_crossings(
    indicators: DataFrame, levels: Mapping[str, Sequence[int]] = CUSTOMARY_LEVELS
) -> DataFrame:
    """Return one row for each level that an indicator crossed since its previous finite value."""
    previous_values = {
        f"_old_{name}": last(finite_or_null(name), True).over(BAR_SERIES.before)
        for name in levels
    }
    candidates = [
        struct(
            lit(name).alias("indicator_name"),
            lit(level).alias("crossed_level"),
            col(f"_old_{name}").alias("old_value"),
            finite_or_null(name).alias("new_value"),
        )
        for name, indicator_levels in levels.items()
        for level in indicator_levels
    ]
    was_below, is_below = (
        col(value) < col("crossed_level") for value in ("old_value", "new_value")
    )
    direction = when(was_below, "up").otherwise("down").alias("direction")
    return (
        indicators.withColumns(previous_values)
        .select(*BAR_KEY, inline(array(*candidates)))
        .where(was_below != is_below)
        .select(
            *BAR_KEY,
            "indicator_name",
            "crossed_level",
            direction,
            "old_value",
            "new_value",
        )
    )


def zone_episodes(indicators: DataFrame) -> DataFrame:
    """Find runs of consecutive overbought or oversold rows, with each run's length and most extreme Slow %D."""
    sort_key = when(col("zone_name") == "overbought", -col("slowd")).otherwise(
        col("slowd")
    )
    extreme = F.min(struct(sort_key, "date_time", "slowd"))
    return (
        indicators.withColumn("zone_name", stochastic_zone("slowd"))
        .withColumns(
            {
                "_starts": BAR_SERIES.changes("zone_name"),
                "_newest": BAR_SERIES.next("date_time").isNull(),
            }
        )
        .where(isnotnull("zone_name"))
        .withColumn(
            "first_time",
            F.max(when(col("_starts"), col("date_time"))).over(BAR_SERIES.so_far),
        )
        .groupBy(*SERIES_KEY, "first_time")
        .agg(
            F.max("date_time").alias("last_time"),
            F.max("zone_name").alias("zone_name"),
            count("*").alias("bar_count"),
            extreme["slowd"].alias("extreme_slowd"),
            extreme["date_time"].alias("extreme_time"),
            bool_or("_newest").alias("ongoing"),
        )
    )


def breakouts(bars: DataFrame, length: int) -> DataFrame:
    """Find cleaned bars that close outside the high-low channel of the previous ``length`` bars.

    ``streak`` counts a series' consecutive breakouts in the same direction.
    """
    channel_window = BAR_SERIES.ordered.rowsBetween(-length, -1)
    close = col("close")
    row_number = col("_number")
    direction = when(close > col("channel_high"), "up").when(
        close < col("channel_low"), "down"
    )
    streak = (
        row_number - F.max(when(col("_turned"), row_number)).over(BAR_SERIES.so_far) + 1
    )
    return (
        drop_incomplete_bars(bars)
        .withColumns(
            {
                "channel_high": F.max("high").over(channel_window),
                "channel_low": F.min("low").over(channel_window),
                "_number": F.row_number().over(BAR_SERIES.ordered),
            }
        )
        .withColumn("direction", direction)
        .where((row_number > length) & isnotnull("direction"))
        .withColumns(
            {
                "_number": F.row_number().over(BAR_SERIES.ordered),
                "_turned": BAR_SERIES.changes("direction"),
            }
        )
        .select(
            *BAR_KEY,
            "direction",
            close,
            "channel_high",
            "channel_low",
            streak.alias("streak"),
        )
    )


def divergences(
    bars: DataFrame, reach: int, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find bearish (higher peak, lower long-period CCI) and bullish (lower trough, higher CCI) divergences.

    A peak is a bar whose high exceeds the highs of the ``reach`` bars on each side. Troughs are detected as
    peaks of the negated lows.
    """

    def detect_swing_point(kind: str, price_column: str, sign: int) -> Column:
        neighbours = [
            sign * BAR_SERIES.next(price_column, offset)
            for offset in range(-reach, reach + 1)
            if offset
        ]
        signed_price = sign * col(price_column)
        is_peak = (
            neighbours[0].isNotNull()
            & neighbours[-1].isNotNull()
            & (signed_price > greatest(*neighbours))
        )
        swing_point = struct(
            lit(kind).alias("kind"),
            lit(sign).alias("_sign"),
            signed_price.alias("_height"),
        )
        return when(is_peak, swing_point)

    swing_series = BAR_SERIES.within("kind")
    lag_columns = {
        "previous_time": "date_time",
        "previous_cci9": "cci9",
        "_previous_height": "_height",
    }
    cci_divergence = col("_sign") * (col("previous_cci9") - col("cci9"))
    return (
        add_stored_cci(drop_incomplete_bars(bars), periods)
        .withColumn(
            "_turns",
            array(
                detect_swing_point("bearish", "high", 1),
                detect_swing_point("bullish", "low", -1),
            ),
        )
        .select(*BAR_KEY, "cci9", inline("_turns"))
        .where(isnotnull("kind"))
        .withColumns(
            {
                name: swing_series.previous(source)
                for name, source in lag_columns.items()
            }
        )
        .where(
            (col("_height") > col("_previous_height"))
            & (cci_divergence > 10**-INDICATOR_DECIMALS)
        )
        .select(*BAR_KEY, "kind", "cci9", "previous_time", "previous_cci9")
    )


def forward_returns(
    bars: DataFrame, horizons: Sequence[int], periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Summarize forward returns over each horizon, in bars, after overbought, oversold and neutral readings."""
    return_columns = {
        f"gain{n}": BAR_SERIES.next("close", n) / col("close") - 1 for n in horizons
    }
    zone_name = coalesce(rounded_stochastic_zone("slowd"), lit("neutral"))
    readings = stage(
        add_stochastic(
            BAR_SERIES.deal(filter_positive_bars(bars)).withColumns(return_columns),
            periods,
            BAR_SERIES.in_place,
        )
        .where(isnotnull("slowd"))
        .select("timeframe", zone_name.alias("zone_name"), *return_columns)
    )
    returns_by_horizon = array(
        *[
            struct(lit(n).alias("horizon"), col(f"gain{n}").alias("gain"))
            for n in horizons
        ]
    )
    returns = readings.select(
        "timeframe", "zone_name", inline(returns_by_horizon)
    ).where(isnotnull("gain"))
    keys = ["timeframe", "zone_name", "horizon"]
    aggregates = {
        "bar_count": MergeableAggregate.count(),
        "rises": MergeableAggregate.count(col("gain") > 0),
        "_sum": MergeableAggregate.sum("gain"),
    }
    averages = (col("_sum") / col("bar_count")).alias("mean_gain"), col("median").alias(
        "median_gain"
    )
    return median_by(returns, keys, "gain", aggregates).select(
        *keys, "bar_count", "rises", *averages
    )


def touch_outcomes(
    indicators: DataFrame,
    ticks: DataFrame,
    up_factor: float,
    down_factor: float,
    horizon: timedelta,
) -> DataFrame:
    """Label each overbought or oversold reading with the first price barrier touched within ``horizon`` of its write.

    The barriers are the entry price multiplied by ``up_factor`` and ``down_factor``.
    """
    signals = indicators.select(
        *BAR_KEY,
        stochastic_zone("slowd").alias("zone_name"),
        col("updated_at").alias("start"),
    ).dropna()
    first_touches = find_first_touches(
        signals.select("symbol", "start").distinct(),
        ticks,
        up_factor,
        down_factor,
        horizon,
    )
    hit_upper_barrier = col("touch_price") >= col("entry_price") * up_factor
    outcome = (
        when(hit_upper_barrier, "up")
        .when(~hit_upper_barrier, "down")
        .otherwise("none")
        .alias("outcome")
    )
    joined = signals.join(first_touches, ["symbol", "start"])
    return joined.select(
        *BAR_KEY, "zone_name", "entry_price", outcome, "touch_ts", "touch_price"
    )
