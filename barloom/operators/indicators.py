"""The stochastic oscillator and the commodity channel index (CCI)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barloom.functions.formulas import commodity_channel_index, fast_k, typical_price
from barloom.functions.numbers import finite_or_null
from barloom.functions.times import as_utc
from barloom.operators.rolling import (
    TrailingWindows,
    add_deviation,
    add_rolling_deviation,
    add_lag_columns,
)
from barloom.operators.segments import Segments, drop_padding_rows
from barloom.operators.series import BAR_SERIES, POSITION, Series
from barloom.operators.smoothing import add_ema, add_segmented_ema
from barloom.settings import BAR_KEY, INDICATORS, DEFAULT_PERIODS, Periods


def add_fast_k(
    bars: DataFrame,
    k_period: int = DEFAULT_PERIODS.k_period,
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Add ``highest_high``, ``lowest_low`` and Fast %K (``fastk``) over the last ``k_period`` bars."""
    highs, lows = _high_low_windows([k_period], series)
    extrema = {"highest_high": highs.max(k_period), "lowest_low": lows.min(k_period)}
    extrema_df = (
        add_lag_columns(series.deal(bars), [highs, lows])
        .withColumns(extrema)
        .drop(*highs.lags, *lows.lags)
    )
    return extrema_df.withColumn("fastk", fast_k("close", *extrema))


def add_fast_ks(
    bars: DataFrame, k_periods: Collection[int], series: Series = BAR_SERIES
) -> DataFrame:
    """Add ``fastk<n>`` for several periods in one pass."""
    highs, lows = _high_low_windows(k_periods, series)
    extrema = {f"_highest{n}": highs.max(n) for n in k_periods} | {
        f"_lowest{n}": lows.min(n) for n in k_periods
    }
    fast_k_cols = [
        fast_k("close", f"_highest{n}", f"_lowest{n}").alias(f"fastk{n}")
        for n in k_periods
    ]
    return (
        add_lag_columns(bars, [highs, lows])
        .withColumns(extrema)
        .select(*bars.columns, *fast_k_cols)
    )


def add_stochastic(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, series: Series = BAR_SERIES
) -> DataFrame:
    """Add the columns from :func:`add_fast_k`, plus ``fastd`` and ``slowd``.

    The textbook definition uses two simple moving averages. Here, Fast %D equals Fast %K, and Slow %D is
    its exponential moving average.
    """
    numbered_df = series.with_position(series.deal(bars))
    fast_df = add_fast_k(numbered_df, periods.k_period, series.in_place).withColumn(
        "fastd", col("fastk")
    )
    return add_ema(fast_df, "fastd", {"slowd": periods.d_period}, series.in_place).drop(
        POSITION
    )


def add_cci(
    bars: DataFrame, lengths: Collection[int], series: Series = BAR_SERIES
) -> DataFrame:
    """Add ``typical_price``, plus ``sma<n>``, ``mad<n>`` and ``cci<n>`` for each window length."""
    typical_price_df = bars.withColumn("typical_price", typical_price())
    cci_cols = {
        f"cci{n}": commodity_channel_index("typical_price", f"sma{n}", f"mad{n}")
        for n in lengths
    }
    return add_rolling_deviation(
        typical_price_df, "typical_price", lengths, series
    ).withColumns(cci_cols)


def add_stored_cci(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, series: Series = BAR_SERIES
) -> DataFrame:
    """Add the short and long CCI, named ``cci3`` and ``cci9`` regardless of the configured periods."""
    deviation_df = add_rolling_deviation(
        bars, typical_price(), [periods.cci_short, periods.cci_long], series
    )
    return deviation_df.withColumns(
        _stored_cci_columns(typical_price(), periods)
    ).select(*bars.columns, "cci3", "cci9")


def add_cci_from_window_columns(
    df: DataFrame, price_cols: Sequence[str], periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Add ``cci3`` and ``cci9`` from the window of typical prices in ``price_cols``, ordered newest first."""
    windows = {n: price_cols[:n] for n in (periods.cci_short, periods.cci_long)}
    return add_deviation(df, windows).withColumns(
        _stored_cci_columns(price_cols[0], periods)
    )


def add_indicators(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, series: Series = BAR_SERIES
) -> DataFrame:
    """Add Slow %D and the short and long CCI under their stored column names, with one shuffle by series."""
    unsmoothed_df = _add_window_indicators(series.deal(bars), periods, series)
    smoothed_df = add_ema(
        unsmoothed_df, "_fastk", {"slowd": periods.d_period}, series.in_place
    )
    return smoothed_df.select(*bars.columns, *INDICATORS)


def resume_indicators(
    bars: DataFrame,
    seed: Column,
    periods: Periods = DEFAULT_PERIODS,
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Incrementally compute the :func:`add_indicators` columns and ``fastk`` from a seed bar with a known Slow %D.

    Args:
        seed: struct of the seed bar's ``date_time`` and ``slowd``, or null if the full series is provided. The bar
            must have a Fast %K and be in ``bars`` along with its full window. Only later bars get valid indicators.
    """
    bar_time = col("date_time")
    ema_input = when(bar_time == seed["date_time"], seed["slowd"])
    ema_input = ema_input.when(
        seed.isNull() | (bar_time > seed["date_time"]), col("_fastk")
    )
    unsmoothed_df = _add_window_indicators(bars, periods, series).withColumn(
        "_seeded", ema_input
    )
    smoothed_df = add_ema(
        unsmoothed_df, "_seeded", {"slowd": periods.d_period}, series.in_place
    )
    return smoothed_df.select(*bars.columns, col("_fastk").alias("fastk"), *INDICATORS)


def add_segmented_indicators(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, series: Series = BAR_SERIES
) -> DataFrame:
    """Like :func:`add_indicators`, but for series that may be too long for one task, such as minute bars.

    ``bars`` is read several times; stage it first if it is expensive to compute.
    """
    segments = Segments.of(bars, series)
    padded_df = segments.overlapping(bars, before=periods.longest_window - 1)
    unsmoothed_df = drop_padding_rows(
        _add_window_indicators(padded_df, periods, segments.pieces)
    ).drop(POSITION)
    return add_segmented_ema(
        unsmoothed_df, "_fastk", {"slowd": periods.d_period}, segments
    ).select(*bars.columns, *INDICATORS)


def nullify_flat_window_cci(
    df: DataFrame, periods: Periods = DEFAULT_PERIODS, tolerance: float = 1e-12
) -> DataFrame:
    """Set each CCI to null where the typical prices in its window are constant within a relative ``tolerance``.

    CCI is scale-invariant, so it would otherwise amplify numerical noise in derived quotes into a full-scale value.
    """

    def null_if_flat(name: str, length: int) -> Column:
        highest, lowest = (
            agg_fn(typical_price()).over(BAR_SERIES.trailing(length))
            for agg_fn in (F.max, F.min)
        )
        return when(highest - lowest > tolerance * F.abs(highest), col(name))

    lengths = {"cci3": periods.cci_short, "cci9": periods.cci_long}
    return df.withColumns(
        {name: null_if_flat(name, length) for name, length in lengths.items()}
    )


def to_indicator_rows(df: DataFrame, updated_at: datetime | None = None) -> DataFrame:
    """Project to the indicator table schema, with one ``updated_at`` timestamp for the whole run (now by default)."""
    return df.select(*BAR_KEY, *INDICATORS, lit(as_utc(updated_at)).alias("updated_at"))


def nullify_non_finite_indicators(df: DataFrame) -> DataFrame:
    """Replace stored NaN and infinite indicator values with nulls."""
    return df.withColumns({name: finite_or_null(name) for name in INDICATORS})


def join_stored_indicators(bars: DataFrame, stored_indicators: DataFrame) -> DataFrame:
    """Left join bars to their stored indicators. Missing and non-finite values become null."""
    return bars.join(nullify_non_finite_indicators(stored_indicators), BAR_KEY, "left")


def _add_window_indicators(
    bars: DataFrame, periods: Periods, series: Series
) -> DataFrame:
    """Add ``POSITION``, ``_fastk`` and both CCI columns in a single trailing-window pass."""
    highs, lows = _high_low_windows([periods.k_period], series)
    typical_prices = TrailingWindows(
        "typical", typical_price(), [periods.cci_short, periods.cci_long], series
    )
    lagged_df = series.with_position(
        add_lag_columns(bars, [highs, lows, typical_prices])
    )
    indicator_cols = {
        "_fastk": fast_k(
            "close", highs.max(periods.k_period), lows.min(periods.k_period)
        ),
        **_stored_cci_columns(typical_prices.lags[0], periods),
    }
    return (
        typical_prices.add_deviation(lagged_df)
        .withColumns(indicator_cols)
        .select(*bars.columns, POSITION, *indicator_cols)
    )


def _high_low_windows(
    lengths: Collection[int], series: Series
) -> tuple[TrailingWindows, TrailingWindows]:
    return TrailingWindows("high", "high", lengths, series), TrailingWindows(
        "low", "low", lengths, series
    )


def _stored_cci_columns(price: Column | str, periods: Periods) -> dict[str, Column]:
    lengths = {"cci3": periods.cci_short, "cci9": periods.cci_long}
    return {
        name: commodity_channel_index(price, f"sma{n}", f"mad{n}")
        for name, n in lengths.items()
    }
