"""Indicator formulas, separate from the window aggregations that supply their inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from barloom.functions.numbers import as_column, finite_or_null

# Standard scaling constant of the commodity channel index (CCI), which puts most values between -100 and 100.
CCI_SCALE = 0.015
# Standard thresholds beyond which Slow %D and the CCI are considered extreme.
OVERBOUGHT, OVERSOLD = 80, 20
CCI_EXTREME = 100
# Computed values are compared at this precision so that floating-point error never triggers a signal.
INDICATOR_DECIMALS = 6


def typical_price(
    high: Column | str = "high",
    low: Column | str = "low",
    close: Column | str = "close",
) -> Column:
    """Return the mean of a bar's high, low and close. No indicator uses the open."""
    return (as_column(high) + as_column(low) + as_column(close)) / 3


def fast_k(close: Column | str, highest: Column | str, lowest: Column | str) -> Column:
    """Return Fast %K, the close's position in the range as an unclamped percentage, or null for a flat range."""
    lowest = as_column(lowest)
    return try_divide(as_column(close) - lowest, as_column(highest) - lowest) * 100


def commodity_channel_index(
    price: Column | str, mean: Column | str, deviation: Column | str
) -> Column:
    """Return the commodity channel index of a price, given its window's mean and mean absolute deviation."""
    return try_divide(
        as_column(price) - as_column(mean), CCI_SCALE * as_column(deviation)
    )


def smoothing_factor(span: Column | int) -> Column:
    """Return alpha, the weight of the latest value in an exponential moving average (EMA) of this span."""
    return 2.0 / (lit(span) + 1.0)


def ema_decay_weight(span: Column | int, gap: Column) -> Column:
    """Return the weight of the previous EMA when a value arrives ``gap`` rows after the last one.

    The previous EMA keeps decaying across missing values, so a value after a gap gets more weight.
    """
    alpha = smoothing_factor(span)
    decay = F.pow(1 - alpha, gap)
    return decay / (decay + alpha)


def ema_step(
    prev_ema: Column, value: Column, span: Column | int, gap: Column
) -> Column:
    """Update an EMA with one row. Either ``prev_ema`` or ``value`` may be null."""
    return coalesce(
        value + ema_decay_weight(span, gap) * (prev_ema - value), value, prev_ema
    )


def stochastic_zone(slowd: Column | str) -> Column:
    """Classify Slow %D as 'overbought' or 'oversold'. Return null if it is neither or is not finite."""
    finite_slowd = finite_or_null(slowd)
    return when(finite_slowd > OVERBOUGHT, "overbought").when(
        finite_slowd < OVERSOLD, "oversold"
    )


def rounded_stochastic_zone(slowd: Column | str) -> Column:
    """Apply :func:`stochastic_zone` after rounding, so floating-point error cannot push a value past a threshold."""
    return stochastic_zone(
        rint(as_column(slowd) * 10**INDICATOR_DECIMALS) / 10**INDICATOR_DECIMALS
    )
