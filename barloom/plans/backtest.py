"""Backtest of a strategy that buys when Slow %D is oversold and sells when it is overbought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    lit,
    product,
    struct,
)

from barloom.functions.formulas import rounded_stochastic_zone
from barloom.operators.bars import filter_positive_bars
from barloom.operators.indicators import add_stochastic
from barloom.operators.series import BAR_SERIES
from barloom.settings import BAR_KEY, SERIES_KEY, DEFAULT_PERIODS, Periods


def backtest(bars: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Return one row per trade, with its ``gain`` and the series' compounded ``equity`` and ``drawdown`` after it.

    Each series holds at most one position and starts with an equity of 1. Orders are filled at the open of the bar
    after the signal, so the latest bar generates no order. An open trade has a null ``exit_time`` and is marked to
    the last close. Bars without four positive OHLC prices are skipped. Requires a single shuffle by series.
    """
    exit_fill = BAR_SERIES.next("fill")
    trade_columns = {
        "entry_time": col("fill.date_time"),
        "entry_price": col("fill.open"),
        "exit_time": exit_fill["date_time"],
        "exit_price": coalesce(exit_fill["open"], "last_close"),
    }
    peak_equity = greatest(F.max("equity").over(BAR_SERIES.so_far), lit(1.0))
    return (
        _generate_orders(bars, periods)
        .withColumns(trade_columns)
        .where("buys")
        .withColumn("gain", col("exit_price") / col("entry_price") - 1)
        .withColumn("equity", product(1 + col("gain")).over(BAR_SERIES.so_far))
        .select(
            *SERIES_KEY,
            *trade_columns,
            "gain",
            "equity",
            (1 - col("equity") / peak_equity).alias("drawdown"),
        )
    )


def _generate_orders(bars: DataFrame, periods: Periods) -> DataFrame:
    """Return the signals that become orders. Buys and sells alternate, starting with a buy.

    A series has an open position if and only if its latest signal was a buy. A signal therefore becomes an order
    when it differs from the previous one, and no state has to be carried between bars.
    """
    signals = add_stochastic(filter_positive_bars(bars), periods).select(
        *BAR_KEY,
        (rounded_stochastic_zone("slowd") == "oversold").alias("buys"),
        BAR_SERIES.next(struct("date_time", "open")).alias("fill"),
        last("close").over(BAR_SERIES.whole).alias("last_close"),
    )
    was_holding = coalesce(BAR_SERIES.previous("buys"), lit(False))
    fillable = signals.where(isnotnull("buys") & isnotnull("fill"))
    return fillable.withColumn("was_holding", was_holding).where(
        col("buys") != col("was_holding")
    )
