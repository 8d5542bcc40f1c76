"""Training examples: point-in-time features for each bar, with labels from the next bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.operators.bars import filter_positive_bars
from barloom.operators.indicators import add_indicators
from barloom.operators.series import SYMBOL_BARS
from barloom.settings import INDICATORS, DEFAULT_PERIODS, Periods


def add_next_bar(bars: DataFrame) -> DataFrame:
    """Add the time of the symbol's next bar, the close-to-close return (``gain``), and whether the close ``rose``."""
    with_next = bars.withColumns(
        {"next_time": SYMBOL_BARS.next("date_time"), "_next": SYMBOL_BARS.next("close")}
    )
    label_cols = {
        "gain": col("_next") / col("close") - 1,
        "rose": col("_next") > col("close"),
    }
    return with_next.withColumns(label_cols).drop("_next")


def build_indicator_examples(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the bars that have positive prices, all three indicators and a next bar. Expects a single timeframe."""
    labelled = add_next_bar(SYMBOL_BARS.deal(filter_positive_bars(bars)))
    return add_indicators(labelled, periods, SYMBOL_BARS.in_place).dropna(
        subset=[*INDICATORS, "gain"]
    )
