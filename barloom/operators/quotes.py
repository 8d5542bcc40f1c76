"""Clean the raw tick feed into quotes by removing duplicates and invalid prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.numbers import is_valid_price
from barloom.operators.segments import Segments
from barloom.operators.series import TICK_SERIES

QUOTE_COLUMNS = ["seq", "symbol", "ts", "price"]


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite positive price. Duplicates remain, as they do not affect highs, lows or closes."""
    return ticks.where(is_valid_price("price"))


def deduplicate_quotes(ticks: DataFrame) -> DataFrame:
    """Return the distinct valid ticks, unordered. Each task deduplicates its own partition before the shuffle."""
    return filter_valid_ticks(ticks).select(*QUOTE_COLUMNS).distinct()


def segment_quotes(ticks: DataFrame) -> tuple[DataFrame, Segments]:
    """Return the valid ticks and the segments used to sort them, deduplicate them and split high-volume symbols."""
    valid_df = filter_valid_ticks(ticks).select(*QUOTE_COLUMNS)
    return valid_df, Segments.of(valid_df, TICK_SERIES, copies=True)


def ordered_quotes(ticks: DataFrame) -> DataFrame:
    """Return the distinct valid ticks with a ``SEQUENCE`` that increases within each symbol.

    Consecutive quotes are in the same partition, so a subsequent rollup shuffles only bars.
    """
    valid_df, segments = segment_quotes(ticks)
    return segments.assign(valid_df)
