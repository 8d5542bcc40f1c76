"""Filters, unions and joins for bar tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.settings import PRICES, SERIES_KEY


def is_complete(columns: Sequence[str] = PRICES) -> Column:
    """Return whether all ``columns`` are non-null and nonzero. Feeds encode missing prices as zero."""
    return reduce(and_, [col(name).isNotNull() & (col(name) != 0) for name in columns])


def drop_incomplete_bars(bars: DataFrame, columns: Sequence[str] = PRICES) -> DataFrame:
    """Drop bars with a null or zero in any of ``columns``. No other validation or repair is applied."""
    return bars.where(is_complete(columns))


def filter_positive_bars(bars: DataFrame, columns: Sequence[str] = PRICES) -> DataFrame:
    """Keep bars where all ``columns`` are positive, so that returns can be computed."""
    return bars.where(reduce(and_, [col(name) > 0 for name in columns]))


def union_series(tables: Iterable[DataFrame]) -> DataFrame:
    """Union normalized bar tables by column name, so that one query plan covers every instrument and timeframe."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def listed_bars(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join bars to the catalog, deduplicated to the lexicographically first ``target_table`` per series."""
    targets_df = catalog.groupBy(*SERIES_KEY).agg(
        F.min("target_table").alias("target_table")
    )
    return bars.join(targets_df, SERIES_KEY)


def add_asset_class(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's ``asset_class``, defaulting to 'unknown'. Expects at most one row per bar."""
    return df.join(
        instruments.select("symbol", "asset_class"), "symbol", "left"
    ).fillna("unknown", ["asset_class"])
