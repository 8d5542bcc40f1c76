"""Filters that prune state reads to the rows a micro-batch can affect."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import batched
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    xxhash64,
)

from barloom.functions.times import DAY, bucket_number, shift_timestamp
from barloom.settings import SERIES_KEY
from barloom.sources.versioned_table import RowFilter

# Number of hash buckets for symbols, which caps the broadcast at about 30 MB for any batch.
_SLOTS = 2**20
# Maximum number of day ranges in the scan predicate. Above this, ranges are merged across the shortest gaps.
_DAY_RANGES = 32
# Maximum number of symbols in the scan predicate. Above this, all pages are read.
_MAX_FILTER_SYMBOLS = 256
# For longer IN lists, Parquet pushdown prunes only by the list's min and max values.
_SYMBOLS_PER_LIST = 10


@dataclass(frozen=True)
class BatchPruningFilter:
    """The symbols affected by a batch, and the affected days for each symbol.

    The days are pushed down as a predicate so Parquet can skip pages, and other symbols are filtered out right after
    the scan. A very late message therefore adds only its own symbol's rows to the shuffle.
    The filters may return a few false positives, but never drop an affected row.
    """

    symbols: DataFrame
    days: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, time_col: Column | str, back: timedelta = timedelta(0)
    ) -> BatchPruningFilter:
        """Build a filter covering each row's ``time_col`` and the lookback interval ``back`` before it."""
        affected_days = sequence(
            bucket_number(shift_timestamp(time_col, -back), DAY),
            bucket_number(time_col, DAY),
        )
        symbol_days = df.select(
            _slot().alias("_slot"), explode(affected_days).alias("_day")
        )
        summary = (
            symbol_days.groupingSets([["_slot"], ["_day"]], "_slot", "_day")
            .agg(
                F.min("_day").alias("_first"),
                bit_or(_day_bit(col("_day"))).alias("_bits"),
            )
            .toArrow()
        )
        symbols = df.sparkSession.createDataFrame(
            summary.drop_columns("_day").drop_null()
        )
        return cls(broadcast(symbols), np.sort(summary["_day"].drop_null().to_numpy()))

    def same_days(self, time_col: str) -> RowFilter:
        """Return a filter for rows whose ``time_col`` falls on an affected day for their symbol."""
        day = bucket_number(time_col, DAY)
        ranges = [
            (col(time_col) >= _start(start)) & (col(time_col) < _start(end))
            for start, end in self._ranges()
        ]
        is_affected_day = (day >= col("_first")) & (
            col("_bits").bitwiseAND(_day_bit(day)) != 0
        )
        return self._selection(reduce(or_, ranges, lit(False)), is_affected_day)

    def onward(self, time_col: str) -> RowFilter:
        """Return a filter for each affected symbol's rows on or after its first affected day."""
        scan_predicate = (
            col(time_col) >= _start(self.days[0]) if len(self.days) else lit(False)
        )
        return self._selection(
            scan_predicate, bucket_number(time_col, DAY) >= col("_first")
        )

    def _selection(self, scan_predicate: Column, symbol_predicate: Column) -> RowFilter:
        join_condition = (_slot() == col("_slot")) & symbol_predicate
        return lambda state_df: state_df.where(scan_predicate).join(
            self.symbols, join_condition, "left_semi"
        )

    def _ranges(self) -> list[tuple[int, int]]:
        gaps = np.diff(self.days)
        widest_idx = np.sort(np.argsort(-gaps)[: _DAY_RANGES - 1])
        return [
            (run[0], run[-1] + 1)
            for run in np.split(self.days, widest_idx[gaps[widest_idx] > 1] + 1)
            if len(run)
        ]


def build_series_filter(df: DataFrame) -> RowFilter:
    """Return a filter that matches exactly the series present in ``df``.

    For small batches the symbols are also pushed down, so Parquet can skip most of a table clustered by symbol.
    """
    series_keys = df.select(*SERIES_KEY).distinct()
    symbols = [
        row.symbol
        for row in df.select("symbol").distinct().take(_MAX_FILTER_SYMBOLS + 1)
    ]
    in_predicates = (
        col("symbol").isin(*chunk) for chunk in batched(symbols, _SYMBOLS_PER_LIST)
    )
    scan_predicate = (
        reduce(or_, in_predicates, lit(False))
        if len(symbols) <= _MAX_FILTER_SYMBOLS
        else lit(True)
    )
    return lambda state_df: state_df.where(scan_predicate).join(
        series_keys, SERIES_KEY, "left_semi"
    )


def _slot() -> Column:
    return pmod(xxhash64("symbol"), lit(_SLOTS))


def _day_bit(day: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(day, lit(64)).cast("int")
    )


def _start(day: int) -> Column:
    return timestamp_seconds(lit(int(day) * (DAY // timedelta(seconds=1))))
