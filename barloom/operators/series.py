"""Partition keys, sort order and window specifications for time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lag, lead, row_number

from barloom.operators.tasks import deal, shuffle_partitions, estimate_task_count
from barloom.settings import SERIES_KEY

POSITION = "_position"


@dataclass(frozen=True)
class Series:
    """A window definition that partitions rows by ``keys`` and sorts them by the ``order`` columns.

    A window processes each series in a single task. That suits 6-hour and daily bars, which have
    at most 1,464 rows per series per year regardless of table size. For unbounded series, such as
    ticks and revisions, use :class:`barloom.operators.segments.Segments` instead.

    Attributes:
        needs_dealing: whether an operator should repartition with :meth:`deal` before applying windows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    needs_dealing: bool = True

    def within(self, *keys: str) -> Series:
        """Return a copy with the same ordering and additional partition keys."""
        return replace(self, keys=[*self.keys, *keys])

    @property
    def in_place(self) -> Series:
        """A copy that skips repartitioning, for input that is already partitioned or a small subset of its tables."""
        return replace(self, needs_dealing=False)

    @property
    def backwards(self) -> Series:
        """A copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    @property
    def ordered(self) -> WindowSpec:
        """The window for ranks and lags. Its default frame covers the current row, its ties and all preceding rows."""
        sort_columns = (
            [desc(name) for name in self.order] if self.descending else self.order
        )
        return Window.partitionBy(*self.keys).orderBy(*sort_columns)

    @property
    def sql(self) -> str:
        """The :attr:`ordered` window specification as SQL."""
        sort_columns = [
            f"`{name}` {'DESC' if self.descending else 'ASC'}" for name in self.order
        ]
        return f"PARTITION BY {', '.join(f'`{name}`' for name in self.keys)} ORDER BY {', '.join(sort_columns)}"

    @property
    def whole(self) -> WindowSpec:
        """An unbounded frame over the series. It keeps the ordering to share a sort with the other frames."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def so_far(self) -> WindowSpec:
        """A cumulative frame from the first row of the series to the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def before(self) -> WindowSpec:
        """A frame over all rows preceding the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    def trailing(self, length: int) -> WindowSpec:
        """Return a rolling frame of ``length`` rows ending at the current row."""
        if length < 1:
            raise ValueError(f"a window needs at least one row, not {length}")
        return self.ordered.rowsBetween(1 - length, 0)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the series keys as needed to bound task size. This replaces the first window's shuffle."""
        return deal(df, *self.keys) if self.needs_dealing else df

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add a 1-based row number as ``POSITION``, unless an earlier window has already added it."""
        return (
            df
            if POSITION in df.columns
            else df.withColumn(POSITION, row_number().over(self.ordered))
        )

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row, or null before the start of the series."""
        return lag(column, offset).over(self.ordered)

    def next(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row, or null past the end of the series."""
        return lead(column, offset).over(self.ordered)

    def changes(self, *columns: str) -> Column:
        """Flag rows that start a series or differ from the previous row in any of ``columns`` (null-safe)."""
        differences = [~col(name).eqNullSafe(self.previous(name)) for name in columns]
        return reduce(or_, differences, row_number().over(self.ordered) == 1)


def repartition_for_compute(df: DataFrame, *keys: str, row_count: int = 0) -> DataFrame:
    """Repartition by ``keys`` into all shuffle partitions. Spark's byte-based sizing gives too few for CPU-heavy work.

    Args:
        row_count: the estimated number of rows to sort, used to increase the partition count if needed.
    """
    required_tasks = estimate_task_count(df.sparkSession, row_count) or 0
    return df.repartition(
        max(required_tasks, shuffle_partitions(df.sparkSession)), *keys
    )


BAR_SERIES = Series(SERIES_KEY, ["date_time"])
# A lookback is a small subset of its table, so sizing by the full table would create far too many tasks.
RECENT_BARS = BAR_SERIES.in_place
SYMBOL_BARS = Series(["symbol"], ["date_time"])
TICK_SERIES = Series(["symbol"], ["ts", "seq"])
