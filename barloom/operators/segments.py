"""Skew-resistant window operations on series that are too large for a single task.

One instrument can account for a third of all ticks, and a window over it would run on a single core. This
module samples rows to detect long series and splits each one into segments at every Nth sampled sort key,
or *mark*. Windows then run per segment, with context from other segments supplied as carried-over
aggregates or padding rows. The sample only affects load balancing: any marks give the same result.

Partitioning by calendar period would need no sample, but a burst of quotes would still land in one task.
``repartitionByRange`` resamples its bounds for each branch of a plan, so aggregates and rows would not align.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barloom.operators.series import Series
from barloom.operators.tasks import deal
from barloom.operators.totals import (
    MergeableAggregate,
    merge_previous_aggregates,
    aggregate_by,
)

SEGMENT_ROWS_SETTING = "spark.barloom.segmentRows"
SEGMENT = "_segment"
SEQUENCE = "_sequence"

_OWNED = "_owned"
_DEFAULT_SEGMENT_ROWS = 65_536
_MARKS_PER_SEGMENT = 32
# Caps the collected and broadcast sample at about 40 MB. Beyond this limit, segments grow in size
# rather than in number, and each holds about 1/28,000 of the long series' rows.
_MAX_MARKS = 1_000_000
# A row that is sampled this many times has enough duplicates to skew the task that receives them.
_CROWD_DRAWS = 4


def target_segment_rows(spark: SparkSession) -> int:
    """Return the target number of rows that a task should receive for one key."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(_DEFAULT_SEGMENT_ROWS)))


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for a table's long series, reusable for any table with the same keys and sort order.

    Attributes:
        marked: the partition keys and sort order used to sample the marks.
        series: the partition keys and sort order for windows. Those of ``marked`` are a prefix of them.
        size: the target number of rows per segment.
        copies: whether rows that tie in the sort order are duplicates and should be deduplicated.
        crowded: whether the sample shows heavy skew on a single sort key value.
        row_count: the number of input rows to the windows, estimated from the sample.
        marks: the sampled sort keys of each long series, in order, or ``None`` if no series is long.
    """

    marked: Series
    series: Series
    size: int
    copies: bool = False
    crowded: bool = False
    row_count: int = 0
    marks: DataFrame | None = None
    most_marks: int = 0
    key_hashes: Sequence[int] = ()

    @classmethod
    def of(cls, rows: DataFrame, series: Series, *, copies: bool = False) -> Segments:
        """Eagerly sample ``rows`` and collect the marks, so that retried tasks see the same boundaries.

        With ``copies``, the methods below deduplicate rows and add a ``SEQUENCE`` that increases within each
        series. The window's sort makes duplicates adjacent, so no extra shuffle is needed. Duplicates are
        removed up front only when there are enough of them to overload one task.
        """
        size = target_segment_rows(rows.sparkSession)
        stride = min(size, _MARKS_PER_SEGMENT)
        sample = (
            rows.select(*series.keys, *series.order)
            .sample(stride / size, seed=0)
            .persist()
        )
        try:
            sort_key_counts = sample.groupBy(*sample.columns).count()
            series_stats = sort_key_counts.groupBy(*series.keys).agg(
                count("*").alias("_places"),
                F.max("count").alias("_draws"),
                F.sum("count").alias("_sampled"),
            )
            is_long = col("_places") >= stride
            long_key_count = F.sum(when(is_long, col("_places")))
            num_keys, max_ties, num_sampled = series_stats.agg(
                long_key_count, F.max("_draws"), F.sum("_sampled")
            ).first()
            is_skewed = (max_ties or 0) >= _CROWD_DRAWS
            row_count = (num_sampled or 0) * size // stride
            segments = cls(series, series, size, copies, is_skewed, row_count)
            if not num_keys:
                return segments
            candidates = sort_key_counts.join(
                series_stats.where(is_long), list(series.keys)
            )
            boundaries = _collect_boundaries(
                candidates, series, _MAX_MARKS / num_keys, stride
            )
        finally:
            sample.unpersist()
        if not boundaries.num_rows:
            return segments
        return replace(
            segments,
            marks=broadcast(
                rows.sparkSession.createDataFrame(boundaries.drop_columns("_hash"))
            ),
            most_marks=max(map(len, boundaries["_marks"])),
            key_hashes=boundaries["_hash"].to_pylist(),
        )

    @property
    def is_cut(self) -> bool:
        return self.marks is not None

    @property
    def most_segments(self) -> int:
        """The number of segments in the longest series."""
        return self.most_marks // self._stride + 1

    @property
    def pieces(self) -> Series:
        """The series for windows over rows that have been assigned a ``SEGMENT``."""
        return (self.series.within(SEGMENT) if self.is_cut else self.series).in_place

    @property
    def across(self) -> Series:
        """The series for windows over a table with one row per segment."""
        return Series(self.series.keys, [SEGMENT])

    def within(self, *keys: str) -> Segments:
        """Return the same boundaries, with windows additionally partitioned by ``keys``."""
        return replace(self, series=self.series.within(*keys))

    def times(self, factor: int) -> Segments:
        """Return the same boundaries, with the estimated row count scaled by ``factor``."""
        return replace(self, row_count=self.row_count * factor)

    def long_series(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the series that are split. Unlike a join, this filter is pushed down to the scan."""
        return rows.where(self._is_long)

    def short_series(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the unsplit series, each of which is a single segment."""
        return rows.where(~self._is_long)

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys``, or else by :attr:`pieces`, into enough partitions for the estimated row count."""
        return deal(rows, *(keys or self.pieces.keys), row_count=self.row_count)

    def assign(self, rows: DataFrame, *, copies_matter: bool = True) -> DataFrame:
        """Add the zero-based ``SEGMENT`` index if it is missing. Every segment except the last ends with a mark.

        Args:
            copies_matter: set to false to skip deduplication when duplicates cannot affect the result.
        """
        if SEGMENT in rows.columns:
            return rows
        segmented_df = self._place(rows, 0, 0).drop(_OWNED)
        return (
            self._once(self.deal(segmented_df))
            if self.copies and copies_matter
            else segmented_df
        )

    def overlapping(self, rows: DataFrame, before: int, after: int = 0) -> DataFrame:
        """Add ``SEGMENT`` and pad each segment with preceding and following rows.

        Run windows over :attr:`pieces` with frames no wider than ``before`` and ``after``, then call
        :func:`drop_padding_rows`. Every mark must be present in ``rows``: the padding spans that many
        marks, and therefore at least that many rows.
        """
        return self._once(self.deal(self._place(rows, before, after)))

    def for_windows(self, rows: DataFrame) -> DataFrame:
        """Assign segments as in :meth:`assign`, and repartition for windows over :attr:`pieces`."""
        return (
            rows
            if SEGMENT in rows.columns
            else self.overlapping(rows, before=0).drop(_OWNED)
        )

    def running(
        self,
        rows: DataFrame,
        so_far: Mapping[str, MergeableAggregate] | None = None,
        to_come: Mapping[str, MergeableAggregate] | None = None,
        contributing: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``SEGMENT`` and running aggregates, each of which includes the current row and its ties.

        Args:
            so_far: aggregates from the start of the series to the current row, keyed by output column.
            to_come: aggregates from the current row to the end of the series.
            contributing: the subset of ``rows`` that affects the aggregates, to avoid reading the rest twice.
        """
        so_far, to_come = so_far or {}, to_come or {}
        aggregates = {**so_far, **to_come}

        def orient_series(series: Series, name: str) -> Series:
            return series.backwards if name in to_come else series

        partial_df = self.for_windows(rows).withColumns(
            {
                name: agg.aggregate.over(orient_series(self.pieces, name).ordered)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_cut:
            return partial_df

        segment_keys = list(self.pieces.keys)
        long_series_df = self.long_series(
            rows if contributing is None else contributing
        )
        needs_dedup = not all(agg.ignores_copies for agg in aggregates.values())
        summary_df = aggregate_by(
            self.assign(long_series_df, copies_matter=needs_dedup),
            segment_keys,
            aggregates,
        )
        if contributing is not None:
            segment_ids = expr(
                f"explode(sequence(0, size(_marks) div {self._stride}))"
            ).alias(SEGMENT)
            summary_df = self.marks.select(*self.series.keys, segment_ids).join(
                summary_df, segment_keys, "left"
            )
        carryover_df = summary_df.withColumns(
            {
                name: agg.merge(name).over(orient_series(self.across, name).before)
                for name, agg in aggregates.items()
            }
        )
        return merge_previous_aggregates(
            partial_df, carryover_df, segment_keys, aggregates
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add ``SEGMENT`` and a one-based row number per series. Only duplicates may tie in the sort order."""
        return self.running(rows, {name: MergeableAggregate.count()})

    @property
    def _stride(self) -> int:
        return min(self.size, _MARKS_PER_SEGMENT)

    @property
    def _is_long(self) -> Column:
        if not self.is_cut:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(self.marked.keys)}) IN ({', '.join(map(str, self.key_hashes))})"
        )

    def _place(self, rows: DataFrame, before: int, after: int) -> DataFrame:
        """Emit each row once for its own ``SEGMENT`` and once for every other segment that it pads."""
        if self.copies and self.crowded:
            rows = rows.distinct()
        if not self.is_cut:
            return rows.withColumns({SEGMENT: lit(0).cast("long"), _OWNED: lit(True)})
        stride = self._stride
        segment_ids = f"sequence(greatest(_passed - {after}, 0) div {stride}, (_passed + {before}) div {stride})"
        # Even without padding, the explode prevents downstream filters from being inlined into the binary search.
        return (
            self._count_marks(rows, unit=1 if before or after else stride)
            .withColumn(SEGMENT, expr(f"explode({segment_ids})"))
            .select(
                *rows.columns,
                SEGMENT,
                expr(f"{SEGMENT} = _passed div {stride}").alias(_OWNED),
            )
        )

    def _count_marks(self, rows: DataFrame, unit: int) -> DataFrame:
        """Add ``_passed``, the number of marks that sort before each row, rounded down to a multiple of ``unit``."""
        search_df = rows.join(self.marks, list(self.marked.keys), "left").withColumns(
            {"_place": struct(*self.marked.order), "_passed": lit(0)}
        )
        # Unroll the binary search so that it stays in generated code and never copies the array.
        for bit in reversed(range((self.most_marks // unit).bit_length())):
            step = f"if(get(_marks, _passed + {(unit << bit) - 1}) < _place, _passed + {unit << bit}, _passed)"
            search_df = search_df.withColumn("_passed", expr(step))
        return search_df

    def _once(self, segmented_df: DataFrame) -> DataFrame:
        if not self.copies:
            return segmented_df
        sequence = shiftleft(SEGMENT, 32) + row_number().over(self.pieces.ordered)
        flagged_df = segmented_df.withColumns(
            {SEQUENCE: sequence, "_first": self.pieces.changes(*self.series.order)}
        )
        return flagged_df.where("_first").drop("_first")


def drop_padding_rows(rows: DataFrame) -> DataFrame:
    """Drop the rows that were added to segments as padding."""
    return rows.where(_OWNED).drop(_OWNED)


def _collect_boundaries(
    places: DataFrame, series: Series, fraction: float, min_marks: int
) -> pa.Table:
    """Collect up to ``fraction`` of each series' ``_places`` as sorted marks, omitting series below ``min_marks``."""
    sorted_marks = sort_array(collect_list(struct(*series.order)))
    # Sample slightly below the target fraction so that a series only rarely exceeds its quota.
    grouped_sample = places.sample(min(1.0, 0.9 * fraction), seed=1).groupBy(
        *series.keys
    )
    marks_df = grouped_sample.agg(
        F.slice(sorted_marks, 1, (F.max("_places") * fraction).cast("int")).alias(
            "_marks"
        )
    )
    return (
        marks_df.where(F.size("_marks") >= min_marks)
        .withColumn("_hash", xxhash64(*series.keys))
        .toArrow()
    )
