"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median

from barloom.functions.numbers import floor_divide
from barloom.operators.segments import SEGMENT, Segments
from barloom.operators.series import Series
from barloom.operators.totals import MergeableAggregate, aggregate_by
from barloom.storage import stage


def median_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the exact ``median`` of ``value``, which must not be null.

    Spark's built-in median collects a group's distinct values in one buffer, so it is used only when no group
    has many. Otherwise the values are counted per segment, and only the segments containing the median are sorted.
    ``df`` is read several times; stage it first if it is expensive to compute.
    """
    segments = Segments.of(df, Series(keys, [value]))
    if not segments.is_cut:
        agg_columns = [agg.aggregate.alias(name) for name, agg in aggregates.items()]
        return df.groupBy(*keys).agg(*agg_columns, median(value).alias("median"))

    count = col("_count")
    running_count = col("_through")
    group_size = col("_size")
    contains_median = (running_count >= floor_divide(group_size + 1, 2)) & (
        running_count - count <= floor_divide(group_size, 2)
    )
    segmented_df = segments.assign(df)
    segment_keys = [*keys, SEGMENT]
    across_segments = segments.across
    # Staging gives the join planner a known size, so the other segments' values are never shuffled.
    median_segments_df = stage(
        aggregate_by(
            segmented_df,
            segment_keys,
            {**aggregates, "_count": MergeableAggregate.count()},
        )
        .withColumns(
            {
                name: agg.merge(name).over(across_segments.whole)
                for name, agg in aggregates.items()
            }
        )
        .withColumns(
            {
                "_through": F.sum(count).over(across_segments.so_far),
                "_size": F.sum(count).over(across_segments.whole),
            }
        )
        .where(contains_median)
        .select(
            *segment_keys,
            *aggregates,
            group_size,
            (running_count - count).alias("_before"),
        )
    )
    return (
        segmented_df.select(*segment_keys, value)
        .join(median_segments_df, segment_keys)
        .groupBy(*median_segments_df.columns, value)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_through", col("_before") + F.sum(count).over(segments.pieces.so_far)
        )
        .where(contains_median)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in aggregates],
            avg(value).alias("median"),
        )
    )
