"""Exact ranks in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from barloom.operators.series import Series
from barloom.storage import stage


def add_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the zero-based row number within each group by ascending ``order_by``, and ``group_size``.

    A ranking window would sort each group in one task. Range partitioning spreads a large group over many tasks
    instead, and only its per-partition row counts are summed in one. Null keys form a group, null values sort first,
    and ties are broken arbitrarily. If ``keys`` is empty, all rows form one group.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Partition boundaries are sampled, so the counts and the rows must be read from the same materialized result.
    partitioned_df = stage(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*keys) if keys else isnull("_range")
    )

    across_partitions = Series(["_group"], ["_range"])
    count = col("_count")
    counts_df = partitioned_df.groupBy("_group", "_range").agg(
        F.count("*").alias("_count"), F.min("_serial").alias("_first")
    )
    offsets_df = counts_df.select(
        "_group",
        "_range",
        (F.sum(count).over(across_partitions.so_far) - count - col("_first")).alias(
            "_shift"
        ),
        F.sum(count).over(across_partitions.whole).alias("group_size"),
    )
    position = (col("_serial") + col("_shift")).alias("place")
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, position, "group_size"
    )
