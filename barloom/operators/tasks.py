"""Repartitioning helpers that scale the task count with the input size.

A task buffers its rows once per sort in a chain of windows. A session's shuffle partition count is fixed, so task
memory would grow with the table, and adaptive query execution only coalesces partitions, based on compressed size.
Large inputs are therefore repartitioned by estimated row count. Small inputs use Spark's default partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.barloom.taskRows"

_DEFAULT_TASK_ROWS = 262_144
# Above this limit, tasks grow in size rather than in number.
_MAX_TASKS = 65_536
# Approximate size of a bar, tick or indicator row in compressed Parquet.
_STORED_ROW_BYTES = 16
_UNKNOWN_SIZE = 2**63 - 1


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before Spark coalesces the small ones."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count of the source tables of ``df`` from their stored size, without running a job.

    Only leaf relations are used, since Spark estimates the size of a join as the product of its inputs.
    Relations without size statistics, such as database tables, count as empty.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().endswith("Relation")
    ]
    sizes = [int(table.stats().sizeInBytes()) for table in tables]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE) // _STORED_ROW_BYTES


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows, or ``None`` if Spark's default is already sufficient."""
    task_count = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    default_task_count = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return min(task_count, _MAX_TASKS) if task_count > default_task_count else None


def deal(df: DataFrame, *keys: str, row_count: int | None = None) -> DataFrame:
    """Repartition a large input to bound task size. Windows and aggregations within ``keys`` need no further shuffle.

    Args:
        row_count: the approximate row count, if a better estimate than :func:`estimated_rows` is available.
    """
    task_count = estimate_task_count(
        df.sparkSession, estimated_rows(df) if row_count is None else row_count
    )
    return df.repartition(task_count, *keys) if task_count else df


def shuffle_by(df: DataFrame, *keys: str, row_count: int | None = None) -> DataFrame:
    """Like :func:`deal`, but also repartition small inputs by ``keys``."""
    partitioned = deal(df, *keys, row_count=row_count)
    return df.repartition(*keys) if partitioned is df else partitioned
