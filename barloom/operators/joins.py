"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from barloom.operators.segments import SEQUENCE, Segments, target_segment_rows
from barloom.operators.series import Series
from barloom.operators.totals import MergeableAggregate

BROADCAST_BYTES_SETTING = "spark.barloom.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4_096
_SAMPLES_PER_SALT = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that a job may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a potentially large lookup table with one row per key.

    The lookup table is broadcast if its estimated size is within the limit. Otherwise a shuffle join is
    used, and the hot keys of ``df`` are salted by ``spread_by``, a column that varies within a key.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)

    hot_keys_df = broadcast(_find_hot_keys(df, key))
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    best: Column,
    forward: bool = False,
) -> DataFrame:
    """Add ``match``: the maximum ``best`` among the key's events at or before each row's time, or null.

    Both sides are unioned and sorted, then matched with a running aggregate to avoid a pairwise join.
    Either side may contain duplicates. The result has each row once, with its ``SEQUENCE`` within the key.

    Args:
        row_order: the time column of ``df`` and an integer column that breaks ties.
        event_order: the corresponding columns of ``events``.
        best: the value to match, usually a struct that starts with the columns to rank by.
        forward: take the minimum ``best`` among the events at or after the row's time instead.
    """

    def build_sort_columns(order: tuple[str, str], side: int) -> dict[str, Column]:
        return {"_time": col(order[0]), "_side": lit(side), "_id": col(order[1])}

    row_columns = build_sort_columns(row_order, 0)
    event_columns = {
        **build_sort_columns(event_order, 1 if forward else -1),
        "_event": best,
    }
    candidates_df = events.withColumns(event_columns).select(*keys, *event_columns)
    # Drop the original sort columns so that their values are shuffled only once.
    merged_df = (
        df.withColumns(row_columns)
        .drop(*row_order)
        .unionByName(candidates_df, allowMissingColumns=True)
    )
    segments = Segments.of(merged_df, Series(keys, list(row_columns)), copies=True)
    if forward:
        matched_df = segments.running(
            merged_df,
            to_come={"match": MergeableAggregate.min("_event")},
            contributing=candidates_df,
        )
    else:
        matched_df = segments.running(
            merged_df,
            so_far={"match": MergeableAggregate.max("_event")},
            contributing=candidates_df,
        )
    result_df = matched_df.where(col("_side") == 0).withColumnsRenamed(
        dict(zip(["_time", "_id"], row_order))
    )
    return result_df.select(*df.columns, SEQUENCE, "match")


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hot keys and their salt counts, materialized so that both join sides see the same list."""
    fraction = min(1.0, _SAMPLES_PER_SALT / target_segment_rows(df.sparkSession))
    num_salts = least(ceil(count("*") / _SAMPLES_PER_SALT), lit(_MAX_SALTS))
    salt_counts_df = (
        df.select(key)
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(num_salts.alias("_salts"))
    )
    hot_keys_df = (
        salt_counts_df.where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    return df.sparkSession.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)
