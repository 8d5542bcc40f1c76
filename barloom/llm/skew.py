"""Skew-resistant joins and within-group comparisons, for data in which one key holds a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

# A tile is a pair of blocks from the same bucket. These two columns identify it within the bucket.
TILE_KEYS = ("low_block", "high_block")


def salt(df: DataFrame, *salt_cols: str | Column) -> Column:
    """Return a salt that spreads the rows of each key over as many values as there are shuffle partitions."""
    return pmod(
        xxhash64(*salt_cols),
        lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    aggs: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function, and keep the groups that satisfy ``having``.

    No group has to fit in one task. Every key is salted by ``salt_col``, and a group's aggregates are replicated only
    to the salts that occur in it. A rare key thus costs one copy and a hot key is spread over all tasks, with no
    sampling or broadcast. ``df`` is scanned twice, so it should be cheap to read.
    """
    salted = df.withColumn("_salt", salt(df, salt_col))
    groups = _aggregate_salted_groups(salted, keys, aggs).where(
        lit(True) if having is None else having
    )
    return _join_by_salt(salted, groups, keys, "inner")


def salted_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table with one row per key, salted as in :func:`with_group_totals`."""
    salted = df.withColumn("_salt", salt(df, salt_col))
    return _join_by_salt(
        salted,
        _aggregate_salted_groups(salted, keys, {}).join(lookup, list(keys)),
        keys,
        "left",
    )


def sample_groups(
    df: DataFrame, key: str, item_col: str, value_col: str, num_buckets: int
) -> DataFrame:
    """Hash each group's items into ``num_buckets`` buckets, and return one value and the row ``count`` per bucket."""
    grouped = df.groupBy(
        key, pmod(xxhash64(item_col), lit(num_buckets)).alias("_place")
    )
    return grouped.agg(
        min_by(value_col, item_col).alias(value_col), count("*").alias("count")
    ).drop("_place")


def assign_block(
    item_col: str, group_col: str, total_weight_col: str, block_weight: int
) -> Column:
    """Return an item's block ID, splitting its group into blocks of about ``block_weight`` each."""
    return xxhash64(
        group_col, pmod(F.hash(item_col), ceil(col(total_weight_col) / block_weight))
    )


def deal_into_tiles(
    members: DataFrame,
    bucket_keys: Sequence[str],
    item_col: str,
    block_rows: int,
    settled: Column | None = None,
) -> DataFrame:
    """Replicate each bucket's members into tiles of bounded size, so that every pair is compared in exactly one tile.

    A bucket is split into blocks of about ``block_rows`` members, and each pair of blocks is a tile. Two members are
    compared in a tile if their ``block`` differs, or if the tile pairs a block with itself. Nearly all buckets have
    a single block and a single tile. Members with nothing to compare against are dropped.

    Args:
        settled: flags members that need no comparison with each other. They get separate blocks, numbered last.
    """
    settled = lit(False) if settled is None else settled
    open_blocks = col("_open")
    total_blocks = col("_open") + col("_settled")
    aggs = {
        "_size": count("*"),
        "_open": ceil(count_if(~settled) / block_rows),
        "_settled": ceil(count_if(settled) / block_rows),
    }
    block = when(settled, open_blocks + pmod(F.hash(item_col), "_settled")).otherwise(
        pmod(F.hash(item_col), open_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(settled, open_blocks).otherwise(total_blocks) - 1
    )
    sized = with_group_totals(
        members,
        bucket_keys,
        item_col,
        aggs,
        having=(col("_size") > 1) & (open_blocks > 0),
    )
    replicated = sized.select(
        *members.columns, block.alias("block"), explode(paired_blocks).alias("_other")
    )
    tile_cols = {
        TILE_KEYS[0]: least("block", "_other"),
        TILE_KEYS[1]: greatest("block", "_other"),
    }
    return replicated.withColumns(tile_cols).drop("_other")


def _aggregate_salted_groups(
    salted: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    return salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"), *agg_cols)


def _join_by_salt(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast a side 100x its estimate.
    replicated = groups.withColumn("_salt", explode("_salt")).hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
