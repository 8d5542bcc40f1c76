"""Cross-instrument analysis: correlation, similarity and currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from barloom.operators.bars import drop_incomplete_bars, filter_positive_bars
from barloom.operators.correlation import (
    correlate_within_sectors,
    build_sector_correlation_graph,
)
from barloom.operators.graph import connected_components
from barloom.operators.history import get_latest_rows
from barloom.operators.indicators import add_fast_k
from barloom.operators.joins import lookup_join
from barloom.operators.neighbours import nearest_neighbours
from barloom.operators.series import SYMBOL_BARS
from barloom.storage import stage


def stochastic_correlations(
    bars: DataFrame, instruments: DataFrame, min_shared: int
) -> DataFrame:
    """Compute pairwise Fast %K correlations within each sector. ``bars`` must contain a single timeframe."""
    return correlate_within_sectors(
        add_fast_k(drop_incomplete_bars(bars), series=SYMBOL_BARS),
        "fastk",
        instruments,
        min_shared,
    )


def find_comovement_groups(
    bars: DataFrame, instruments: DataFrame, min_shared: int, min_correlation: float
) -> DataFrame:
    """Group instruments by the connected components of their sector's return correlation graph."""
    returns = filter_positive_bars(bars, ["open", "close"]).withColumn(
        "move", col("close") / col("open") - 1
    )
    edges = stage(
        build_sector_correlation_graph(
            returns, "move", instruments, min_shared, min_correlation
        )
    )

    non_root_members = connected_components(edges.select("symbol", "peer")).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = non_root_members.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        instruments.join(
            edges.groupBy("symbol").agg(F.sum("links").alias("links")), "symbol", "left"
        )
        .join(non_root_members, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .select("symbol", "group_symbol", "group_size", "links")
        .fillna({"group_size": 1, "links": 0})
    )


def find_similar_series(bars: DataFrame, shape_length: int, count: int) -> DataFrame:
    """Find each instrument's ``count`` nearest neighbours by their latest ``shape_length`` Fast %K values."""
    readings = add_fast_k(drop_incomplete_bars(bars), series=SYMBOL_BARS).where(
        isnotnull("fastk")
    )
    vector = sort_array(collect_list(struct("date_time", "fastk")))["fastk"]
    vectors = (
        get_latest_rows(readings, shape_length, SYMBOL_BARS)
        .groupBy("symbol")
        .agg(vector.alias("shape"))
    )
    return nearest_neighbours(vectors.where(size("shape") == shape_length), count)


def final_currency_prices(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Multiply each instrument's latest close by the latest closes along its chain of currency pairs, to any depth.

    Uses pointer jumping, so the resolved path length doubles with each iteration. Each iteration resolves at
    least one terminating chain if any remain, so the chains left once progress stops lead into cycles.
    """
    latest_prices = (
        filter_positive_bars(bars, ["close"])
        .groupBy("symbol")
        .agg(max_by("close", "date_time").alias("final_price"))
    )
    chains = instruments.join(latest_prices, "symbol", "left").select(
        "symbol",
        when(isnull("fx_symbol"), "ok").alias("status"),
        col("symbol").alias("end_symbol"),
        lit(0).alias("hops"),
        "final_price",
        "fx_symbol",
    )
    previous_unresolved_count = None
    while True:
        chains = stage(chains)
        unresolved_count = chains.where(isnull("status")).count()
        if unresolved_count in (0, previous_unresolved_count):
            break
        chains = _extend_chains(chains)
        previous_unresolved_count = unresolved_count

    is_complete = col("status") == "ok"
    result_columns = [
        when(is_complete, col(name)).alias(name)
        for name in ("end_symbol", "hops", "final_price")
    ]
    return chains.select(
        "symbol", coalesce("status", lit("loop")).alias("status"), *result_columns
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        col("symbol").alias("fx_symbol"), struct(*chains.columns).alias("next")
    )
    extended = lookup_join(
        chains.where(isnull("status")), successors, "fx_symbol", spread_by="symbol"
    ).select(
        "symbol",
        when(isnull("next"), "broken").otherwise(col("next.status")).alias("status"),
        "next.end_symbol",
        (col("hops") + 1 + col("next.hops")).alias("hops"),
        (col("final_price") * col("next.final_price")).alias("final_price"),
        "next.fx_symbol",
    )
    return chains.where(isnotnull("status")).unionByName(extended)
