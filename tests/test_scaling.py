"""Tests that the skew-handling operators split hot keys without changing the results."""

from __future__ import annotations

import random
from datetime import timedelta
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from barloom.operators import range_bars as range_bars_module
from barloom.operators import segments as segments_module
from barloom.operators import walks
from barloom.operators.arrivals import build_window_versions
from barloom.operators.correlation import (
    correlate_within_sectors,
    build_sector_correlation_graph,
)
from barloom.operators.graph import connected_components
from barloom.operators.median import median_by
from barloom.operators.price_paths import find_first_hit_indices
from barloom.operators.range_bars import build_range_bars
from barloom.operators.segments import SEGMENT, SEGMENT_ROWS_SETTING, Segments
from barloom.operators.series import TICK_SERIES
from barloom.operators.totals import MergeableAggregate
from barloom.plans.move_bands import sigma_clip_returns
from barloom.plans.relations import final_currency_prices
from barloom.plans.revisions import indicators_as_of_revision
from barloom.plans.tick_indicators import trailing_range
from barloom.queries import get_reference_sql
from barloom.queries.bars import range_bars
from barloom.queries.signals import signal_first_touch
from barloom.queries.ticks import CLIPPED_MOVE_BANDS_SQL
from barloom.settings import BAR_KEY
from tests.builders import (
    START,
    EXAMPLE_PRICES,
    bucket,
    collect_column,
    make_bars,
    make_revisions,
    make_ticks,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def one_instant_crowd(spark):
    """Return three million ticks with the same timestamp, a third of them for one hot symbol."""
    symbol = when(col("id") % 3 == 0, "HOT").otherwise(
        (col("id") % 1_000).cast("string")
    )
    return spark.range(3_000_000).select(
        col("id").alias("seq"), symbol.alias("symbol"), lit(START).alias("ts")
    )


def test_splits_only_hot_keys_into_balanced_ordered_segments(one_instant_crowd):
    segments = Segments.of(one_instant_crowd, TICK_SERIES)
    by_segment = segments.assign(segments.long_series(one_instant_crowd)).groupBy(
        SEGMENT, "symbol"
    )
    _, symbols, sizes, min_seqs, max_seqs = zip(
        *collect_tuples(by_segment.agg(F.count("*"), F.min("seq"), F.max("seq")))
    )
    assert set(symbols) == {"HOT"} and sum(sizes) == 1_000_000
    assert max(sizes) < 2.5 * segments.size
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_seqs, min_seqs[1:])
    )


def test_broadcast_segment_boundaries_are_capped(one_instant_crowd, monkeypatch):
    monkeypatch.setattr(segments_module, "_MAX_MARKS", 100)
    assert 0 < Segments.of(one_instant_crowd, TICK_SERIES).most_marks <= 100


def test_only_heavily_duplicated_keys_are_aggregated_before_sort(one_instant_crowd):
    duplicated_df = one_instant_crowd.withColumn(
        "seq", when(col("symbol") == "HOT", 0).otherwise(col("seq"))
    )
    segments = Segments.of(duplicated_df, TICK_SERIES, copies=True)
    assert (
        segments.crowded
        and not Segments.of(one_instant_crowd, TICK_SERIES, copies=True).crowded
    )
    assert (
        segments.assign(duplicated_df, copies_matter=False)
        .where("symbol = 'HOT'")
        .count()
        == 1
    )


@pytest.mark.parametrize("query", [range_bars, signal_first_touch])
def test_oversized_segment_is_processed_in_chunks(spark, split, monkeypatch, query):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, 150)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(walks, "_BATCHES_PER_STRETCH", 2)
    assert_same_rows(
        query(session, split.folder).toArrow(),
        run_sql(get_reference_sql(query), split.folder),
    )


def test_medians_are_exact_for_odd_even_and_tied_groups(strained):
    rng = np.random.default_rng(0)
    groups = {"odd": rng.normal(size=501), "even": rng.normal(size=500)}
    groups |= {
        "tied": np.r_[rng.normal(size=300), [0] * 400],
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    df = strained.createDataFrame(rows, "name string, x double")
    result = collect_tuples(
        median_by(df, ["name"], "x", {"count": MergeableAggregate.count()})
    )
    assert result == sorted(
        (name, len(values), np.median(values)) for name, values in groups.items()
    )


@given(st.lists(st.integers(1, 12), max_size=70), st.integers(0, 12))
@settings(deadline=None, database=None)
def test_first_hit_search_matches_linear_scan(prices, threshold):
    def linear_scan(start):
        spans = (
            max(prices[start : end + 1]) - min(prices[start : end + 1])
            for end in range(start, len(prices))
        )
        return next(
            (start + offset for offset, span in enumerate(spans) if span >= threshold),
            len(prices),
        )

    starts = np.arange(len(prices) + 1)
    actual = find_first_hit_indices(
        np.array(prices, dtype=float), starts, lambda high, low: high - low >= threshold
    )
    assert actual.tolist() == [linear_scan(start) for start in starts]


@pytest.mark.parametrize(("growth", "bar_length"), [(1.0015, 8), (1.00005, 201)])
def test_range_bars_handle_steady_drift_with_non_converging_boundaries(
    strained, growth, bar_length
):
    ticks_df = make_ticks(
        strained,
        [(step, timedelta(seconds=step), growth**step) for step in range(1_003)],
    )
    full_bars, remainder = divmod(1_003, bar_length)
    assert collect_column(
        build_range_bars(ticks_df, 1.01), "tick_count", "bar_number"
    ) == [bar_length] * full_bars + [remainder]


@given(
    st.lists(
        st.lists(st.integers(1, 12), min_size=1, max_size=9), min_size=1, max_size=5
    ),
    st.integers(0, 12),
)
@settings(deadline=None, database=None)
def test_composed_transitions_match_concatenated_segments(segments, threshold):
    def is_hit(high, low):
        return high - low >= threshold

    transitions = [
        range_bars_module._compute_transitions(np.array(segment, float), is_hit)
        for segment in segments
    ]
    composed = reduce(
        lambda acc, x: range_bars_module._compose_transitions(acc, x, is_hit),
        transitions,
    )
    assert np.array_equal(
        composed,
        range_bars_module._compute_transitions(
            np.concatenate(segments).astype(float), is_hit
        ),
    )


def test_ticks_with_same_timestamp_share_window_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, 4_096)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ticks_df = session.range(200_000).selectExpr(
        "id AS seq", "'HOT' AS symbol", "double(1 + id % 101) AS price"
    )
    result_df = trailing_range(ticks_df.withColumn("ts", lit(START)), timedelta(days=1))
    is_correct = (col("window_ticks") == 200_000) & (
        F.abs(col("fastk") - col("seq") % 101) < 1e-9
    )
    rows_per_task = [
        count
        for _, count in result_df.groupBy(spark_partition_id())
        .agg(count_if(is_correct))
        .collect()
    ]
    assert sum(rows_per_task) == 200_000 and max(rows_per_task) < 70_000


@pytest.mark.parametrize("order", ["newest first", "shuffled"])
def test_indicator_history_scales_linearly_and_matches_replay(spark, order):
    rng = random.Random(5)
    buckets = (
        list(range(600, 0, -1))
        if order == "newest first"
        else rng.choices(range(300), k=600)
    )
    prices = [
        (1, rng.randint(60, 99), rng.randint(1, 40), rng.randint(40, 60))
        for _ in buckets
    ]
    bars_by_bucket = dict(enumerate(EXAMPLE_PRICES))
    expected = []
    for bucket_index, bar in zip(buckets, prices):
        bars_by_bucket[bucket_index] = bar
        _, highs, lows, _ = zip(
            *[bars_by_bucket[i] for i in sorted(bars_by_bucket) if i <= bucket_index][
                -9:
            ]
        )
        expected.append(
            100 * (bar[3] - min(lows)) / (max(highs) - min(lows))
            if len(highs) == 9
            else None
        )
    revisions_df = make_revisions(spark, list(zip(range(600), buckets, prices)))
    history_df = indicators_as_of_revision(
        make_bars(spark, EXAMPLE_PRICES), revisions_df
    )
    assert collect_column(history_df, "fastk", "revision") == pytest.approx(expected)

    first_revisions_df = revisions_df.groupBy(*BAR_KEY).agg(
        F.min("revision").alias("born"), lit(True).alias("revised")
    )
    assert build_window_versions(first_revisions_df, 9).count() <= 9 * len(set(buckets))


def test_sigma_clipping_is_exact_when_bounds_fall_inside_bins(awkward):
    clipped_df = sigma_clip_returns(
        awkward.ticks(), sigmas=4, min_moves=30, resolution=1
    )
    assert_same_rows(
        clipped_df.toArrow(), run_sql(CLIPPED_MOVE_BANDS_SQL, awkward.folder)
    )


def test_tiled_correlation_covers_each_pair_once(spark):
    rng = np.random.default_rng(3)
    wide_pdf = pd.DataFrame(
        rng.normal(size=(50, 25)), columns=[f"S{i:02}" for i in range(25)]
    )
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.2)
    rows = [
        (symbol, bucket(time), value)
        for (time, symbol), value in wide_pdf.stack().items()
    ]
    values_df = spark.createDataFrame(
        rows, "symbol string, date_time timestamp, x double"
    )
    instruments_df = spark.createDataFrame(
        [(symbol, "all") for symbol in wide_pdf], "symbol string, sector string"
    )

    pairs_df = correlate_within_sectors(
        values_df, "x", instruments_df, min_shared=30, tile_size=4
    )
    expected = [
        (a, b, pytest.approx(r))
        for (a, b), r in wide_pdf.corr(min_periods=30).stack().items()
        if a < b
    ]
    assert collect_tuples(pairs_df, "symbol_a", "symbol_b", "correlation") == expected


def test_fully_correlated_sector_is_connected_without_materializing_all_pairs(spark):
    symbols = [f"S{i:02}" for i in range(60)]
    rows = [
        (symbol, bucket(time), float(time % 7))
        for symbol in symbols
        for time in range(30)
    ]
    values_df = spark.createDataFrame(
        rows, "symbol string, date_time timestamp, x double"
    )
    instruments_df = spark.createDataFrame(
        [(symbol, "all") for symbol in symbols], "symbol string, sector string"
    )

    edges_df = build_sector_correlation_graph(
        values_df, "x", instruments_df, min_shared=30, min_correlation=0.7, tile_size=20
    )
    assert edges_df.count() <= 3 * len(symbols)
    assert collect_tuples(edges_df.groupBy("symbol").agg(F.sum("links"))) == [
        (symbol, 59) for symbol in symbols
    ]
    assert collect_tuples(connected_components(edges_df.select("symbol", "peer"))) == [
        (name, "S00") for name in symbols[1:]
    ]


def test_connected_components_handles_long_paths_across_partitions(spark):
    labels = [f"{i:03}" for i in range(120)]
    random.Random(0).shuffle(labels)
    paths = [labels[:100], labels[100:]]
    edges_df = spark.createDataFrame(
        [edge for path in paths for edge in zip(path, path[1:])], "a string, b string"
    )
    expected = sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
    assert collect_tuples(connected_components(edges_df.repartition(8))) == expected


def test_long_currency_conversion_chain_is_fully_resolved(spark):
    symbols = [f"C{i:03}" for i in range(130)]
    instruments_df = spark.createDataFrame(
        list(zip(symbols, [None, *symbols])), "symbol string, fx_symbol string"
    )
    closes = [(symbol, START, 2.0) for symbol in symbols]
    bars_df = spark.createDataFrame(
        closes, "symbol string, date_time timestamp, close double"
    )
    expected = [
        (symbol, "ok", "C000", hops, 2.0 ** (hops + 1))
        for hops, symbol in enumerate(symbols)
    ]
    assert collect_tuples(final_currency_prices(bars_df, instruments_df)) == expected
