"""Tests for market-wide rankings and the weekly portfolios built from them."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, row_number, when

from barloom import Periods
from barloom.operators.ranking import add_group_positions
from barloom.plans.portfolios import weekly_portfolios
from tests.builders import START, collect_tuples

# With a one-bar window and span and a price range of 1 to 101, Slow %D equals close - 1.
UNSMOOTHED_PERIODS = Periods(k_period=1, d_period=1)


def market(spark, closes_by_symbol):
    """Build daily bars from a ``{symbol: {day_offset: close}}`` mapping, where day 0 is a Monday."""
    rows = [
        (symbol, START + timedelta(days=day), 1.0, 101.0, 1.0, float(close))
        for symbol, closes_by_day in closes_by_symbol.items()
        for day, close in closes_by_day.items()
    ]
    return spark.createDataFrame(
        rows, ["symbol", "date_time", "open", "high", "low", "close"]
    )


def test_ranking_across_partitions_matches_row_number(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 3 > 0, "hot").when(
        col("id") % 2 > 0, (col("id") % 7).cast("string")
    )
    df = session.range(3_000).withColumns(
        {"key": key, "value": nullif(F.hash("id") % 5, lit(0))}
    )
    window = Window.partitionBy("key")
    position = row_number().over(window.orderBy("value", "id")) - 1
    group_size = count("*").over(window)
    ranked = add_group_positions(df, ["key"], ["value", "id"])
    assert collect_tuples(ranked, "id", "place", "group_size") == collect_tuples(
        df.select("id", position, group_size)
    )
    assert len(ranked.inputFiles()) == 8


def test_weekly_portfolios_match_hand_calculated_values(strained):
    closes = {
        "A": {0: 90, 6: 10, 7: 20, 28: 30},
        "B": {1: 40, 8: 20, 9: 0, 14: 30, 28: 80},
        "a": {2: 40 - 1e-8, 13: 10, 29: 90},
    }
    rows = collect_tuples(
        weekly_portfolios(market(strained, closes), 2, UNSMOOTHED_PERIODS)
    )
    weeks = [(START + timedelta(weeks=week)).date() for week in (0, 1, 4)]
    assert [row[:3] for row in rows] == [
        (week, *size) for week in weeks for size in [(1, 2), (2, 1)]
    ]
    # Portfolio 1 holds {A, B}, {a, A}, then {A, B}. Week 2 (only B) is not ranked but determines week 1's return.
    assert [row[3:] for row in rows[::2]] == [
        (0.25, None, 1.25),
        (0, 0.5, 1.25),
        (0, 0.5, 1.25),
    ]
    expected = [(-0.75, None, 0.25), (0.5, 1, 0.375), (0, 1, 0.375)]
    assert [row[3:] for row in rows[1::2]] == list(map(pytest.approx, expected))
