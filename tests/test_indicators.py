"""Tests that compare indicators with hand-calculated values and pandas results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import pandas_udf, rand

from barloom import Periods
from barloom.operators.indicators import add_cci, add_indicators
from barloom.operators.rolling import rolling_apply, rolling_mean
from barloom.operators.segments import Segments
from barloom.operators.series import BAR_SERIES
from barloom.operators.smoothing import add_ema, add_segmented_ema
from barloom.plans.tick_indicators import add_quote_emas
from tests.builders import (
    START,
    EXPECTED_CCI3,
    EXPECTED_CCI9,
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    collect_column,
    make_bars,
    make_closes,
)


def random_walk_with_gaps(length: int) -> pd.Series:
    rng = np.random.default_rng(1)
    walk = pd.Series(100 + rng.normal(size=length).cumsum()).mask(
        rng.random(length) < 0.2
    )
    walk.iloc[:3] = walk.iloc[length // 4 : length // 2] = np.nan
    return walk


def test_indicators_are_unaffected_by_time_gaps_row_order_and_other_symbols(spark):
    bars_with_gap = make_bars(
        spark, EXAMPLE_PRICES, buckets=[*range(6), *range(14, 20)]
    )
    shuffled = (
        bars_with_gap.union(make_bars(spark, EXAMPLE_PRICES[::-1], "B"))
        .orderBy(rand(0))
        .repartition(3)
    )
    result = (
        add_indicators(shuffled)
        .where("symbol = 'A'")
        .toArrow()
        .sort_by("date_time")
        .to_pydict()
    )
    assert result["slowd"] == pytest.approx(EXPECTED_SLOWD, abs=1e-6)
    assert result["cci3"] == pytest.approx(EXPECTED_CCI3, abs=1e-6)
    assert result["cci9"] == pytest.approx(EXPECTED_CCI9, abs=1e-6)


def test_column_names_are_unchanged_when_cci_periods_are_swapped(spark):
    result = add_indicators(
        make_bars(spark, EXAMPLE_PRICES), Periods(cci_short=9, cci_long=3)
    )
    assert collect_column(result, "cci3") == pytest.approx(EXPECTED_CCI9, abs=1e-6)
    assert collect_column(result, "cci9") == pytest.approx(EXPECTED_CCI3, abs=1e-6)


def test_indicators_are_null_for_constant_prices(spark):
    result = add_indicators(make_closes(spark, [0.1] * 50), Periods(cci_long=40))
    assert result.select("slowd", "cci3", "cci9").distinct().collect() == [
        (None, None, None)
    ]


@pytest.mark.parametrize("hole", [None, math.nan, math.inf])
def test_rolling_mean_is_null_when_window_contains_null_or_non_finite_value(
    spark, hole
):
    result = make_closes(spark, [1, hole, 2, 3, 4]).withColumn(
        "sma", rolling_mean("close", 2)
    )
    assert collect_column(result, "sma") == [None, None, None, 2.5, 3.5]


def test_ema_weights_decay_across_missing_values(spark):
    result = add_ema(
        make_closes(spark, [None, 10, None, 20, None, None, 40, 50]),
        "close",
        {"ema": 3},
    )
    assert collect_column(result, "ema") == pytest.approx(
        [None, 10, 10, 50 / 3, 50 / 3, 50 / 3, 106 / 3, 128 / 3]
    )


def test_ema_matches_pandas_on_long_series_with_gaps(spark):
    walk = random_walk_with_gaps(40_000)
    spans = {f"ema{span}": span for span in (1, 2, 3, 10, 100, 5_000)}
    result = (
        add_ema(make_closes(spark, walk), "close", spans).toArrow().sort_by("date_time")
    )
    for name, span in spans.items():
        np.testing.assert_allclose(
            result[name].to_numpy(),
            walk.ewm(span=span, adjust=False).mean(),
            rtol=0,
            atol=1e-9,
        )


def test_segmented_ema_matches_unsegmented_ema(strained):
    walk = random_walk_with_gaps(8_000)
    bars = make_closes(strained, walk)
    result = (
        add_segmented_ema(bars, "close", {"ema": 10}, Segments.of(bars, BAR_SERIES))
        .toArrow()
        .sort_by("date_time")
    )
    np.testing.assert_allclose(
        result["ema"].to_numpy(),
        walk.ewm(span=10, adjust=False).mean(),
        rtol=0,
        atol=1e-10,
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_tick_ema_uses_full_history_and_stays_in_range_at_extreme_magnitudes(
    request, session
):
    prices = {
        "spike": [1.0] * 1_480 + [1e30] + [1.0] * 1_500,
        "plunge": [1.7e308] * 2_400 + [1e-300] * 7_200,
        "tiny": [1e-200] * 300,
        "flat": [1.1] * 300,
    }
    ticks = pd.concat(
        pd.DataFrame({"symbol": symbol, "price": values})
        for symbol, values in prices.items()
    )
    ticks = ticks.assign(seq=range(len(ticks)), ts=START)
    result = add_quote_emas(
        request.getfixturevalue(session).createDataFrame(pa.table(ticks)), [10, 1_000]
    )
    for _, group in result.toArrow().sort_by("seq").to_pandas().groupby("symbol"):
        for span in (10, 1_000):
            np.testing.assert_allclose(
                group[f"ema{span}"],
                group.price.ewm(span=span, adjust=False).mean(),
                rtol=1e-9,
            )
            assert (
                group[f"ema{span}"]
                .between(group.price.cummin(), group.price.cummax())
                .all()
            )


def test_ema_preserves_history_on_long_mixed_sign_series_with_gaps_and_zeros(spark):
    noise = np.random.default_rng(3).normal(size=(3, 1_500))
    closes = np.r_[
        noise[0] - 9,
        [np.nan] * 900,
        noise[1],
        [-1e200],
        [0.0] * 1_600,
        [np.nan] * 1_200,
        noise[2],
    ]
    spans = {f"ema{span}": span for span in (1, 2, 5, 50)}
    result = (
        add_ema(make_closes(spark, closes), "close", spans)
        .toArrow()
        .sort_by("date_time")
    )
    for name, span in spans.items():
        expected = pd.Series(closes).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(
            result[name].to_numpy(), expected, rtol=1e-7, atol=1e-300
        )


def test_cci_matches_numpy_for_short_and_long_windows(spark):
    closes = 50 + np.random.default_rng(2).normal(size=300).cumsum()
    closes[100] = np.nan
    periods = [2, 14, 24, 25, 60]
    result = add_cci(make_closes(spark, closes), periods).toArrow().sort_by("date_time")
    for n in periods:
        windows = np.lib.stride_tricks.sliding_window_view(
            np.r_[[np.nan] * (n - 1), closes], n
        )
        centred = windows - windows.mean(axis=1, keepdims=True)
        expected = centred[:, -1] / np.abs(centred).mean(axis=1) / 0.015
        np.testing.assert_allclose(result[f"cci{n}"].to_numpy(), expected, rtol=1e-7)
        assert np.nanmax(np.abs(result[f"cci{n}"].to_numpy())) <= n / 0.03 + 1e-6


def test_rolling_apply_supports_pandas_udf(spark):
    @pandas_udf("double")
    def change(windows: pd.Series) -> pd.Series:
        return windows.map(lambda window: window[-1] - window[0], na_action="ignore")

    result = rolling_apply(
        make_closes(spark, [1, 4, 9, None, 25, 36, 49]), "close", 3, {"change": change}
    )
    assert collect_column(result, "change") == [None, None, 8, None, None, None, 24]


@pytest.mark.parametrize(("span", "bars"), [(1, 0), (2, 7), (3, 10), (5, 18), (10, 35)])
def test_smoothing_warmup(span, bars):
    assert Periods(d_period=span).smoothing_warmup == bars


def test_lookback_uses_longer_of_stochastic_and_cci_warmup():
    assert (Periods().warmup_bars, Periods().lookback_buckets) == (26, 31)
    assert Periods(cci_long=50).lookback_buckets == 60


@pytest.mark.parametrize(
    "setting",
    [{"k_period": 0}, {"d_period": None}, {"heal_buckets": -1}, {"tolerance": 1}],
)
def test_invalid_periods_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Periods(**setting)
