"""Test the backtest against a sequential, bar-by-bar reference implementation."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest

from barloom.operators.indicators import add_stochastic
from barloom.plans.backtest import backtest
from barloom.settings import Periods
from tests.builders import bucket, collect_column, make_bars, collect_tuples

# With both periods set to 1, Slow %D is the position of the close within the bar's own high-low range.
UNSMOOTHED_PERIODS = Periods(k_period=1, d_period=1)


def test_orders_fill_at_next_open_and_open_position_is_marked_to_last_close(spark):
    slowd_values = [90, 20, 10, 5, 80, 85, 95, 0, 50, 99]
    opens = [1, 2, 3, 40, 5, 6, 30, 8, 50, 10]
    bars = make_bars(
        spark, [(price, 101, 1, slowd + 1) for price, slowd in zip(opens, slowd_values)]
    )
    assert collect_tuples(
        backtest(bars, UNSMOOTHED_PERIODS).drop("symbol", "timeframe")
    ) == [
        (bucket(3), 40, bucket(6), 30, -0.25, 0.75, 0.25),
        (bucket(8), 50, None, 100, 1, 1.5, 0),
    ]


def test_backtest_matches_sequential_reference_on_random_walk(spark):
    rng = random.Random(5)
    levels = list(accumulate((rng.randint(-9, 9) for _ in range(900)), initial=2_000))
    prices = [
        (start, max(start, end) + 1, min(start, end) - 1, end)
        for start, end in pairwise(levels)
    ]
    bars = make_bars(spark, prices)
    equity_curve, entry_price = [1.0], None
    for slowd, (next_open, *_) in zip(
        collect_column(add_stochastic(bars), "slowd")[8:], prices[9:]
    ):
        if entry_price is None and slowd < 20:
            entry_price = next_open
        elif entry_price is not None and slowd > 80:
            equity_curve, entry_price = [
                *equity_curve,
                equity_curve[-1] * next_open / entry_price,
            ], None
    if entry_price is not None:
        equity_curve.append(equity_curve[-1] * levels[-1] / entry_price)
    drawdowns = [
        1 - equity / peak
        for equity, peak in zip(equity_curve, accumulate(equity_curve, max))
    ]

    trades = backtest(bars)
    assert len(equity_curve) > 10 and collect_column(
        trades, "equity", "entry_time"
    ) == pytest.approx(equity_curve[1:])
    assert collect_column(trades, "drawdown", "entry_time") == pytest.approx(
        drawdowns[1:]
    )
