"""Tests for reports on small synthetic datasets, using hand-computed results independent of the reference SQL."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from barloom.queries import all_queries
from barloom.queries.snapshot import SNAPSHOT_TIME
from tests.awkward_data import write_market
from tests.builders import START, EXAMPLE_PRICES, bucket, collect_tuples

HOUR = timedelta(hours=1)
VALID_OHLC = (5, 6, 4, 5)


def bars(prices, symbol="A"):
    """Build bar rows from OHLC prices, given as a dict keyed by bucket index or a list for consecutive buckets."""
    indexed_prices = prices.items() if isinstance(prices, dict) else enumerate(prices)
    return [(symbol, bucket(index), *ohlc) for index, ohlc in indexed_prices]


def flat_bars(closes):
    return bars([(close,) * 4 for close in closes])


def stored(slowd_by_bucket, symbol="A", timeframe="6h"):
    return [
        (symbol, timeframe, bucket(index), slowd, None, None, START)
        for index, slowd in slowd_by_bucket.items()
    ]


def ticks(*records):
    """Build tick rows from (sequence number, symbol, hour offset, price) tuples."""
    return [
        (seq, symbol, START + hour * HOUR, price, START)
        for seq, symbol, hour, price in records
    ]


def revisions(*records):
    """Build revision rows from (revision number, bucket index, OHLC prices, publication hour offset) tuples."""
    return [
        (revision, "A", "6h", bucket(index), *ohlc, START + hour * HOUR)
        for revision, index, ohlc, hour in records
    ]


def make_instrument(symbol="A", time_zone=None, fx_symbol=None):
    return symbol, "metal", "precious", "M", time_zone, fx_symbol


CASES = {
    "store_coverage_audit": (
        {
            "series_catalog": [
                (symbol, "6h", "s", "bars", "target", "6 hours", "bucket")
                for symbol in "AAB"
            ],
            "ohlc_6h": bars(dict.fromkeys([0, 1, 2, 4, 5, 6], VALID_OHLC)),
            "stored_indicators": stored({1: 1, 3: 1, 4: None}),
        },
        [
            ("A", "6h", 6, 3, bucket(6), bucket(4), 1, 2, 1),
            ("B", "6h", 0, 0, None, None, 0, 0, 0),
        ],
    ),
    "bar_gap_report": (
        {
            "ohlc_6h": bars(dict.fromkeys([3, 8, 17], VALID_OHLC)),
            "instruments": [make_instrument()],
            "market_closures": [("M", date(2024, 1, day)) for day in (2, 4, 4)],
        },
        [("A", "6h", bucket(8), bucket(17), 4, 4)],
    ),
    "bar_quality_report": (
        {
            "ohlc_6h": bars(
                [
                    VALID_OHLC,
                    (0, None, 4, 5),
                    (0, 6, 4, 5),
                    (5, 6, -1, 5),
                    (5, 4, 6, 5),
                    (5, 5, 5, 5),
                ]
            )
        },
        [("6h", "unknown", date(2024, 1, 1), 6, 1, 1, 4, 1, 1, 1, 1, 1)],
    ),
    "timeframe_reconciliation": (
        {
            "ohlc_6h": bars(
                {
                    0: (5, 9, 4, 6),
                    3: (6, 7, 2, 3),
                    4: VALID_OHLC,
                    8: VALID_OHLC,
                    12: (0, 6, 4, 5),
                }
            ),
            "ohlc_daily": bars({0: (5, 9, 2, 3), 4: (5, 8, 4, 4), 12: VALID_OHLC}),
        },
        [
            ("A", date(2024, 1, 2), "differs", 1, 0, 2, 0, -1),
            ("A", date(2024, 1, 3), "no_daily", 1, None, None, None, None),
            ("A", date(2024, 1, 4), "no_6h", 0, None, None, None, None),
        ],
    ),
    "tick_bar_reconciliation": (
        {
            "ohlc_6h": bars([VALID_OHLC, VALID_OHLC]),
            "price_ticks": ticks(
                (1, "A", 0, 7),
                (1, "A", 0, 7),
                (2, "A", 1, 4),
                (3, "A", 2, 0),
                (4, "A", 6, 6),
            ),
        },
        [("A", START, 2, 1, 0, 7, 4)],
    ),
    "indicator_crossings": (
        {"stored_indicators": stored({0: 10, 1: math.nan, 2: 80, 3: 20})},
        [
            ("A", "6h", bucket(2), "slowd", 20, "up", 10, 80),
            ("A", "6h", bucket(2), "slowd", 80, "up", 10, 80),
            ("A", "6h", bucket(3), "slowd", 80, "down", 80, 20),
        ],
    ),
    "extreme_zone_episodes": (
        {
            "stored_indicators": stored(
                {0: 80, 1: 90, 5: 90, 6: None, 7: 85, 8: 19, 9: 5}
            )
        },
        [
            ("A", "6h", bucket(1), bucket(5), "overbought", 2, 90, bucket(1), False),
            ("A", "6h", bucket(7), bucket(7), "overbought", 1, 85, bucket(7), False),
            ("A", "6h", bucket(8), bucket(9), "oversold", 2, 5, bucket(9), True),
        ],
    ),
    "channel_breakouts": (
        {"ohlc_6h": flat_bars([5] * 8 + [6, 7, 7, 0, 8, 4])},
        [
            ("A", "6h", bucket(9), "up", 7, 6, 5, 1),
            ("A", "6h", bucket(12), "up", 8, 7, 5, 2),
            ("A", "6h", bucket(13), "down", 4, 8, 5, 1),
        ],
    ),
    # The second peak's window contains 19, 28 and seven 10s, so its mean is 13 and its mean deviation is 42 / 9.
    "price_cci_divergence": (
        {"ohlc_6h": flat_bars([10] * 8 + [19, 10, 10, 28, 10, 10])},
        [("A", "6h", bucket(11), "bearish", 15 / (0.015 * 42 / 9), bucket(8), 300.0)],
    ),
    # The last four closes are 15, 19, 14 and 11, and only the second has a Slow %D above 80.
    "signal_forward_returns": (
        {"ohlc_6h": bars(EXAMPLE_PRICES)},
        [
            ("6h", "neutral", 1, 2, 1, 11 / 420, 11 / 420),
            ("6h", "overbought", 1, 1, 0, -5 / 19, -5 / 19),
        ],
    ),
    "signal_first_touch": (
        {
            "stored_indicators": [*stored({0: 90, 1: 50}), *stored({0: 10}, "B")],
            "price_ticks": [
                *ticks(
                    (1, "A", -1, 50),
                    (2, "A", 0, 100),
                    (3, "A", 1, 100.5),
                    (4, "A", 2, 98),
                    (5, "A", 3, 120),
                ),
                *ticks((6, "B", 1, 100), (7, "B", 48, 200)),
            ],
        },
        [
            ("A", "6h", START, "overbought", 100, "down", START + 2 * HOUR, 98),
            ("B", "6h", START, "oversold", 100, "none", None, None),
        ],
    ),
    "bar_version_history": (
        {
            "bar_revisions": revisions(
                (1, 0, VALID_OHLC, 1),
                (2, 0, VALID_OHLC, 2),
                (5, 0, (5, 7, 4, 7), 3),
                (9, 0, VALID_OHLC, 0),
            )
        },
        [
            ("A", "6h", START, 1, 1, *VALID_OHLC, 2, START + HOUR, START + 3 * HOUR),
            ("A", "6h", START, 2, 5, 5, 7, 4, 7, 1, START + 3 * HOUR, START),
            ("A", "6h", START, 3, 9, *VALID_OHLC, 1, START, None),
        ],
    ),
    "revisions_beyond_heal": (
        {
            "ohlc_6h": bars(dict.fromkeys([0, 1, 7], VALID_OHLC)),
            "bar_revisions": revisions(
                (1, 0, VALID_OHLC, 0),
                (2, 9, VALID_OHLC, 0),
                (3, 0, VALID_OHLC, 0),
                (4, 1, VALID_OHLC, 0),
            )
            * 2,
        },
        [(3, "A", "6h", START, START, 3)],
    ),
    "stale_indicator_rows": (
        {
            "ohlc_6h": bars([VALID_OHLC] * 11),
            "bar_revisions": revisions(
                (4, 1, VALID_OHLC, 1), (5, 1, VALID_OHLC, 0), (6, 10, VALID_OHLC, -1)
            ),
            "stored_indicators": stored({0: 1, 1: 1, 9: 1, 10: 1}),
        },
        [("A", "6h", bucket(1), 1, 4, True), ("A", "6h", bucket(9), 1, 4, False)],
    ),
    "market_screener": (
        {
            "stored_indicators": [
                *stored({0: 1, 1: 40}),
                *stored({0: 40}, "B"),
                *stored({0: 99, 1: None}, "C"),
            ]
        },
        [
            ("6h", "unknown", side, rank, symbol, bucket(index), 40, None)
            for side in ("high", "low")
            for rank, symbol, index in [(1, "A", 1), (2, "B", 0)]
        ],
    ),
    "market_breadth": (
        {
            "stored_indicators": [
                *stored(dict.fromkeys(range(9), 90)),
                *stored({0: math.inf, 8: 10}, "B"),
            ]
        },
        [
            *(
                ("unknown", "6h", bucket(index), 1, 1, 0, 90, 1, None)
                for index in range(8)
            ),
            ("unknown", "6h", bucket(8), 2, 1, 1, 50, 0, 8 / 9),
        ],
    ),
    "multi_timeframe_view": (
        {
            "stored_indicators": [
                *stored({2: 60, 3: 60, 6: 50, 7: 40}),
                *stored({0: 70, 4: 30}, timeframe="1d"),
            ]
        },
        [
            ("A", bucket(2), 60, None, None, None, None, None),
            ("A", bucket(3), 60, None, START, 70, None, "up"),
            ("A", bucket(6), 50, None, START, 70, None, "mixed"),
            ("A", bucket(7), 40, None, bucket(4), 30, None, "down"),
        ],
    ),
    "local_day_bars": (
        {
            "instruments": [
                make_instrument(time_zone="Asia/Tokyo"),
                make_instrument("B", "Moon/Base"),
            ],
            "price_ticks": ticks(
                (1, "A", 0, 2), (2, "A", 14, 3), (3, "A", 15, 4), (4, "B", 15, 5)
            ),
        },
        [
            (
                "A",
                date(2024, 1, 1),
                "Asia/Tokyo",
                2,
                3,
                2,
                3,
                2,
                START,
                START + 14 * HOUR,
            ),
            (
                "A",
                date(2024, 1, 2),
                "Asia/Tokyo",
                4,
                4,
                4,
                4,
                1,
                START + 15 * HOUR,
                START + 15 * HOUR,
            ),
            (
                "B",
                date(2024, 1, 1),
                "UTC",
                5,
                5,
                5,
                5,
                1,
                START + 15 * HOUR,
                START + 15 * HOUR,
            ),
        ],
    ),
    # With alternating closes, every indicator period predicts the next return perfectly. January ends with bar 123.
    "walk_forward_tuning": (
        {"ohlc_6h": flat_bars([10, 20] * 65)},
        [("A", date(2024, 2, 1), 103, 5, -1.0, -1.0)],
    ),
    "targeted_repair": (
        {
            "ohlc_6h": [
                *bars([*EXAMPLE_PRICES[:10], VALID_OHLC, EXAMPLE_PRICES[11]]),
                *bars(EXAMPLE_PRICES, "B"),
            ],
            "bar_revisions": revisions(
                (2, 10, EXAMPLE_PRICES[10], 0), (1, 10, VALID_OHLC, 1)
            ),
            "stored_indicators": stored({9: 1, 10: 1}),
        },
        [
            *stored({9: 1}),
            ("A", "6h", bucket(10), 65.416667, -60.0, 55.230126, SNAPSHOT_TIME),
            ("A", "6h", bucket(11), 45.208333, -100.0, -40.316206, SNAPSHOT_TIME),
        ],
    ),
    "local_currency_bars": (
        {
            "instruments": [make_instrument(fx_symbol="FX")],
            "price_ticks": [
                *ticks((1, "A", 0, 1), (2, "A", 1, 2), (3, "A", 7, 3), (4, "A", 8, 4)),
                *ticks((5, "FX", 1, 7), (6, "FX", 1, 10)),
            ],
        },
        [
            ("A", START, "FX", 20, 20, 20, 20, 1),
            ("A", bucket(1), "FX", 30, 30, 30, 30, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(name, data_dir):
        return collect_tuples(
            all_queries()[name](spark, write_market(data_dir, CASES[name][0]))
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(results, name):
    def approx_row(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert results[name].result() == list(map(approx_row, CASES[name][1]))
