"""A small synthetic market dataset that violates every pattern in real data that the jobs must not assume.

All symbols, prices and malformed file contents here are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barloom.queries.snapshot import SNAPSHOT_TIME

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
WIDTHS = {"6h": 6 * HOUR, "1d": DAY}
MIDNIGHT = SNAPSHOT_TIME.replace(hour=0, minute=0)
PRE_EPOCH_TIME = datetime(1969, 12, 24, tzinfo=timezone.utc)

# Near-identical symbols, plus edge cases for CSV quoting, path escaping and byte-wise sorting.
SYMBOLS = [
    "HOT",
    "hot",
    "HOT ",
    " HOT",
    "FX",
    "TWIN",
    "TWIN2",
    "FLAT",
    "THIN",
    "OLD",
    'A,"B"/%',
    "ß𝔸",
    "ß￥",
    "",
]

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_PRICES = dict.fromkeys(["open", "high", "low", "close"], pa.decimal128(18, 6))
_BAR = {"symbol": _TEXT, "timeframe": _TEXT, "date_time": _TIME}
_INDICATOR_ROW = {
    **_BAR,
    "slowd": _DOUBLE,
    "cci3": _DOUBLE,
    "cci9": _DOUBLE,
    "updated_at": _TIME,
}
COLUMNS = {
    "price_ticks": {
        "seq": _LONG,
        "symbol": _TEXT,
        "ts": _TIME,
        "price": _DOUBLE,
        "received_at": _TIME,
    },
    "ohlc_6h": {"symbol": _TEXT, "bucket_6h": _TIME, **_PRICES},
    "ohlc_daily": {"symbol": _TEXT, "bucket_daily": _TIME, **_PRICES},
    "bar_revisions": {"revision": _LONG, **_BAR, **_PRICES, "published_at": _TIME},
    "stored_indicators": _INDICATOR_ROW,
    "indicator_writes": {"write_id": _LONG, **_INDICATOR_ROW},
    "bar_files": {
        "file_id": _LONG,
        "symbol": _TEXT,
        "timeframe": _TEXT,
        "content": _TEXT,
    },
    "instruments": dict.fromkeys(
        ["symbol", "asset_class", "sector", "market", "time_zone", "fx_symbol"], _TEXT
    ),
    "series_catalog": dict.fromkeys(
        [
            "symbol",
            "timeframe",
            "schema_name",
            "source_table",
            "target_table",
            "bucket_width",
            "bucket_column",
        ],
        _TEXT,
    ),
    "market_closures": {"market": _TEXT, "closed_on": pa.date32()},
    "indicator_settings": {
        "profile": _TEXT,
        **dict.fromkeys(
            ["k_period", "d_period", "cci_short", "cci_long", "heal_buckets"], _INT
        ),
    },
}


def write_market(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_market(seed: int = 0, crowds: bool = True) -> dict[str, list[tuple]]:
    """Generate the rows of each table. If ``crowds`` is false, no row occurs more than twice."""
    rng = random.Random(seed)
    tables = {
        "price_ticks": _add_ids_and_duplicates(rng, list(_generate_ticks(rng))),
        "ohlc_6h": list(_bars(rng, 6 * HOUR, 260)),
        "ohlc_daily": list(_bars(rng, DAY, 110)),
        "bar_revisions": _add_ids_and_duplicates(rng, list(_generate_revisions(rng))),
        "stored_indicators": list(
            {
                row[:3]: row for row in _generate_indicator_rows(rng, 900, -40, 1)
            }.values()
        ),
        "indicator_writes": _add_ids_and_duplicates(
            rng, list(_generate_indicator_rows(rng, 700, -8, 8))
        ),
        "bar_files": [(file_id, *file) for file_id, file in enumerate(_FILES)],
        "instruments": list(_INSTRUMENTS),
        "series_catalog": [
            (symbol, timeframe, "desk", "bars", target, "6 hours", "bucket")
            for symbol in [*SYMBOLS[::2], "HOT", "NO_BARS"]
            for timeframe, target in [
                ("6h", "b"),
                ("6h", "a"),
                ("1d", "c"),
                ("1D", "d"),
            ]
        ]
        + _NON_CONFLICTING_TARGETS,
        "market_closures": [
            (market, date(2025, 3, 15) - timedelta(days=days_ago))
            for market, interval_days in [("east", 7), ("east", 14), ("West", 3)]
            for days_ago in range(0, 140, interval_days)
        ],
        "indicator_settings": [
            ("standard", 9, 3, 3, 9, 2),
            ("ones", 1, 1, 1, 1, 0),
            ("swapped", 4, 2, 9, 3, 40),
            ("short outlasts lookback", 2, 1, 30, 2, 1),
            ("endless", 2**31 - 1, 5, 2, 2**31 - 1, 2**31 - 1),
            ("no heal count", 5, 10, 4, 6, None),
            ("negative heal count", 5, 2, 4, 6, -1),
            ("zero", 0, 3, 3, 9, 2),
            ("unset", 9, None, 3, 9, 2),
        ],
    }
    for rows in tables.values():
        if not crowds:
            rows[:] = [
                row
                for row, count in Counter(rows).items()
                for _ in range(min(count, 2))
            ]
        rng.shuffle(rows)
    return tables


def _add_ids_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add IDs and duplicates, repeating one row heavily. IDs have gaps, can be negative and are not time-ordered."""
    rows_with_ids = [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-200, 3 * len(rows)), len(rows)), rows)
    ]
    return (
        rows_with_ids
        + rng.choices(rows_with_ids, k=len(rows) // 10)
        + rows_with_ids[:1] * 60
    )


def _generate_ticks(rng: random.Random) -> Iterator[tuple]:
    gaps = [
        timedelta(0),
        MICROSECOND,
        HOUR / 60,
        HOUR / 2,
        HOUR / 2 + MICROSECOND,
        HOUR,
        6 * HOUR,
        DAY,
    ]
    delays = [timedelta(0), -HOUR, MICROSECOND, 12 * HOUR, 18 * HOUR, 3 * DAY]
    for symbol in [*SYMBOLS, "UNLISTED"]:
        is_hot_key = symbol in ("HOT", "FX")
        event_time = PRE_EPOCH_TIME if symbol == "OLD" else MIDNIGHT - 5 * DAY
        price = 100.0
        for step in range({"HOT": 900, "FX": 200, "THIN": 4}.get(symbol, 70)):
            gap_weights = [60, 3, 60, 25, 2, 8, 1, 0.4] if is_hot_key else None
            event_time += (
                9 * DAY if symbol == "THIN" else rng.choices(gaps, gap_weights)[0]
            )
            if rng.random() < 0.1:
                event_time = event_time.replace(minute=0, second=0, microsecond=0)
            if symbol != "FLAT" and not 300 < step < 450:
                # Prices are multiples of 1/64, so their sums have no floating-point rounding error.
                price += (
                    rng.choice(
                        [0, 1, -1, 3, -3, 12, -12] if is_hot_key else [0, 40, -40, 7]
                    )
                    / 64
                )
            quote = (
                rng.choice([None, 0.0, -1.0, math.nan, math.inf, price * 2])
                if rng.random() < 0.03
                else price
            )
            yield symbol, event_time, quote, event_time + rng.choices(
                delays, [20, 1, 5, 1, 1, 1]
            )[0]
    for i in range(120):
        yield "HOT", MIDNIGHT, 100 + i % 7 / 8, MIDNIGHT


def _generate_prices(rng: random.Random, start: int, end: int) -> tuple:
    cents = [
        start,
        max(start, end) + rng.randrange(40),
        min(start, end) - rng.randrange(40),
        end,
    ]
    if rng.random() < 0.06:
        cents[rng.randrange(4)] = rng.choice([None, 0, -start, start + 300])
    return tuple(None if value is None else Decimal(value) / 100 for value in cents)


def _bars(rng: random.Random, width: timedelta, count: int) -> Iterator[tuple]:
    shared_moves = [rng.randint(-90, 90) for _ in range(count + 2)]
    for symbol in SYMBOLS:
        latest_bucket = (
            PRE_EPOCH_TIME + 12 * DAY if symbol == "OLD" else MIDNIGHT + 2 * DAY
        )
        close_cents = 10_000
        for bars_ago in range(2 if symbol == "THIN" else count, -1, -1):
            if rng.random() < 0.12 or (symbol == "hot" and 3 < bars_ago < 45):
                continue
            is_correlated = symbol in ("HOT", "TWIN", "TWIN2", "ß𝔸", "ß￥")
            move = (
                shared_moves[bars_ago] + rng.randint(-9, 9)
                if is_correlated
                else rng.randint(-90, 90)
            )
            open_cents = close_cents
            close_cents = close_cents + move
            prices = _generate_prices(rng, open_cents, close_cents)
            if symbol == "FLAT" or (symbol == "FX" and 20 < bars_ago < 50):
                prices = (Decimal("0.1"),) * 4
            elif symbol == "HOT " and 10 < bars_ago < 30:
                # Different highs and lows give the same typical price, but their floating-point sums can differ.
                prices = tuple(
                    Decimal("100.1") + Decimal(bars_ago * sign) / 10
                    for sign in (0, 1, -1, 0)
                )
            bucket_offset = (
                HOUR if symbol == " HOT" and bars_ago % 5 == 0 else timedelta(0)
            )
            yield symbol, latest_bucket - bars_ago * width + bucket_offset, *prices


def _generate_revisions(rng: random.Random) -> Iterator[tuple]:
    prices = [
        _generate_prices(rng, 10_000 + 13 * step, 10_000 - 7 * step)
        for step in range(-20, 20)
    ] + [(None,) * 4]
    for step in range(900):
        symbol = rng.choice(
            ["HOT", "HOT", "HOT", "HOT ", "THIN", "hot", "ONLY_REVISED", ""]
        )
        timeframe = rng.choices(["6h", "1d", "1h"], [12, 6, 1])[0]
        bar_time = MIDNIGHT + rng.choice(
            [rng.randint(-25, 25), rng.randint(-80, 60)]
        ) * WIDTHS.get(timeframe, HOUR)
        if step < 120:
            yield "HOT", "6h", MIDNIGHT, *rng.choice(
                prices[-3:]
            ), MIDNIGHT + rng.randint(-2, 30) * HOUR
        else:
            yield symbol, timeframe, bar_time, *rng.choice(
                prices
            ), bar_time + rng.randint(-2, 30) * HOUR


def _generate_indicator_rows(
    rng: random.Random, count: int, first_bar: int, last_bar: int
) -> Iterator[tuple]:
    def sample_value(low: int, high: int, thresholds: list[float]) -> float | None:
        edge_cases = [None, math.nan, math.inf, -math.inf, *thresholds, *thresholds]
        return rng.choice(edge_cases) if rng.random() < 0.2 else rng.uniform(low, high)

    for _ in range(count):
        timeframe = rng.choices(["6h", "1d", "6h "], [12, 6, 1])[0]
        bar_time = MIDNIGHT + rng.randint(first_bar, last_bar) * WIDTHS.get(
            timeframe, HOUR
        )
        values = (
            sample_value(-10, 110, [20.0, 50.0, 80.0, 95.0]),
            sample_value(-150, 150, [0.0]),
            sample_value(-250, 250, [-100.0, 100.0]),
        )
        symbol = rng.choice([*SYMBOLS[:5], *SYMBOLS[-4:], "HOT", "NO_BARS"])
        yield symbol, timeframe, bar_time, *values, bar_time + rng.randint(0, 20) * HOUR


_NON_CONFLICTING_TARGETS = [
    ("HOT", "6h", "desk", "ohlc_6h", "own", "6 hours", "bucket_6h"),
    ("HOT", "6h", "desk", "ohlc_6h", "own", "6 hours", "bucket_6h"),
    ("HOT", "6h", "desk", "ohlc_daily", "Own", "1 week", "bucket_daily"),
    ("HOT", "1d", "", "ohlc_daily", "x/y.z %", "1 day", "bucket_daily"),
    ("NO_BARS", "6h", "desk", "ohlc_6h", "idle", "6 hours", "bucket_6h"),
]

_INSTRUMENTS = [
    ("HOT", "metal", "one", "east", "America/New_York", "FX"),
    ("hot", "Metal", "one", "West", "Asia/Kathmandu", "HOT"),
    ("HOT ", None, "one", "west", "PST", "HOT "),
    ("FX", "currency", "one", None, "+02:00", None),
    ("TWIN", "metal", "one", "east", "Australia/Lord_Howe", "hot"),
    ("TWIN2", "unknown", None, "east", "europe/london", "TWIN"),
    ("FLAT", "metal", "one", "east", None, "NOWHERE"),
    ("THIN", "metal", "one", "West", "Not/AZone", "FLAT"),
    ("OLD", "index", "two", "east", "Europe/London", "ß𝔸"),
    ("ß𝔸", "index", "two", "east", "UTC", "ß￥"),
    ("ß￥", "index", "two", "east", "", "ß𝔸"),
    ("", "index", "two", "east", "Asia/Tokyo", "NO_BARS"),
    ("NO_BARS", "index", None, "east", "UTC", "TWIN2"),
]

_HEADER = "bucket_6h,open,high,low,close"
# These malformed files and fields are synthetic test data.
_BAD_TIMES = [
    "2023-02-29 00:00:00+00:00",
    "2023-01-01 00:00:00",
    "2023-1-1 0:0:0+00:00",
]
_BAD_PRICES = ["NaN", "n/a", "1e3", "+1", ".5", "5.", "٣", "1\t", "1\r\r"]
_FILES = [
    ("HOT", "6h", None),
    ("HOT", "6h", ""),
    ("HOT", "6h", _HEADER),
    ("HOT", "6h", f"\n{_HEADER}\n2023-01-01 00:00:00+00:00,9,9,9,9"),
    (
        "HOT",
        "6h",
        f"{_HEADER}\n2023-01-01 00:00:00+00:00,1,2,0.5,1\n2023-01-01 06:00:00+00:00,1,2,0.5,1\n",
    ),
    (
        "HOT",
        "6h",
        f"{_HEADER}\r\n2022-12-31 19:00:00-05:00,3,3,3,3\r\n\r\n2023-01-01 05:30:00+05:30,0,,-4.25, 7 \r\n",
    ),
    ("HOT", "1d", f"{_HEADER}\n2023-01-01 00:00:00+00:00,1,2,0.5,1"),
    (
        "HOT",
        "1w",
        " Close ,note,LOW,note,high,Bucket_Daily,open\n4,x,3,,2,2023-01-02 00:00:00+00:00,1",
    ),
    ("hot", "6h", f"{_HEADER},OPEN\n2023-01-01 00:00:00+00:00,1,2,0.5,1,1"),
    ("hot", "6h", "bucket_6h,open,high,close\n2023-01-01 00:00:00+00:00,1,2,1"),
    (
        "FX",
        "6h",
        "\n".join(
            [
                _HEADER,
                _HEADER,
                " ",
                "2023-01-01 00:00:00+00:00,1,2,3",
                "2023-01-01 00:00:00+00:00,1,2,3,4,5",
                *[f"{time},1,2,3,4" for time in _BAD_TIMES],
                *[f"2023-01-03 00:00:00+00:00,1,2,3,{price}" for price in _BAD_PRICES],
                "2024-02-29 23:59:59-00:30,,,,",
            ]
        ),
    ),
]
