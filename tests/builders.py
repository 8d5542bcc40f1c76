"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from barloom.sources import schemas

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# OHLC prices for twelve bars. The expected indicators were calculated by hand using exact fractions.
EXAMPLE_PRICES = [
    (10, 12, 9, 11),
    (11, 13, 10, 12),
    (12, 15, 11, 14),
    (14, 16, 12, 13),
    (13, 14, 10, 11),
    (11, 13, 8, 9),
    (9, 12, 9, 12),
    (12, 17, 11, 16),
    (16, 18, 14, 15),
    (15, 20, 15, 19),
    (19, 19, 13, 14),
    (14, 16, 10, 11),
]
EXPECTED_SLOWD = [None] * 8 + [70, 80.833333, 65.416667, 45.208333]
EXPECTED_CCI3 = [
    None,
    None,
    100,
    63.636364,
    -100,
    -94.117647,
    12.5,
    100,
    68,
    100,
    -60,
    -100,
]
EXPECTED_CCI9 = [None] * 8 + [129, 159.414226, 55.230126, -40.316206]


def bucket(number: float) -> datetime:
    return START + number * timedelta(hours=6)


def make_bars(
    spark: SparkSession,
    prices: Sequence[tuple],
    symbol: str = "A",
    buckets: Sequence[int] = (),
) -> DataFrame:
    rows = [
        (
            symbol,
            "6h",
            bucket(bucket_index),
            *[None if price is None else float(price) for price in ohlc],
        )
        for bucket_index, ohlc in zip(
            buckets or range(len(prices)), prices, strict=True
        )
    ]
    return spark.createDataFrame(
        rows,
        f"{schemas.BAR_KEY_COLUMNS}, open double, high double, low double, close double",
    )


def make_closes(spark: SparkSession, closes: Sequence[float | None]) -> DataFrame:
    return make_bars(spark, [(close,) * 4 for close in closes])


def make_ticks(
    spark: SparkSession,
    ticks: Sequence[tuple[int, timedelta, float | None]],
    symbol: str = "A",
) -> DataFrame:
    """Build a ticks DataFrame from (sequence number, offset from ``START``, price) tuples."""
    rows = [
        (seq, symbol, START + offset, price, START + offset)
        for seq, offset, price in ticks
    ]
    return spark.createDataFrame(rows, schemas.TICKS)


def make_revisions(
    spark: SparkSession, revisions: Sequence[tuple[int, int, tuple]], symbol: str = "A"
) -> DataFrame:
    """Build 6-hour bar revisions from (revision, bucket index, prices) tuples, all published at ``START``."""
    rows = [
        (revision, symbol, "6h", bucket(index), *map(Decimal, ohlc), START)
        for revision, index, ohlc in revisions
    ]
    return spark.createDataFrame(rows, schemas.REVISIONS)


def wait_until(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 240
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def collect_column(df: DataFrame, column: str, order_by: str = "date_time") -> list:
    return df.toArrow().sort_by(order_by)[column].to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Timestamps are returned in UTC."""
    return sorted(
        tuple(row.values())
        for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    )
