"""Individual backfill and refresh steps, for tracing the lineage of a published value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, size

from barloom.functions import formulas, times
from barloom.operators import history, indicators, rolling
from barloom.operators.quotes import deduplicate_quotes, ordered_quotes
from barloom.operators.rollup import build_time_bars
from barloom.operators.smoothing import add_ema
from barloom.queries import sql_parts as sql
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import BAR_KEY, DAILY, SIX_HOURS, DEFAULT_PERIODS, TIMEFRAMES
from barloom.sources.market_data import MarketData


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full 6-hour bar table as stored."""
    return MarketData(spark, data_dir).bar_table(SIX_HOURS)


SCAN_HISTORY_SQL = "SELECT * FROM ohlc_6h"


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the daily bar table to the common column names and types."""
    return MarketData(spark, data_dir).bars(DAILY)


NORMALIZE_BARS_SQL = f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE} FROM {sql.BARS_1D}"


def series_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all series from both timeframes, including those not listed in the catalog."""
    return MarketData(spark, data_dir).bars()


SERIES_UNION_SQL = f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE} FROM {sql.BARS}"


def scan_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars in the refresh lookback window. The cutoff predicate is pushed down to the scans."""
    return MarketData(spark, data_dir).bars().where(history.in_lookback(SNAPSHOT_TIME))


SCAN_LOOKBACK_SQL = (
    f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE} FROM {sql.BARS} WHERE {sql.IN_LOOKBACK}"
)


def warmup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest bars, up to the warm-up length set by the periods and smoothing tolerance."""
    return history.get_latest_rows(
        MarketData(spark, data_dir).bars(), DEFAULT_PERIODS.warmup_bars
    ).drop("recency")


WARMUP_FILTER_SQL = (
    f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE} FROM {sql.newest(sql.BARS, 26)}"
)


def heal_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose indicators a refresh rewrites: the in-progress bar and the previous two."""
    return history.filter_heal_window(MarketData(spark, data_dir).bars())


HEAL_TAIL_SQL = (
    f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE} FROM {sql.newest(sql.BARS, 3)}"
)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each quote to its 6-hour and daily buckets."""
    buckets = {
        timeframe.bucket_column: times.time_bucket("ts", timeframe.width)
        for timeframe in TIMEFRAMES
    }
    return (
        deduplicate_quotes(MarketData(spark, data_dir).ticks())
        .drop("price")
        .withColumns(buckets)
    )


TIME_BUCKET_SQL = f"""
SELECT seq, symbol, ts, {sql.bucket("ts", 6 * sql.HOUR)} AS bucket_6h, {sql.bucket("ts", sql.DAY)} AS bucket_daily
FROM {sql.QUOTES}
"""


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into 6-hour OHLC bars."""
    return build_time_bars(
        ordered_quotes(MarketData(spark, data_dir).ticks()), SIX_HOURS.width
    )


OHLC_BARS_SQL = (
    f"SELECT * EXCLUDE (timeframe) FROM {sql.TICK_BARS} WHERE timeframe = '6h'"
)


def rolling_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest high over the current bar and the previous eight."""
    highest_high = rolling.rolling_max("high", DEFAULT_PERIODS.k_period)
    return (
        MarketData(spark, data_dir)
        .bars()
        .select(*BAR_KEY, highest_high.alias("highest_high"))
    )


ROLLING_HIGH_SQL = f"SELECT {sql.KEY}, highest_high FROM {sql.with_fast_k(sql.BARS)}"


def rolling_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lowest low over the current bar and the previous eight."""
    lowest_low = rolling.rolling_min("low", DEFAULT_PERIODS.k_period)
    return (
        MarketData(spark, data_dir)
        .bars()
        .select(*BAR_KEY, lowest_low.alias("lowest_low"))
    )


ROLLING_LOW_SQL = f"SELECT {sql.KEY}, lowest_low FROM {sql.with_fast_k(sql.BARS)}"


def fast_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Fast %K, the position of each close within its nine-bar high-low range."""
    return indicators.add_fast_k(MarketData(spark, data_dir).bars()).select(
        *BAR_KEY, "fastk"
    )


FAST_K_SQL = f"SELECT {sql.KEY}, fastk FROM {sql.with_fast_k(sql.BARS)}"


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its exponential moving average, using the Slow %D span."""
    ema_df = add_ema(
        MarketData(spark, data_dir).bars(), "close", {"ema": DEFAULT_PERIODS.d_period}
    )
    return ema_df.select(*BAR_KEY, "close", "ema")


EMA_SQL = f"SELECT {sql.KEY}, close::DOUBLE AS close, ema FROM {sql.with_ema(sql.BARS, 'ema', 'close', 3)}"


def slow_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add Fast %K, Fast %D and Slow %D to the bars."""
    return indicators.add_stochastic(MarketData(spark, data_dir).bars()).drop(
        "highest_high", "lowest_low"
    )


SLOW_D_SQL = f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE}, fastk, fastk AS fastd, slowd FROM {sql.with_slowd(sql.BARS)}"


def typical_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each bar's high, low and close."""
    return (
        MarketData(spark, data_dir)
        .bars()
        .select(*BAR_KEY, formulas.typical_price().alias("typical_price"))
    )


TYPICAL_PRICE_SQL = f"SELECT {sql.KEY}, (high + low + close)::DOUBLE / 3 AS typical_price FROM {sql.BARS}"


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine-bar simple moving average of the typical price."""
    mean = rolling.rolling_mean(formulas.typical_price(), DEFAULT_PERIODS.cci_long)
    return MarketData(spark, data_dir).bars().select(*BAR_KEY, mean.alias("sma"))


SMA_SQL = f"SELECT {sql.KEY}, cci_sma AS sma FROM {sql.with_cci(sql.BARS, 'cci', 9)}"


def rolling_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine-bar mean absolute deviation of the typical price around the window mean."""
    deviation_df = rolling.add_rolling_deviation(
        typical_price(spark, data_dir), "typical_price", [DEFAULT_PERIODS.cci_long]
    )
    return deviation_df.select(
        *BAR_KEY, col(f"mad{DEFAULT_PERIODS.cci_long}").alias("mad")
    )


ROLLING_MAD_SQL = (
    f"SELECT {sql.KEY}, cci_mad AS mad FROM {sql.with_cci(sql.BARS, 'cci', 9)}"
)


def rolling_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom rolling function that counts how many of the last nine closes are below the current one."""

    def count_closes_below(window):
        return size(F.filter(window, lambda close: close < element_at(window, -1)))

    counts_df = rolling.rolling_apply(
        MarketData(spark, data_dir).bars(),
        "close",
        9,
        {"closes_below": count_closes_below},
    )
    return counts_df.select(*BAR_KEY, "closes_below")


ROLLING_APPLY_SQL = f"""
SELECT {sql.KEY}, CASE WHEN list_count(closes) = 9 THEN len([x FOR x IN closes IF x < close]) END::INT AS closes_below
FROM (SELECT *, list(close) OVER ({sql.BAR_WINDOW} ROWS 8 PRECEDING) AS closes FROM {sql.BARS})
"""


def cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical price with the short and long commodity channel index (CCI)."""
    cci_df = indicators.add_stored_cci(MarketData(spark, data_dir).bars())
    return cci_df.select(
        *BAR_KEY, formulas.typical_price().alias("typical_price"), "cci3", "cci9"
    )


CCI_SQL = f"""
SELECT {sql.KEY}, (high + low + close)::DOUBLE / 3 AS typical_price, cci3, cci9
FROM {sql.with_cci(sql.with_cci(sql.BARS, "cci3", 3), "cci9", 9)}
"""


def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators for all bars, without cleaning, in the indicator table schema with a single ``updated_at``."""
    return indicators.to_indicator_rows(
        indicators.add_indicators(MarketData(spark, data_dir).bars()), SNAPSHOT_TIME
    )


INDICATOR_ROWS_SQL = f"SELECT {sql.INDICATOR_COLUMNS}, {sql.NOW} AS updated_at FROM {sql.with_indicators(sql.BARS)}"
