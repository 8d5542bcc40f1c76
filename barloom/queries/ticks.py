"""Tick-level queries: indicators, archiving and feed quality checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import feed, move_bands, tick_indicators
from barloom.queries import sql_parts as sql
from barloom.settings import SIX_HOURS, Periods
from barloom.sources.market_data import MarketData
from barloom.storage import make_scratch_path


def forming_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forming 6-hour bar and its indicators as of each tick.

    The values match what a live display would have shown, which allows intrabar backtesting.
    Later ticks never affect a row.
    """
    return tick_indicators.forming_bars(
        MarketData(spark, data_dir).ticks(), SIX_HOURS.width
    )


_FORMING_BARS = f"""(
    SELECT seq, symbol, {sql.bucket("ts", 6 * sql.HOUR)} AS date_time,
        max(price) OVER w AS high, min(price) OVER w AS low, price AS close, true AS forming
    FROM {sql.QUOTES} WINDOW w AS (PARTITION BY symbol, date_time ORDER BY ts, seq))"""
_SERIES_PER_TICK = f"""(
    FROM {_FORMING_BARS}
    UNION ALL
    SELECT seq, symbol, b.date_time, b.high, b.low, b.close, false
    FROM {_FORMING_BARS} f JOIN {sql.TICK_BARS} b USING (symbol) WHERE timeframe = '6h' AND b.date_time < f.date_time)"""
FORMING_BAR_INDICATORS_SQL = f"""
SELECT seq, symbol, date_time, high, low, close, slowd, cci3, cci9
FROM {sql.with_indicators(_SERIES_PER_TICK, "seq")} WHERE forming
"""


def tick_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with a fast and a slow EMA over its instrument's full history.

    The spans are 10 and 1,000 ticks, regardless of the time between ticks. High-volume instruments are split
    across tasks without resetting their EMAs.
    """
    return tick_indicators.add_quote_emas(
        MarketData(spark, data_dir).ticks(), [10, 1000]
    )


TICK_EMA_SQL = f"""
SELECT seq, f.symbol, f.ts, f.price, ema10, ema1000
FROM {sql.with_ema(sql.QUOTES, "ema10", "price", 10, "symbol", "ts, seq")} f
JOIN {sql.with_ema(sql.QUOTES, "ema1000", "price", 1000, "symbol", "ts, seq")} USING (seq)
"""


def tick_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Fast %K for each quote from its instrument's trailing 24-hour high and low.

    Unlike the bar stochastic, this uses a time-based range window with inclusive bounds. Quotes with the
    same timestamp have the same window.
    """
    return tick_indicators.trailing_range(
        MarketData(spark, data_dir).ticks(), timedelta(hours=24)
    )


TICK_STOCHASTIC_SQL = f"""
SELECT seq, symbol, ts, count(*) OVER w AS window_ticks, max(price) OVER w AS highest, min(price) OVER w AS lowest,
    100 * (price - lowest) / nullif(highest - lowest, 0) AS fastk
FROM {sql.QUOTES} WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE {sql.DAY} PRECEDING)
"""


def ticks_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the latest 6-hour indicator values written at or before its timestamp.

    The as-of join avoids look-ahead bias. A late correction to an older bar does not override a newer bar,
    and quotes before the first write get nulls.
    """
    data = MarketData(spark, data_dir)
    return tick_indicators.join_indicators_asof(
        data.ticks(), data.indicator_writes(), SIX_HOURS
    )


TICKS_WITH_INDICATORS_SQL = f"""
SELECT seq, q.symbol, ts, price, write_id, date_time, {sql.FINITE_INDICATORS}
FROM {sql.QUOTES} q LEFT JOIN indicator_writes w ON w.symbol = q.symbol AND timeframe = '6h' AND updated_at <= ts
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY date_time DESC, write_id DESC) = 1
"""


def warmup_bounded_slowd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Fast %K and a long-span Slow %D on one-minute bars, where a series can be too large for one task.

    The span is 10 bars. A refresh may truncate older history worth up to 0.001 of the EMA's weight; here the
    EMA carries over between the segments of a series, so the result is exact.
    """
    ticks = MarketData(spark, data_dir).ticks()
    return tick_indicators.segmented_stochastic(
        ticks, timedelta(minutes=1), Periods(d_period=10)
    )


_MINUTE_BARS = f"""(
    SELECT symbol, {sql.bucket("ts", sql.MINUTE)} AS date_time, {sql.OHLC} FROM {sql.QUOTES} GROUP BY ALL)"""
WARMUP_BOUNDED_SLOWD_SQL = f"""
SELECT symbol, date_time, fastk, slowd FROM {sql.with_slowd(_MINUTE_BARS, "symbol", span=10)}
"""


def tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated feed by day, quarantine invalid quotes, and return a summary by status.

    Symbols are trimmed and uppercased. A quote is quarantined if its symbol is unknown or its price is missing
    or invalid. Reloading a day is idempotent.
    """
    return feed.archive_ticks(
        MarketData(spark, data_dir), make_scratch_path(spark, "archive")
    )


TICK_ARCHIVE_SQL = f"""
SELECT {sql.utc_date("ts")} AS tick_date,
    CASE WHEN tidied NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
        WHEN price IS NULL OR isnan(price) THEN 'no_price'
        WHEN isinf(price) OR price <= 0 THEN 'bad_price'
        ELSE 'accepted' END AS status,
    count(DISTINCT seq) AS tick_count, count(DISTINCT tidied) AS symbol_count, count(*) - count(DISTINCT seq) AS copies
FROM (
    SELECT *, translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM price_ticks)
GROUP BY 1, 2
"""


def tick_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price spikes that deviate more than 5% from a nine-tick rolling median.

    The window covers the quote and four on each side, so quotes at either end of a series are not checked.
    A single spike distorts a bar's high or low and affects the indicators for nine bars.
    """
    return feed.find_spikes(MarketData(spark, data_dir).ticks(), reach=4, limit=0.05)


TICK_SPIKE_REPORT_SQL = f"""
SELECT seq, symbol, ts, price, median(price) OVER w AS local_median, price / local_median - 1 AS deviation
FROM {sql.QUOTES} WINDOW w AS ({sql.TICK_WINDOW} ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
QUALIFY count(*) OVER w = 9 AND abs(deviation) > 0.05::DOUBLE
"""


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of stale quotes where the price is unchanged for at least an hour.

    A frozen feed produces flat windows, for which the indicators are undefined. A run requires at least three
    ticks and is ``ongoing`` if it includes the instrument's latest tick.
    """
    return feed.find_frozen_runs(
        MarketData(spark, data_dir).ticks(),
        min_ticks=3,
        min_duration=timedelta(hours=1),
    )


FROZEN_QUOTE_RUNS_SQL = f"""
SELECT symbol, arg_min(seq, n) AS first_seq, min(ts) AS first_ts, max(ts) AS last_ts, price,
    count(*) AS tick_count, max(n) = max(total) AS ongoing
FROM (
    SELECT *, row_number() OVER ({sql.TICK_WINDOW}) AS n, count(*) OVER (PARTITION BY symbol) AS total,
        n - row_number() OVER (PARTITION BY symbol, price ORDER BY ts, seq) AS run
    FROM {sql.QUOTES})
GROUP BY symbol, price, run HAVING tick_count >= 3 AND epoch_us(last_ts) - epoch_us(first_ts) >= {sql.HOUR}
"""


def clipped_move_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's typical range of tick-to-tick returns, for calibrating spike thresholds.

    Iterative sigma clipping drops returns more than four standard deviations from the mean until no outliers
    remain. The remaining returns define the band. Each instrument needs at least 30 returns.
    """
    return move_bands.sigma_clip_returns(
        MarketData(spark, data_dir).ticks(), sigmas=4, min_moves=30
    )


CLIPPED_MOVE_BANDS_SQL = f"""
WITH RECURSIVE clipping AS (
    SELECT symbol, count(*) AS move_count, 0 AS rounds, list(move) AS kept
    FROM (SELECT symbol, ln(price / lag(price) OVER ({sql.TICK_WINDOW})) AS move FROM {sql.QUOTES})
    WHERE move IS NOT NULL GROUP BY symbol HAVING move_count >= 30
    UNION ALL
    SELECT symbol, move_count, rounds + 1, [x FOR x IN kept IF abs(x - centre) <= reach]
    FROM (SELECT *, list_avg(kept) AS centre, 4 * list_stddev_samp(kept) AS reach FROM clipping)
    WHERE list_min(kept) < list_max(kept) AND greatest(list_max(kept) - centre, centre - list_min(kept)) > reach)
SELECT symbol, move_count, rounds, len(kept) AS kept_count, list_stddev_samp(kept) AS move_stddev,
    list_min(kept) AS lowest_move, list_max(kept) AS highest_move
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
"""


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feed latency quantiles per market, including the far tail, to size the heal window.

    Returns one row per market and UTC day, with delays in microseconds. The count and maximum are exact;
    each quantile has a rank error of at most about 0.01%.
    """
    data = MarketData(spark, data_dir)
    return feed.delay_quantiles(data.ticks(), data.instruments())


def active_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed coverage per day and over the trailing week.

    A drop in distinct instruments or instrument-minutes indicates a partial feed outage. The approximate
    counts have a standard error of about 1%.
    """
    return feed.daily_coverage(MarketData(spark, data_dir).ticks())
