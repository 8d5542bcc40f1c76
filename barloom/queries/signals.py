"""Queries for per-series trading signals and their subsequent performance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import signals
from barloom.plans.backtest import backtest
from barloom.plans.portfolios import weekly_portfolios
from barloom.queries import sql_parts as sql
from barloom.settings import DAILY, DEFAULT_PERIODS
from barloom.sources.market_data import MarketData


def indicator_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars where a stored indicator crosses one of its standard thresholds.

    The thresholds are 20 and 80 for Slow %D, 0 for the short CCI, and -100 and 100 for the long CCI.
    Null and non-finite values are skipped, and a single bar can cross two thresholds.
    """
    return signals.level_crossings(MarketData(spark, data_dir).stored_indicators())


INDICATOR_CROSSINGS_SQL = f"""
SELECT {sql.KEY}, indicator_name, crossed_level,
    if(old_value < new_value, 'up', 'down') AS direction, old_value, new_value
FROM (
    SELECT *, lag(new_value) OVER (PARTITION BY symbol, timeframe, indicator_name ORDER BY date_time) AS old_value
    FROM (UNPIVOT stored_indicators ON slowd, cci3, cci9 INTO NAME indicator_name VALUE new_value)
    WHERE isfinite(new_value))
JOIN (VALUES ('slowd', 20), ('slowd', 80), ('cci3', 0), ('cci9', -100), ('cci9', 100)) l(indicator_name, crossed_level)
    USING (indicator_name)
WHERE least(old_value, new_value) < crossed_level AND crossed_level <= greatest(old_value, new_value)
"""


def extreme_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overbought and oversold episodes in the stored Slow %D, with their length and extreme value.

    An episode is a run of consecutive rows above 80 or below 20. It is ``ongoing`` if it includes the series'
    latest row.
    """
    return signals.zone_episodes(MarketData(spark, data_dir).stored_indicators())


EXTREME_ZONE_EPISODES_SQL = f"""
SELECT symbol, timeframe, min(date_time) AS first_time, max(date_time) AS last_time, zone_name, count(*) AS bar_count,
    if(zone_name = 'overbought', max(slowd), min(slowd)) AS extreme_slowd,
    first(date_time ORDER BY if(zone_name = 'overbought', -slowd, slowd), date_time) AS extreme_time,
    min(recency) = 1 AS ongoing
FROM (
    SELECT *, row_number() OVER ({sql.BAR_WINDOW} DESC) AS recency,
        recency + row_number() OVER (PARTITION BY symbol, timeframe, zone_name ORDER BY date_time) AS episode
    FROM (SELECT *, {sql.classify_zone("slowd")} AS zone_name FROM stored_indicators))
WHERE zone_name IS NOT NULL GROUP BY symbol, timeframe, zone_name, episode
"""


def channel_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that close outside the high-low range of the previous nine bars.

    The bars are cleaned first. ``streak`` counts a series' successive breakouts in the same direction,
    regardless of the gaps between them.
    """
    return signals.breakouts(
        MarketData(spark, data_dir).bars(), DEFAULT_PERIODS.k_period
    )


CHANNEL_BREAKOUTS_SQL = f"""
WITH breakouts AS (
    SELECT {sql.KEY},
        CASE WHEN close > max(high) OVER w THEN 'up' WHEN close < min(low) OVER w THEN 'down' END AS direction,
        close::DOUBLE AS close, max(high) OVER w::DOUBLE AS channel_high, min(low) OVER w::DOUBLE AS channel_low
    FROM {sql.CLEAN_BARS} WINDOW w AS ({sql.BAR_WINDOW} ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 9 AND direction IS NOT NULL)
SELECT * EXCLUDE (run),
    row_number() OVER (PARTITION BY symbol, timeframe, direction, run ORDER BY date_time)::INT AS streak
FROM (
    SELECT *, row_number() OVER ({sql.BAR_WINDOW})
        - row_number() OVER (PARTITION BY symbol, timeframe, direction ORDER BY date_time) AS run
    FROM breakouts)
"""


def price_cci_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swing points where the price makes a new extreme but the long CCI does not.

    A higher high with a lower CCI is 'bearish', and a lower low with a higher CCI is 'bullish'. A
    swing point is only confirmed two bars later.
    """
    return signals.divergences(MarketData(spark, data_dir).bars(), reach=2)


PRICE_CCI_DIVERGENCE_SQL = f"""
WITH turns AS (
    SELECT *, unnest([CASE WHEN peak THEN 'bearish' END, CASE WHEN trough THEN 'bullish' END]) AS kind
    FROM (
        SELECT *, high > max(high) OVER w AS peak, low < min(low) OVER w AS trough
        FROM {sql.with_cci(sql.CLEAN_BARS, "cci9", 9)}
        WINDOW w AS ({sql.BAR_WINDOW} ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW)
        QUALIFY count(*) OVER w = 4))
SELECT {sql.KEY}, kind, cci9, lag(date_time) OVER t AS previous_time, lag(cci9) OVER t AS previous_cci9
FROM turns WHERE kind IS NOT NULL WINDOW t AS (PARTITION BY symbol, timeframe, kind ORDER BY date_time)
QUALIFY (kind = 'bearish' AND high > lag(high) OVER t AND previous_cci9 - cci9 > 1e-6)
    OR (kind = 'bullish' AND low < lag(low) OVER t AND cci9 - previous_cci9 > 1e-6)
"""


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 4- and 20-bar forward returns after overbought, oversold and neutral readings.

    This measures the predictive power of the zones. For each timeframe, zone and horizon, it reports the
    number of positive returns, the mean return and the exact median return.
    """
    return signals.forward_returns(MarketData(spark, data_dir).bars(), [1, 4, 20])


SIGNAL_FORWARD_RETURNS_SQL = f"""
SELECT timeframe, coalesce({sql.classify_zone("round(slowd, 6)")}, 'neutral') AS zone_name, horizon,
    count(*) AS bar_count, count(*) FILTER (gain > 0) AS rises, avg(gain) AS mean_gain, median(gain) AS median_gain
FROM (
    SELECT *, lead(close::DOUBLE, horizon) OVER (PARTITION BY symbol, timeframe, horizon ORDER BY date_time)
        / close::DOUBLE - 1 AS gain
    FROM (SELECT *, unnest([1, 4, 20]) AS horizon FROM {sql.with_slowd(f"(FROM {sql.BARS} WHERE {sql.HAS_POSITIVE_PRICES})")}))
WHERE slowd IS NOT NULL AND gain IS NOT NULL GROUP BY ALL
"""


def signal_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether quotes first rose 1% or fell 1% within 48 hours of each stored extreme reading.

    This simulates a trade with a stop-loss and a take-profit. The entry is the first quote at or after the
    time the reading was written.
    """
    data = MarketData(spark, data_dir)
    return signals.touch_outcomes(
        data.stored_indicators(), data.ticks(), 1.01, 0.99, timedelta(hours=48)
    )


SIGNAL_FIRST_TOUCH_SQL = f"""
WITH paths AS (
    SELECT {sql.KEY}, {sql.classify_zone("slowd")} AS zone_name, ts, seq, price,
        first(price) OVER (PARTITION BY {sql.KEY} ORDER BY ts, seq) AS entry_price,
        CASE WHEN price >= entry_price * 1.01::DOUBLE THEN 'up'
            WHEN price <= entry_price * 0.99::DOUBLE THEN 'down' END AS touch
    FROM stored_indicators JOIN {sql.QUOTES} USING (symbol)
    WHERE zone_name IS NOT NULL AND ts >= updated_at AND ts < {sql.add_micros("updated_at", 48 * sql.HOUR)})
SELECT {sql.KEY}, zone_name, entry_price, coalesce(touch, 'none') AS outcome,
    if(touch IS NULL, NULL, ts) AS touch_ts, if(touch IS NULL, NULL, price) AS touch_price
FROM paths QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY touch IS NULL, ts, seq) = 1
"""


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying when Slow %D is below 20 and selling when it is above 80, over the full history.

    The result has one row per trade, with its return and the series' cumulative equity and drawdown.
    Orders are filled at the next bar's open to avoid look-ahead bias.
    """
    return backtest(MarketData(spark, data_dir).bars())


# Sell signals split a series into segments (`spell`). A trade enters on a segment's first buy and exits at its end.
SIGNAL_BACKTEST_SQL = f"""
WITH readings AS MATERIALIZED (
    SELECT {sql.KEY}, {sql.classify_zone("round(slowd, 6)")} AS zone_name,
        lead(date_time) OVER w AS fill_time, lead(open::DOUBLE) OVER w AS fill_price,
        first(close::DOUBLE) OVER ({sql.BAR_WINDOW} DESC) AS last_close,
        count(*) FILTER (round(slowd, 6) > 80) OVER ({sql.BAR_WINDOW} DESC) AS spell
    FROM {sql.with_slowd(f"(FROM {sql.BARS} WHERE {sql.HAS_POSITIVE_PRICES})")} WINDOW w AS ({sql.BAR_WINDOW})
), trades AS (
    SELECT symbol, timeframe, min(fill_time) FILTER (zone_name = 'oversold') AS entry_time,
        arg_min(fill_price, fill_time) FILTER (zone_name = 'oversold') AS entry_price,
        min(fill_time) FILTER (zone_name = 'overbought') AS exit_time,
        coalesce(min(fill_price) FILTER (zone_name = 'overbought'), min(last_close)) AS exit_price
    FROM readings GROUP BY symbol, timeframe, spell HAVING entry_time IS NOT NULL)
SELECT *, 1 - equity / greatest(max(equity) OVER (PARTITION BY symbol, timeframe ORDER BY entry_time), 1) AS drawdown
FROM (
    SELECT *, exit_price / entry_price - 1 AS gain,
        product(exit_price / entry_price) OVER (PARTITION BY symbol, timeframe ORDER BY entry_time) AS equity
    FROM trades)
"""


def ranked_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by daily Slow %D into equal-weighted quintile portfolios, rebalanced weekly.

    If Slow %D predicts the next week's returns, the top and bottom quintiles diverge. Turnover shows how much
    trading the rebalancing requires.
    """
    return weekly_portfolios(MarketData(spark, data_dir).bars(DAILY)).withColumnRenamed(
        "portfolio", "quintile"
    )


RANKED_PORTFOLIOS_SQL = f"""
WITH week_ends AS MATERIALIZED (
    SELECT symbol, date_trunc('week', {sql.utc_date("date_time")})::DATE AS week_start, slowd, close::DOUBLE AS price
    FROM {sql.with_slowd(f"(FROM {sql.BARS_1D} WHERE {sql.HAS_POSITIVE_PRICES})")}
    QUALIFY row_number() OVER (PARTITION BY symbol, week_start ORDER BY date_time DESC) = 1
), ranked AS (
    SELECT *, (1 + 5 * (row_number() OVER (w ORDER BY round(slowd, 6), symbol) - 1) // count(*) OVER w)::INT AS quintile
    FROM week_ends WHERE slowd IS NOT NULL WINDOW w AS (PARTITION BY week_start) QUALIFY count(*) OVER w >= 5
), held AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY week_start) AS turn FROM ranked
), weeks AS (
    SELECT h.week_start, h.quintile, count(*) AS members, avg(coalesce(n.price / h.price - 1, 0)) AS gain,
        avg(if(h.turn > 1, (p.symbol IS NULL)::INT, NULL)) AS turnover
    FROM held h
    LEFT JOIN week_ends n ON n.symbol = h.symbol AND n.week_start = h.week_start + 7
    LEFT JOIN held p ON p.symbol = h.symbol AND p.quintile = h.quintile AND p.turn = h.turn - 1
    GROUP BY ALL)
SELECT *, product(1 + gain) OVER (PARTITION BY quintile ORDER BY week_start) AS equity FROM weeks
"""
