"""Queries that replay recorded feeds through the streaming jobs.

Each query splits its feed into batches, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.queries import sql_parts as sql
from barloom.sources.market_data import MarketData
from barloom.storage import make_scratch_path
from barloom.streaming.monitors import PublishLagService, ZoneAlertService
from barloom.streaming.refresh import (
    LoggedRefreshService,
    RefreshService,
    RepairService,
    TickIndicatorService,
)
from barloom.streaming.replay import split_into_batches, replay
from barloom.streaming.service import Service
from barloom.streaming.ticks import SessionService, SlidingRangeService, TickBarService

# Number of consecutive failures after which a replay raises. If unset, it retries indefinitely, like the live job.
MAX_FAILURES_SETTING = "spark.barloom.maxFailures"


def _run_replay(
    data: MarketData,
    service_cls: type[Service],
    args: Sequence = (),
    deliveries: int = 3,
) -> DataFrame:
    feed_sources = {
        "price_ticks": (data.ticks, "seq"),
        "bar_revisions": (data.revisions, "revision"),
        "indicator_writes": (data.indicator_writes, "write_id"),
    }
    batches = {
        feed: split_into_batches(read_feed(), sequence_col, deliveries)
        for feed, (read_feed, sequence_col) in feed_sources.items()
        if feed in service_cls.feeds
    }
    work_dir = make_scratch_path(data.spark, "service")
    return replay(
        lambda: service_cls(data.spark, work_dir, *args),
        batches,
        _get_max_failures(data.spark),
    ).result()


def _get_max_failures(spark: SparkSession) -> int | None:
    limit = spark.conf.get(MAX_FAILURES_SETTING, None)
    return int(limit) if limit else None


def _build_refresh_sql(bars: str) -> str:
    lookback_start = sql.add_micros(
        "max(date_time) OVER (PARTITION BY symbol, timeframe)", f"-31 * {sql.WIDTH}"
    )
    return sql.newest(
        sql.with_indicators(f"(FROM {bars} QUALIFY date_time >= {lookback_start})"), 3
    )


def refresh_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh service, seeded with the bar history, to update each revised series' latest indicators.

    Each micro-batch merges the incoming revisions and rewrites the latest three rows of each affected
    series. The result is those rows after the final micro-batch.
    """
    data = MarketData(spark, data_dir)
    return _run_replay(data, RefreshService, [data.bars()])


_REVISED_SERIES = f"(FROM {sql.latest(sql.BAR_STATES, 'revision')} SEMI JOIN bar_revisions USING (symbol, timeframe))"
REFRESH_SERVICE_STREAM_SQL = (
    f"SELECT {sql.INDICATOR_COLUMNS} FROM {_build_refresh_sql(_REVISED_SERIES)}"
)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh service from a cold start, with the revision stream as its only history."""
    return _run_replay(MarketData(spark, data_dir), RefreshService)


_REVISED_BARS = sql.latest("bar_revisions", "revision")
STREAM_REFRESH_SQL = (
    f"SELECT {sql.INDICATOR_COLUMNS} FROM {_build_refresh_sql(_REVISED_BARS)}"
)


def stream_heal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value the refresh service published per micro-batch, marked current, overwritten or stale.

    The indicator table keeps only the last write, so this audit log shows what a reader could have seen. The
    result depends on how the revisions are batched; this query uses five batches.
    """
    data = MarketData(spark, data_dir)
    return _run_replay(data, LoggedRefreshService, [data.bars()], deliveries=5)


def stream_full_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the full indicator history from a stream of revisions to bars of any age.

    The service starts with no bars, and its result matches a backfill of the bars' final states. It costs more
    per micro-batch than the refresh service, but leaves no stale rows.
    """
    return _run_replay(MarketData(spark, data_dir), RepairService)


_COMPLETE_BARS = f"(FROM {_REVISED_BARS} WHERE {sql.HAS_COMPLETE_PRICES})"
STREAM_FULL_REPAIR_SQL = (
    f"SELECT {sql.INDICATOR_COLUMNS} FROM {sql.with_indicators(_COMPLETE_BARS)}"
)


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote stream into 6-hour and daily bars, excluding ticks that miss the heal window.

    A tick is late if it is received three or more bucket widths after its bar's start. Lateness depends
    only on the tick's own timestamps, so arrival order does not affect the bars.
    """
    return _run_replay(MarketData(spark, data_dir), TickBarService)


_WITHIN_HEAL_WINDOW = (
    f"received_at < {sql.add_micros(sql.bucket('ts', sql.WIDTH), f'3 * {sql.WIDTH}')}"
)
STREAM_TICK_BARS_SQL = f"SELECT * FROM {sql.aggregate_ticks_to_bars(f'(FROM {sql.QUOTES_BY_TIMEFRAME} WHERE {_WITHIN_HEAL_WINDOW})')}"


def stream_ticks_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline from quotes through in-progress 6-hour bars to current indicators.

    Late-arriving ticks are always applied to their bars. The result is each instrument's latest three
    indicator rows.
    """
    return _run_replay(MarketData(spark, data_dir), TickIndicatorService)


STREAM_TICKS_TO_INDICATORS_SQL = f"""
SELECT symbol, date_time, slowd, cci3, cci9 FROM {_build_refresh_sql(sql.TICK_BARS)} WHERE timeframe = '6h'
"""


def stream_sliding_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's high, low and Fast %K over 24-hour sliding windows.

    The slide interval is six hours, so each quote belongs to four windows. Windows are emitted while still
    open and updated when late ticks arrive.
    """
    return _run_replay(MarketData(spark, data_dir), SlidingRangeService)


STREAM_SLIDING_RANGE_SQL = f"""
SELECT * EXCLUDE (open), 100 * (close - low) / nullif(high - low, 0) AS fastk
FROM (
    SELECT symbol, {sql.add_micros(sql.bucket("ts", 6 * sql.HOUR), f"-back * {6 * sql.HOUR}")} AS window_start, {sql.OHLC}
    FROM (SELECT *, unnest(range(4)) AS back FROM {sql.QUOTES}) GROUP BY ALL)
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ticks per instrument to expose feed gaps longer than 30 minutes.

    Ticks with invalid prices still count as activity, and are also counted separately. A late tick can merge
    two sessions.
    """
    return _run_replay(MarketData(spark, data_dir), SessionService)


STREAM_FEED_SESSIONS_SQL = f"""
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count,
    count(*) FILTER ((price > 0 AND isfinite(price)) IS NOT TRUE) AS bad_ticks
FROM (
    SELECT *, count(*) FILTER (silence > {30 * sql.MINUTE}) OVER ({sql.TICK_WINDOW}) AS spell
    FROM (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER ({sql.TICK_WINDOW}) AS silence
        FROM (SELECT DISTINCT * FROM price_ticks)))
GROUP BY symbol, spell
"""


def stream_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per bar whose streamed Slow %D and long CCI are both extreme, and flag if it is still active.

    An in-progress bar is written many times. Subsequent extreme writes increment the alert's ``hits`` instead
    of raising a duplicate alert.
    """
    return _run_replay(MarketData(spark, data_dir), ZoneAlertService)


STREAM_ZONE_ALERTS_SQL = f"""
SELECT {sql.KEY}, {sql.classify_zone("slowd")} AS zone_name, min(write_id) AS first_write_id,
    arg_min(updated_at, write_id) AS raised_at, count(DISTINCT write_id) AS hits,
    max(write_id) = max(newest) AS still_holds
FROM (SELECT *, max(write_id) OVER (PARTITION BY {sql.KEY}) AS newest FROM indicator_writes)
WHERE isfinite(slowd) AND isfinite(cci9) AND (slowd > 80 AND cci9 > 100 OR slowd < 20 AND cci9 < -100)
GROUP BY ALL
"""


def stream_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from quote receipt to bar publication by joining the tick and revision streams.

    A quote is matched with the first revision of its 6-hour bar that is published within six hours of its
    receipt. Unmatched quotes are omitted.
    """
    return _run_replay(MarketData(spark, data_dir), PublishLagService)


STREAM_PUBLISH_LAG_SQL = f"""
SELECT seq, t.symbol, date_time, revision, epoch_us(published_at) - epoch_us(received_at) AS lag_micros
FROM price_ticks t JOIN bar_revisions r ON r.symbol = t.symbol AND date_time = {sql.bucket("ts", 6 * sql.HOUR)}
WHERE timeframe = '6h' AND lag_micros BETWEEN 0 AND {6 * sql.HOUR}
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY published_at, revision) = 1
"""
