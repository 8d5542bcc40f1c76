"""Queries that build, clean and resample bars."""

from __future__ import annotations

import zlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.operators import bars
from barloom.operators.history import head_and_tail
from barloom.operators.range_bars import build_range_bars
from barloom.plans import audits, bar_tables, resampling
from barloom.queries import sql_parts as sql
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import SIX_HOURS
from barloom.sources.market_data import MarketData
from barloom.sources.tiered_history import TieredHistory
from barloom.storage import make_scratch_path

LIVE_SINCE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def unify_bar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all catalog series to a single long-format bar table with a common schema.

    Prices are cast to double but not cleaned. Each bar appears once, tagged with its series' target table,
    even if the catalog has duplicate entries for the series.
    """
    return bar_tables.write_long_table(
        MarketData(spark, data_dir), make_scratch_path(spark, "bars")
    )


UNIFY_BAR_TABLES_SQL = f"""
SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE}, min(target_table) AS target_table
FROM {sql.BARS} JOIN series_catalog USING (symbol, timeframe) GROUP BY ALL
"""


def tiered_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bar history to tiered storage and return control totals per series and tier.

    Bars before 2025 are archived as CSV for portability, and the rest go to a live table that can be queried by name.
    Jobs read both tiers as one history, which is validated against the input before publishing and used to compute
    the totals. Each data directory has its own live table, which is overwritten on every run.
    """
    table_name = f"live_bars_{zlib.crc32(data_dir.encode()):08x}"
    exact_bars = MarketData(spark, data_dir).bars(exact=True)
    history = TieredHistory.publish(
        exact_bars, make_scratch_path(spark, "tiers"), table_name, LIVE_SINCE
    )
    return audits.control_totals(history.stored(), ["tier"])


TIERED_BAR_HISTORY_SQL = f"""
SELECT symbol, timeframe, if(date_time < TIMESTAMPTZ '{LIVE_SINCE}', 'archive', 'live') AS tier,
    count(*) // 4 AS bar_count, min(date_time) AS first_bar, max(date_time) AS last_bar,
    count(*) - count(price) AS null_prices, sum(price)::DOUBLE AS price_sum
FROM (SELECT {sql.KEY}, unnest([open, high, low, close]) AS price FROM {sql.BARS}) GROUP BY ALL
"""


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar history, excluding bars with a null or zero price.

    Feeds use zero for a missing price, and a single zero low would distort the indicators for nine bars.
    Negative, inverted and future-dated bars are retained.
    """
    return bars.drop_incomplete_bars(MarketData(spark, data_dir).bars())


CLEAN_BARS_SQL = f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE} FROM {sql.CLEAN_BARS}"


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three and last three bars of each series.

    Useful for checking where each history starts and ends. Bars are numbered from both ends, so the series
    length can be derived from any row.
    """
    return head_and_tail(MarketData(spark, data_dir).bars(), 3)


SERIES_HEAD_TAIL_SQL = f"""
SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE},
    row_number() OVER ({sql.BAR_WINDOW}) AS from_start, row_number() OVER ({sql.BAR_WINDOW} DESC) AS from_end
FROM {sql.BARS} QUALIFY from_start <= 3 OR from_end <= 3
"""


def tick_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote feed into 6-hour and daily bar tables.

    Quotes are deduplicated and must have a finite, positive price. Timestamp ties are broken by sequence
    number. Returns both tables, read back after writing.
    """
    return bar_tables.roll_up_feed(
        MarketData(spark, data_dir), make_scratch_path(spark, "bars")
    )


TICK_BAR_ROLLUP_SQL = f"SELECT * FROM {sql.TICK_BARS}"


def late_tick_bar_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 6-hour bars changed by ticks received since the snapshot, including late-arriving ticks.

    The feed is split into two batches by arrival time, and the second is loaded without rereading the first.
    A late tick can also change a bar's open. ``write_kind`` distinguishes inserts from updates.
    """
    ticks = MarketData(spark, data_dir).ticks()
    table = bar_tables.loaded_bar_table(spark, make_scratch_path(spark, "bars"))
    received_before_snapshot = col("received_at") < SNAPSHOT_TIME
    bar_tables.load_ticks(table, ticks.where(received_before_snapshot), load=1)
    return bar_tables.load_ticks(table, ticks.where(~received_before_snapshot), load=2)


LATE_TICK_BAR_UPDATE_SQL = f"""
SELECT symbol, {sql.bucket("ts", 6 * sql.HOUR)} AS date_time, {sql.OHLC},
    count(*) FILTER (received_at >= {sql.NOW}) AS added_ticks,
    CASE WHEN min(received_at) < {sql.NOW} THEN 'update' ELSE 'insert' END AS write_kind
FROM {sql.QUOTES} GROUP BY 1, 2 HAVING added_ticks > 0
"""


def merge_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the bar history and return the latest version of each bar.

    The highest revision number takes precedence, regardless of prices or arrival time. ``revision`` is null
    for bars that were never revised.
    """
    data = MarketData(spark, data_dir)
    table = bar_tables.current_bar_table(
        spark, make_scratch_path(spark, "bars"), data.bars()
    )
    bar_tables.merge_revisions(table, data.revisions())
    return table.read()


MERGE_BAR_REVISIONS_SQL = f"SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE}, revision FROM {sql.latest(sql.BAR_STATES, 'revision')}"


def bar_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into one typed bar table, quarantining malformed files and lines.

    Header columns may appear in any case and order. Where files overlap, the later file takes precedence.
    ``file_id`` identifies each bar's source file.
    """
    return bar_tables.ingest_bar_files(
        MarketData(spark, data_dir), make_scratch_path(spark, "ingest")
    )


BAR_FILE_INGEST_SQL = r"""
WITH files AS (
    SELECT file_id, symbol, timeframe, regexp_split_to_array(content, '\r?\n') AS lines,
        [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS names,
        [if(timeframe = '6h', 'bucket_6h', 'bucket_daily'), 'open', 'high', 'low', 'close'] AS wanted
    FROM bar_files),
split AS (
    SELECT *, string_split(unnest(lines[2:]), ',') AS fields, unnest(range(2, len(lines) + 1)) AS line_number
    FROM files WHERE list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted)),
picked AS (
    SELECT *, [trim(fields[list_position(names, name)], ' ') FOR name IN wanted] AS v
    FROM split WHERE len(fields) = len(names))
SELECT symbol, timeframe, try_strptime(v[1], '%Y-%m-%d %H:%M:%S%z') AS date_time,
    try_cast(v[2] AS DOUBLE) AS open, try_cast(v[3] AS DOUBLE) AS high,
    try_cast(v[4] AS DOUBLE) AS low, try_cast(v[5] AS DOUBLE) AS close, file_id
FROM picked
WHERE regexp_full_match(v[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d') AND date_time IS NOT NULL
    AND list_bool_and([regexp_full_match(price, '(-?\d+(\.\d+)?)?') FOR price IN v[2:]])
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, date_time ORDER BY file_id DESC, line_number DESC) = 1
"""


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 1-, 15- and 60-minute bars.

    These allow indicators to run on finer timeframes than the stored ones. Buckets are aligned to UTC, and
    empty buckets produce no bar.
    """
    return resampling.minute_bars(MarketData(spark, data_dir).ticks(), [1, 15, 60])


INTRADAY_BARS_SQL = f"""
SELECT symbol, width_minutes, {sql.bucket("ts", f"(width_minutes::BIGINT * {sql.MINUTE})")} AS date_time, {sql.OHLC}
FROM (SELECT *, unnest([1, 15, 60]) AS width_minutes FROM {sql.QUOTES}) GROUP BY ALL
"""


def local_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily bars by each instrument's local date instead of the UTC date.

    A trading day in Tokyo or New York spans midnight UTC. Day boundaries follow daylight saving time, and
    instruments without a valid time zone fall back to UTC.
    """
    data = MarketData(spark, data_dir)
    return resampling.bars_by_local_day(data.ticks(), data.instruments())


LOCAL_DAY_BARS_SQL = f"""
SELECT symbol, timezone(time_zone, ts)::DATE AS local_date, time_zone, {sql.OHLC},
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT q.*, coalesce(z.name, 'UTC') AS time_zone
    FROM {sql.QUOTES} q
    LEFT JOIN instruments i USING (symbol)
    LEFT JOIN pg_timezone_names() z ON z.name = i.time_zone AND z.name LIKE '%/%')
GROUP BY ALL
"""


def tick_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 100-tick bars, so that more active periods produce more bars.

    Bars are numbered from 1 per instrument and can span day boundaries and trading pauses. The last bar may
    have fewer ticks.
    """
    return resampling.bars_by_tick_count(MarketData(spark, data_dir).ticks(), 100)


TICK_COUNT_BARS_SQL = f"""
SELECT symbol, bar_number, min(ts) AS first_ts, max(ts) AS last_ts, {sql.OHLC}
FROM (SELECT *, (row_number() OVER ({sql.TICK_WINDOW}) + 99) // 100 AS bar_number FROM {sql.QUOTES}) GROUP BY ALL
"""


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build range bars that close once the high-low range reaches 1%.

    One bar can span hours of low volatility, while fast moves produce many. The tick that reaches the threshold
    is included in the bar it closes. Only an instrument's last bar can be unfinished.
    """
    return build_range_bars(MarketData(spark, data_dir).ticks(), 1.01)


RANGE_BARS_SQL = f"""
WITH RECURSIVE ticks AS MATERIALIZED (SELECT *, row_number() OVER ({sql.TICK_WINDOW}) AS n FROM {sql.QUOTES}),
walk AS (
    SELECT symbol, n, 1::BIGINT AS bar_number, price AS top, price AS bottom FROM ticks WHERE n = 1
    UNION ALL
    SELECT t.symbol, t.n, bar_number + ended::INT,
        if(ended, price, greatest(top, price)), if(ended, price, least(bottom, price))
    FROM (SELECT *, top >= bottom * 1.01::DOUBLE AS ended FROM walk) w
    JOIN ticks t ON t.symbol = w.symbol AND t.n = w.n + 1)
SELECT symbol, bar_number, min(ts) AS first_ts, max(ts) AS last_ts, {sql.OHLC}, high >= low * 1.01::DOUBLE AS finished
FROM ticks JOIN walk USING (symbol, n) GROUP BY symbol, bar_number
"""


def local_currency_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 6-hour bars from ticks converted at an FX rate no more than six hours old.

    The rate is the latest quote of the instrument's currency pair at or before the tick (an as-of join).
    Converting after aggregation would be incorrect because the price and the rate peak at different times.
    """
    data = MarketData(spark, data_dir)
    return resampling.converted_bars(
        data.ticks(), data.instruments(), SIX_HOURS.width, timedelta(hours=6)
    )


LOCAL_CURRENCY_BARS_SQL = f"""
SELECT symbol, {sql.bucket("ts", 6 * sql.HOUR)} AS date_time, fx_symbol, {sql.OHLC}
FROM (
    SELECT q.symbol, q.fx_symbol, q.ts, q.seq, q.price * r.rate AS price
    FROM (FROM {sql.QUOTES} JOIN instruments USING (symbol)) q
    ASOF JOIN (SELECT symbol, ts, arg_max(price, seq) AS rate FROM {sql.QUOTES} GROUP BY ALL) r
        ON r.symbol = q.fx_symbol AND r.ts <= q.ts
    WHERE epoch_us(q.ts) - epoch_us(r.ts) <= {6 * sql.HOUR})
GROUP BY ALL
"""


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing buckets in each 6-hour series with the previous close.

    Intended for charts and models that expect regular intervals. Days when the instrument's market is closed
    are not filled. ``is_filled`` flags the synthetic bars.
    """
    data = MarketData(spark, data_dir)
    return resampling.fill_gaps(
        data.bars(SIX_HOURS), data.instruments(), data.closures()
    ).drop("timeframe")


_CLEAN_6H = f"(FROM {sql.BARS_6H} WHERE {sql.HAS_COMPLETE_PRICES})"
GAP_FILLED_BARS_SQL = f"""
SELECT symbol, date_time, {sql.PRICES_AS_DOUBLE}, false AS is_filled FROM {_CLEAN_6H}
UNION ALL
SELECT symbol, missing, close, close, close, close, true FROM {sql.missing_buckets(_CLEAN_6H)} WHERE NOT closed
"""
