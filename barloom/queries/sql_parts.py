"""Pieces of DuckDB SQL that the statements beside the queries share."""

from __future__ import annotations

from barloom.queries.snapshot import SNAPSHOT_TIME

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

NOW = f"TIMESTAMPTZ '{SNAPSHOT_TIME}'"
WIDTH = f"(CASE timeframe WHEN '6h' THEN {6 * HOUR} WHEN '1d' THEN {DAY} END)"
KEY = "symbol, timeframe, date_time"
BAR_WINDOW = "PARTITION BY symbol, timeframe ORDER BY date_time"
TICK_WINDOW = "PARTITION BY symbol ORDER BY ts, seq"
PRICES_AS_DOUBLE = "open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close"
HAS_COMPLETE_PRICES = "open <> 0 AND high <> 0 AND low <> 0 AND close <> 0"
HAS_POSITIVE_PRICES = "open > 0 AND high > 0 AND low > 0 AND close > 0"
OHLC = """first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, seq) AS close, count(*) AS tick_count"""

BARS_6H = "(SELECT symbol, '6h' AS timeframe, bucket_6h AS date_time, open, high, low, close FROM ohlc_6h)"
BARS_1D = "(SELECT symbol, '1d' AS timeframe, bucket_daily AS date_time, open, high, low, close FROM ohlc_daily)"
BARS = f"({BARS_6H} UNION ALL {BARS_1D})"
CLEAN_BARS = f"(FROM {BARS} WHERE {HAS_COMPLETE_PRICES})"
QUOTES = "(SELECT DISTINCT * FROM price_ticks WHERE price > 0 AND isfinite(price))"
QUOTES_BY_TIMEFRAME = f"(SELECT *, unnest(['6h', '1d']) AS timeframe FROM {QUOTES})"
REVISIONS = "(SELECT DISTINCT * FROM bar_revisions)"
BAR_STATES = (
    f"(FROM {BARS} UNION ALL BY NAME SELECT * EXCLUDE (published_at) FROM {REVISIONS})"
)


def bucket(moment: str, width: int | str) -> str:
    """The start of the UTC bucket that holds ``moment``. Widths are in microseconds."""
    return f"make_timestamptz(epoch_us({moment}) - (epoch_us({moment}) % {width} + {width}) % {width})"


def aligned_time_bucket(moment: str, width: str) -> str:
    """Like :func:`bucket`, for any width: buckets are counted from Monday, 3 January 2000."""
    elapsed = f"(epoch_us({moment}) - epoch_us(TIMESTAMP '2000-01-03'))"
    return f"make_timestamptz(epoch_us({moment}) - ({elapsed} % {width} + {width}) % {width})"


def parse_width_micros(text: str) -> str:
    """A width that is written like '6 hours', in microseconds."""
    return f"(epoch({text}::INTERVAL)::BIGINT * 1000000)"


def add_micros(moment: str, micros: int | str) -> str:
    """``moment`` plus an exact duration."""
    return f"make_timestamptz(epoch_us({moment}) + ({micros}))"


def utc_date(moment: str) -> str:
    """The calendar day in UTC."""
    return f"make_timestamp(epoch_us({moment}))::DATE"


def finite_or_null(value: str) -> str:
    """The value, or null if it is NaN or infinite."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def classify_zone(slowd: str) -> str:
    """'overbought', 'oversold' or null."""
    return f"(CASE WHEN {finite_or_null(slowd)} > 80 THEN 'overbought' WHEN {finite_or_null(slowd)} < 20 THEN 'oversold' END)"


def with_asset_class(rows: str) -> str:
    """Adds the symbol's ``asset_class``, or 'unknown'."""
    return f"""(SELECT r.*, coalesce(i.asset_class, 'unknown') AS asset_class
        FROM {rows} r LEFT JOIN instruments i USING (symbol))"""


def latest(rows: str, version: str) -> str:
    """Each bar's row with the highest ``version``."""
    return f"(FROM {rows} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {version} DESC NULLS LAST) = 1)"


def newest(rows: str, count: int) -> str:
    """Each series' last ``count`` rows."""
    return f"(FROM {rows} QUALIFY row_number() OVER ({BAR_WINDOW} DESC) <= {count})"


def aggregate_ticks_to_bars(ticks: str) -> str:
    """Bars from ticks that are labelled with a timeframe."""
    return f"(SELECT symbol, timeframe, {bucket('ts', WIDTH)} AS date_time, {OHLC} FROM {ticks} GROUP BY ALL)"


def missing_buckets(bars: str) -> str:
    """Each bar once for every bucket start before its ``next_bar``, as ``missing``, and whether it was ``closed``."""
    starts = f"range(epoch_us({bucket('date_time', WIDTH)}) + {WIDTH}, epoch_us(next_bar), {WIDTH})"
    return f"""(
        SELECT *, EXISTS (
            FROM instruments i JOIN market_closures c USING (market)
            WHERE i.symbol = b.symbol AND c.closed_on = {utc_date("b.missing")}) AS closed
        FROM (
            SELECT *, make_timestamptz(unnest({starts})) AS missing
            FROM (SELECT *, lead(date_time) OVER ({BAR_WINDOW}) AS next_bar FROM {bars})) b)"""


def with_fast_k(
    bars: str, keys: str = "symbol, timeframe", length: int | str = 9
) -> str:
    """Adds ``highest_high``, ``lowest_low`` and ``fastk``."""
    return f"""(
        SELECT *, 100 * (close::DOUBLE - lowest_low) / nullif(highest_high - lowest_low, 0) AS fastk
        FROM (
            SELECT *,
                CASE WHEN count(high) OVER w = {length} THEN max(high) OVER w END::DOUBLE AS highest_high,
                CASE WHEN count(low) OVER w = {length} THEN min(low) OVER w END::DOUBLE AS lowest_low
            FROM {bars}
            WINDOW w AS (PARTITION BY {keys} ORDER BY date_time ROWS {length} - 1 PRECEDING)))"""


def with_cci(
    bars: str, name: str, length: int | str, keys: str = "symbol, timeframe"
) -> str:
    """Adds ``<name>``, ``<name>_sma`` and ``<name>_mad``. Flatness is judged on the unrounded sums of prices."""
    return f"""(
        SELECT * EXCLUDE (sums),
            list_avg(sums::DOUBLE[]) / 3 AS {name}_sma,
            CASE WHEN list_min(sums) = list_max(sums) THEN 0
                ELSE list_avg([abs(x::DOUBLE - list_avg(sums::DOUBLE[])) FOR x IN sums]) / 3 END AS {name}_mad,
            ((high + low + close)::DOUBLE / 3 - {name}_sma) / nullif(0.015 * {name}_mad, 0) AS {name}
        FROM (
            SELECT *,
                CASE WHEN count(high + low + close) OVER w = {length} THEN list(high + low + close) OVER w END AS sums
            FROM {bars}
            WINDOW w AS (PARTITION BY {keys} ORDER BY date_time ROWS {length} - 1 PRECEDING)))"""


def with_ema(
    rows: str,
    name: str,
    value: str,
    span: int | str,
    keys: str = "symbol, timeframe",
    order: str = "date_time",
) -> str:
    """The recursion itself, one row of each series at a time."""
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS n, 2 / ({span} + 1.0::DOUBLE) AS a
            FROM {rows}),
        walk AS (
            SELECT {keys}, n + 1 AS n, {value}::DOUBLE AS y, 1 AS gap FROM numbered WHERE n = 1
            UNION ALL
            SELECT {keys}, n + 1,
                coalesce((pow(1 - a, gap) * y + a * {value}) / (pow(1 - a, gap) + a), {value}, y),
                CASE WHEN {value} IS NULL THEN gap + 1 ELSE 1 END
            FROM walk JOIN numbered USING ({keys}, n))
        SELECT numbered.* EXCLUDE (n, a), y AS {name}
        FROM numbered JOIN (SELECT * REPLACE (n - 1 AS n) FROM walk) USING ({keys}, n))"""


def with_slowd(
    bars: str,
    keys: str = "symbol, timeframe",
    length: int | str = 9,
    span: int | str = 3,
) -> str:
    """Adds the columns of :func:`with_fast_k` and ``slowd``."""
    return with_ema(with_fast_k(bars, keys, length), "slowd", "fastk", span, keys)


def with_indicators(
    bars: str, keys: str = "symbol, timeframe", periods: tuple = (9, 3, 3, 9)
) -> str:
    """Adds ``slowd``, ``cci3`` and ``cci9``, with their ingredients."""
    length, span, short, long = periods
    return with_slowd(
        with_cci(with_cci(bars, "cci3", short, keys), "cci9", long, keys),
        keys,
        length,
        span,
    )


def with_profile_indicators(bars: str, condition: str) -> str:
    """The indicators under each profile with positive periods, over the bars that meet ``condition`` for it."""
    periods = ("k_period", "d_period", "cci_short", "cci_long")
    valid = " AND ".join(f"{name} > 0" for name in periods)
    per_profile = f"(FROM {bars} JOIN indicator_settings ON {valid} AND {condition})"
    return with_indicators(per_profile, "profile, symbol", periods)


INDICATOR_COLUMNS = f"{KEY}, slowd, cci3, cci9"
FINITE_INDICATORS = f"{finite_or_null('slowd')} AS slowd, {finite_or_null('cci3')} AS cci3, {finite_or_null('cci9')} AS cci9"
IN_LOOKBACK = f"date_time >= {add_micros(bucket(NOW, WIDTH), f'-31 * {WIDTH}')}"
TICK_BARS = aggregate_ticks_to_bars(QUOTES_BY_TIMEFRAME)
BACKFILL = f"(SELECT {INDICATOR_COLUMNS}, {NOW} AS updated_at FROM {with_indicators(CLEAN_BARS)})"
RECENT_BARS = f"(FROM {BARS} WHERE {IN_LOOKBACK})"
REFRESH = f"(SELECT {INDICATOR_COLUMNS}, {NOW} AS updated_at FROM {newest(with_indicators(RECENT_BARS), 3)})"
