"""Backfill, incremental refresh and other jobs that write indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.backfill import (
    backfill_from_ticks,
    backfill_rows,
    export_backfill,
    repair_revised,
    repair_store,
)
from barloom.plans.catalog_refresh import refresh_targets
from barloom.plans.daily_loads import apply_daily_loads, load_ledger
from barloom.plans.profiles import load_profiles, refresh_profiles
from barloom.plans.refresh import (
    compare_with_backfill,
    refresh_rows,
    refresh_rows_by_count,
    run_catch_up,
    run_refresh,
    warmup_bars,
)
from barloom.plans.store import (
    apply_writes,
    indicator_table,
    open_store,
    publish_writes,
)
from barloom.queries import sql_parts as sql
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import SIX_HOURS
from barloom.sources.csv_export import read_export, write_export
from barloom.sources.database import get_configured_database, configured_or_embedded
from barloom.sources.market_data import MarketData
from barloom.storage import make_scratch_path, stage


def _upsert_sql(source: str) -> str:
    return f"""
    SELECT {sql.INDICATOR_COLUMNS}, updated_at FROM stored_indicators ANTI JOIN {source} USING ({sql.KEY})
    UNION ALL
    SELECT {sql.INDICATOR_COLUMNS}, updated_at FROM {source}
    """


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Slow %D and both commodity channel indexes for every cleaned bar in every series.

    This is the full-history computation used by the export and repair jobs. The first bars of each series
    are included, with null indicators until their windows are full.
    """
    return backfill_rows(MarketData(spark, data_dir).bars(), SNAPSHOT_TIME)


BACKFILL_SQL = f"SELECT * FROM {sql.BACKFILL}"


def backfill_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backfill to CSV and read it back.

    Makes the full indicator history available to tools outside Spark. Each series is written to a single file
    in time order, with nulls as empty fields.
    """
    return export_backfill(
        MarketData(spark, data_dir), make_scratch_path(spark, "backfill"), SNAPSHOT_TIME
    )


BACKFILL_CSV_EXPORT_SQL = (
    f"SELECT {sql.KEY}, updated_at, slowd, cci3, cci9 FROM {sql.BACKFILL}"
)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored indicator table to CSV and read it back unchanged."""
    export_dir = make_scratch_path(spark, "export")
    write_export(MarketData(spark, data_dir).stored_indicators(), export_dir)
    return read_export(spark, export_dir)


EXPORT_CSV_SQL = (
    f"SELECT {sql.KEY}, updated_at, slowd, cci3, cci9 FROM stored_indicators"
)


def backfill_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a full backfill to repair missing and stale rows, and return the indicator table.

    The row for every cleaned bar is overwritten, even if the new values are null. Stored rows with no matching
    cleaned bar are unchanged.
    """
    data = MarketData(spark, data_dir)
    store = open_store(data, make_scratch_path(spark, "store"))
    repair_store(data, store, SNAPSHOT_TIME)
    return store.read()


BACKFILL_INTO_STORE_SQL = (
    f"WITH written AS MATERIALIZED {sql.BACKFILL} {_upsert_sql('written')}"
)


def targeted_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each revised series from its earliest revised bar onward and return the indicator table.

    Corrects rows made stale by late revisions while writing far less than a full backfill. Bars are cleaned
    first, and stored rows with no matching cleaned bar are unchanged.
    """
    data = MarketData(spark, data_dir)
    store = open_store(data, make_scratch_path(spark, "store"))
    repair_revised(data, store, SNAPSHOT_TIME)
    return store.read()


_CURRENT_BARS = (
    f"(FROM {sql.latest(sql.BAR_STATES, 'revision')} WHERE {sql.HAS_COMPLETE_PRICES})"
)
TARGETED_REPAIR_SQL = f"""
WITH written AS MATERIALIZED (
    SELECT {sql.INDICATOR_COLUMNS}, {sql.NOW} AS updated_at FROM {sql.with_indicators(_CURRENT_BARS)} b
    WHERE EXISTS (
        FROM bar_revisions r WHERE r.symbol = b.symbol AND r.timeframe = b.timeframe AND r.date_time <= b.date_time))
{_upsert_sql("written")}
"""


def ticks_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every instrument's indicator history at both timeframes directly from raw quotes.

    Intended for markets that have no bar tables yet. Bars are only an intermediate result. Returns the
    written indicator table.
    """
    store = indicator_table(spark, make_scratch_path(spark, "store"))
    backfill_from_ticks(MarketData(spark, data_dir), store)
    return store.read().drop("updated_at")


TICKS_TO_INDICATORS_SQL = (
    f"SELECT {sql.INDICATOR_COLUMNS} FROM {sql.with_indicators(sql.TICK_BARS)}"
)


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a refresh would write (dry run), including series that are not in the catalog."""
    return refresh_rows(MarketData(spark, data_dir).bars(), SNAPSHOT_TIME)


REFRESH_SQL = f"SELECT * FROM {sql.REFRESH}"


def refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each catalog series' in-progress bar and the two before it, and return the indicator table.

    Reads only the last 32 buckets of bars, without cleaning, so the cost does not grow with the history.
    All series are updated atomically, and all other rows are unchanged.
    """
    data = MarketData(spark, data_dir)
    store = open_store(data, make_scratch_path(spark, "store"))
    run_refresh(data, store, SNAPSHOT_TIME)
    return store.read()


REFRESH_CYCLE_SQL = f"""
WITH written AS MATERIALIZED (FROM {sql.REFRESH} SEMI JOIN series_catalog USING (symbol, timeframe))
{_upsert_sql("written")}
"""


def refresh_to_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each target table in the catalog from its source bar table and return all target rows.

    Intended for consumers that expect one table per series. Targets are updated atomically, in the session's database
    if one is configured and otherwise in a directory. Targets with conflicting catalog entries are logged and skipped.
    """
    destination = get_configured_database(spark) or make_scratch_path(spark, "targets")
    return refresh_targets(
        MarketData(spark, data_dir), destination, SNAPSHOT_TIME
    ).read()


_TARGET_KEY = "schema_name, target_table"
REFRESH_TO_TARGET_TABLES_SQL = f"""
WITH targets AS MATERIALIZED (
    FROM (SELECT DISTINCT * FROM series_catalog) QUALIFY count(*) OVER (PARTITION BY {_TARGET_KEY}) = 1
), recent AS MATERIALIZED (
    SELECT {_TARGET_KEY}, date_time, high, low, close, {sql.parse_width_micros("bucket_width")} AS width
    FROM targets t JOIN {sql.BARS} b
        ON b.symbol = t.symbol AND t.source_table = if(b.timeframe = '6h', 'ohlc_6h', 'ohlc_daily')
    WHERE date_time >= {sql.add_micros(sql.aligned_time_bucket(sql.NOW, "width"), "-31 * width")}
), written AS MATERIALIZED (
    SELECT {_TARGET_KEY}, date_time, slowd, cci3, cci9, {sql.NOW} AS updated_at
    FROM {sql.with_indicators("recent", _TARGET_KEY)}
    QUALIFY row_number() OVER (PARTITION BY {_TARGET_KEY} ORDER BY date_time DESC) <= 3)
SELECT {_TARGET_KEY}, date_time, {sql.FINITE_INDICATORS}, updated_at
FROM targets JOIN stored_indicators USING (symbol, timeframe) ANTI JOIN written USING ({_TARGET_KEY}, date_time)
UNION ALL FROM written
"""


def refresh_by_bar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refresh rows with a lookback of 32 bars instead of 32 buckets.

    A time-based cutoff leaves too few bars for a thinly traded series and none for a paused one. A row-based
    lookback computes the latest three rows of every series with a full warm-up.
    """
    return refresh_rows_by_count(MarketData(spark, data_dir).bars(), SNAPSHOT_TIME)


REFRESH_BY_BAR_COUNT_SQL = f"""
SELECT {sql.INDICATOR_COLUMNS}, {sql.NOW} AS updated_at FROM {sql.newest(sql.with_indicators(sql.newest(sql.BARS, 32)), 3)}
"""


def refresh_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 6-hour refresh for each valid profile. Rejected profiles are logged with the reason.

    Each profile defines its own indicator periods, lookback and heal window. The output columns are always
    named ``cci3`` and ``cci9``, regardless of the periods.
    """
    data = MarketData(spark, data_dir)
    profiles = load_profiles(data.profiles(), for_refresh=True)
    return refresh_profiles(data.bars(SIX_HOURS), profiles, SNAPSHOT_TIME).drop(
        "timeframe"
    )


_WARMUP = "CASE WHEN d_period > 1 THEN ceil(ln(0.001) / ln(1 - 2 / (d_period + 1)))::BIGINT ELSE 0 END"
_LOOKBACK = f"(greatest(k_period::BIGINT + d_period - 1 + {_WARMUP}, cci_long) + 10)::HUGEINT * {sql.WIDTH}"
_CURRENT_BUCKET = f"epoch_us({sql.bucket(sql.NOW, sql.WIDTH)})"
_PROFILE_LOOKBACK_FILTER = (
    f"heal_buckets >= 0 AND epoch_us(date_time) + {_LOOKBACK} >= {_CURRENT_BUCKET}"
)
REFRESH_BY_PROFILE_SQL = f"""
SELECT profile, symbol, date_time, slowd, cci3, cci9
FROM {sql.with_profile_indicators(sql.BARS_6H, _PROFILE_LOOKBACK_FILTER)}
QUALIFY row_number() OVER (PARTITION BY profile, symbol ORDER BY date_time DESC) - 1 <= heal_buckets
"""


def outage_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up each series from its last stored row after an outage and return the rows written.

    A regular refresh would write only the latest three rows and leave a gap before them. A series with no
    stored rows is written from its first bar.
    """
    data = MarketData(spark, data_dir)
    return run_catch_up(
        data, open_store(data, make_scratch_path(spark, "store")), SNAPSHOT_TIME
    )


_CATCH_UP_BARS = f"""(
    FROM {sql.BARS}
    LEFT JOIN (SELECT symbol, timeframe, max(date_time) AS resume FROM stored_indicators GROUP BY ALL)
        USING (symbol, timeframe)
    WHERE resume IS NULL OR date_time >= {sql.add_micros("resume", f"-31 * {sql.WIDTH}")})"""
OUTAGE_CATCH_UP_SQL = f"""
SELECT {sql.KEY}, c.slowd, c.cci3, c.cci9, CASE WHEN s.updated_at IS NULL THEN 'insert' ELSE 'update' END AS write_kind
FROM {sql.with_indicators(_CATCH_UP_BARS)} c LEFT JOIN stored_indicators s USING ({sql.KEY})
WHERE resume IS NULL OR date_time >= resume
"""


def warmup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator warm-up bars, showing where a time-based lookback is too short for a sparse series.

    These are the latest 26 bars of each series. Rows where ``in_lookback`` is false are bars that a refresh
    needs but would not read.
    """
    return warmup_bars(MarketData(spark, data_dir).bars(), SNAPSHOT_TIME)


WARMUP_HISTORY_SQL = f"""
SELECT {sql.KEY}, {sql.PRICES_AS_DOUBLE}, row_number() OVER ({sql.BAR_WINDOW} DESC)::INT AS recency,
    {sql.IN_LOOKBACK} AS in_lookback, recency <= 3 AS in_heal_window
FROM {sql.BARS} QUALIFY recency <= 26
"""


def refresh_backfill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Slow %D between the refresh and the backfill for each bar that a refresh writes.

    Differences come from the refresh's short lookback and uncleaned input. A large ``gap`` indicates that the
    series needs a longer lookback or contains invalid bars.
    """
    return compare_with_backfill(MarketData(spark, data_dir).bars(), SNAPSHOT_TIME)


REFRESH_BACKFILL_GAP_SQL = f"""
SELECT {sql.KEY}, r.slowd AS slowd_refresh, b.slowd AS slowd_backfill, r.slowd - b.slowd AS gap
FROM {sql.REFRESH} r LEFT JOIN {sql.BACKFILL} b USING ({sql.KEY})
"""


def upsert_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of writes and return the updated indicator table.

    Writes to the same bar are deduplicated by keeping the highest ``write_id``, and values are stored as is.
    Rows are never deleted.
    """
    data = MarketData(spark, data_dir)
    store = open_store(data, make_scratch_path(spark, "store"))
    apply_writes(store, data.indicator_writes())
    return store.read()


UPSERT_INDICATORS_SQL = _upsert_sql(sql.latest("indicator_writes", "write_id"))


def indicator_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily loads and return the ledger of inserted, changed and unchanged counts per load and bar date.

    The indicator table is partitioned by bar date, and a load reads and rewrites only the affected partitions, so a
    late write rewrites one partition regardless of history length. The ledger is committed atomically with the table.
    """
    data = MarketData(spark, data_dir)
    table = open_store(data, make_scratch_path(spark, "store"), by_day=True)
    apply_daily_loads(table, data.indicator_writes())
    return load_ledger(table)


# Union all versions of each bar and order them by load date, with the stored version first.
INDICATOR_LOAD_LEDGER_SQL = f"""
WITH loaded AS (
    SELECT {sql.INDICATOR_COLUMNS}, {sql.utc_date("updated_at")} AS load_date FROM indicator_writes
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY}, load_date ORDER BY write_id DESC) = 1
), states AS MATERIALIZED (
    SELECT load_date, {sql.utc_date("date_time")} AS bar_date, row_number() OVER w = 1 AS is_first,
        (slowd IS DISTINCT FROM lag(slowd) OVER w) OR (cci3 IS DISTINCT FROM lag(cci3) OVER w)
            OR (cci9 IS DISTINCT FROM lag(cci9) OVER w) AS differs
    FROM (FROM loaded UNION ALL BY NAME SELECT {sql.INDICATOR_COLUMNS} FROM stored_indicators)
    WINDOW w AS (PARTITION BY {sql.KEY} ORDER BY load_date NULLS FIRST)
), counted AS (
    SELECT load_date, bar_date, count(*) FILTER (is_first) AS inserted,
        count(*) FILTER (NOT is_first AND differs) AS changed, count(*) FILTER (NOT (is_first OR differs)) AS unchanged
    FROM states WHERE load_date IS NOT NULL GROUP BY ALL)
SELECT *, (
    SELECT count(*) FROM states s
    WHERE is_first AND s.bar_date = c.bar_date AND (s.load_date IS NULL OR s.load_date <= c.load_date)) AS rows_after
FROM counted c
"""


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the indicator writes into a relational database and return a per-series summary of the stored rows.

    Uses the database configured in ``spark.barloom.jdbc.url``. A local session without that setting falls
    back to an embedded database. All writes are committed in one transaction.
    """
    with configured_or_embedded(spark) as database:
        return stage(
            publish_writes(MarketData(spark, data_dir), database, "indicators")
        )


DATABASE_PUBLISH_SQL = f"""
SELECT symbol, timeframe, count(*) AS row_count,
    count(*) FILTER (written AND was_stored IS NULL) AS inserted,
    count(*) FILTER (written AND was_stored) AS updated,
    count(*) FILTER (isfinite(slowd) AND isfinite(cci3) AND isfinite(cci9)) AS complete_rows,
    avg({sql.finite_or_null("slowd")}) AS mean_slowd, max(updated_at) AS last_update
FROM ({UPSERT_INDICATORS_SQL})
LEFT JOIN (SELECT DISTINCT {sql.KEY}, true AS written FROM indicator_writes) USING ({sql.KEY})
LEFT JOIN (SELECT {sql.KEY}, true AS was_stored FROM stored_indicators) USING ({sql.KEY})
GROUP BY ALL
"""
