"""Queries over bar revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import revisions
from barloom.queries import sql_parts as sql
from barloom.settings import DEFAULT_PERIODS
from barloom.sources.market_data import MarketData
from barloom.storage import make_scratch_path, write_table


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of bar versions for point-in-time audits.

    Consecutive revisions with identical prices share a version, while reverting to earlier prices
    starts a new one. A version is valid until the next one is published.
    """
    versions = revisions.version_history(MarketData(spark, data_dir).revisions())
    return write_table(
        versions, f"{make_scratch_path(spark, 'versions')}/bar_versions.parquet"
    )


_BY_REVISION = f"PARTITION BY {sql.KEY} ORDER BY revision"
BAR_VERSION_HISTORY_SQL = f"""
SELECT {sql.KEY}, row_number() OVER w::INT AS version_number, revision, {sql.PRICES_AS_DOUBLE},
    lead(n, 1, total + 1) OVER w - n AS revision_count,
    published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM (
    SELECT *, row_number() OVER ({_BY_REVISION}) AS n, count(*) OVER (PARTITION BY {sql.KEY}) AS total
    FROM {sql.REVISIONS}
    QUALIFY [open, high, low, close] IS DISTINCT FROM lag([open, high, low, close]) OVER ({_BY_REVISION}))
WINDOW w AS ({_BY_REVISION})
"""


def revision_indicator_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bar's point-in-time indicator values as of each of its revisions.

    Backtesting on final bars introduces look-ahead bias from later corrections. Here each row uses only the
    history as of its revision number, so later revisions never change it.
    """
    data = MarketData(spark, data_dir)
    return revisions.indicators_as_of_revision(data.bars(), data.revisions())


_WINDOWS_AS_OF_REVISION = f"""(
    FROM (
        SELECT r.revision, r.date_time AS revised, s.* EXCLUDE (revision)
        FROM {sql.REVISIONS} r JOIN {sql.BAR_STATES} s USING (symbol, timeframe)
        WHERE s.date_time <= r.date_time AND (s.revision IS NULL OR s.revision <= r.revision)
        QUALIFY row_number() OVER (PARTITION BY r.revision, s.date_time ORDER BY s.revision DESC NULLS LAST) = 1)
    QUALIFY row_number() OVER (PARTITION BY revision ORDER BY date_time DESC) <= 9)"""
_CCI_AS_OF_REVISION = sql.with_cci(
    sql.with_cci(_WINDOWS_AS_OF_REVISION, "cci3", 3, "revision"), "cci9", 9, "revision"
)
REVISION_INDICATOR_TRAIL_SQL = f"""
SELECT revision, {sql.KEY}, fastk, cci3, cci9
FROM {sql.with_fast_k(_CCI_AS_OF_REVISION, "revision")} WHERE date_time = revised
"""


def revisions_beyond_heal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving revisions that missed the heal window, to help size that window.

    A revision is late if its series already had at least three newer bars. ``newer_bars`` is the heal count
    needed to include it.
    """
    data = MarketData(spark, data_dir)
    return revisions.find_revisions_beyond_heal_window(data.bars(), data.revisions())


REVISIONS_BEYOND_HEAL_SQL = f"""
SELECT r.revision, symbol, timeframe, r.date_time, r.published_at, count(DISTINCT s.date_time) AS newer_bars
FROM {sql.REVISIONS} r JOIN {sql.BAR_STATES} s USING (symbol, timeframe)
WHERE s.date_time > r.date_time AND (s.revision IS NULL OR s.revision < r.revision)
GROUP BY ALL HAVING newer_bars >= 3
"""


def stale_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that need recomputing because their nine-bar window was revised after they were written.

    Each row reports the number of revised bars in its window, the latest such revision, and whether its
    own bar was revised.
    """
    data = MarketData(spark, data_dir)
    return revisions.find_stale_rows(
        data.bars(),
        data.revisions(),
        data.stored_indicators(),
        DEFAULT_PERIODS.k_period,
    )


STALE_INDICATOR_ROWS_SQL = f"""
WITH windows AS (
    SELECT s.*, b.date_time AS member
    FROM stored_indicators s JOIN (SELECT DISTINCT {sql.KEY} FROM {sql.BAR_STATES}) b USING (symbol, timeframe)
    WHERE b.date_time <= s.date_time
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, s.date_time ORDER BY b.date_time DESC) <= 9)
SELECT symbol, timeframe, w.date_time, count(DISTINCT member)::INT AS revised_bars, max(revision) AS newest_revision,
    bool_or(member = w.date_time) AS own_bar_revised
FROM windows w JOIN bar_revisions r USING (symbol, timeframe)
WHERE r.date_time = member AND r.published_at > w.updated_at
GROUP BY ALL
"""
