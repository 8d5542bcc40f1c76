"""Data quality audits for the bar tables and the indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import audits
from barloom.queries import sql_parts as sql
from barloom.settings import DAILY, SIX_HOURS
from barloom.sources.market_data import MarketData


def store_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit indicator table coverage by counting holes, pending bars and orphan rows per series.

    Returns one row per catalog series, including series with no data. Holes (missing rows within the stored
    range) need a repair and pending bars need a catch-up; orphans indicate bars that were deleted upstream.
    """
    data = MarketData(spark, data_dir)
    return audits.store_coverage(data.catalog(), data.bars(), data.stored_indicators())


STORE_COVERAGE_AUDIT_SQL = f"""
SELECT symbol, timeframe, count(bar) AS bar_count, count(updated_at) AS stored_count,
    max(bar) AS newest_bar, max(newest) AS newest_stored,
    count(bar) FILTER (updated_at IS NULL AND bar BETWEEN oldest AND newest) AS holes,
    count(bar) FILTER (newest IS NULL OR bar > newest) AS pending,
    count(updated_at) FILTER (bar IS NULL) AS orphans
FROM (SELECT DISTINCT symbol, timeframe FROM series_catalog)
LEFT JOIN (
    FROM (SELECT {sql.KEY}, date_time AS bar FROM {sql.BARS}) FULL JOIN stored_indicators USING ({sql.KEY})
) USING (symbol, timeframe)
LEFT JOIN (
    SELECT symbol, timeframe, min(date_time) AS oldest, max(date_time) AS newest FROM stored_indicators GROUP BY ALL
) USING (symbol, timeframe)
GROUP BY ALL
"""


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the bar history that are not explained by market closures.

    Indicator windows are row-based, so they silently span these gaps. Returns one row per pair of consecutive
    bars around a gap, with separate counts of the missing and market-closed buckets between them.
    """
    data = MarketData(spark, data_dir)
    return audits.find_unexplained_gaps(
        data.bars(), data.instruments(), data.closures()
    )


BAR_GAP_REPORT_SQL = f"""
SELECT symbol, timeframe, date_time AS previous_bar, next_bar,
    count(*) FILTER (NOT closed) AS missing_buckets, count(*) FILTER (closed) AS closed_buckets
FROM {sql.missing_buckets(sql.BARS)} GROUP BY ALL HAVING missing_buckets > 0
"""


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped by cleaning and the suspect bars that pass it, per month and asset class.

    Each bar is classified as null, zero or kept. The negative, inverted, outside and flat counts cover only
    kept bars and may overlap; they measure the quality of the indicator input.
    """
    data = MarketData(spark, data_dir)
    return audits.bar_quality(data.bars(exact=True), data.instruments())


BAR_QUALITY_REPORT_SQL = f"""
SELECT timeframe, asset_class, date_trunc('month', {sql.utc_date("date_time")})::DATE AS month_start,
    count(*) AS bar_count,
    count(*) FILTER (has_null) AS null_bars,
    count(*) FILTER (NOT has_null AND 0 IN (open, high, low, close)) AS zero_bars,
    count(*) FILTER (kept) AS kept_bars,
    count(*) FILTER (kept AND NOT ({sql.HAS_POSITIVE_PRICES})) AS negative_bars,
    count(*) FILTER (kept AND high < low) AS inverted_bars,
    count(*) FILTER (kept AND (open > high OR open < low OR close > high OR close < low)) AS outside_bars,
    count(*) FILTER (kept AND high = low) AS flat_bars,
    count(DISTINCT symbol) FILTER (kept IS NOT TRUE) AS affected_symbols
FROM (
    SELECT *, open + high + low + close IS NULL AS has_null, {sql.HAS_COMPLETE_PRICES} AS kept
    FROM {sql.with_asset_class(sql.BARS)})
GROUP BY ALL
"""


def timeframe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bars against aggregated 6-hour bars and return the mismatched days.

    Both sides are cleaned and compared as exact decimals. Each row either identifies the missing side or
    gives each daily price minus the corresponding 6-hour rollup price.
    """
    data = MarketData(spark, data_dir)
    return audits.reconcile_timeframes(
        data.bars(SIX_HOURS, exact=True), data.bars(DAILY, exact=True)
    )


TIMEFRAME_RECONCILIATION_SQL = f"""
WITH days AS (
    SELECT symbol, timeframe, {sql.utc_date("date_time")} AS bar_date, count(*) AS bars,
        [arg_min(open, date_time), max(high), min(low), arg_max(close, date_time)]::DECIMAL(19, 6)[] AS prices
    FROM {sql.CLEAN_BARS} GROUP BY ALL)
SELECT symbol, bar_date,
    CASE WHEN d.bars IS NULL THEN 'no_daily' WHEN h.bars IS NULL THEN 'no_6h' ELSE 'differs' END AS status,
    coalesce(h.bars, 0)::INT AS bars_6h,
    (d.prices[1] - h.prices[1])::DECIMAL(19, 6) AS open_diff, (d.prices[2] - h.prices[2])::DECIMAL(19, 6) AS high_diff,
    (d.prices[3] - h.prices[3])::DECIMAL(19, 6) AS low_diff, (d.prices[4] - h.prices[4])::DECIMAL(19, 6) AS close_diff
FROM (FROM days WHERE timeframe = '6h') h FULL JOIN (FROM days WHERE timeframe = '1d') d USING (symbol, bar_date)
WHERE d.prices IS DISTINCT FROM h.prices
"""


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored 6-hour bars with quotes outside their high-low range.

    A quote above the high or below the low means the bar missed part of the feed. Quotes with no matching
    clean bar are ignored.
    """
    data = MarketData(spark, data_dir)
    return audits.reconcile_ticks(data.ticks(), data.bars(SIX_HOURS), SIX_HOURS)


TICK_BAR_RECONCILIATION_SQL = f"""
SELECT q.symbol, date_time, count(*) AS tick_count,
    count(*) FILTER (price > high::DOUBLE) AS ticks_above, count(*) FILTER (price < low::DOUBLE) AS ticks_below,
    max(price) AS tick_high, min(price) AS tick_low
FROM {sql.QUOTES} q JOIN {sql.BARS_6H} b ON b.symbol = q.symbol AND date_time = {sql.bucket("ts", 6 * sql.HOUR)}
WHERE {sql.HAS_COMPLETE_PRICES} GROUP BY ALL HAVING ticks_above + ticks_below > 0
"""
