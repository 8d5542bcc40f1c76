"""Market-wide queries across instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import market, relations
from barloom.queries import sql_parts as sql
from barloom.settings import SIX_HOURS
from barloom.sources.market_data import MarketData


def market_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten instruments in each asset class, ranked by latest Slow %D.

    Instruments whose latest row has no finite Slow %D are excluded, since a stale value would be misleading.
    Ties are broken by symbol in ascending order.
    """
    data = MarketData(spark, data_dir)
    return market.screen_instruments(
        data.stored_indicators(), data.instruments(), places=10
    )


MARKET_SCREENER_SQL = f"""
SELECT timeframe, asset_class, side,
    row_number() OVER (
        PARTITION BY timeframe, asset_class, side ORDER BY if(side = 'high', -slowd, slowd), symbol)::INT AS place,
    symbol, date_time, slowd, {sql.finite_or_null("cci9")} AS cci9
FROM (SELECT *, unnest(['high', 'low']) AS side FROM {sql.with_asset_class(sql.newest("stored_indicators", 1))})
WHERE isfinite(slowd) QUALIFY place <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overbought and oversold instruments in each asset class at each bar.

    ``breadth`` is the overbought share minus the oversold share, also reported as a nine-bar moving average.
    It distinguishes class-wide moves from moves in a few instruments. The median is exact.
    """
    data = MarketData(spark, data_dir)
    return market.breadth(data.stored_indicators(), data.instruments(), smoothing=9)


MARKET_BREADTH_SQL = f"""
SELECT *, CASE WHEN count(*) OVER w = 9 THEN avg(breadth) OVER w END AS breadth_sma9
FROM (
    SELECT asset_class, timeframe, date_time, count(*) AS members, count(*) FILTER (slowd > 80) AS overbought,
        count(*) FILTER (slowd < 20) AS oversold, median(slowd) AS median_slowd,
        (overbought - oversold) / members AS breadth
    FROM {sql.with_asset_class("stored_indicators")} WHERE isfinite(slowd) GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY asset_class, timeframe ORDER BY date_time ROWS 8 PRECEDING)
"""


def multi_timeframe_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each 6-hour indicator row to the last completed daily row, avoiding look-ahead bias.

    A signal is stronger when both timeframes agree; ``agreement`` indicates whether their Slow %D values
    are on the same side of 50.
    """
    return market.join_last_completed_day(
        MarketData(spark, data_dir).stored_indicators()
    )


MULTI_TIMEFRAME_VIEW_SQL = f"""
WITH readings AS (SELECT {sql.KEY}, {sql.FINITE_INDICATORS} FROM stored_indicators)
SELECT h.symbol, h.date_time, h.slowd, h.cci9, d.date_time AS daily_time, d.slowd AS daily_slowd, d.cci9 AS daily_cci9,
    CASE WHEN h.slowd > 50 AND d.slowd > 50 THEN 'up' WHEN h.slowd < 50 AND d.slowd < 50 THEN 'down'
        WHEN h.slowd IS NOT NULL AND d.slowd IS NOT NULL THEN 'mixed' END AS agreement
FROM (FROM readings WHERE timeframe = '6h') h
LEFT JOIN (FROM readings WHERE timeframe = '1d') d
    ON d.symbol = h.symbol AND d.date_time <= {sql.add_micros("h.date_time", -18 * sql.HOUR)}
QUALIFY row_number() OVER (PARTITION BY h.symbol, h.date_time ORDER BY d.date_time DESC) = 1
"""


def indicator_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each indicator to calibrate overbought and oversold thresholds.

    The conventional thresholds fit some asset classes better than others. Each estimate is a stored value
    with a rank error of at most about 0.1% of its group size.
    """
    data = MarketData(spark, data_dir)
    return market.quantile_bands(
        data.stored_indicators(), data.instruments(), [5, 20, 50, 80, 95]
    )


def _sector_pairs_sql(source: str) -> str:
    return f"""
    WITH members AS MATERIALIZED (FROM {source} JOIN instruments USING (symbol) WHERE x IS NOT NULL)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sector, count(*) AS shared_bars,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM members a JOIN members b USING (sector, date_time)
    WHERE a.symbol < b.symbol GROUP BY ALL HAVING shared_bars >= 30
    """


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Fast %K correlations between instruments in the same sector.

    Returns one row per pair with Fast %K values in at least 30 shared 6-hour buckets. The output grows
    quadratically with sector size, so sectors should be limited to peer groups.
    """
    data = MarketData(spark, data_dir)
    return relations.stochastic_correlations(
        data.bars(SIX_HOURS), data.instruments(), min_shared=30
    )


SECTOR_CORRELATIONS_SQL = _sector_pairs_sql(
    f"(SELECT *, fastk AS x FROM {sql.with_fast_k(sql.CLEAN_BARS)} WHERE timeframe = '6h')"
)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated instruments so that their signals are not treated as independent.

    Two instruments in a sector are linked if their open-to-close returns have a correlation of 0.7 or more
    over at least 30 buckets. Each group is a connected component, identified by its smallest symbol.
    """
    data = MarketData(spark, data_dir)
    return relations.find_comovement_groups(
        data.bars(SIX_HOURS), data.instruments(), min_shared=30, min_correlation=0.7
    )


_BAR_RETURNS = f"(SELECT *, close::DOUBLE / open::DOUBLE - 1 AS x FROM {sql.BARS_6H} WHERE open > 0 AND close > 0)"
COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM ({_sector_pairs_sql(_BAR_RETURNS)}) WHERE correlation >= 0.7),
reach AS (
    SELECT symbol, symbol AS member FROM instruments
    UNION
    SELECT symbol, other FROM reach JOIN edges ON one = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE one = symbol) AS links
FROM reach GROUP BY symbol
"""


def conversion_chain_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each instrument's latest price to its final currency by following its chain of currency pairs.

    The price is the product of the latest positive closes along the chain. The status is 'broken' if the chain
    references an unknown pair and 'loop' if it contains a cycle; both must be fixed in the instruments table.
    """
    data = MarketData(spark, data_dir)
    return relations.final_currency_prices(data.bars(SIX_HOURS), data.instruments())


CONVERSION_CHAIN_PRICES_SQL = """
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT symbol, fx_symbol, price FROM instruments
    LEFT JOIN (SELECT symbol, arg_max(close, bucket_6h)::DOUBLE AS price FROM ohlc_6h WHERE close > 0 GROUP BY ALL)
        USING (symbol)),
walk AS (
    SELECT symbol, fx_symbol, price, [symbol] AS path FROM priced
    UNION ALL
    SELECT w.symbol, p.fx_symbol, w.price * p.price, list_append(path, p.symbol)
    FROM walk w JOIN priced p ON p.symbol = w.fx_symbol WHERE NOT list_contains(path, p.symbol))
SELECT symbol,
    CASE WHEN fx_symbol IS NULL THEN 'ok' WHEN list_contains(path, fx_symbol) THEN 'loop' ELSE 'broken' END AS status,
    if(status = 'ok', path[-1], NULL) AS end_symbol, if(status = 'ok', len(path) - 1, NULL)::INT AS hops,
    if(status = 'ok', price, NULL) AS final_price
FROM walk QUALIFY len(path) = max(len(path)) OVER (PARTITION BY symbol)
"""


def similar_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five nearest neighbours across the market by recent Fast %K.

    The feature vector is the instrument's latest 16 Fast %K values. The search is approximate for large
    markets, but all reported distances are exact.
    """
    return relations.find_similar_series(
        MarketData(spark, data_dir).bars(SIX_HOURS), shape_length=16, count=5
    )
