"""Incremental refresh of the latest indicator rows from a bounded lookback window.

A refresh does not clean its bars, and its Slow %D is reinitialized within the lookback. It therefore only
approximates the backfill; :func:`compare_with_backfill` measures the difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barloom.functions.times import as_utc, is_within
from barloom.operators.bars import drop_incomplete_bars, union_series
from barloom.operators.history import (
    filter_heal_window,
    in_lookback,
    latest_per_key,
    lookback_start_from_anchor,
    earliest_lookback_time,
    filter_lookback_from_latest,
    get_latest_rows,
)
from barloom.operators.indicators import (
    add_indicators,
    add_stochastic,
    to_indicator_rows,
)
from barloom.operators.series import RECENT_BARS
from barloom.plans.store import IndicatorStore
from barloom.settings import (
    BAR_KEY,
    INDICATORS,
    PRICES,
    SERIES_KEY,
    DEFAULT_PERIODS,
    TIMEFRAMES,
    Periods,
    Timeframe,
)
from barloom.sources.catalog import list_timeframes
from barloom.sources.database import Database
from barloom.sources.database_tables import (
    publish_indicators,
    publish_to_listed_tables,
    read_listed_bars,
)
from barloom.sources.market_data import MarketData
from barloom.storage import stage


def refresh_rows(
    bars: DataFrame,
    as_of: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    *,
    clean: bool = False,
) -> DataFrame:
    """Compute the indicator rows for one refresh. Series with no bars in the lookback produce no rows."""
    as_of = as_utc(as_of)
    recent_bars = bars.where(in_lookback(as_of, periods, timeframes))
    indicators = add_indicators(
        drop_incomplete_bars(recent_bars) if clean else recent_bars,
        periods,
        RECENT_BARS,
    )
    return to_indicator_rows(filter_heal_window(indicators, periods), as_of)


def refresh_rows_from_latest(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Like :func:`refresh_rows`, but anchor each series' lookback at its latest bar instead of the current time."""
    return to_indicator_rows(
        filter_heal_window(
            add_indicators(
                filter_lookback_from_latest(bars, periods), periods, RECENT_BARS
            ),
            periods,
        )
    )


def refresh_rows_by_count(
    bars: DataFrame,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Like :func:`refresh_rows`, but measure the lookback in bars, so weekends and thin trading cannot shorten it.

    The trade-off is that no time filter can be pushed down to the scan.
    """
    recent_bars = get_latest_rows(bars, periods.lookback_buckets + 1)
    indicators = add_indicators(recent_bars, periods, RECENT_BARS)
    return to_indicator_rows(
        indicators.where(col("recency") <= periods.healed_bars), run_time
    )


def run_refresh(
    data: MarketData,
    store: IndicatorStore,
    as_of: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
) -> None:
    """Refresh all catalog series for the given timeframes in one atomic upsert."""
    as_of = as_utc(as_of)
    recent_bars = data.bars(
        *timeframes, since=earliest_lookback_time(as_of, timeframes, periods)
    )
    store.upsert(
        refresh_rows(
            recent_bars.join(data.catalog(), SERIES_KEY, "left_semi"),
            as_of,
            periods,
            timeframes,
        )
    )


def listed_bars_as_of(
    data: MarketData,
    as_of: datetime,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    periods: Periods | None = None,
) -> DataFrame:
    """Return the catalog's bars for ``timeframes``, applying each bar's highest revision published by ``as_of``, if any.

    Args:
        periods: if given, exclude bars older than the refresh lookback, so that older monthly partitions are pruned.
    """
    since = periods and earliest_lookback_time(as_of, timeframes, periods)
    bars = data.bars(*timeframes, since=since)
    if data.has("bar_revisions"):
        in_scope = col("timeframe").isin(
            [timeframe.label for timeframe in timeframes]
        ) & is_within("date_time", since, None)
        revisions = data.revisions().where(
            in_scope & (col("published_at") <= as_utc(as_of))
        )
        bars = latest_per_key(
            union_series([bars, revisions]), BAR_KEY, "revision"
        ).select(*BAR_KEY, *PRICES)
    return bars.join(data.catalog(), SERIES_KEY, "left_semi")


def refresh_database(
    database: Database,
    catalog: DataFrame,
    table: str | None = None,
    as_of: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Refresh a database's indicators in one transaction, reading from the bar tables listed in the catalog.

    Each series' lookback is based on its bucket width in the catalog.

    Args:
        table: a single indicator table for all series. Defaults to each series' target table in the catalog.
    """
    as_of = as_utc(as_of)
    timeframes = list_timeframes(catalog)
    recent_bars = read_listed_bars(
        database, catalog, in_lookback(as_of, periods, timeframes)
    )
    rows = refresh_rows(recent_bars, as_of, periods, timeframes)
    if table is None:
        publish_to_listed_tables(database, catalog, rows)
    else:
        publish_indicators(database, table, rows)


def run_catch_up(
    data: MarketData,
    store: IndicatorStore,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Catch up after an outage: upsert and return the indicators from each series' latest stored row onward.

    A regular refresh would leave a gap between that row and the heal window. Series with no stored
    rows are written from their first bar.
    """
    resume_time = col("_resume")
    date_time = col("date_time")
    resume_points = (
        store.read().groupBy(*SERIES_KEY).agg(F.max("date_time").alias("_resume"))
    )
    catch_up_rows = stage(
        data.bars()
        .join(resume_points, SERIES_KEY, "left")
        .where(
            resume_time.isNull()
            | (date_time >= lookback_start_from_anchor(resume_time, periods))
        )
        .transform(add_indicators, periods)
        .where(resume_time.isNull() | (date_time >= resume_time))
        .select(
            *BAR_KEY,
            *INDICATORS,
            when(date_time == resume_time, "update")
            .otherwise("insert")
            .alias("write_kind"),
        )
    )
    store.upsert(to_indicator_rows(catch_up_rows, run_time))
    return catch_up_rows


def warmup_bars(
    bars: DataFrame, as_of: datetime, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each series' warm-up bars by count, flagging those in the time-based lookback and in the heal window."""
    flags = {
        "in_lookback": in_lookback(as_of, periods),
        "in_heal_window": col("recency") <= periods.healed_bars,
    }
    return get_latest_rows(bars, periods.warmup_bars).withColumns(flags)


def compare_with_backfill(
    bars: DataFrame, as_of: datetime, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compare each refreshed Slow %D with the backfill's value for the same bar."""
    refreshed = refresh_rows(bars, as_of, periods).select(
        *BAR_KEY, col("slowd").alias("slowd_refresh")
    )
    backfilled = add_stochastic(drop_incomplete_bars(bars), periods).where(
        in_lookback(as_of, periods)
    )
    joined = refreshed.join(
        backfilled.select(*BAR_KEY, col("slowd").alias("slowd_backfill")),
        BAR_KEY,
        "left",
    )
    return joined.withColumn("gap", col("slowd_refresh") - col("slowd_backfill"))
