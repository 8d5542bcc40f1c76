"""Backfill jobs that compute indicators over the full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from barloom.functions.times import FIRST_MONDAY, timeframe_width
from barloom.operators.bars import drop_incomplete_bars
from barloom.operators.history import filter_from_earliest_revised_bar, latest_per_key
from barloom.operators.indicators import (
    add_indicators,
    add_segmented_indicators,
    to_indicator_rows,
)
from barloom.operators.quotes import filter_valid_ticks
from barloom.operators.rollup import build_price_bars, downsample_bars
from barloom.operators.series import SYMBOL_BARS
from barloom.operators.tasks import shuffle_by
from barloom.plans.resampling import minute_bars
from barloom.plans.store import IndicatorStore
from barloom.settings import (
    BAR_KEY,
    SERIES_KEY,
    SIX_HOURS,
    DEFAULT_PERIODS,
    TIMEFRAMES,
    Periods,
)
from barloom.sources.csv_export import read_export, write_export
from barloom.sources.database import Database
from barloom.sources.database_tables import read_listed_bars
from barloom.sources.market_data import MarketData
from barloom.storage import stage


def backfill_rows(
    bars: DataFrame,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
    *,
    clean: bool = True,
) -> DataFrame:
    """Return an indicator row for every bar, including warm-up rows. With ``clean``, drop incomplete bars first."""
    return to_indicator_rows(
        add_indicators(drop_incomplete_bars(bars) if clean else bars, periods), run_time
    )


def export_backfill(
    market_data: MarketData,
    output_dir: str,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
    *,
    file_per_series: bool = False,
) -> DataFrame:
    """Export the indicator history of every series as CSV to ``output_dir``, then read it back and return it."""
    write_export(
        backfill_rows(market_data.bars(), run_time, periods),
        output_dir,
        file_per_series=file_per_series,
    )
    return read_export(market_data.spark, output_dir, file_per_series=file_per_series)


def export_database_backfill(
    database: Database,
    catalog: DataFrame,
    output_dir: str,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
    *,
    file_per_series: bool = False,
) -> None:
    """Export the indicator history as CSV, reading bars from the database tables listed in the catalog."""
    indicators = backfill_rows(
        read_listed_bars(database, catalog, clean=True), run_time, periods
    )
    write_export(indicators, output_dir, file_per_series=file_per_series)


def repair_store(
    market_data: MarketData,
    store: IndicatorStore,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Upsert the full history to fill the gaps and correct the stale rows left by refreshes."""
    store.upsert(backfill_rows(market_data.bars(), run_time, periods))


def repair_revised(
    market_data: MarketData,
    store: IndicatorStore,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Apply the latest bar revisions and upsert only the affected indicator rows."""
    history = market_data.bars()
    revisions = market_data.revisions()
    latest_revisions = latest_per_key(revisions, BAR_KEY, "revision").select(
        *history.columns
    )
    unrevised = history.join(latest_revisions, SERIES_KEY, "left_semi").join(
        latest_revisions, BAR_KEY, "left_anti"
    )
    store.upsert(
        filter_from_earliest_revised_bar(
            backfill_rows(unrevised.unionByName(latest_revisions), run_time, periods),
            revisions,
        )
    )


def backfill_from_ticks(
    market_data: MarketData,
    store: IndicatorStore,
    run_time: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Compute and upsert indicators for both timeframes from a single scan of the raw quotes."""
    six_hour_bars = build_price_bars(
        filter_valid_ticks(market_data.ticks()), SIX_HOURS.width
    )
    labelled_bars = six_hour_bars.withColumn(
        "timeframe", explode(lit([timeframe.label for timeframe in TIMEFRAMES]))
    )
    bars = downsample_bars(
        shuffle_by(labelled_bars, *SERIES_KEY), timeframe_width(), SERIES_KEY
    )
    store.upsert(backfill_rows(bars, run_time, periods, clean=False))


def intraday_history(
    ticks: DataFrame, widths: Sequence[int], periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build bars and indicators for each of ``widths`` (in minutes), splitting skewed series across tasks.

    Only the bars of skewed symbols are staged and reshuffled. A task that reads staged bars into a wide shuffle
    buffers its entire input, so indicators for the other symbols are computed in the task that built their bars.
    """
    return minute_bars(
        ticks,
        widths,
        on_whole=lambda bars, series: add_indicators(bars, periods, series),
        on_split=lambda bars, series: add_segmented_indicators(
            stage(bars), periods, series
        ),
    )


def weekly_history(
    daily_bars: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build weekly bars and their indicators. Weeks start on Monday at 00:00 UTC."""
    weekly_bars = downsample_bars(
        shuffle_by(drop_incomplete_bars(daily_bars), "symbol"),
        timedelta(weeks=1),
        origin=FIRST_MONDAY,
    )
    return add_indicators(weekly_bars, periods, SYMBOL_BARS)
