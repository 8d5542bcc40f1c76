"""Streaming services that keep indicators up to date as bars form and are revised."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    try_element_at,
    when,
)

from barloom.functions.times import (
    MIN_EPOCH_SECONDS,
    bucket_number,
    time_bucket,
    timeframe_width,
)
from barloom.operators.bars import is_complete
from barloom.operators.history import (
    filter_heal_window,
    latest_per_key,
    lookback_start_from_anchor,
    filter_lookback_from_latest,
)
from barloom.operators.indicators import (
    add_indicators,
    to_indicator_rows,
    resume_indicators,
)
from barloom.operators.quotes import filter_valid_ticks
from barloom.operators.rollup import (
    PARTIAL_BAR_SCHEMA,
    add_open_and_close,
    price_aggregates,
)
from barloom.operators.series import BAR_SERIES, RECENT_BARS, Series
from barloom.operators.totals import merge_previous_aggregates, aggregate_by
from barloom.plans.bar_tables import current_bar_table, merge_revisions
from barloom.plans.refresh import refresh_rows_from_latest
from barloom.plans.store import indicator_table
from barloom.settings import (
    BAR_KEY,
    INDICATORS,
    PRICES,
    SERIES_KEY,
    SIX_HOURS,
    DEFAULT_PERIODS,
    TIMEFRAMES,
    Periods,
    Timeframe,
)
from barloom.sources import schemas
from barloom.sources.keyed_table import TOMBSTONE_COLUMN
from barloom.storage import stage
from barloom.streaming.footprint import BatchPruningFilter, build_series_filter
from barloom.streaming.service import Service

_LOOKBACK_BAR_COLUMNS = ["date_time", "high", "low", "close", "revision"]
_LOOKBACKS_SCHEMA = """
    symbol string, timeframe string,
    bars array<struct<date_time: timestamp, high: double, low: double, close: double, revision: long>>
"""
_RESUME_POINTS_SCHEMA = """
    symbol string, timeframe string, points array<struct<date_time: timestamp, slowd: double, first_needed: timestamp>>
"""
_RESUME_POINT_INTERVAL = timedelta(weeks=1)
# Maximum numerical difference between two CCI computations over the same bars.
_CCI_TOLERANCE = 1e-6


class RefreshService(Service):
    """Merges bar revisions into the current bar table and refreshes indicators for the affected series.

    As in the batch refresh, only the forming bar and the heal window are rewritten. Each series' lookback is
    anchored to its own latest bar, so results do not depend on processing time. The few dozen bars in the
    lookback are stored as state, one row per series, so a micro-batch never reads the bar history. State rows
    are clustered by symbol, so a micro-batch with few symbols can skip the files and pages of the others.

    Args:
        history: initial bars used to bootstrap the job. Only read on the first run.
        timeframes: timeframes to process, each with the bar width used for its lookback. Revisions for other
            timeframes are skipped.
    """

    feeds = {"bar_revisions": schemas.REVISIONS}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None = None,
        periods: Periods = DEFAULT_PERIODS,
        timeframes: Sequence[Timeframe] = TIMEFRAMES,
    ) -> None:
        widths = sorted((timeframe.label, timeframe.width) for timeframe in timeframes)
        super().__init__(spark, folder, periods=periods, widths=widths)
        self.periods = periods
        self.width = timeframe_width(timeframes=timeframes)
        self.bars = self.keep(current_bar_table(spark, folder, history))
        self.lookbacks = self.keyed_table(
            "lookbacks", _LOOKBACKS_SCHEMA, ["timeframe", "symbol"]
        )
        self.indicators = self.keep(indicator_table(spark, folder))
        if self.bars.exists and not self.lookbacks.exists:
            self.lookbacks.start_from(
                self._pack(self.bars.read()).repartitionByRange("symbol")
            )

    def stream(self, revisions: DataFrame) -> DataFrame:
        return revisions.where(self.width.isNotNull())

    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The refresh does not read the bar table, so it can run concurrently with the merge.
        with ThreadPoolExecutor(1) as pool:
            merge_future = pool.submit(merge_revisions, self.bars, batch_df, batch_id)
            self._update_lookbacks(batch_df, batch_id)
            indicators_df = add_indicators(
                _explode_lookbacks(self.lookbacks.last_written()),
                self.periods,
                RECENT_BARS,
            )
            merge_future.result()
        self.publish(
            to_indicator_rows(filter_heal_window(indicators_df, self.periods)), batch_id
        )

    def publish(self, indicators_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's indicator rows. Override to write to additional sinks, such as a database."""
        self.indicators.upsert(indicators_df, batch_id)

    def result(self) -> DataFrame:
        return _filter_to_heal_window(
            self.indicators.read(), self.periods, self.width
        ).select(*BAR_KEY, *INDICATORS)

    def _update_lookbacks(self, batch_df: DataFrame, batch_id: int) -> None:
        price_casts = {name: col(name).cast("double") for name in PRICES}
        revised_df = latest_per_key(
            batch_df.withColumns(price_casts).select(
                *SERIES_KEY, *_LOOKBACK_BAR_COLUMNS
            ),
            BAR_KEY,
            "revision",
        )
        existing_df = _explode_lookbacks(
            self.lookbacks.read(build_series_filter(batch_df))
        )
        merged_df = latest_per_key(
            revised_df.unionByName(existing_df).repartition(*SERIES_KEY),
            BAR_KEY,
            "revision",
        )
        self.lookbacks.upsert(self._pack(merged_df), batch_id)

    def _pack(self, bars: DataFrame) -> DataFrame:
        lookback_df = filter_lookback_from_latest(bars, self.periods, self.width)
        return lookback_df.groupBy(*SERIES_KEY).agg(
            collect_list(struct(*_LOOKBACK_BAR_COLUMNS)).alias("bars")
        )


class LoggedRefreshService(RefreshService):
    """A refresh service that also writes every published value to an audit log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None = None,
        periods: Periods = DEFAULT_PERIODS,
        timeframes: Sequence[Timeframe] = TIMEFRAMES,
    ) -> None:
        super().__init__(spark, folder, history, periods, timeframes)
        self.log = self.log_table(
            "log", f"cycle long, {schemas.INDICATOR_ROWS.toDDL()}", sorted_by="cycle"
        )

    def publish(self, indicators_df: DataFrame, batch_id: int) -> None:
        self.log.append(indicators_df.withColumn("cycle", lit(batch_id)), batch_id)
        super().publish(self.log.read().where(col("cycle") == batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return every published row with its ``cycle`` and ``status``.

        A row is 'overwritten' if a later cycle, ``replaced_in_cycle``, published the same bar. Otherwise it
        is 'current', or 'stale' if recomputing from the current bars gives different values. Slow %D is compared
        with a tolerance, as a fraction of its range, to allow for the refresh's truncated lookback.
        """
        recomputed_df = add_indicators(
            self.bars.read().join(self.log.read(), SERIES_KEY, "left_semi"),
            self.periods,
        )
        latest_time = F.max("date_time").over(BAR_SERIES.whole)
        in_lookback = col("date_time") >= lookback_start_from_anchor(
            latest_time, self.periods, self.width
        )
        in_heal_window = (
            in_lookback
            & BAR_SERIES.next("date_time", self.periods.healed_bars).isNull()
        )
        recomputed_df = recomputed_df.select(
            *BAR_KEY, in_heal_window.alias("_healed"), struct(*INDICATORS).alias("_now")
        )
        tolerances = {
            "slowd": 100 * self.periods.tolerance,
            "cci3": _CCI_TOLERANCE,
            "cci9": _CCI_TOLERANCE,
        }
        status = when(isnotnull("replaced_in_cycle"), "overwritten").when(
            col("_healed"), "current"
        )
        for name, tolerance in tolerances.items():
            published = col(name)
            expected = col(f"_now.{name}")
            status = status.when(
                (published.isNull() != expected.isNull())
                | (F.abs(published - expected) > tolerance),
                "stale",
            )
        return (
            self.log.read()
            .withColumn("replaced_in_cycle", Series(BAR_KEY, ["cycle"]).next("cycle"))
            .join(recomputed_df, BAR_KEY)
            .select(
                *self.log.schema.names,
                "replaced_in_cycle",
                status.otherwise("current").alias("status"),
            )
        )


class RepairService(Service):
    """Keeps the full indicator history consistent with a backfill, regardless of a corrected bar's age.

    A correction affects Slow %D from that bar onward, so each micro-batch rewrites the affected series from their
    earliest revised bar. If a bar becomes incomplete, its indicator row is deleted. Each series' moving average is
    saved at weekly resume points. Recomputation starts at the last one before the correction, skipping older bars.
    """

    feeds = {"bar_revisions": schemas.REVISIONS}

    def __init__(
        self, spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
    ) -> None:
        super().__init__(spark, folder, periods=periods)
        self.periods = periods
        self.bars = self.keep(current_bar_table(spark, folder))
        self.indicators = self.keep(indicator_table(spark, folder))
        self.resume_points = self.keyed_table(
            "resume_points", _RESUME_POINTS_SCHEMA, SERIES_KEY
        )

    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_revisions(self.bars, batch_df, batch_id)
        start_points_df = stage(self._starts(self.bars.last_written()))
        first_needed = coalesce(
            "_resume.first_needed", timestamp_seconds(lit(MIN_EPOCH_SECONDS))
        )
        bars = (
            self.bars.read(
                BatchPruningFilter.of(start_points_df, first_needed).onward("date_time")
            )
            .join(start_points_df.drop("points"), SERIES_KEY)
            .where(col("date_time") >= first_needed)
            .withColumn(TOMBSTONE_COLUMN, ~is_complete())
        )
        # Partition incomplete bars separately to exclude them from the windows of complete bars.
        series = BAR_SERIES.within(TOMBSTONE_COLUMN)
        bars_with_window_start = bars.withColumn(
            "first_needed",
            series.previous("date_time", self.periods.longest_window - 1),
        )
        indicators_df = stage(
            resume_indicators(
                bars_with_window_start, col("_resume"), self.periods, series
            )
        )
        affected_df = indicators_df.where(col("date_time") >= col("_oldest"))
        self.indicators.upsert(
            affected_df.withColumn("updated_at", current_timestamp()), batch_id
        )
        # Write the resume points last, because a retry must start from their state before this batch.
        self.resume_points.upsert(
            _extend_resume_points(start_points_df, indicators_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.indicators.read().select(*BAR_KEY, *INDICATORS)

    def _starts(self, revised_df: DataFrame) -> DataFrame:
        """Return each series' ``_oldest`` revised bar time, earlier ``points``, and the last of them as ``_resume``."""
        oldest_df = revised_df.groupBy(*SERIES_KEY).agg(
            F.min("date_time").alias("_oldest")
        )
        existing_df = self.resume_points.read(
            lambda df: df.join(oldest_df, SERIES_KEY, "left_semi")
        )
        unaffected_points = F.filter(
            coalesce("points", array()),
            lambda point: point["date_time"] < col("_oldest"),
        )
        start_points_df = oldest_df.join(existing_df, SERIES_KEY, "left").withColumn(
            "points", unaffected_points
        )
        return start_points_df.withColumn("_resume", try_element_at("points", lit(-1)))


class TickIndicatorService(Service):
    """End-to-end pipeline that aggregates ticks into 6-hour bars and refreshes the affected symbols' indicators.

    Duplicate ticks cannot change a bar's prices, so this job needs no deduplication ledger.
    """

    feeds = {"price_ticks": schemas.TICKS}

    def __init__(
        self, spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
    ) -> None:
        super().__init__(spark, folder, periods=periods)
        self.periods = periods
        self.bars = self.keyed_table(
            "bars", f"{schemas.BAR_KEY_COLUMNS}, {PARTIAL_BAR_SCHEMA}", BAR_KEY
        )
        self.indicators = self.keep(indicator_table(spark, folder))

    def stream(self, ticks: DataFrame) -> DataFrame:
        bar_key_columns = {
            "timeframe": lit(SIX_HOURS.label),
            "date_time": time_bucket("ts", SIX_HOURS.width),
        }
        return filter_valid_ticks(ticks).withColumns(bar_key_columns)

    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregates = price_aggregates()
        existing_df = self.bars.read(
            BatchPruningFilter.of(batch_df, "date_time").same_days("date_time")
        )
        merged_df = merge_previous_aggregates(
            aggregate_by(batch_df, BAR_KEY, aggregates),
            existing_df,
            BAR_KEY,
            aggregates,
        )
        self.bars.upsert(add_open_and_close(merged_df), batch_id)

        # Anchoring on the latest bar updated in this batch gives a lower bound on each symbol's lookback start.
        latest_df = (
            self.bars.last_written()
            .groupBy("symbol")
            .agg(F.max("date_time").alias("date_time"))
        )
        lookback_filter = BatchPruningFilter.of(
            latest_df,
            lookback_start_from_anchor("date_time", self.periods, SIX_HOURS.width),
        )
        lookback_df = self.bars.read(lookback_filter.onward("date_time")).join(
            latest_df, "symbol", "left_semi"
        )
        self.indicators.upsert(
            refresh_rows_from_latest(lookback_df, self.periods), batch_id
        )

    def result(self) -> DataFrame:
        return _filter_to_heal_window(self.indicators.read(), self.periods).select(
            "symbol", "date_time", *INDICATORS
        )


def _extend_resume_points(
    start_points_df: DataFrame, indicators_df: DataFrame
) -> DataFrame:
    """Extend each series' unaffected resume points with the first bar that has a Fast %K in each later week."""
    week = bucket_number("date_time", _RESUME_POINT_INTERVAL)
    is_later_week = isnull("_resume") | (
        week > bucket_number("_resume.date_time", _RESUME_POINT_INTERVAL)
    )
    new_points_df = (
        indicators_df.where(is_later_week & isnotnull("fastk") & ~col(TOMBSTONE_COLUMN))
        .groupBy(*SERIES_KEY, week)
        .agg(F.min(struct("date_time", "slowd", "first_needed")).alias("point"))
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list("point")).alias("_added"))
    )
    extended_points = concat("points", coalesce("_added", array()))
    return start_points_df.join(new_points_df, SERIES_KEY, "left").withColumn(
        "points", extended_points
    )


def _explode_lookbacks(lookbacks: DataFrame) -> DataFrame:
    return lookbacks.select(*SERIES_KEY, inline("bars"))


def _filter_to_heal_window(
    indicators_df: DataFrame, periods: Periods, width: Column | None = None
) -> DataFrame:
    """Return the rows that a refresh keeps up to date. Older rows are frozen once they leave the heal window."""
    return filter_heal_window(
        filter_lookback_from_latest(indicators_df, periods, width), periods
    )
