"""Streaming aggregations of ticks into bars, sliding-window ranges and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
)

from barloom.functions.formulas import fast_k
from barloom.functions.numbers import is_valid_price
from barloom.functions.times import (
    bucket_number,
    elapsed_micros,
    micros,
    shift_timestamp,
    time_bucket,
    timeframe_width,
)
from barloom.operators.quotes import filter_valid_ticks
from barloom.operators.rollup import (
    BAR_VALUES,
    PARTIAL_BAR_SCHEMA,
    add_open_and_close,
    bar_aggregates,
)
from barloom.operators.series import Series
from barloom.operators.totals import (
    merge_previous_aggregates,
    merge_partial_aggregates,
    aggregate_by,
)
from barloom.settings import BAR_KEY, DEFAULT_PERIODS, TIMEFRAMES, Periods
from barloom.sources import schemas
from barloom.sources.keyed_table import TOMBSTONE_COLUMN
from barloom.streaming.footprint import BatchPruningFilter
from barloom.streaming.ledger import ExactlyOnceService


class TickBarService(ExactlyOnceService):
    """Maintains 6-hour and daily bars, including those still forming.

    A tick received after its bar has left the heal window can no longer affect that bar's indicators. It
    is routed to the ``late_ticks`` table instead, once for each timeframe in which it is late.
    """

    feeds = {"price_ticks": schemas.TICKS}
    message_number = "seq"

    def __init__(
        self, spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
    ) -> None:
        super().__init__(spark, folder, periods=periods)
        self.periods = periods
        bar_schema = f"{schemas.BAR_KEY_COLUMNS}, {PARTIAL_BAR_SCHEMA}, tick_count long"
        late_tick_schema = f"timeframe string, {schemas.TICKS.toDDL()}"
        self.bars = self.keyed_table("bars", bar_schema, BAR_KEY)
        self.late_ticks = self.keyed_table(
            "late_ticks", late_tick_schema, ["timeframe", "seq"]
        )

    def stream(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_ticks(ticks)

    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late_ticks.upsert(
            self._in_every_timeframe(batch_df).where("late").distinct(), batch_id
        )
        super().cycle(batch_df, batch_id)

    def footprint(self, batch_df: DataFrame) -> BatchPruningFilter:
        return BatchPruningFilter.of(batch_df, "ts")

    def take(
        self, new_ticks: DataFrame, pruning_filter: BatchPruningFilter, batch_id: int
    ) -> None:
        aggregates = bar_aggregates()
        existing_df = self.bars.read(pruning_filter.same_days("date_time"))
        updates_df = aggregate_by(
            self._in_every_timeframe(new_ticks).where(~col("late")), BAR_KEY, aggregates
        )
        self.bars.upsert(
            add_open_and_close(
                merge_previous_aggregates(updates_df, existing_df, BAR_KEY, aggregates)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(*BAR_KEY, *BAR_VALUES)

    def _in_every_timeframe(self, ticks: DataFrame) -> DataFrame:
        lateness_threshold = self.periods.healed_bars * timeframe_width()
        return (
            ticks.withColumn(
                "timeframe", explode(lit([timeframe.label for timeframe in TIMEFRAMES]))
            )
            .withColumn("date_time", time_bucket("ts", timeframe_width()))
            .withColumn(
                "late", elapsed_micros("date_time", "received_at") >= lateness_threshold
            )
        )


class SlidingRangeService(ExactlyOnceService):
    """Maintains each symbol's high, low and last price over sliding windows of ``length``, one every ``slide``."""

    feeds = {"price_ticks": schemas.TICKS}
    message_number = "seq"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
    ) -> None:
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        super().__init__(spark, folder, length=length, slide=slide)
        self.length, self.slide = length, slide
        schema = f"symbol string, window_start timestamp, {PARTIAL_BAR_SCHEMA}, tick_count long, fastk double"
        self.windows = self.keyed_table("windows", schema, ["symbol", "window_start"])

    def stream(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_ticks(ticks).drop("received_at")

    def footprint(self, batch_df: DataFrame) -> BatchPruningFilter:
        return BatchPruningFilter.of(batch_df, "ts", back=self.length)

    def take(
        self, new_ticks: DataFrame, pruning_filter: BatchPruningFilter, batch_id: int
    ) -> None:
        aggregates = bar_aggregates()
        key_columns = self.windows.key
        # Pre-aggregate per slide interval so that partial aggregates, not raw ticks, are exploded into each window.
        panes = aggregate_by(
            new_ticks,
            ["symbol", time_bucket("ts", self.slide).alias("_pane")],
            aggregates,
        )
        window_starts = [
            shift_timestamp("_pane", -offset * self.slide)
            for offset in range(self.length // self.slide)
        ]
        updates_df = merge_partial_aggregates(
            panes.withColumn("window_start", explode(array(*window_starts))),
            key_columns,
            aggregates,
        )
        existing_df = self.windows.read(pruning_filter.same_days("window_start"))
        merged_df = add_open_and_close(
            merge_previous_aggregates(updates_df, existing_df, key_columns, aggregates)
        )
        self.windows.upsert(
            merged_df.withColumn("fastk", fast_k("close", "high", "low")), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read().select(
            *self.windows.key, "high", "low", "close", "tick_count", "fastk"
        )


class SessionService(ExactlyOnceService):
    """Sessionizes each symbol's ticks, ending a session after an inactivity gap longer than ``max_silence``.

    A late tick can bridge two stored sessions, in which case the merged session replaces both rows.
    """

    feeds = {"price_ticks": schemas.TICKS}
    message_number = "seq"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_silence: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder, max_silence=max_silence)
        self.max_silence = max_silence
        schema = "symbol string, first_ts timestamp, last_ts timestamp, tick_count long, bad_ticks long"
        self.sessions = self.keyed_table("sessions", schema, ["symbol", "last_ts"])

    def stream(self, ticks: DataFrame) -> DataFrame:
        return ticks.select(
            "seq", "symbol", "ts", (~is_valid_price("price")).alias("bad")
        )

    def footprint(self, batch_df: DataFrame) -> BatchPruningFilter:
        return BatchPruningFilter.of(batch_df, "ts", back=self.max_silence)

    def take(
        self, new_ticks: DataFrame, pruning_filter: BatchPruningFilter, batch_id: int
    ) -> None:
        # Ticks in the same bucket of width max_silence always share a session. Pre-aggregating them limits
        # the window below to one new row per bucket, regardless of the symbol's tick volume.
        partial_sessions = new_ticks.groupBy(
            "symbol", bucket_number("ts", self.max_silence)
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("tick_count"),
            count_if("bad").alias("bad_ticks"),
        )
        existing_df = self.sessions.read(pruning_filter.onward("last_ts"))
        combined_df = existing_df.withColumn("_stored_key", col("last_ts")).unionByName(
            partial_sessions.select(*existing_df.columns), allowMissingColumns=True
        )

        series = Series(["symbol"], ["first_ts", "last_ts"])
        gap_micros = elapsed_micros(F.max("last_ts").over(series.before), "first_ts")
        merged_df = (
            combined_df.withColumn("_starts", gap_micros > micros(self.max_silence))
            .withColumn("_session", count_if("_starts").over(series.ordered))
            .groupBy("symbol", "_session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("_key"),
                F.sum("tick_count").alias("tick_count"),
                F.sum("bad_ticks").alias("bad_ticks"),
                collect_list("_stored_key").alias("_stored_keys"),
                bool_or(isnull("_stored_key")).alias("_grew"),
            )
            .where("_grew")
            .withColumn("last_ts", explode(array_union(array("_key"), "_stored_keys")))
        )
        self.sessions.upsert(
            merged_df.withColumn(TOMBSTONE_COLUMN, col("last_ts") != col("_key")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
