"""Streaming monitors for indicator zone alerts and quote-to-bar publication lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from barloom.functions.formulas import CCI_EXTREME, stochastic_zone
from barloom.functions.numbers import finite_or_null
from barloom.functions.times import elapsed_micros, micros, shift_timestamp, time_bucket
from barloom.operators.joins import asof_join
from barloom.operators.totals import (
    MergeableAggregate,
    merge_previous_aggregates,
    aggregate_by,
)
from barloom.settings import BAR_KEY, SIX_HOURS
from barloom.sources import schemas
from barloom.streaming.footprint import BatchPruningFilter
from barloom.streaming.ledger import ExactlyOnceService
from barloom.streaming.service import Service

_ZONES = ("overbought", "oversold")


class ZoneAlertService(ExactlyOnceService):
    """Emits one alert per bar and zone when Slow %D and the long-period CCI are both overbought or both oversold.

    ``still_holds`` is true while the bar's latest write is in the alert's zone. Writes arrive out of order, so
    the latest write is tracked for every bar, even those without an alert.
    """

    feeds = {"indicator_writes": schemas.INDICATOR_WRITES}
    message_number = "write_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        zone_ddl = ", ".join(
            f"first_{z} struct<write_id: long, updated_at: timestamp>, hits_{z} long"
            for z in _ZONES
        )
        state_ddl = f"{schemas.BAR_KEY_COLUMNS}, newest struct<write_id: long, zone_name: string>, {zone_ddl}"
        alert_ddl = "zone_name string, first_write_id long, raised_at timestamp, hits long, still_holds boolean"
        self.watched = self.keyed_table("watched_bars", state_ddl, BAR_KEY)
        self.alerts = self.keyed_table(
            "alerts", f"{schemas.BAR_KEY_COLUMNS}, {alert_ddl}", ["zone_name", *BAR_KEY]
        )

    def stream(self, writes: DataFrame) -> DataFrame:
        slowd_zone = stochastic_zone("slowd")
        cci = finite_or_null("cci9")
        cci_zone = when(cci > CCI_EXTREME, "overbought").when(
            cci < -CCI_EXTREME, "oversold"
        )
        confirmed_zone = when(slowd_zone == cci_zone, slowd_zone)
        return writes.select(
            "write_id", *BAR_KEY, "updated_at", confirmed_zone.alias("zone_name")
        )

    def footprint(self, batch_df: DataFrame) -> BatchPruningFilter:
        return BatchPruningFilter.of(batch_df, "date_time")

    def take(
        self, new_messages: DataFrame, pruning_filter: BatchPruningFilter, batch_id: int
    ) -> None:
        aggregates = {"newest": MergeableAggregate.max(struct("write_id", "zone_name"))}
        for zone in _ZONES:
            in_zone = col("zone_name") == zone
            aggregates[f"first_{zone}"] = MergeableAggregate.min(
                when(in_zone, struct("write_id", "updated_at"))
            )
            aggregates[f"hits_{zone}"] = MergeableAggregate.count(in_zone)
        state_df = self.watched.read(pruning_filter.same_days("date_time"))
        bars = merge_previous_aggregates(
            aggregate_by(new_messages, BAR_KEY, aggregates),
            state_df,
            BAR_KEY,
            aggregates,
        )

        alerts = [
            struct(
                lit(zone).alias("zone_name"),
                col(f"first_{zone}.write_id").alias("first_write_id"),
                col(f"first_{zone}.updated_at").alias("raised_at"),
                col(f"hits_{zone}").alias("hits"),
                col("newest.zone_name").eqNullSafe(zone).alias("still_holds"),
            )
            for zone in _ZONES
        ]
        # Upsert the alerts first, because they are derived from the bar state as it was before this batch.
        self.alerts.upsert(
            bars.select(*BAR_KEY, inline(array(*alerts))).where(col("hits") > 0),
            batch_id,
        )
        self.watched.upsert(bars, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class PublishLagService(Service):
    """Matches each quote with the first publication of its 6-hour bar within ``max_lag`` of its receipt.

    Either stream may run ahead, so both are stored in an event log. An equi-join would pair each quote with every
    revision of its bar; an as-of join finds the first one directly and can split a skewed bar across tasks.
    """

    feeds = {"price_ticks": schemas.TICKS, "bar_revisions": schemas.REVISIONS}

    def __init__(
        self, spark: SparkSession, folder: str, max_lag: timedelta = timedelta(hours=6)
    ) -> None:
        super().__init__(spark, folder, max_lag=max_lag)
        self.max_lag = max_lag
        event_ddl = "symbol string, date_time timestamp, kind string, number long, at timestamp, batch long"
        match_ddl = "seq long, symbol string, date_time timestamp, revision long, lag_micros long"
        self.events = self.log_table("events", event_ddl, sorted_by="date_time")
        self.matches = self.keyed_table("matches", match_ddl, ["seq"])

    def stream(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        quotes = ticks.select(
            "symbol",
            time_bucket("ts", SIX_HOURS.width),
            lit("quote"),
            "seq",
            "received_at",
        )
        publications = revisions.where(col("timeframe") == SIX_HOURS.label).select(
            "symbol", "date_time", lit("publication"), "revision", "published_at"
        )
        return quotes.union(publications).toDF(
            "symbol", "date_time", "kind", "number", "at"
        )

    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df.withColumn("batch", lit(batch_id)), batch_id)
        join_keys = ["symbol", "date_time"]
        event_time = col("at")
        is_new = col("batch") == batch_id
        affected_events = self.events.read(
            BatchPruningFilter.of(batch_df, "date_time").same_days("date_time")
        )
        quotes = affected_events.where("kind = 'quote'")
        publications = affected_events.where("kind = 'publication'")

        # Rematch a quote from an earlier batch only if a new publication of its bar could be its earliest match.
        bound_exprs = F.min(event_time).alias("_first"), F.max(event_time).alias(
            "_last"
        )
        publish_bounds = (
            publications.where(is_new).groupBy(*join_keys).agg(*bound_exprs)
        )
        could_match = event_time.between(
            shift_timestamp("_first", -self.max_lag), col("_last")
        )
        matched = asof_join(
            quotes.join(publish_bounds, join_keys, "left")
            .where(is_new | could_match)
            .select(*join_keys, event_time, "number"),
            publications,
            join_keys,
            row_order=("at", "number"),
            event_order=("at", "number"),
            best=struct(event_time, "number"),
            forward=True,
        )
        lag = elapsed_micros(event_time, "match.at")
        match_cols = {
            "seq": col("number"),
            "revision": col("match.number"),
            "lag_micros": lag,
        }
        self.matches.upsert(
            matched.where(lag <= micros(self.max_lag)).withColumns(match_cols), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read()
