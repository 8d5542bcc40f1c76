"""The indicator table maintained by the backfill and refresh jobs, and its database copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, forall, isnull, lit

from barloom.operators.history import latest_per_key
from barloom.settings import BAR_KEY, INDICATORS, SERIES_KEY
from barloom.sources.daily_table import DailyTable
from barloom.sources.database import Database
from barloom.sources.database_tables import publish_indicators, read_indicators
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.market_data import MarketData
from barloom.sources.schemas import INDICATOR_ROWS

IndicatorStore = KeyedTable | DailyTable


def indicator_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the indicator table stored under ``folder``."""
    return KeyedTable(spark, f"{folder}/indicators", INDICATOR_ROWS, BAR_KEY)


def daily_indicator_table(spark: SparkSession, folder: str) -> DailyTable:
    """Return the indicator table under ``folder`` that is partitioned by bar date."""
    return DailyTable(
        spark,
        f"{folder}/daily_indicators",
        INDICATOR_ROWS,
        BAR_KEY,
        compared=INDICATORS,
    )


def open_store(
    data: MarketData, folder: str, *, by_day: bool = False
) -> IndicatorStore:
    """Open the keyed or daily indicator table under ``folder``, seeding it from any stored indicators on first use."""
    store = (daily_indicator_table if by_day else indicator_table)(data.spark, folder)
    if not store.exists and data.has("stored_indicators"):
        store.start_from(data.stored_indicators())
    return store


def apply_writes(store: IndicatorStore, writes: DataFrame) -> None:
    """Upsert each bar's latest write. It always overwrites the stored row, even with nulls or an older ``updated_at``."""
    store.upsert(latest_per_key(writes, BAR_KEY, "write_id"))


def publish_writes(data: MarketData, database: Database, table: str) -> DataFrame:
    """Upsert the latest writes into a database table, then read it back and summarize each series.

    If the table does not exist, it is first seeded with the stored indicators. ``inserted`` and
    ``updated`` count the written bars that were absent from or present in those stored indicators, respectively.
    """
    stored = data.stored_indicators()
    writes = latest_per_key(data.indicator_writes(), BAR_KEY, "write_id")
    if not database.has_table(table):
        publish_indicators(database, table, stored)
    publish_indicators(database, table, writes)

    existing_keys = stored.select(*BAR_KEY, lit(True).alias("_known"))
    writes_by_series = writes.join(existing_keys, BAR_KEY, "left").groupBy(*SERIES_KEY)
    write_counts = writes_by_series.agg(
        count_if(isnull("_known")).alias("inserted"), count("_known").alias("updated")
    )
    table_stats = (
        read_indicators(database, table)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(forall(array(*INDICATORS), lambda value: value.isNotNull())).alias(
                "complete_rows"
            ),
            avg("slowd").alias("mean_slowd"),
            F.max("updated_at").alias("last_update"),
        )
    )
    summary = table_stats.join(write_counts, SERIES_KEY, "left").fillna(
        0, ["inserted", "updated"]
    )
    return summary.select(
        *SERIES_KEY,
        "row_count",
        "inserted",
        "updated",
        "complete_rows",
        "mean_slowd",
        "last_update",
    )
