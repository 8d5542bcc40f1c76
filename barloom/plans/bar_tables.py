"""Build and maintain the bar tables that the indicator jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from barloom.functions.times import time_bucket
from barloom.operators.bars import listed_bars, union_series
from barloom.operators.history import latest_per_key, get_latest_rows
from barloom.operators.quotes import deduplicate_quotes, ordered_quotes
from barloom.operators.rollup import (
    BAR_VALUES,
    PARTIAL_BAR_SCHEMA,
    add_open_and_close,
    bar_aggregates,
    build_time_bars,
    downsample_bars,
)
from barloom.operators.series import Series, repartition_for_compute
from barloom.operators.totals import merge_previous_aggregates, aggregate_by
from barloom.settings import BAR_KEY, DAILY, PRICES, SIX_HOURS, Timeframe
from barloom.sources.bar_files import parse_bar_files
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.market_data import MarketData
from barloom.sources.schemas import CURRENT_BARS
from barloom.storage import stage, write_table

_LOADED_BAR_SCHEMA = f"""
    symbol string, date_time timestamp, {PARTIAL_BAR_SCHEMA}, tick_count long, last_load long, added_ticks long
"""


def write_long_table(data: MarketData, output_dir: str) -> DataFrame:
    """Write the bars of all catalog series to one table with a common schema, and read it back."""
    return write_table(
        listed_bars(data.bars(), data.catalog()), f"{output_dir}/listed_bars.parquet"
    )


def roll_up_feed(data: MarketData, output_dir: str) -> DataFrame:
    """Aggregate quotes into the 6-hour and daily bar tables, and return the union of the written tables.

    ``output_dir`` can be used as input for the indicator jobs. Daily bars are downsampled from the
    6-hour table, so the quotes are read only once.
    """
    output = MarketData(data.spark, output_dir)

    def write_bars(bars: DataFrame, timeframe: Timeframe) -> DataFrame:
        written = write_table(
            bars.withColumnRenamed("date_time", timeframe.bucket_column),
            output.path(timeframe.table),
        )
        return written.withColumnRenamed(
            timeframe.bucket_column, "date_time"
        ).withColumn("timeframe", lit(timeframe.label))

    six_hour_bars = write_bars(
        build_time_bars(ordered_quotes(data.ticks()), SIX_HOURS.width), SIX_HOURS
    )
    daily_bars = write_bars(
        downsample_bars(six_hour_bars, DAILY.width, summed=["tick_count"]), DAILY
    )
    return union_series([six_hour_bars, daily_bars]).select(*BAR_KEY, *BAR_VALUES)


def loaded_bar_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the 6-hour bar table that :func:`load_ticks` maintains under ``base_dir``."""
    return KeyedTable(
        spark, f"{base_dir}/bars_6h", _LOADED_BAR_SCHEMA, ["symbol", "date_time"]
    )


def load_ticks(table: KeyedTable, ticks: DataFrame, load: int) -> DataFrame:
    """Merge new ticks into their bars, however late they arrive, and return the changed bars.

    Earlier ticks are not reread. Loads must be split by ``received_at``, which keeps duplicates of a
    tick in the same load, and numbered in increasing order. Rerunning a load is idempotent.
    """
    aggregates = bar_aggregates()
    bucketed = deduplicate_quotes(ticks).withColumn(
        "date_time", time_bucket("ts", SIX_HOURS.width)
    )
    audit_columns = {"added_ticks": col("tick_count"), "last_load": lit(load)}
    partial_bars = aggregate_by(bucketed, table.key, aggregates).withColumns(
        audit_columns
    )
    table.upsert(
        add_open_and_close(
            merge_previous_aggregates(partial_bars, table.read(), table.key, aggregates)
        ),
        batch=load,
    )

    write_kind = when(col("tick_count") > col("added_ticks"), "update").otherwise(
        "insert"
    )
    changed_bars = table.read().where(col("last_load") == load)
    return changed_bars.select(
        *table.key, *BAR_VALUES, "added_ticks", write_kind.alias("write_kind")
    )


def current_bar_table(
    spark: SparkSession, base_dir: str, history: DataFrame | None = None
) -> KeyedTable:
    """Return the table of each bar's latest state under ``base_dir``, seeded from ``history`` on first use."""
    table = KeyedTable(
        spark, f"{base_dir}/bars", CURRENT_BARS, BAR_KEY, ranked_by="revision"
    )
    if history is not None:
        table.start_from(history.withColumn("revision", lit(None)))
    return table


def merge_revisions(
    table: KeyedTable, revisions: DataFrame, batch: int | None = None
) -> None:
    """Upsert the highest revision of each bar. Stale revisions are ignored."""
    table.upsert(latest_per_key(revisions, BAR_KEY, "revision"), batch)


def ingest_bar_files(data: MarketData, output_dir: str) -> DataFrame:
    """Load delivered CSV files into ``delivered_bars.parquet``, and return that table.

    Rejected files and lines go to ``quarantined_lines.parquet`` with their file, line number and reason.
    Where deliveries overlap, the later file wins, and within a file the later line.
    """
    is_rejected = col("reason").isNotNull()
    parsed = parse_bar_files(repartition_for_compute(data.bar_files(), "file_id"))
    lines = stage(parsed.withColumn("line", when(is_rejected, col("line"))))
    write_table(
        lines.where(is_rejected).drop("date_time", *PRICES),
        f"{output_dir}/quarantined_lines.parquet",
    )
    latest_bars = get_latest_rows(
        lines.where(~is_rejected), 1, Series(BAR_KEY, ["file_id", "line_number"])
    )
    return write_table(
        latest_bars.select(*BAR_KEY, *PRICES, "file_id"),
        f"{output_dir}/delivered_bars.parquet",
    )
