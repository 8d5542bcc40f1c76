"""Quote feed archival and data quality monitoring."""

from __future__ import annotations

import string
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnotnull,
    isnull,
    last,
    lit,
    percentile_approx,
    sort_array,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from barloom.functions.numbers import is_valid_price
from barloom.functions.times import bucket_number, elapsed_micros, micros, utc_date
from barloom.operators.joins import lookup_join
from barloom.operators.quotes import QUOTE_COLUMNS, segment_quotes, filter_valid_ticks
from barloom.operators.segments import drop_padding_rows
from barloom.operators.series import TICK_SERIES
from barloom.sources.market_data import MarketData
from barloom.storage import Folder

_ARCHIVE_DIR = "ticks"
_ARCHIVE_SCHEMA = """
    seq long, symbol string, ts timestamp, price double, received_at timestamp,
    copies long, status string, shelf string, tick_date date
"""
# A rank error of 1 in 10,000, small enough to distinguish the 99.9th percentile from the maximum.
_DELAY_ACCURACY = 10_000
# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def archive_ticks(data: MarketData, base_dir: str) -> DataFrame:
    """Append the feed to the archive under ``base_dir``, and return archive counts for the loaded date range.

    Valid ticks go to ``ticks/shelf=accepted/tick_date=...`` and invalid ones to ``shelf=quarantine``, with
    their status. Ticks already archived are skipped, so a day can safely be reloaded in full or in part.
    """
    ticks = data.ticks().withColumn("tick_date", utc_date("ts"))
    min_date, max_date = ticks.agg(F.min("tick_date"), F.max("tick_date")).first()
    in_date_range = col("tick_date").between(min_date, max_date)

    archived = read_archive(data.spark, base_dir).where(in_date_range)
    new_ticks = _classify_ticks(ticks, data.instruments()).join(
        archived, "seq", "left_anti"
    )
    new_ticks.hint("rebalance", "shelf", "tick_date").write.partitionBy(
        "shelf", "tick_date"
    ).parquet(f"{base_dir}/{_ARCHIVE_DIR}", mode="append")
    return (
        read_archive(data.spark, base_dir)
        .where(in_date_range)
        .groupBy("tick_date", "status")
        .agg(
            count("*").alias("tick_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.sum("copies").alias("copies"),
        )
    )


def read_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all archived ticks, both accepted and quarantined."""
    if not Folder(spark, base_dir).has(_ARCHIVE_DIR):
        return spark.createDataFrame([], _ARCHIVE_SCHEMA).where(lit(False))
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{base_dir}/{_ARCHIVE_DIR}")


def find_spikes(ticks: DataFrame, reach: int, limit: float) -> DataFrame:
    """Return quotes whose relative deviation from the centered median (``reach`` quotes per side) exceeds ``limit``."""
    valid_ticks, segments = segment_quotes(ticks)
    window_prices = array(
        *[segments.pieces.next("price", offset) for offset in range(-reach, reach + 1)]
    )
    sorted_prices = col("_ranked")
    return (
        drop_padding_rows(
            segments.overlapping(valid_ticks, reach, reach).withColumn(
                "_ranked", sort_array(window_prices)
            )
        )
        # Nulls sort first and indicate an incomplete window at the start or end of the series.
        .withColumn(
            "local_median", when(sorted_prices[0].isNotNull(), sorted_prices[reach])
        )
        .withColumn("deviation", col("price") / col("local_median") - 1)
        .where(F.abs("deviation") > limit)
        .select(*QUOTE_COLUMNS, "local_median", "deviation")
    )


def find_frozen_runs(
    ticks: DataFrame, min_ticks: int, min_duration: timedelta
) -> DataFrame:
    """Return each symbol's constant-price runs that span at least ``min_ticks`` quotes and ``min_duration``.

    Runs are first detected within each segment. Only the few that meet the thresholds or touch a
    segment boundary are kept and then merged across segments.
    """
    valid_ticks, segments = segment_quotes(ticks)
    segment_series = segments.pieces
    row_number = col("_place")
    tick_count = col("tick_count")
    meets_thresholds = (tick_count >= min_ticks) & (
        elapsed_micros("first.ts", "ts") >= micros(min_duration)
    )
    at_segment_start = col("first._place") == 1
    at_segment_end = isnull("_next")
    window_columns = {
        "_place": F.row_number().over(segment_series.ordered),
        "_moved": segment_series.changes("price"),
        "_next": segment_series.next("price"),
    }
    partial_runs = (
        segments.assign(valid_ticks)
        .withColumns(window_columns)
        .withColumn(
            "first",
            last(when(col("_moved"), struct("ts", "seq", row_number)), True).over(
                segment_series.so_far
            ),
        )
        .where(at_segment_end | (col("_next") != col("price")))
        .withColumn("tick_count", row_number - col("first._place") + 1)
        .where(meets_thresholds | at_segment_start | at_segment_end)
    )
    is_run_start = ~at_segment_start | TICK_SERIES.changes("price")
    runs = (
        partial_runs.withColumns(
            {"_starts": is_run_start, "ongoing": TICK_SERIES.next("price").isNull()}
        )
        .withColumn("_run", count_if("_starts").over(TICK_SERIES.so_far))
        .groupBy("symbol", "_run", "price")
        .agg(
            F.min("first").alias("first"),
            F.max("ts").alias("ts"),
            F.sum(tick_count).alias("tick_count"),
            bool_or("ongoing").alias("ongoing"),
        )
    )
    bounds = (
        col("first.seq").alias("first_seq"),
        col("first.ts").alias("first_ts"),
        col("ts").alias("last_ts"),
    )
    return runs.where(meets_thresholds).select(
        "symbol", *bounds, "price", tick_count, "ongoing"
    )


def delay_quantiles(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Estimate quote latency percentiles in microseconds per market and day, using mergeable quantile sketches."""
    messages = ticks.select("seq", "symbol", "ts", "received_at").distinct()
    enriched = lookup_join(
        messages, instruments.select("symbol", "market"), "symbol", spread_by="seq"
    )
    delay = elapsed_micros("ts", "received_at")
    quantiles = {"p50": 0.5, "p99": 0.99, "p999": 0.999}
    estimates = percentile_approx(delay, list(quantiles.values()), _DELAY_ACCURACY)
    return (
        enriched.fillna("unknown", ["market"])
        .groupBy("market", utc_date("ts").alias("tick_date"))
        .agg(
            count("*").alias("tick_count"),
            F.max(delay).alias("max_delay"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def daily_coverage(ticks: DataFrame) -> DataFrame:
    """Estimate the distinct symbols and symbol-minutes quoted each day, and the distinct symbols in the trailing week.

    A single scan builds two small HyperLogLog sketches per day. Weekly counts merge seven daily sketches.
    """
    minute = bucket_number("ts", timedelta(minutes=1))
    daily_sketches = (
        filter_valid_ticks(ticks)
        .groupBy(utc_date("ts").alias("_day"))
        .agg(
            hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("_symbols"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64("symbol", minute), _SKETCH_BITS)
            ).alias("_minutes"),
        )
    )
    is_same_day = col("tick_date") == col("_day")
    return (
        daily_sketches.withColumn(
            "tick_date",
            explode(array(*[date_add("_day", offset) for offset in range(7)])),
        )
        .groupBy("tick_date")
        .agg(
            F.max(when(is_same_day, hll_sketch_estimate("_symbols"))).alias(
                "symbols_day"
            ),
            F.max(when(is_same_day, col("_minutes"))).alias("symbol_minutes"),
            hll_sketch_estimate(hll_union_agg("_symbols")).alias("symbols_week"),
        )
        .where(isnotnull("symbols_day"))
    )


def _classify_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Deduplicate ticks, normalize symbols, and add ``copies`` (the duplicate count), ``status`` and ``shelf``."""
    normalized_symbol = translate(
        trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    )
    messages = (
        ticks.groupBy(*ticks.columns)
        .agg((count("*") - 1).alias("copies"))
        .withColumn("symbol", normalized_symbol)
    )
    known_symbols = instruments.select("symbol", lit(True).alias("_known"))
    status = (
        when(isnull("_known"), "unknown_symbol")
        .when(isnull("price") | isnan("price"), "no_price")
        .when(~is_valid_price("price"), "bad_price")
        .otherwise("accepted")
    )
    partition_value = when(col("status") == "accepted", "accepted").otherwise(
        "quarantine"
    )
    classified = lookup_join(
        messages, known_symbols, "symbol", spread_by="seq"
    ).withColumn("status", status)
    return classified.withColumn("shelf", partition_value).drop("_known")
