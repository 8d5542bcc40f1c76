"""Catalog-driven refreshes, where each catalog row configures its own source, bucket width and target."""

from __future__ import annotations

import logging
import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_set, concat_ws, lit
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from barloom.functions.times import BUCKET_ORIGIN, DAY, as_utc
from barloom.operators.history import (
    filter_heal_window,
    in_lookback_of_width,
    earliest_lookback_time,
    lookback_start,
)
from barloom.operators.indicators import (
    add_indicators,
    nullify_non_finite_indicators,
    to_indicator_rows,
    nullify_flat_window_cci,
)
from barloom.operators.quotes import filter_valid_ticks
from barloom.operators.rollup import build_price_bars, downsample_bars
from barloom.operators.series import RECENT_BARS, Series
from barloom.settings import (
    INDICATORS,
    SERIES_KEY,
    DEFAULT_PERIODS,
    TARGET_KEY,
    TIMEFRAMES,
    Periods,
    Timeframe,
)
from barloom.sources.catalog import (
    read_in_batches,
    only_symbol,
    split_target_conflicts,
    with_width,
)
from barloom.sources.database import Database, validate_table_name
from barloom.sources.database_tables import read_bar_table
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.market_data import MarketData
from barloom.sources.schemas import SchemaError, normalize_bars
from barloom.sources.target_tables import DatabaseTargets, FolderTargets, TargetTables
from barloom.storage import stage, stage_union

_LOG = logging.getLogger(__name__)
_MICROSECOND = timedelta(microseconds=1)
_SOURCE_KEY = ["origin", "source_table", "bucket_column"]
_TARGET_BARS = Series(TARGET_KEY, ["date_time"])


def refresh_targets(
    data: MarketData,
    destination: Database | str,
    as_of: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> TargetTables:
    """Refresh each target table in the catalog from its source bar table, and return the target tables.

    All targets are updated atomically, and no rows are deleted. On first use a target is seeded with the stored
    indicators of its series, if any. A target with conflicting catalog rows is logged and skipped. An invalid
    source table, bucket column or width fails the job before anything is written.

    Args:
        destination: the database or directory that stores the targets. A bar table that exists in this database
            as ``<schema_name>.<source_table>`` is read from there instead of from ``data``.
    """
    as_of = as_utc(as_of)
    database = destination if isinstance(destination, Database) else None
    catalog, conflicts = split_target_conflicts(data.catalog())
    for schema_name, table, row_count in conflicts.toLocalIterator():
        _LOG.warning(
            "%s.%s is left out, because %d differing catalog rows name it",
            schema_name,
            table,
            row_count,
        )
    catalog = stage(_with_origin(with_width(catalog), database))
    targets = (
        DatabaseTargets(database, catalog)
        if database
        else FolderTargets(data.spark, destination)
    )
    if catalog.isEmpty():
        return targets

    indicators = add_indicators(
        _read_recent_bars(data, database, catalog, as_of, periods),
        periods,
        _TARGET_BARS.in_place,
    )
    updates = filter_heal_window(indicators, periods, _TARGET_BARS)
    if data.has("stored_indicators"):
        targets.start_from(
            nullify_non_finite_indicators(data.stored_indicators()).join(
                catalog, SERIES_KEY
            )
        )
    targets.upsert(
        updates.select(
            *TARGET_KEY,
            *SERIES_KEY,
            "date_time",
            *INDICATORS,
            lit(as_of).alias("updated_at"),
        )
    )
    return targets


def refresh_from_ticks(
    ticks: DataFrame,
    catalog: DataFrame,
    store: KeyedTable,
    as_of: datetime | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Refresh the indicators for each ``symbol`` and ``bucket_width`` in the catalog directly from the quotes.

    No bar table is needed, so adding a width only takes a catalog row. The width string is stored verbatim as the
    ``timeframe``. A series with no quotes in its lookback is skipped; an unparsable width fails the job.

    The quotes are read once and pre-aggregated to bars whose width divides all others before the catalog join.
    This limits skew: a symbol contributes at most one row per time bucket, regardless of its quote volume.
    """
    as_of, width = as_utc(as_of), col("width")
    series = (
        with_width(catalog)
        .select("symbol", col("bucket_width").alias("timeframe"), width)
        .distinct()
    )
    widths = [row.width for row in series.select(width).distinct().collect()]
    base_width = math.gcd(DAY // _MICROSECOND, *widths) * _MICROSECOND
    start_time = lookback_start(
        as_of,
        [base_width, *(width_micros * _MICROSECOND for width_micros in widths)],
        periods,
    )

    base_bars = build_price_bars(
        filter_valid_ticks(ticks).where(col("ts") >= start_time), base_width
    )
    recent_bars = base_bars.join(series, "symbol").where(
        in_lookback_of_width(as_of, width, periods)
    )
    indicators = add_indicators(
        downsample_bars(recent_bars, width, SERIES_KEY, origin=BUCKET_ORIGIN),
        periods,
        RECENT_BARS,
    )
    store.upsert(
        to_indicator_rows(
            filter_heal_window(nullify_flat_window_cci(indicators, periods), periods),
            as_of,
        )
    )


def _with_origin(catalog: DataFrame, database: Database | None) -> DataFrame:
    """Add ``origin``: the qualified name of the row's bar table in the database, or an empty string if absent."""
    if not database:
        return catalog.withColumn("origin", lit(""))
    qualified_name = concat_ws(".", "schema_name", "source_table")
    existing = [
        (name,)
        for (name,) in catalog.select(qualified_name).distinct().toLocalIterator()
        if database.has_table(name)
    ]
    origins = catalog.sparkSession.createDataFrame(existing, "origin string")
    return catalog.join(origins, qualified_name == col("origin"), "left").fillna(
        "", ["origin"]
    )


def _read_recent_bars(
    data: MarketData,
    database: Database | None,
    catalog: DataFrame,
    as_of: datetime,
    periods: Periods,
) -> DataFrame:
    """Read the bars in each target's lookback window. Each source is scanned once, even if targets share it."""

    def read_source(source: Row) -> DataFrame:
        table = source.origin or source.source_table
        widths = [width * _MICROSECOND for width in source.widths]
        timeframe = Timeframe(
            table, max(widths), validate_table_name(table), source.bucket_column.lower()
        )
        if source.origin:
            bars = read_bar_table(database, timeframe, source.only_symbol)
        else:
            bars = _read_source_bars(
                data, timeframe, earliest_lookback_time(as_of, [timeframe], periods)
            )
        recent_bars = bars.where(
            col("date_time") >= lookback_start(as_of, widths, periods)
        )
        return recent_bars.drop("timeframe").withColumns(
            {name: lit(source[name]) for name in _SOURCE_KEY}
        )

    sources = catalog.groupBy(*_SOURCE_KEY).agg(
        collect_set("width").alias("widths"), only_symbol()
    )
    bars = stage_union(data.spark, read_in_batches(sources, read_source)).join(
        catalog, ["symbol", *_SOURCE_KEY]
    )
    return bars.where(in_lookback_of_width(as_of, col("width"), periods))


def _read_source_bars(
    data: MarketData, timeframe: Timeframe, since: datetime | None
) -> DataFrame:
    for standard in TIMEFRAMES:
        if data.history and (standard.table, standard.bucket_column) == (
            timeframe.table,
            timeframe.bucket_column,
        ):
            return data.bars(standard, since=since)
    if not data.has(timeframe.table):
        raise SchemaError(
            f"the catalog names the source table {timeframe.table!r}, which is not among the input tables"
        )
    source = data.bar_table(timeframe)
    time_types = (TimestampType, TimestampNTZType, DateType)
    time_columns = [
        field.name.lower()
        for field in source.schema
        if isinstance(field.dataType, time_types)
    ]
    if timeframe.bucket_column not in time_columns:
        raise SchemaError(
            f"the bucket column {timeframe.bucket_column!r} is not among the times {time_columns} of {timeframe.table}"
        )
    return normalize_bars(source, timeframe)
