"""Helpers for the timeframes, bucket widths and tables declared in the series catalog."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, lower, struct, when

from barloom.functions.times import micros
from barloom.operators.bars import union_series
from barloom.settings import TARGET_KEY, TIMEFRAMES, Timeframe
from barloom.sources.schemas import SchemaError

_WIDTH_PATTERN = re.compile(r"\s*0*([1-9]\d*)\s*(second|minute|hour|day|week)s?\s*")
# Each table adds a branch to the query plan, so tables are read in batches to limit plan size.
_TABLES_PER_BATCH = 64


def list_timeframes(catalog: DataFrame) -> list[Timeframe]:
    """Return each timeframe in the catalog with its declared ``bucket_width``.

    In a data directory, 6-hour and daily bars use fixed table names. Other timeframes use the source table
    listed in the catalog.
    """
    default_sources = {
        timeframe.label: (timeframe.table, timeframe.bucket_column)
        for timeframe in TIMEFRAMES
    }
    source_agg = F.min(struct("source_table", lower("bucket_column")))
    timeframes = []
    for label, raw_widths, source in (
        catalog.groupBy("timeframe")
        .agg(collect_set("bucket_width"), source_agg)
        .collect()
    ):
        widths = set(map(parse_width, raw_widths))
        if len(widths) != 1:
            raise SchemaError(
                f"the catalog must give timeframe {label!r} one bucket width, not {sorted(raw_widths)}"
            )
        timeframes.append(
            Timeframe(label, widths.pop(), *default_sources.get(label, source))
        )
    if not timeframes:
        raise SchemaError("the catalog lists no series")
    return timeframes


def with_width(catalog: DataFrame) -> DataFrame:
    """Add a ``width`` column with ``bucket_width`` in microseconds. Raise if a value cannot be parsed."""
    raw_widths = [
        text for (text,) in catalog.select("bucket_width").distinct().collect()
    ]
    width_exprs = [
        when(col("bucket_width") == text, micros(parse_width(text)))
        for text in raw_widths
    ]
    return catalog.withColumn("width", coalesce(*width_exprs, lit(None).cast("long")))


def split_target_conflicts(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows with a unique target, and the conflicting targets with their row ``count``."""
    distinct_rows = catalog.distinct()
    conflicts = distinct_rows.groupBy(*TARGET_KEY).count().where(col("count") > 1)
    return distinct_rows.join(conflicts, TARGET_KEY, "left_anti"), conflicts


def only_symbol() -> Column:
    """Build an aggregate that returns the symbol if all catalog rows in the group share it, and null otherwise."""
    return when(F.min("symbol") == F.max("symbol"), F.min("symbol")).alias(
        "only_symbol"
    )


def read_in_batches(
    tables: DataFrame, read_table: Callable[[Row], DataFrame]
) -> Iterator[DataFrame]:
    """Read each listed table with ``read_table``, yielding one unioned DataFrame per batch."""
    return (
        union_series(map(read_table, batch))
        for batch in batched(tables.toLocalIterator(), _TABLES_PER_BATCH)
    )


def parse_width(text: str | None) -> timedelta:
    """Parse a bucket width such as '15 minutes', '6 hours' or '1 day'."""
    match = _WIDTH_PATTERN.fullmatch((text or "").lower())
    if not match:
        raise SchemaError(
            f"cannot read the bucket width {text!r}; write it like '15 minutes', '6 hours' or '1 day'"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})
