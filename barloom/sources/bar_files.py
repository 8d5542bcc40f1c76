"""Parsing and validation of incoming bar CSV files with varying headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    split,
    transform,
    trim,
    when,
)

from barloom.settings import DAILY, PRICES, SIX_HOURS

# Matches timestamps like 2023-02-28 19:00:00-05:00. The cast validates the calendar date.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d\z"
)
# Matches a plain decimal number or an empty string.
_PRICE_PATTERN = r"\A(-?\d+(\.\d+)?)?\z"


def parse_bar_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into typed rows, setting a rejection ``reason`` on invalid rows.

    A file with an invalid header produces a single row, for line 1. Other files produce one row per
    non-empty data line. The header must contain the bucket column and the four price columns exactly once,
    in any case and order; other columns are ignored.
    """
    bucket = when(
        col("timeframe") == SIX_HOURS.label, SIX_HOURS.bucket_column
    ).otherwise(DAILY.bucket_column)
    required = array(bucket, *map(lit, PRICES))
    header, lines = col("_names"), col("_lines")
    matched_columns = F.filter(header, lambda name: array_contains(required, name))
    file_reason = (
        when(col("content").isNull(), "no_content")
        .when(size(array_except(required, header)) > 0, "missing_column")
        .when(size(matched_columns) > size(required), "repeated_column")
    )
    is_rejected = col("reason").isNotNull()
    parsed_lines = (
        files.withColumn("_lines", split(coalesce("content", lit("")), r"\r?\n"))
        .withColumn(
            "_names", transform(split(lower(lines[0]), ","), lambda name: trim(name))
        )
        .withColumn("reason", file_reason)
        .withColumns(
            {
                "_width": size(header),
                "_places": transform(required, lambda n: array_position(header, n)),
            }
        )
        .select(
            *["file_id", "symbol", "timeframe", "reason", "_width", "_places"],
            posexplode(when(is_rejected, F.slice(lines, 1, 1)).otherwise(lines)).alias(
                "_index", "line"
            ),
        )
        .where(is_rejected | ((col("_index") > 0) & (col("line") != "")))
        .withColumn("_fields", split("line", ","))
        .withColumns(
            {
                f"_{name}": _get_field(index)
                for index, name in enumerate(["time", *PRICES])
            }
        )
        .withColumn(
            "date_time",
            when(
                col("_time").rlike(_TIMESTAMP_PATTERN),
                col("_time").try_cast("timestamp"),
            ),
        )
    )
    line_reason = when(size("_fields") != col("_width"), "field_count").when(
        isnull("date_time"), "bad_time"
    )
    for name in PRICES:
        line_reason = line_reason.when(
            ~col(f"_{name}").rlike(_PRICE_PATTERN), f"bad_{name}"
        )
    return parsed_lines.select(
        *["symbol", "timeframe", "date_time"],
        *[col(f"_{name}").try_cast("double").alias(name) for name in PRICES],
        "file_id",
        (col("_index") + 1).alias("line_number"),
        "line",
        coalesce("reason", line_reason).alias("reason"),
    )


def _get_field(index: int) -> Column:
    return trim(get("_fields", (col("_places")[index] - 1).cast("int")))
