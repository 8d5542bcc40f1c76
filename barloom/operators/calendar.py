"""Detect missing time buckets and flag those explained by market closures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
)

from barloom.functions.numbers import floor_divide
from barloom.functions.times import DAY, micros, timeframe_width
from barloom.operators.series import BAR_SERIES


def find_gap_days(
    bars: DataFrame, instruments: DataFrame, closures: DataFrame
) -> DataFrame:
    """Return one row per UTC day of each gap between consecutive bars in a series.

    Each row contains the earlier bar's columns, ``next_bar``, the day's range of missing bucket numbers
    (``first_bucket`` to ``last_bucket``), and whether the instrument's market was ``closed`` that day.
    """
    width, day = col("_width"), col("_day")
    buckets_per_day = floor_divide(micros(DAY), width)
    first = col("first_bucket")
    last = col("last_bucket")
    gap_days_df = (
        bars.withColumns(
            {"_width": timeframe_width(), "next_bar": BAR_SERIES.next("date_time")}
        )
        .withColumn("first_bucket", floor_divide(unix_micros("date_time"), width) + 1)
        .withColumn("last_bucket", floor_divide(unix_micros("next_bar") - 1, width))
        .where(first <= last)
        .withColumn(
            "_day",
            explode(
                sequence(
                    floor_divide(first, buckets_per_day),
                    floor_divide(last, buckets_per_day),
                )
            ),
        )
        .withColumns(
            {
                "first_bucket": greatest(first, day * buckets_per_day),
                "last_bucket": least(last, (day + 1) * buckets_per_day - 1),
                "closed_on": date_from_unix_date(day.cast("int")),
            }
        )
    )
    closed_days_df = closures.select(
        "market", "closed_on", lit(True).alias("closed")
    ).distinct()
    return (
        gap_days_df.join(instruments.select("symbol", "market"), "symbol", "left")
        .join(closed_days_df, ["market", "closed_on"], "left")
        .select(
            *bars.columns,
            "next_bar",
            first,
            last,
            col("closed").isNotNull().alias("closed"),
        )
    )
