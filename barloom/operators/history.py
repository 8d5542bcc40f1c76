"""Lookback and recency filters that limit a series to the history a job needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    raise_error,
    row_number,
    timestamp_seconds,
    when,
)

from barloom.functions.times import (
    BUCKET_ORIGIN,
    MIN_EPOCH_SECONDS,
    as_utc,
    bucket_number,
    micros,
    shift_timestamp,
    timeframe_width,
)
from barloom.operators.series import BAR_SERIES, Series
from barloom.settings import SERIES_KEY, DEFAULT_PERIODS, TIMEFRAMES, Periods, Timeframe


def earliest_lookback_time(
    as_of: datetime, timeframes: Sequence[Timeframe], periods: Periods = DEFAULT_PERIODS
) -> datetime | None:
    """Return a lower bound on the bar timestamps read by a refresh at ``as_of``, or ``None`` on datetime overflow."""
    try:
        return as_utc(as_of) - (periods.lookback_buckets + 1) * max(
            timeframe.width for timeframe in timeframes
        )
    except OverflowError:
        return None


def lookback_start(
    as_of: datetime, widths: Sequence[timedelta], periods: Periods = DEFAULT_PERIODS
) -> Column:
    """Return the earliest lookback start across ``widths`` at ``as_of``, as a constant for predicate pushdown."""
    elapsed = as_utc(as_of) - BUCKET_ORIGIN
    second = timedelta(seconds=1)
    offset_seconds = min(
        (elapsed // width - periods.lookback_buckets) * (width // second)
        for width in widths
    )
    return timestamp_seconds(
        lit(max(int(BUCKET_ORIGIN.timestamp()) + offset_seconds, MIN_EPOCH_SECONDS))
    )


def in_lookback_of_width(
    as_of: datetime, width: Column, periods: Periods = DEFAULT_PERIODS
) -> Column:
    """Like :func:`in_lookback`, but with a per-row bucket ``width`` in microseconds."""
    current_bucket = bucket_number(lit(as_utc(as_of)), width, BUCKET_ORIGIN)
    return (
        bucket_number("date_time", width, BUCKET_ORIGIN)
        >= current_bucket - periods.lookback_buckets
    )


def in_lookback(
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
) -> Column:
    """Return whether a bar is in the lookback window at ``as_of``. There is no upper bound, so future bars match.

    A bar whose timeframe is not in ``timeframes`` fails the job, since its bucket width is unknown.
    """
    cutoff_filters = [
        (col("timeframe") == timeframe.label)
        & (col("date_time") >= lookback_start(as_of, [timeframe.width], periods))
        for timeframe in timeframes
    ]
    timeframe_error = raise_error(
        concat(lit("no bucket width is known for the timeframe "), "timeframe")
    )
    is_known = col("timeframe").isin([timeframe.label for timeframe in timeframes])
    # Only simple comparisons are pushed down, so unknown timeframes must pass the cutoffs to reach the error check.
    return reduce(or_, cutoff_filters, ~is_known) & when(is_known, True).otherwise(
        timeframe_error
    )


def lookback_start_from_anchor(
    anchor: Column | str,
    periods: Periods = DEFAULT_PERIODS,
    width: timedelta | Column | None = None,
) -> Column:
    """Return the lookback start relative to ``anchor``. ``width`` defaults to that of each row's timeframe."""
    return shift_timestamp(
        anchor,
        -periods.lookback_buckets
        * (timeframe_width() if width is None else micros(width)),
    )


def filter_lookback_from_latest(
    df: DataFrame, periods: Periods = DEFAULT_PERIODS, width: Column | None = None
) -> DataFrame:
    """Keep rows in the lookback window, measured from each series' latest row rather than the current time."""
    anchored_df = df.withColumn("_newest", F.max("date_time").over(BAR_SERIES.whole))
    return anchored_df.where(
        col("date_time") >= lookback_start_from_anchor("_newest", periods, width)
    ).drop("_newest")


def filter_from_earliest_revised_bar(df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Keep each revised series from its earliest revised bar onward. Revisions cannot affect any other rows."""
    earliest_df = revisions.groupBy(*SERIES_KEY).agg(
        F.min("date_time").alias("_oldest")
    )
    return (
        df.join(earliest_df, SERIES_KEY)
        .where(col("date_time") >= col("_oldest"))
        .drop("_oldest")
    )


def get_latest_rows(
    df: DataFrame, count: int, series: Series = BAR_SERIES
) -> DataFrame:
    """Return the latest ``count`` rows per series regardless of age, ranked by ``recency`` (1 is the latest)."""
    return df.withColumn("recency", row_number().over(series.backwards.ordered)).where(
        col("recency") <= count
    )


def filter_heal_window(
    df: DataFrame, periods: Periods = DEFAULT_PERIODS, series: Series = BAR_SERIES
) -> DataFrame:
    """Keep the in-progress bar and the heal window before it. Compute indicators first, as they need earlier rows."""
    return get_latest_rows(df, periods.healed_bars, series).drop("recency")


def head_and_tail(df: DataFrame, count: int, series: Series = BAR_SERIES) -> DataFrame:
    """Return the first and last ``count`` rows per series, with row numbers from both ends."""
    from_start = row_number().over(series.ordered).cast("long")
    from_end = F.count("*").over(series.whole) - from_start + 1
    numbered_df = df.withColumns({"from_start": from_start, "from_end": from_end})
    return numbered_df.where(least("from_start", "from_end") <= count)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the highest ``version_col``. Tasks prune older rows before the shuffle."""
    return get_latest_rows(df, 1, Series(key_cols, [version_col])).drop("recency")
