"""Row-based trailing windows. The result is null if a window is incomplete or contains a missing value."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, when

from barloom.functions.numbers import finite_or_null
from barloom.operators.series import BAR_SERIES, Series

# Spark recomputes a sliding frame's aggregate for every row. Up to this length it is several times faster to
# fetch the window's values with ``lag`` and reduce them with plain arithmetic.
_MAX_LAGGED_WINDOW = 24
# A deviation this small relative to the mean is floating-point error and is treated as zero.
_ROUNDING_NOISE = 1e-15


def rolling_max(
    value: Column | str, length: int, series: Series = BAR_SERIES
) -> Column:
    """Return the maximum of the last ``length`` values."""
    return _over_full_window(F.max, value, length, series)


def rolling_min(
    value: Column | str, length: int, series: Series = BAR_SERIES
) -> Column:
    """Return the minimum of the last ``length`` values."""
    return _over_full_window(F.min, value, length, series)


def rolling_mean(
    value: Column | str, length: int, series: Series = BAR_SERIES
) -> Column:
    """Return the simple moving average of the last ``length`` values."""
    return _over_full_window(avg, value, length, series)


def rolling_apply(
    df: DataFrame,
    value: Column | str,
    length: int,
    reducers: Mapping[str, Callable[[Column], Column]],
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Add a column for each reducer, which aggregates a full window to one value.

    A reducer receives the window as an array column, oldest value first. It can be an expression built from
    Spark's array functions, or a pandas UDF; the latter also receives a null for each incomplete window.
    """
    trailing = TrailingWindows("value", value, [length], series)
    window = col("_window")
    return (
        add_lag_columns(df, [trailing])
        .withColumn("_window", trailing.values(length))
        .withColumns(
            {
                name: when(window.isNotNull(), reducer(window))
                for name, reducer in reducers.items()
            }
        )
        .drop("_window", *trailing.lags)
    )


def add_rolling_deviation(
    df: DataFrame,
    value: Column | str,
    lengths: Collection[int],
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Add the simple moving average ``sma<n>`` and the mean absolute deviation from it, ``mad<n>``, for each length."""
    trailing = TrailingWindows("value", value, lengths, series)
    metric_columns = [
        f"{metric}{n}" for n in trailing.lengths for metric in ("sma", "mad")
    ]
    return trailing.add_deviation(add_lag_columns(df, [trailing])).select(
        *df.columns, *metric_columns
    )


class TrailingWindows:
    """Trailing windows of several lengths over one value, sharing the same lag columns.

    :func:`add_lag_columns` adds the lag columns for any number of instances in one pass over the series.
    The methods then aggregate those columns.

    Attributes:
        lags: the names of the lag columns used for short windows, newest first.
    """

    def __init__(
        self,
        name: str,
        value: Column | str,
        lengths: Collection[int],
        series: Series = BAR_SERIES,
    ) -> None:
        if min(lengths, default=0) < 1:
            raise ValueError(f"window lengths must be positive, not {lengths}")
        self.value = value
        self.lengths = sorted(set(lengths))
        self.series = series
        num_lags = max((n for n in lengths if n <= _MAX_LAGGED_WINDOW), default=1)
        self.lags = [f"_{name}{offset}" for offset in range(num_lags)]

    def values(self, length: int) -> Column:
        """Return the window as an array, oldest value first."""
        if length > len(self.lags):
            return _over_full_window(collect_list, self.lags[0], length, self.series)
        return _apply_if_all_present("array", self.lags[:length][::-1])

    def max(self, length: int) -> Column:
        """Return the maximum value in the window."""
        if not 1 < length <= len(self.lags):
            return rolling_max(self.lags[0], length, self.series)
        return _apply_if_all_present("greatest", self.lags[:length])

    def min(self, length: int) -> Column:
        """Return the minimum value in the window."""
        if not 1 < length <= len(self.lags):
            return rolling_min(self.lags[0], length, self.series)
        return _apply_if_all_present("least", self.lags[:length])

    def add_deviation(self, df: DataFrame) -> DataFrame:
        """Add ``sma<n>`` and ``mad<n>`` for each length."""
        array_columns = {n: f"_window{n}" for n in self.lengths if n > len(self.lags)}
        if array_columns:
            df = df.withColumns(
                {name: self.values(n) for n, name in array_columns.items()}
            )
        return add_deviation(
            df, {n: array_columns.get(n, self.lags[:n]) for n in self.lengths}
        )


def add_lag_columns(
    df: DataFrame, trailing_windows: Sequence[TrailingWindows]
) -> DataFrame:
    """Add the ``lags`` columns for each of the ``trailing_windows``."""
    lag_exprs = [
        f"lag({trailing.lags[0]}, {offset}) OVER ({trailing.series.sql}) AS {name}"
        for trailing in trailing_windows
        for offset, name in enumerate(trailing.lags[1:], 1)
    ]
    return df.withColumns(
        {
            trailing.lags[0]: finite_or_null(trailing.value)
            for trailing in trailing_windows
        }
    ).selectExpr("*", *lag_exprs)


def add_deviation(
    df: DataFrame, windows: Mapping[int, Sequence[str] | str]
) -> DataFrame:
    """Add ``sma<n>`` and ``mad<n>`` for windows already stored in each row, as one column per value or as an array."""
    means, deviations, denoised = {}, {}, {}
    for n, window in windows.items():
        # Summing offsets from one of the values keeps the mean of a constant window exact.
        baseline = f"{window}[0]" if isinstance(window, str) else window[0]
        means[f"sma{n}"] = expr(
            f"{baseline} + {_sum(window, f'({{}} - {baseline})')} / {n}"
        )
        deviations[f"mad{n}"] = expr(f"{_sum(window, f'abs({{}} - sma{n})')} / {n}")
        denoised[f"mad{n}"] = expr(
            f"if(mad{n} <= {_ROUNDING_NOISE} * abs(sma{n}), 0, mad{n})"
        )
    return df.withColumns(means).withColumns(deviations).withColumns(denoised)


def _over_full_window(
    aggregate: Callable[[Column], Column],
    value: Column | str,
    length: int,
    series: Series,
) -> Column:
    frame = series.trailing(length)
    finite_value = finite_or_null(value)
    return when(
        count(finite_value).over(frame) == length, aggregate(finite_value).over(frame)
    )


def _apply_if_all_present(function: str, values: Sequence[str]) -> Column:
    """Apply a SQL function to the values, returning null if any of them is null."""
    return expr(
        f"if({' + '.join(values)} IS NULL, NULL, {function}({', '.join(values)}))"
    )


def _sum(window: Sequence[str] | str, term: str) -> str:
    """Build the SQL that sums ``term`` over a window, with ``{}`` as the placeholder for each value."""
    if isinstance(window, str):
        return f"aggregate({window}, 0D, (total, x) -> total + {term.format('x')})"
    return f"({' + '.join(map(term.format, window))})"
