"""Monthly walk-forward optimization of the stochastic oscillator's period, without look-ahead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    covar_pop,
    isnotnull,
    least,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from barloom.functions.times import utc_date, utc_month
from barloom.models.examples import add_next_bar
from barloom.operators.bars import filter_positive_bars
from barloom.operators.indicators import add_fast_ks
from barloom.operators.series import SYMBOL_BARS, repartition_for_compute

_COMPARISON_DECIMALS = 9
# Treat standard deviations within this tolerance as floating-point noise.
_SPREAD_TOLERANCE = 1e-11


def walk_forward(
    bars: DataFrame, k_periods: Sequence[int], min_examples: int
) -> DataFrame:
    """Select the best Fast %K period per symbol and month by correlation with the next gain, and test it out of sample.

    An example is eligible for training only if its next bar precedes the test month. The training sets
    therefore form an expanding window, and a single running correlation scores all of them.
    """
    examples_df = (
        add_next_bar(
            add_fast_ks(
                repartition_for_compute(filter_positive_bars(bars), "symbol"),
                k_periods,
                SYMBOL_BARS,
            )
        )
        .dropna(subset=["gain", *[f"fastk{n}" for n in k_periods]])
        .withColumn("month_start", utc_month("date_time"))
    )
    running_stats = {
        f"train{n}": _gain_correlation(f"fastk{n}", SYMBOL_BARS.so_far)
        for n in k_periods
    }
    running_stats["train_count"] = count("*").over(SYMBOL_BARS.so_far)
    # Avoid label leakage: of the examples before a month, only the last can have its next bar in that month.
    is_prev_label_known = utc_date(SYMBOL_BARS.previous("next_time")) < col(
        "month_start"
    )
    train_stats = {
        name: when(is_prev_label_known, SYMBOL_BARS.previous(name)).otherwise(
            SYMBOL_BARS.previous(name, 2)
        )
        for name in running_stats
    }
    monthly_df = (
        examples_df.withColumns(running_stats)
        .withColumns(train_stats)
        .groupBy("symbol", "month_start")
        .agg(
            *[min_by(name, "date_time").alias(name) for name in train_stats],
            *[_gain_correlation(f"fastk{n}").alias(f"test{n}") for n in k_periods],
        )
    )
    return (
        monthly_df.withColumn(
            "best", array_min(array(*map(_period_candidate, k_periods)))
        )
        .where((col("train_count") >= min_examples) & isnotnull("best"))
        .select(
            "symbol",
            "month_start",
            "train_count",
            "best.k_period",
            "best.train_score",
            "best.test_score",
        )
    )


def _gain_correlation(feature_col: str, window: WindowSpec | None = None) -> Column:
    """Return a feature's Pearson correlation with ``gain`` over a group or window, or null if either is constant."""
    moments = [
        covar_pop(feature_col, "gain"),
        stddev_pop(feature_col),
        stddev_pop("gain"),
    ]
    covariance, feature_std, gain_std = (
        moment.over(window) if window else moment for moment in moments
    )
    return when(
        least(feature_std, gain_std) > _SPREAD_TOLERANCE,
        covariance / (feature_std * gain_std),
    )


def _period_candidate(k_period: int) -> Column:
    """Build a struct of a period and its scores that sorts by highest training score, then by shortest period."""
    train_score = col(f"train{k_period}")
    candidate = struct(
        (-F.round(train_score, _COMPARISON_DECIMALS)).alias("rank"),
        lit(k_period).alias("k_period"),
        train_score.alias("train_score"),
        col(f"test{k_period}").alias("test_score"),
    )
    return when(train_score.isNotNull(), candidate)
