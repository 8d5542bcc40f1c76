"""Classify bars into calm, trending and wild regimes with a single market-wide hidden Markov model (HMM).

Each bar yields three features that are independent of the instrument's price level and the direction
of the move. The model is fitted by expectation maximization (Rabiner, "A Tutorial on Hidden Markov Models",
1989): tasks run a forward-backward pass vectorized across series, Spark aggregates the sufficient statistics,
and only those few dozen values are collected to the driver to update the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    forall,
    log,
    percentile,
    sort_array,
    struct,
    when,
)

from barloom.operators.indicators import add_indicators
from barloom.operators.series import BAR_SERIES, repartition_for_compute
from barloom.operators.walks import split_into_small_batches
from barloom.settings import PRICES, SERIES_KEY
from barloom.storage import stage, write_small_table

REGIMES = ("calm", "trending", "wild")
# In order: the distance of Slow %D from its midpoint, the magnitude of the long CCI, and the log ratio
# of the bar's range to the median range of its series.
FEATURES = ("stretch", "thrust", "swing")

# Keep regimes persistent by enforcing an expected duration of at least ten bars.
_MIN_SELF_TRANSITION_PROB = 0.9
_MIN_VARIANCE = 1e-3
# Down-weight both indicators: their windows overlap heavily, so consecutive values are not independent
# observations. At full weight, the model would switch regimes on every swing of the oscillator.
_FEATURE_WEIGHTS = np.array([0.2, 0.2, 1.0])


@dataclass(frozen=True)
class RegimeModel:
    """Gaussian HMM parameters. Rows follow ``REGIMES``; columns are features or, in ``transitions``, next regimes."""

    means: np.ndarray
    variances: np.ndarray
    transitions: np.ndarray


_INITIAL_MODEL = RegimeModel(
    means=np.array([[0.3, 0.6, -0.4], [0.7, 1.2, 0.0], [0.3, 0.8, 0.5]]),
    variances=np.tile([0.05, 0.3, 0.25], (3, 1)),
    transitions=np.full((3, 3), 0.025) + 0.925 * np.eye(3),
)


def build_observation_sequences(bars: DataFrame) -> DataFrame:
    """Collect each series' features into a sorted, calendar-bounded ``bars`` array. Invalid prices yield nulls."""
    is_valid = forall(array(*PRICES), lambda price: price > 0) & (
        col("high") >= col("low")
    )
    # Partition by validity to exclude invalid bars from the windows of valid ones.
    series_by_validity = BAR_SERIES.within("_sound")
    indicators_df = (
        repartition_for_compute(bars, "symbol")
        .withColumn("_sound", is_valid)
        .withColumn("_range", when(col("_sound"), log(log(col("high") / col("low")))))
        .withColumn(
            "_usual_range", percentile("_range", 0.5).over(series_by_validity.whole)
        )
        .transform(add_indicators, series=series_by_validity)
    )
    # Clip outliers so that the model does not fit a regime to isolated bad quotes.
    features = {
        "stretch": _clip(F.abs(col("slowd") - 50) / 50, 0.0, 1.0),
        "thrust": _clip(F.abs("cci9") / 100, 0.0, 3.0),
        "swing": _clip(col("_range") - col("_usual_range"), -1.5, 1.5),
    }
    feature_cols = [
        when(col("_sound"), value).alias(name) for name, value in features.items()
    ]
    sorted_bars = sort_array(collect_list(struct("date_time", *feature_cols)))
    return indicators_df.groupBy(*SERIES_KEY).agg(sorted_bars.alias("bars"))


def fit_regimes(series: DataFrame, tolerance: float = 1e-3) -> RegimeModel:
    """Run expectation maximization until the log-likelihood per bar improves by less than ``tolerance``.

    The variance floor bounds the likelihood from above, which guarantees termination.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, not {tolerance!r}")
    model, best_score = _INITIAL_MODEL, -np.inf
    while True:
        stats_df = series.select("bars").mapInArrow(
            partial(_expectation_step, model=model), "place long, value double"
        )
        stats = np.array(
            [
                value
                for _, value in sorted(stats_df.groupBy("place").sum("value").collect())
            ]
        )
        if not len(stats):
            break
        (log_likelihood, bar_count), sufficient_stats = stats[:2], stats[2:].reshape(
            4, 3, 3
        )
        model = _maximization_step(model, *sufficient_stats)
        if not log_likelihood / bar_count - best_score >= tolerance:
            break
        best_score = log_likelihood / bar_count
    return _order_regimes(model)


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each bar's most probable ``regime`` and its posterior ``probability``, given the entire series."""
    return series.mapInArrow(
        partial(_label, model=model),
        "symbol string, timeframe string, date_time timestamp, regime string, probability double",
    )


def fit_and_label_regimes(bars: DataFrame, output_dir: str) -> DataFrame:
    """Fit the model, write it to ``regime_model.parquet`` under ``folder``, and label every bar.

    The labels describe history: they use later bars, so they are not a trading signal.
    """
    series = stage(build_observation_sequences(bars))
    model = fit_regimes(series)
    model_rows = zip(
        REGIMES,
        model.means.tolist(),
        model.variances.tolist(),
        model.transitions.tolist(),
    )
    schema = "regime string, means array<double>, variances array<double>, transitions array<double>"
    write_small_table(
        bars.sparkSession, model_rows, schema, f"{output_dir}/regime_model.parquet"
    )
    return label_regimes(series, model)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _maximization_step(
    model: RegimeModel,
    weights: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    transition_counts: np.ndarray,
) -> RegimeModel:
    """Re-estimate the parameters. The previous model acts as one pseudo-observation to prevent empty regimes."""
    means = (sums + model.means) / (weights + 1)
    variances = (sum_squares + model.variances + model.means**2) / (
        weights + 1
    ) - means**2
    transition_counts = transition_counts + model.transitions
    self_probs = np.clip(
        transition_counts.diagonal() / transition_counts.sum(axis=1),
        _MIN_SELF_TRANSITION_PROB,
        1 - 1e-6,
    )
    switch_counts = (transition_counts + 1e-9) * (1 - np.eye(len(REGIMES)))
    transitions = (
        np.diag(self_probs)
        + switch_counts * ((1 - self_probs) / switch_counts.sum(axis=1))[:, None]
    )
    return RegimeModel(means, np.maximum(variances, _MIN_VARIANCE), transitions)


def _order_regimes(model: RegimeModel) -> RegimeModel:
    """Order states as in ``REGIMES``: wild has the widest range; of the rest, trending has the more extreme Slow %D."""
    *other_states, wild_state = np.argsort(model.means[:, FEATURES.index("swing")])
    order = [
        *sorted(
            other_states,
            key=lambda state: model.means[state, FEATURES.index("stretch")],
        ),
        wild_state,
    ]
    return RegimeModel(
        model.means[order],
        model.variances[order],
        model.transitions[np.ix_(order, order)],
    )


def _expectation_step(
    batches: Iterator[pa.RecordBatch], model: RegimeModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_into_small_batches(batches):
        features, posterior, transition_counts, log_likelihood = _forward_backward(
            batch["bars"], model
        )
        values = np.nan_to_num(features)
        sufficient_stats = [
            posterior.T @ ~np.isnan(features),
            posterior.T @ values,
            posterior.T @ values**2,
            transition_counts,
        ]
        stats = np.r_[log_likelihood, len(features), np.ravel(sufficient_stats)]
        yield pa.record_batch({"place": np.arange(len(stats)), "value": stats})


def _label(
    batches: Iterator[pa.RecordBatch], model: RegimeModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_into_small_batches(batches):
        posterior = _forward_backward(batch["bars"], model)[1]
        bars = batch["bars"].flatten()
        series_idx = batch["bars"].value_parent_indices()
        yield pa.record_batch(
            {
                **{name: batch[name].take(series_idx) for name in SERIES_KEY},
                "date_time": bars.field("date_time"),
                "regime": pa.array(REGIMES).take(posterior.argmax(axis=1)),
                "probability": posterior.max(axis=1),
            }
        )


def _forward_backward(
    series: pa.ListArray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the per-bar features and regime posteriors, the expected transition counts and the log-likelihood."""
    bars = series.flatten()
    features = np.column_stack(
        [bars.field(name).to_numpy(zero_copy_only=False) for name in FEATURES]
    )
    deviance = (features[:, None] - model.means) ** 2 / model.variances + np.log(
        2 * np.pi * model.variances
    )
    log_emissions = -0.5 * np.nan_to_num(deviance) @ _FEATURE_WEIGHTS
    emissions = np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True))

    # Vectorize across series: step t indexes the t-th bar of every series that is long enough.
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    steps = [offsets[lengths > t] + t for t in range(lengths.max())]
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty((len(emissions), 1))
    for t, rows in enumerate(steps):
        joint = emissions[rows] * (
            forward[rows - 1] @ model.transitions if t else 1 / len(REGIMES)
        )
        scale[rows] = joint.sum(axis=1, keepdims=True)
        forward[rows] = joint / scale[rows]
    scaled_emissions = emissions / scale
    for rows in steps[:0:-1]:
        backward[rows - 1] = (
            scaled_emissions[rows] * backward[rows]
        ) @ model.transitions.T

    next_rows = np.delete(np.arange(len(emissions)), offsets)
    transition_counts = model.transitions * (
        forward[next_rows - 1].T @ (scaled_emissions * backward)[next_rows]
    )
    posterior = forward * backward
    log_likelihood = np.log(scale).sum() + log_emissions.max(axis=1).sum()
    return (
        features,
        posterior / posterior.sum(axis=1, keepdims=True),
        transition_counts,
        log_likelihood,
    )
