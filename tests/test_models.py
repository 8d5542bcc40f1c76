"""Tests for fitted models against brute-force implementations and synthetic data with known ground truth."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

from barloom import SIX_HOURS
from barloom.models.clusters import cluster_indicators
from barloom.models.direction import train_and_score
from barloom.models.examples import build_indicator_examples
from barloom.models.regimes import (
    FEATURES,
    REGIMES,
    fit_and_label_regimes,
    fit_regimes,
    label_regimes,
    build_observation_sequences,
)
from barloom.models.regression import fit_return_models
from barloom.queries import models
from barloom.queries import sql_parts as sql
from barloom.settings import BAR_KEY, INDICATORS
from barloom.sources import schemas
from barloom.storage import stage
from tests.builders import START, bucket, collect_column, make_bars, collect_tuples
from tests.compare import run_sql

EXAMPLES_SQL = f"""
SELECT symbol, date_time, slowd, cci3, cci9, lead(date_time) OVER w AS next_time,
    lead(close::DOUBLE) OVER w / close::DOUBLE - 1 AS gain
FROM {sql.with_indicators(f"(FROM {sql.BARS_6H} WHERE {sql.HAS_POSITIVE_PRICES})")} WINDOW w AS ({sql.BAR_WINDOW})
"""


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def design_matrix(examples: pd.DataFrame) -> np.ndarray:
    return np.c_[np.ones(len(examples)), examples[INDICATORS]]


def test_direction_model_matches_newtons_method_on_holdout_month(data, tmp_path):
    split_time = datetime(2025, 2, 1, tzinfo=timezone.utc)
    examples = (
        run_sql(EXAMPLES_SQL, data.folder)
        .to_pandas()
        .dropna()
        .sort_values(["symbol", "date_time"])
    )
    train = examples[examples.next_time < split_time]
    test = examples[examples.date_time >= split_time]
    x, weights = design_matrix(train), np.zeros(4)
    for _ in range(20):
        prob_up = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (prob_up * (1 - prob_up)) @ x, x.T @ ((train.gain > 0) - prob_up)
        )

    scored = (
        train_and_score(data.bars(SIX_HOURS), split_time, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    scored = scored.sort_values(["symbol", "date_time"])
    assert scored.label.tolist() == (test.gain > 0).tolist()
    np.testing.assert_allclose(
        scored.prob_up, 1 / (1 + np.exp(-design_matrix(test) @ weights)), atol=1e-3
    )
    assert (tmp_path / "direction_model").is_dir()


def test_regressions_match_least_squares(data):
    examples = run_sql(EXAMPLES_SQL, data.folder).to_pandas().dropna()
    expected = {}
    for symbol, rows in (
        examples.groupby("symbol")
        .filter(lambda group: len(group) >= 30)
        .groupby("symbol")
    ):
        target = 10_000 * rows.gain
        weights, (rss,), *_ = np.linalg.lstsq(design_matrix(rows), target)
        expected[symbol] = pytest.approx(
            [len(rows), *weights, 1 - rss / target.var() / (len(rows) - 1)], abs=1e-7
        )
    fits = models.indicator_return_regression(data.spark, data.folder).collect()
    assert {symbol: fit for symbol, *fit in fits} == expected


def test_regression_has_no_unique_solution_for_linear_prices(spark):
    bars = make_bars(
        spark,
        [
            (1 + step / 10, 1.3 + step / 10, 0.9 + step / 10, 1.1 + step / 10)
            for step in range(60)
        ],
    )
    assert collect_tuples(fit_return_models(build_indicator_examples(bars), 30)) == [
        ("A", 51, *[None] * 5)
    ]


def test_fitted_ema_spans_match_pandas_grid_search(data):
    query = f"""
        SELECT symbol, (high - low)::DOUBLE / (high + low)::DOUBLE AS x FROM {sql.BARS_6H}
        WHERE 0 < low AND low <= high QUALIFY count(*) OVER (PARTITION BY symbol) >= 30 ORDER BY date_time"""
    series = run_sql(query, data.folder).to_pandas().groupby("symbol").x
    fits = models.ema_span_fit(data.spark, data.folder).collect()
    assert len(fits) == series.ngroups
    for fit in fits:
        x = series.get_group(fit.symbol)
        emas = np.array(
            [x.ewm(span=span, adjust=False).mean() for span in range(1, 101)]
        )
        errors = np.abs(x.to_numpy()[1:] - emas[:, :-1]).mean(axis=1)
        assert errors[fit.best_span - 1] == pytest.approx(errors.min())
        expected = len(x), errors.min(), emas[fit.best_span - 1, -1]
        assert (fit.bar_count, fit.mean_error, fit.forecast) == pytest.approx(expected)


def test_clusters_converge_with_inertia_no_worse_than_quantile_bins(data, tmp_path):
    stored = data.stored_indicators()
    valid_rows = (
        stored.toArrow().to_pandas().replace([np.inf, -np.inf], np.nan).dropna()
    )
    clustered = cluster_indicators(stored, 6, str(tmp_path)).toArrow().to_pandas()
    rows = valid_rows.merge(clustered, on=BAR_KEY).sort_values(["slowd", *BAR_KEY])
    assert len(rows) == len(valid_rows) == len(clustered)

    points = (rows[INDICATORS].to_numpy() - [50, 0, 0]) / [25, 100, 100]
    means = np.array(
        [points[rows.cluster_id == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert (np.diff(means[:, 0]) >= 0).all()
    np.testing.assert_allclose(
        rows.distance, distances[np.arange(len(rows)), rows.cluster_id], atol=1e-9
    )
    assert (distances.argmin(axis=1) == rows.cluster_id).mean() >= 0.97
    assert (rows.distance**2).sum() <= sum(
        part.var(axis=0).sum() * len(part) for part in np.array_split(points, 6)
    )
    centroids = (
        data.spark.read.parquet(f"{tmp_path}/state_centres.parquet")
        .toPandas()
        .sort_values("cluster_id")
    )
    np.testing.assert_allclose(
        centroids[INDICATORS], means * [25, 100, 100] + [50, 0, 0]
    )


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([10] * 9, 1),
        ([10, 20, 30], 3),
        ([0.1] * 50 + [20, 30], 3),
        ([10] * 90 + [*range(11, 18)], 6),
    ],
)
def test_low_cardinality_input_fills_as_many_clusters_as_possible(
    spark, tmp_path, levels, clusters
):
    rows = [
        ("A", "6h", bucket(i), float(level), 0.0, 0.0, START)
        for i, level in enumerate(levels)
    ]
    clustered = cluster_indicators(
        spark.createDataFrame(rows, schemas.INDICATOR_ROWS), 6, str(tmp_path)
    )
    labels = collect_tuples(clustered, "date_time", "cluster_id")
    assert {label for _, label in labels} == set(range(clusters))
    assert len({(level, label) for level, (_, label) in zip(levels, labels)}) == len(
        set(levels)
    )


def test_simulated_regimes_are_recovered_with_few_transitions(spark, tmp_path):
    rng = np.random.default_rng(7)
    regime_params = {"calm": (0, 0.002), "trending": (0.005, 0.003), "wild": (0, 0.008)}
    rows, true_labels = [], []
    for series_id in range(8):
        price = 10.0 ** (series_id - 3)
        regimes = np.repeat(
            np.concatenate([rng.permutation(REGIMES) for _ in range(3)]), 60
        )
        for i, regime in enumerate(regimes):
            drift, volatility = regime_params[regime]
            path = price * np.exp(
                np.r_[
                    0,
                    rng.normal(
                        (-1) ** series_id * drift / 16, volatility / 4, 16
                    ).cumsum(),
                ]
            )
            rows.append(
                (
                    f"S{series_id}",
                    "6h",
                    bucket(i),
                    *map(float, [price, path.max(), path.min(), path[-1]]),
                )
            )
            price = path[-1]
        true_labels.extend(regimes)
    bars = spark.createDataFrame(rows, make_bars(spark, []).schema)

    labels = np.array(
        [
            row[-1]
            for row in collect_tuples(
                fit_and_label_regimes(bars, str(tmp_path)), *BAR_KEY, "regime"
            )
        ]
    )
    assert (labels == true_labels).mean() > 0.85
    assert (labels[1:] != labels[:-1]).mean() < 1 / 30
    assert spark.read.parquet(f"{tmp_path}/regime_model.parquet").count() == len(
        REGIMES
    )


def test_regime_probabilities_match_full_forward_backward_pass_on_long_series(spark):
    rng = np.random.default_rng(8)
    closes = 500 + rng.normal(size=3_000).cumsum()
    widths = rng.uniform(0.5, 2, 3_000)
    series = stage(
        build_observation_sequences(
            make_bars(
                spark, list(zip(closes, closes + widths, closes - widths, closes))
            )
        )
    )
    model = fit_regimes(series, tolerance=0.1)
    observations = np.array(
        [[bar[name] for name in FEATURES] for bar in series.first().bars], float
    )
    deviance = (observations[:, None] - model.means) ** 2 / model.variances + np.log(
        2 * np.pi * model.variances
    )
    emissions = np.exp(-0.5 * np.nan_to_num(deviance) @ [0.2, 0.2, 1.0])
    forward, backward = [emissions[0]], [np.ones(3)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
        forward.append(
            forward[-1] / forward[-1].sum() @ model.transitions * forward_emission
        )
        backward.append(
            model.transitions @ (backward_emission * backward[-1]) / backward[-1].sum()
        )
    joint = np.multiply(forward, backward[::-1])
    assert collect_column(label_regimes(series, model), "probability") == pytest.approx(
        joint.max(1) / joint.sum(1), abs=1e-10
    )


def test_every_bar_is_assigned_a_regime_despite_invalid_prices(awkward):
    labelled = (
        models.hidden_market_regimes(awkward.spark, awkward.folder)
        .toArrow()
        .to_pandas()
    )
    assert sorted(labelled[BAR_KEY].itertuples(index=False)) == collect_tuples(
        awkward.bars(), *BAR_KEY
    )
    assert (
        labelled.regime.isin(REGIMES).all()
        and labelled.probability.between(1 / 3 - 1e-9, 1).all()
    )
