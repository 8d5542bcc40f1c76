"""Tests that compare approximate queries with exact results."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from barloom.operators.neighbours import nearest_neighbours
from barloom.queries import market, ticks
from barloom.queries import sql_parts as sql
from tests.compare import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_quantile(values, estimate, quantile, slack):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + slack) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - slack) * len(values) - 1


def nearest_neighbour_recall(
    neighbours: pd.DataFrame, vectors: dict[str, np.ndarray], k: int
) -> float:
    matrix = np.array(list(vectors.values()))
    hits = []
    assert set(neighbours.symbol) == set(vectors)
    for symbol, rows in neighbours.sort_values("place").groupby("symbol"):
        assert rows.place.tolist() == list(range(1, min(k, len(vectors) - 1) + 1))
        assert (
            rows.neighbour.is_unique
            and symbol not in set(rows.neighbour)
            and rows.distance.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            rows.distance,
            [np.linalg.norm(vectors[symbol] - vectors[n]) for n in rows.neighbour],
        )
        hits.extend(
            rows.distance
            <= np.sort(np.linalg.norm(matrix - vectors[symbol], axis=1))[len(rows)]
            + 1e-9
        )
    return np.mean(hits)


def test_delay_quantiles_are_within_rank_error(data):
    query = f"""
        SELECT coalesce(market, 'unknown') AS market, {sql.utc_date("ts")} AS tick_date,
            epoch_us(received_at) - epoch_us(ts) AS delay
        FROM (SELECT DISTINCT * FROM price_ticks) LEFT JOIN instruments USING (symbol)"""
    groups = (
        run_sql(query, data.folder).to_pandas().groupby(["market", "tick_date"]).delay
    )
    result = ticks.feed_delay_quantiles(data.spark, data.folder).collect()
    assert len(result) == groups.ngroups
    for row in result:
        delays = groups.get_group((row.market, row.tick_date))
        assert (row.tick_count, row.max_delay) == (len(delays), delays.max())
        for estimate, quantile in [(row.p50, 0.5), (row.p99, 0.99), (row.p999, 0.999)]:
            assert_quantile(delays, estimate, quantile, slack=0.0005)


def test_indicator_quantiles_are_within_rank_error(data):
    query = f"""
        FROM (UNPIVOT {sql.with_asset_class("stored_indicators")}
            ON slowd, cci3, cci9 INTO NAME indicator VALUE reading)
        WHERE isfinite(reading)"""
    groups = (
        run_sql(query, data.folder)
        .to_pandas()
        .groupby(["asset_class", "timeframe", "indicator"])
        .reading
    )
    result = market.indicator_quantile_bands(data.spark, data.folder).collect()
    assert len(result) == 5 * groups.ngroups
    for row in result:
        values = groups.get_group((row.asset_class, row.timeframe, row.indicator_name))
        assert row.value_count == len(values)
        assert_quantile(values, row.estimate, row.percent_point / 100, slack=0.005)


def test_symbol_counts_are_within_five_percent(data):
    query = f"""
        SELECT symbol, {sql.utc_date("ts")} AS day, {sql.bucket("ts", sql.MINUTE)} AS minute FROM {sql.QUOTES}"""
    quotes = run_sql(query, data.folder).to_pandas().drop_duplicates()
    result = ticks.active_symbol_counts(data.spark, data.folder).collect()
    assert sorted(row.tick_date for row in result) == sorted(set(quotes.day))
    for day, *estimates in result:
        daily = quotes[quotes.day == day]
        weekly = quotes[quotes.day.between(day - timedelta(days=6), day)]
        assert estimates == pytest.approx(
            [daily.symbol.nunique(), len(daily), weekly.symbol.nunique()], rel=0.05
        )


def test_neighbour_search_is_exact_on_small_dataset(data):
    query = f"""
        SELECT symbol, list(fastk ORDER BY date_time)[-16:] AS shape FROM {sql.with_fast_k(sql.CLEAN_BARS)}
        WHERE timeframe = '6h' AND fastk IS NOT NULL GROUP BY symbol HAVING count(*) >= 16"""
    vectors = {
        row["symbol"]: np.array(row["shape"])
        for row in run_sql(query, data.folder).to_pylist()
    }
    assert (
        nearest_neighbour_recall(
            market.similar_series_search(data.spark, data.folder).toPandas(), vectors, 5
        )
        == 1
    )


def test_neighbour_search_maintains_recall_on_large_dataset_with_duplicate_vectors(
    spark,
):
    matrix = np.random.default_rng(5).uniform(0, 100, size=(9_000, 16))
    matrix[:3_000] = matrix[0]
    vectors = {f"S{i:04}": vector for i, vector in enumerate(matrix)}
    rows = [(symbol, vector.tolist()) for symbol, vector in vectors.items()]
    df = spark.createDataFrame(rows, "symbol string, shape array<double>")
    assert (
        nearest_neighbour_recall(nearest_neighbours(df, 5).toPandas(), vectors, 5) > 0.9
    )


@pytest.mark.parametrize(("sigmas", "recall"), [(1.8, 0.95), (4, 1)])
def test_neighbour_search_expands_beyond_initial_probes(spark, sigmas, recall):
    vectors = {
        f"S{i:04}": vector
        for i, vector in enumerate(np.random.default_rng(6).uniform(size=(2_000, 16)))
    }
    df = spark.createDataFrame(
        [(symbol, vector.tolist()) for symbol, vector in vectors.items()],
        ["symbol", "shape"],
    )
    neighbours = nearest_neighbours(df, 5, probes=1, min_cell=8, sigmas=sigmas)
    assert nearest_neighbour_recall(neighbours.toPandas(), vectors, 5) >= recall
