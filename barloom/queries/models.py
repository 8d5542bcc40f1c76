"""Queries that fit models to bars and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.models.clusters import cluster_indicators
from barloom.models.direction import train_and_score
from barloom.models.examples import build_indicator_examples
from barloom.models.regimes import fit_and_label_regimes
from barloom.models.regression import fit_return_models
from barloom.models.span_fit import fit_range_spans
from barloom.models.walk_forward import walk_forward
from barloom.queries import sql_parts as sql
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import SIX_HOURS
from barloom.sources.market_data import MarketData
from barloom.storage import make_scratch_path


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next 6-hour bar closes higher.

    Trains and saves a logistic regression on data before the snapshot month, using only the three indicators
    as features. Bars from that month onward are scored out of sample, and ``label`` holds the actual outcome.
    """
    train_cutoff = SNAPSHOT_TIME.replace(day=1, hour=0, minute=0)
    return train_and_score(
        MarketData(spark, data_dir).bars(SIX_HOURS),
        train_cutoff,
        make_scratch_path(spark, "model"),
    )


def indicator_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored indicator rows into six market states and save the centroids.

    Only rows where all three indicators are finite are used. Clusters are numbered by ascending Slow %D,
    and a large ``distance`` from the centroid indicates an outlier.
    """
    return cluster_indicators(
        MarketData(spark, data_dir).stored_indicators(),
        6,
        make_scratch_path(spark, "model"),
    )


def hidden_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as calm, trending or wild using a hidden Markov model fitted to all series.

    The meaning of an indicator value depends on market conditions, so signals are best analyzed by
    regime. ``probability`` is the model's confidence in the label.
    """
    return fit_and_label_regimes(
        MarketData(spark, data_dir).bars(), make_scratch_path(spark, "model")
    )


def indicator_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the next bar's return on the indicators for each instrument.

    Returns are measured in basis points. Each instrument needs at least 30 training examples, and its results
    are null if the fit has no unique solution.
    """
    return fit_return_models(
        build_indicator_examples(MarketData(spark, data_dir).bars(SIX_HOURS)),
        min_examples=30,
    )


def ema_span_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the EMA span that best forecasts the next bar's range for each instrument.

    Runs a grid search over spans 1 to 100 on the relative range of the 6-hour bars. A short optimal span means
    that the instrument's volatility changes quickly.
    """
    return fit_range_spans(
        MarketData(spark, data_dir).bars(SIX_HOURS), longest_span=100, min_bars=30
    )


def walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stochastic period for each month using only earlier data, then evaluate it out of sample.

    Periods of 5, 9, 14 and 21 bars are scored by the correlation of Fast %K with the next bar's return. A
    test score far below the training score indicates overfitting.
    """
    return walk_forward(
        MarketData(spark, data_dir).bars(SIX_HOURS), [5, 9, 14, 21], min_examples=50
    )


_BARS_BY_PERIOD = f"(SELECT *, unnest([5, 9, 14, 21]) AS k_period FROM {sql.BARS_6H} WHERE {sql.HAS_POSITIVE_PRICES})"
WALK_FORWARD_TUNING_SQL = f"""
WITH readings AS (
    SELECT symbol, k_period, date_time, fastk, date_trunc('month', {sql.utc_date("date_time")})::DATE AS own_month,
        {sql.utc_date("lead(date_time) OVER w")} AS next_day, lead(close) OVER w::DOUBLE / close::DOUBLE - 1 AS gain
    FROM {sql.with_fast_k(_BARS_BY_PERIOD, "symbol, k_period", "k_period")}
    WINDOW w AS (PARTITION BY symbol, k_period ORDER BY date_time)),
examples AS MATERIALIZED (
    FROM readings WHERE gain IS NOT NULL QUALIFY count(fastk) OVER (PARTITION BY symbol, date_time) = 4)
SELECT symbol, month_start, count(*) FILTER (next_day < month_start) AS train_count, k_period,
    {sql.finite_or_null("corr(fastk, gain) FILTER (next_day < month_start)")} AS train_score,
    {sql.finite_or_null("corr(fastk, gain) FILTER (own_month = month_start)")} AS test_score
FROM (SELECT DISTINCT symbol, own_month AS month_start FROM examples) JOIN examples USING (symbol)
GROUP BY symbol, month_start, k_period HAVING train_count >= 50 AND train_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, month_start ORDER BY round(train_score, 9) DESC, k_period) = 1
"""
