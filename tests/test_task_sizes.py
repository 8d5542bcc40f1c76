"""Tests that large inputs use more tasks than the session's shuffle partition count, with unchanged results."""

from __future__ import annotations

import uuid

import pandas as pd
import pytest

from barloom.operators.segments import SEGMENT_ROWS_SETTING
from barloom.operators.tasks import TASK_ROWS_SETTING, estimated_rows
from barloom.plans.backfill import export_backfill
from barloom.plans.refresh import refresh_rows
from barloom.queries import bars, jobs, revisions, signals, get_reference_sql, ticks
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.sources.market_data import MarketData
from tests.builders import bucket
from tests.compare import assert_same_rows, run_sql

ROWS = 4_000
TASK_ROWS = 200


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return synthetic market data sized for twenty tasks per table, in a session with two shuffle partitions."""
    session = spark.newSession()
    data_dir = tmp_path_factory.mktemp("large")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(TASK_ROWS_SETTING, TASK_ROWS)
    session.conf.set(SEGMENT_ROWS_SETTING, 100)

    def ts_expr(seconds, name):
        return f"timestamp_seconds(1704067200 + {seconds}) AS {name}"

    def noise_expr(seed):
        return f"pmod(xxhash64(id, {seed}), 1000000) / 1e6"

    symbol = "concat('S', id % 100) AS symbol"
    skewed_symbol = "if(id % 4 = 0, 'S0', concat('S', id % 100)) AS symbol"
    base_prices = {"open": 10, "high": 10.1, "low": 9.9, "close": 10}.items()
    prices = [
        f"cast({base} + {noise_expr(seed)} AS decimal(18, 6)) AS {name}"
        for seed, (name, base) in enumerate(base_prices)
    ]
    indicators = [
        f"{noise_expr(seed)} AS {name}"
        for seed, name in enumerate(["slowd", "cci3", "cci9"])
    ]
    bucket_cols = [
        "'6h' AS timeframe",
        ts_expr("(id div 100 + 20) * 21600", "date_time"),
    ]
    tick_price = f"100 + {noise_expr(0)} + if(id % 301 = 0, 30, 0) AS price"
    tables = {
        "price_ticks": [
            "id AS seq",
            skewed_symbol,
            ts_expr("id div 8 * 16", "ts"),
            tick_price,
            ts_expr("id * 2", "received_at"),
        ],
        "ohlc_6h": [symbol, ts_expr("id div 100 * 21600", "bucket_6h"), *prices],
        "ohlc_daily": [symbol, ts_expr("id div 100 * 86400", "bucket_daily"), *prices],
        "bar_revisions": [
            "id * 7 % 4001 AS revision",
            skewed_symbol,
            *bucket_cols,
            *prices,
            ts_expr("id", "published_at"),
        ],
        "stored_indicators": [
            symbol,
            *bucket_cols,
            *indicators,
            ts_expr("id", "updated_at"),
        ],
    }
    for name, columns in tables.items():
        session.range(0, ROWS, 1, 1).selectExpr(*columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return MarketData(session, str(data_dir))


def check_query_and_measure_tasks(query, market):
    """Check a query against its reference SQL; return the max tasks per stage and the largest task's share of rows."""
    sc = market.spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = (
            query(market.spark, market.folder)
            .selectExpr("*", "spark_partition_id() AS _task")
            .toArrow()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.num_rows
    assert_same_rows(
        result.drop_columns("_task"), run_sql(get_reference_sql(query), market.folder)
    )
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    max_tasks = max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
    return max_tasks, result["_task"].to_pandas().value_counts(normalize=True).max()


def test_sigma_clipping_parallelism_scales_with_tick_count(large):
    max_tasks, _ = check_query_and_measure_tasks(ticks.clipped_move_bands, large)
    assert max_tasks >= 0.9 * ROWS / TASK_ROWS


def test_row_estimate_sums_join_inputs_and_treats_unknown_size_as_zero(large):
    history_df = large.bars()
    revisions_df = large.revisions()
    unknown_size_df = large.spark.createDataFrame([("S0",)], "symbol string")
    joined_df = history_df.join(revisions_df, "symbol").join(unknown_size_df, "symbol")
    assert (
        3 * ROWS
        <= estimated_rows(joined_df)
        <= estimated_rows(history_df) + estimated_rows(revisions_df) + 1
    )


def test_indicator_history_parallelism_accounts_for_window_fan_out(large):
    max_tasks, max_share = check_query_and_measure_tasks(
        revisions.revision_indicator_trail, large
    )
    assert max_tasks >= 8 * ROWS / TASK_ROWS and max_share < 0.25


def test_tick_ema_has_bounded_task_size(large):
    _, max_share = check_query_and_measure_tasks(ticks.tick_ema, large)
    assert max_share < 0.25


def test_backfill_parallelism_scales_with_bar_count(large):
    max_tasks, _ = check_query_and_measure_tasks(jobs.backfill_into_store, large)
    assert max_tasks >= 2 * ROWS / TASK_ROWS


def test_refresh_partition_count_ignores_skipped_history(large):
    assert 0 < refresh_rows(large.bars(), bucket(39)).rdd.getNumPartitions() <= 2


def test_signal_backtest_has_bounded_task_size(large):
    _, max_share = check_query_and_measure_tasks(signals.signal_backtest, large)
    assert max_share < 0.25


def test_intraday_bars_have_bounded_task_size_and_merge_across_segments(large):
    _, max_share = check_query_and_measure_tasks(bars.intraday_bars, large)
    assert max_share < 0.25


def test_export_has_bounded_task_size_and_keeps_each_series_sorted_in_one_file(
    large, tmp_path
):
    exported = export_backfill(large, str(tmp_path), SNAPSHOT_TIME).toArrow()
    assert_same_rows(
        exported, run_sql(get_reference_sql(jobs.backfill_csv_export), large.folder)
    )
    file_pdfs = [pd.read_csv(path) for path in tmp_path.glob("indicators.csv/*.csv")]
    assert max(map(len, file_pdfs)) < 0.25 * exported.num_rows
    series = [
        times
        for pdf in file_pdfs
        for _, times in pdf.groupby(["symbol", "timeframe"])["date_time"]
    ]
    assert len(series) == 200 and all(times.is_monotonic_increasing for times in series)
