"""Tests for how the backfill, refresh and catch-up jobs update the indicator table."""

from __future__ import annotations

import pytest

from barloom.operators.history import in_lookback
from barloom.plans.backfill import backfill_rows, repair_store
from barloom.plans.profiles import load_profiles, refresh_profiles, sweep_periods
from barloom.plans.refresh import refresh_rows, run_catch_up, run_refresh
from barloom.plans.store import apply_writes, indicator_table, open_store
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import BAR_KEY
from barloom.sources import schemas
from tests.builders import (
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    bucket,
    collect_column,
    make_bars,
)
from tests.compare import assert_same_rows


def test_refresh_writes_current_bar_and_previous_two(spark):
    result = (
        refresh_rows(make_bars(spark, EXAMPLE_PRICES), bucket(11.5))
        .toArrow()
        .sort_by("date_time")
        .to_pydict()
    )
    assert result["date_time"] == [bucket(9), bucket(10), bucket(11)]
    assert result["slowd"] == pytest.approx(EXPECTED_SLOWD[-3:], abs=1e-6)
    assert set(result["updated_at"]) == {bucket(11.5)}


def test_lookback_starts_31_buckets_back_and_has_no_upper_bound(spark):
    bars = make_bars(spark, EXAMPLE_PRICES[:3], buckets=[-32, -31, 1])
    assert collect_column(bars.where(in_lookback(bucket(0.99))), "date_time") == [
        bucket(-31),
        bucket(1),
    ]


def test_only_backfill_drops_bar_with_zero_open(spark):
    bars = make_bars(spark, [*EXAMPLE_PRICES[:4], (0, 14, 10, 11), *EXAMPLE_PRICES[5:]])
    assert backfill_rows(bars).count() == 11
    assert collect_column(refresh_rows(bars, bucket(11)), "slowd") == pytest.approx(
        EXPECTED_SLOWD[-3:], abs=1e-6
    )


def test_correction_older_than_rewrite_window_leaves_its_row_stale(spark, tmp_path):
    store = indicator_table(spark, tmp_path)
    store.upsert(backfill_rows(make_bars(spark, EXAMPLE_PRICES)))
    store.upsert(
        refresh_rows(
            make_bars(
                spark, [*EXAMPLE_PRICES[:8], (16, 18, 14, 17), *EXAMPLE_PRICES[9:]]
            ),
            bucket(11),
        )
    )
    assert collect_column(store.read(), "slowd")[8:] == pytest.approx(
        [70, 90.833333, 70.416667, 47.708333], abs=1e-6
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda data, store: run_refresh(data, store, SNAPSHOT_TIME),
        lambda data, store: repair_store(data, store, SNAPSHOT_TIME),
        lambda data, store: apply_writes(store, data.indicator_writes()),
    ],
    ids=["refresh", "repair", "writes"],
)
def test_job_is_idempotent(awkward, tmp_path, job):
    job(awkward, open_store(awkward, tmp_path))
    first_result = open_store(awkward, tmp_path).read().toArrow()
    job(awkward, open_store(awkward, tmp_path))
    assert_same_rows(
        open_store(awkward, tmp_path).read().toArrow(), first_result, tolerance=0
    )


def test_catch_up_upserts_its_rows_and_leaves_others_unchanged(awkward, tmp_path):
    store = open_store(awkward, tmp_path)
    upserted = run_catch_up(awkward, store, SNAPSHOT_TIME).drop("write_kind")
    assert_same_rows(
        store.read().join(upserted, BAR_KEY, "semi").drop("updated_at").toArrow(),
        upserted.toArrow(),
    )
    unchanged = awkward.stored_indicators().join(upserted, BAR_KEY, "anti")
    assert_same_rows(
        store.read().join(upserted, BAR_KEY, "anti").toArrow(), unchanged.toArrow()
    )


def test_rejected_profiles_are_logged_with_reason(awkward, caplog):
    assert "no heal count" in load_profiles(awkward.profiles(), for_refresh=False)
    assert "no heal count" not in load_profiles(awkward.profiles(), for_refresh=True)
    assert "rejected profile 'zero': k_period must be" in caplog.text


def test_sweep_and_refresh_handle_many_profiles(spark, monkeypatch):
    monkeypatch.setattr("barloom.plans.profiles._PERIODS_PER_GROUP", 1)
    profile_rows = [(f"{i:04}", 9, 3 if i % 2 else 1, 3, 9, 0) for i in range(1_010)]
    profiles = load_profiles(
        spark.createDataFrame(profile_rows, schemas.PROFILES), for_refresh=True
    )
    bars = make_bars(spark, EXAMPLE_PRICES).coalesce(1).cache()
    for result in (
        sweep_periods(bars, profiles),
        refresh_profiles(bars, profiles, bucket(11)),
    ):
        latest = result.where(result.date_time == bucket(11))
        assert collect_column(latest, "slowd", "profile") == pytest.approx(
            [25, EXPECTED_SLOWD[-1]] * 505, abs=1e-6
        )
