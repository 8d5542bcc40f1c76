"""Tests for outage recovery and writer failover in the polled refresh."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from types import SimpleNamespace

import pytest

from barloom.storage import Folder
from barloom.streaming import polled_refresh
from barloom.streaming.lease import LEASE_SECONDS_SETTING
from barloom.streaming.polled_refresh import PolledRefresh, open_polled_table
from tests.builders import (
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    bucket,
    collect_column,
    make_bars,
)

NO_PAUSE = timedelta(0)
LEASE_SECONDS = 2


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(LEASE_SECONDS_SETTING, LEASE_SECONDS)
    return isolated_session


def instance(session, folder, name):
    return PolledRefresh(
        session, str(folder), name, lambda as_of: make_bars(session, EXAMPLE_PRICES)
    )


def test_logs_failed_cycles_and_sleeps_after_every_cycle(
    spark, tmp_path, caplog, monkeypatch
):
    def read_bars(as_of):
        if as_of < bucket(11):
            raise ConnectionError("no bars")
        return make_bars(spark, EXAMPLE_PRICES)

    sleep_calls = []
    monkeypatch.setattr(
        polled_refresh, "time", SimpleNamespace(sleep=sleep_calls.append)
    )
    PolledRefresh(spark, str(tmp_path), "only", read_bars).run(
        clock=map(bucket, range(-29, 12))
    )
    assert (
        caplog.text.count("failed and changed nothing") == 40
        and sleep_calls == [5] * 41
    )
    assert collect_column(
        open_polled_table(spark, str(tmp_path)).read(), "slowd"
    ) == pytest.approx(EXPECTED_SLOWD[-3:], abs=1e-6)


def test_standby_waits_while_lease_is_renewed_then_takes_over(session, tmp_path):
    primary = instance(session, tmp_path, "first")
    standby = instance(session, tmp_path, "standby")
    with ThreadPoolExecutor(1) as pool:

        def clock():
            pool.submit(standby.run, NO_PAUSE, [bucket(12)])
            time.sleep(2 * LEASE_SECONDS)
            yield bucket(11)
            assert (primary.completed, standby.completed) == (1, 0)

        primary.run(NO_PAUSE, clock())
    assert (
        collect_column(open_polled_table(session, str(tmp_path)).read(), "writer")
        == ["standby"] * 3
    )


def test_standby_takes_over_after_crashed_instance_lease_expires(session, tmp_path):
    Folder(session, f"{tmp_path}/lease").create_text("1", "held")
    standby = instance(session, tmp_path, "standby")
    start_time = time.monotonic()
    standby.run(NO_PAUSE, [bucket(11)])
    assert standby.completed == 1 and time.monotonic() - start_time > LEASE_SECONDS


def test_fenced_instance_publishes_nothing(session, tmp_path):
    def clock():
        open_polled_table(session, str(tmp_path)).claim()
        yield bucket(11)

    instance(session, tmp_path, "first").run(NO_PAUSE, clock())
    assert not open_polled_table(session, str(tmp_path)).exists
