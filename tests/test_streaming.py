"""Tests for streaming jobs under out-of-order data, crashes, restarts and concurrent writers."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit, rand

from barloom import Periods
from barloom.queries import streams
from barloom.sources import schemas
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.versioned_table import VersionedTable
from barloom.streaming.lease import LEASE_SECONDS_SETTING
from barloom.streaming.monitors import PublishLagService, ZoneAlertService
from barloom.streaming.refresh import (
    LoggedRefreshService,
    RefreshService,
    RepairService,
    TickIndicatorService,
)
from barloom.streaming.replay import replay
from barloom.streaming.service import Service, keep_running
from barloom.streaming.ticks import SessionService, SlidingRangeService, TickBarService
from tests.builders import (
    START,
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    bucket,
    collect_column,
    make_bars,
    make_revisions,
    make_ticks,
    collect_tuples,
    wait_until,
)
from tests.compare import assert_same_rows, run_sql

MINUTE = timedelta(minutes=1)
EXPECTED_SQL_BY_SERVICE = {
    RefreshService: streams.STREAM_REFRESH_SQL,
    RepairService: streams.STREAM_FULL_REPAIR_SQL,
    TickIndicatorService: streams.STREAM_TICKS_TO_INDICATORS_SQL,
    TickBarService: streams.STREAM_TICK_BARS_SQL,
    SlidingRangeService: streams.STREAM_SLIDING_RANGE_SQL,
    SessionService: streams.STREAM_FEED_SESSIONS_SQL,
    ZoneAlertService: streams.STREAM_ZONE_ALERTS_SQL,
    PublishLagService: streams.STREAM_PUBLISH_LAG_SQL,
}


class FlakyService(Service):
    """Test service that records the time of each micro-batch attempt and fails the first ``failures`` attempts."""

    feeds = {"price_ticks": schemas.TICKS}

    def __init__(self, spark, folder, failures=0):
        super().__init__(spark, str(folder))
        self.inbox = f"{folder}/inbox"
        self.failures = failures
        self.times = []
        self.query = None

    def deliver(self):
        make_ticks(self.spark, [(1, MINUTE, 1.0)]).coalesce(1).write.parquet(
            f"{self.inbox}/price_ticks", "append"
        )
        return self

    def start(self, input_dir, pause):
        self.query = super().start(input_dir, pause)
        return self.query

    def cycle(self, batch_df, batch_id):
        self.times.append(time.monotonic())
        if len(self.times) <= self.failures:
            raise RuntimeError("outage")

    def result(self):
        raise NotImplementedError


def crash_after_each_write(service, enabled, crashed_tables):
    """Patch the service so that, when enabled, it fails once per table immediately after writing to it."""
    for name, table in vars(service).items():
        if isinstance(table, VersionedTable):
            method = "upsert" if isinstance(table, KeyedTable) else "append"

            def write_and_crash(
                df, batch_id=None, name=name, write=getattr(table, method)
            ):
                write(df, batch_id)
                if enabled and name not in crashed_tables:
                    crashed_tables.add(name)
                    raise RuntimeError("power cut")

            setattr(table, method, write_and_crash)
    return service


def run_roughly(data, kind, folder):
    """Run a service on random batches, so duplicates span batches, and inject crashes throughout the second one."""
    feed_dfs = {
        name: data.scan(name).withColumn("_turn", floor(rand(len(name)) * 3))
        for name in kind.feeds
    }
    crashed_tables = set()

    def make_service(inject_crashes):
        return crash_after_each_write(
            kind(data.spark, folder), inject_crashes, crashed_tables
        )

    for batch_index in range(3):
        for name, df in feed_dfs.items():
            df.where(col("_turn") == batch_index).write.parquet(
                f"{folder}/inbox/{name}", mode="append"
            )
        keep_running(
            partial(make_service, inject_crashes=batch_index == 1),
            f"{folder}/inbox",
            None,
            max_failures=5,
        )
    assert len(crashed_tables) >= 2
    return kind(data.spark, folder).result().toArrow()


@pytest.fixture(scope="module")
def rough_runs(awkward, tmp_path_factory):
    with ThreadPoolExecutor(len(EXPECTED_SQL_BY_SERVICE)) as pool:
        folders = {
            kind: str(tmp_path_factory.mktemp("live"))
            for kind in EXPECTED_SQL_BY_SERVICE
        }
        yield {
            kind: pool.submit(run_roughly, awkward, kind, folder)
            for kind, folder in folders.items()
        }


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_SERVICE)
def test_arrival_order_and_crashes_do_not_change_the_result(awkward, rough_runs, kind):
    assert_same_rows(
        rough_runs[kind].result(),
        run_sql(EXPECTED_SQL_BY_SERVICE[kind], awkward.folder),
    )


def test_service_processes_new_files_until_fenced_by_another_writer(spark, tmp_path):
    def write_revisions(name, revisions):
        make_revisions(spark, revisions).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/bar_revisions/{name}"
        )

    service = RefreshService(
        spark, str(tmp_path), make_bars(spark, EXAMPLE_PRICES[:10])
    )
    write_revisions("first", [(1, 10, EXAMPLE_PRICES[10])])
    query = service.start(f"{tmp_path}/inbox", pause=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        write_revisions("second", [(2, 11, EXAMPLE_PRICES[11])])
        query.processAllAvailable()
        assert collect_tuples(service.indicators.read(), "date_time") == [
            (bucket(i),) for i in range(8, 12)
        ]

        RefreshService(spark, str(tmp_path)).indicators.claim()
        write_revisions("third", [(3, 12, EXAMPLE_PRICES[0])])
        with pytest.raises(StreamingQueryException, match="another writer"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert RefreshService(spark, str(tmp_path)).indicators.read().count() == 4


def test_refresh_batch_does_not_read_bar_history(spark, tmp_path, monkeypatch):
    service = RefreshService(
        spark, str(tmp_path), make_bars(spark, EXAMPLE_PRICES[:11])
    )
    monkeypatch.setattr(
        service.bars, "read", lambda: pytest.fail("the history was read")
    )
    service.cycle(make_revisions(spark, [(1, 11, EXAMPLE_PRICES[11])]), 0)
    assert collect_column(service.result(), "slowd") == pytest.approx(
        EXPECTED_SLOWD[-3:], abs=1e-6
    )


def test_resuming_with_different_periods_is_rejected(spark, tmp_path):
    RefreshService(spark, str(tmp_path))
    with pytest.raises(ValueError, match="use a new folder"):
        RefreshService(spark, str(tmp_path), periods=Periods(k_period=40))


def test_retries_stop_after_max_consecutive_failures(spark, tmp_path):
    attempts = []

    class FailingService(SessionService):
        def cycle(self, batch_df, batch_id):
            attempts.append(batch_id)
            raise RuntimeError("bad disk")

    make_ticks(spark, [(1, MINUTE, 1.0)]).write.parquet(f"{tmp_path}/inbox/price_ticks")
    with pytest.raises(StreamingQueryException, match="bad disk"):
        keep_running(
            lambda: FailingService(spark, str(tmp_path)),
            f"{tmp_path}/inbox",
            None,
            max_failures=3,
        )
    assert attempts == [0, 0, 0]


@pytest.mark.parametrize(
    "fault", ["UNRESOLVED_COLUMN", "PARQUET_COLUMN_DATA_TYPE_MISMATCH"]
)
def test_bounded_run_fails_fast_on_schema_error(spark, tmp_path, fault):
    attempts = []

    class SchemaMismatchService(SessionService):
        def cycle(self, batch_df, batch_id):
            attempts.append(batch_id)
            batch_df.select("bid" if fault == "UNRESOLVED_COLUMN" else "*").collect()

    ticks_df = make_ticks(spark, [(1, MINUTE, 1.0)]).withColumn("price", lit("high"))
    ticks_df.write.parquet(f"{tmp_path}/inbox/price_ticks")
    with pytest.raises(StreamingQueryException, match=fault):
        keep_running(
            lambda: SchemaMismatchService(spark, str(tmp_path)),
            f"{tmp_path}/inbox",
            None,
            max_failures=3,
        )
    assert attempts == [0]


def test_service_recovers_from_long_outage(spark, tmp_path):
    service = FlakyService(spark, tmp_path, failures=12).deliver()
    keep_running(lambda: service, service.inbox, None)
    assert len(service.times) == 13
    assert len(list(tmp_path.glob("lease/[0-9]*"))) == 1


def test_full_pause_is_applied_after_slow_batch(spark, tmp_path):
    class SlowService(FlakyService):
        def cycle(self, batch_df, batch_id):
            if batch_id == 0:
                self.deliver()
                time.sleep(2)
            super().cycle(batch_df, batch_id)

    service = SlowService(spark, tmp_path).deliver()
    service.start(service.inbox, timedelta(seconds=2))
    wait_until(lambda: len(service.times) == 2)
    service.query.stop()
    assert service.times[1] - service.times[0] >= 2


def test_standby_waits_until_active_instance_stops(spark, tmp_path, caplog):
    caplog.set_level("INFO", "barloom")
    active = FlakyService(spark, tmp_path).deliver()
    standby = FlakyService(spark, tmp_path)
    with ThreadPoolExecutor() as pool:
        pool.submit(
            keep_running, lambda: active, active.inbox, timedelta(milliseconds=100)
        )
        try:
            wait_until(lambda: active.times)
            standby_future = pool.submit(
                keep_running, lambda: standby, standby.inbox, None
            )
            wait_until(lambda: "waiting as a standby" in caplog.text)
            active.deliver()
            wait_until(lambda: len(active.times) == 2)
            assert standby.query is None
        finally:
            active.query.stop()
        assert standby_future.result().query is not None


def test_standby_takes_over_after_lease_expires(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(LEASE_SECONDS_SETTING, 3)
    service = FlakyService(session, tmp_path).deliver()
    (tmp_path / "lease").mkdir()
    (tmp_path / "lease" / "7").write_text("held")
    start_time = time.monotonic()
    assert keep_running(lambda: service, service.inbox, None).times[0] - start_time >= 3


def test_service_compacts_tables_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SessionService, "cycles_per_compaction", 2)
    batches = {
        "price_ticks": [make_ticks(spark, [(seq, seq * MINUTE, 1.0)]) for seq in (1, 2)]
    }
    sessions_df = replay(
        lambda: SessionService(spark, str(tmp_path)), batches, 1
    ).result()
    assert len({path.rpartition("/")[0] for path in sessions_df.inputFiles()}) == 1
    assert collect_tuples(sessions_df, "tick_count") == [(2,)]


def test_late_tick_merges_two_sessions(spark, tmp_path):
    initial_ticks = [(1, 0 * MINUTE, 1.0), (2, 60 * MINUTE, 1.0), (3, 91 * MINUTE, 1.0)]
    late_ticks = [(4, 30 * MINUTE, None)]
    batches = {
        "price_ticks": [
            make_ticks(spark, initial_ticks),
            make_ticks(spark, late_ticks + initial_ticks),
        ]
    }
    assert collect_tuples(
        replay(lambda: SessionService(spark, str(tmp_path)), batches, 1).result()
    ) == [
        ("A", START, START + 60 * MINUTE, 3, 1),
        ("A", START + 91 * MINUTE, START + 91 * MINUTE, 1, 0),
    ]


def test_tick_too_late_for_6h_bar_still_updates_daily_bar(spark, tmp_path):
    late_df = make_ticks(spark, [(1, MINUTE, 2.0)]).withColumn(
        "received_at", lit(bucket(3))
    )
    service = replay(
        lambda: TickBarService(spark, str(tmp_path)),
        {"price_ticks": [late_df, late_df]},
        1,
    )
    assert collect_tuples(service.result(), "timeframe", "tick_count") == [("1d", 1)]
    assert collect_tuples(service.late_ticks.read(), "timeframe", "seq") == [("6h", 1)]


def test_refresh_log_distinguishes_current_stale_and_overwritten_values(
    spark, tmp_path
):
    history_df = make_bars(spark, EXAMPLE_PRICES[:9])
    first_batch = [(1, 9, EXAMPLE_PRICES[9])]
    second_batch = [
        (2, 10, EXAMPLE_PRICES[10]),
        (3, 11, EXAMPLE_PRICES[11]),
        (4, 8, (16, 18, 14, 17)),
    ]
    batches = {
        "bar_revisions": [
            make_revisions(spark, first_batch),
            make_revisions(spark, second_batch),
        ]
    }
    log_df = replay(
        lambda: LoggedRefreshService(spark, str(tmp_path), history_df), batches, 1
    ).result()
    assert collect_tuples(
        log_df, "cycle", "date_time", "replaced_in_cycle", "status"
    ) == [
        (0, bucket(7), None, "current"),
        (0, bucket(8), None, "stale"),
        (0, bucket(9), 1, "overwritten"),
        (1, bucket(9), None, "current"),
        (1, bucket(10), None, "current"),
        (1, bucket(11), None, "current"),
    ]


def test_corrected_bar_outside_lookback_is_marked_stale(spark, tmp_path):
    history_df = make_bars(spark, EXAMPLE_PRICES[:11])
    first_batch = [(1, 11, EXAMPLE_PRICES[11])]
    second_batch = [(2, 11, (50, 90, 40, 88)), (3, 60, EXAMPLE_PRICES[0])]
    batches = {
        "bar_revisions": [
            make_revisions(spark, first_batch),
            make_revisions(spark, second_batch),
        ]
    }
    log_df = replay(
        lambda: LoggedRefreshService(spark, str(tmp_path), history_df), batches, 1
    ).result()
    expected = {
        bucket(9): "current",
        bucket(10): "current",
        bucket(11): "stale",
        bucket(60): "current",
    }
    assert dict(collect_tuples(log_df, "date_time", "status")) == expected
