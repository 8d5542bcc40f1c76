"""Test that each streaming micro-batch reads only the state it affects, even with late-arriving events."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, explode, lit, split

from barloom.operators.bars import drop_incomplete_bars
from barloom.operators.indicators import add_indicators
from barloom.settings import BAR_KEY, INDICATORS
from barloom.sources import schemas
from barloom.sources.keyed_table import KeyedTable
from barloom.streaming.footprint import BatchPruningFilter, build_series_filter
from barloom.streaming.monitors import PublishLagService, ZoneAlertService
from barloom.streaming.refresh import (
    RefreshService,
    RepairService,
    TickIndicatorService,
)
from barloom.streaming.ticks import SessionService, SlidingRangeService, TickBarService
from tests.builders import (
    START,
    bucket,
    make_bars,
    make_revisions,
    make_ticks,
    collect_tuples,
)
from tests.compare import assert_same_rows

DAY = timedelta(days=1)
STATE_TABLES = {
    TickBarService: ("bars", "date_time"),
    TickIndicatorService: ("bars", "date_time"),
    SlidingRangeService: ("windows", "window_start"),
    SessionService: ("sessions", "last_ts"),
    ZoneAlertService: ("watched", "date_time"),
    PublishLagService: ("events", "date_time"),
}


def spy_on_reads(table, timestamp_col, monkeypatch):
    """Patch ``table.read`` and return a list that records the symbol and timestamp of every row read."""
    rows_read, original_read = [], table.read

    def read_and_record(only=None):
        rows_read.extend(collect_tuples(original_read(only), "symbol", timestamp_col))
        return original_read(only)

    monkeypatch.setattr(table, "read", read_and_record)
    return rows_read


def replicate_for_symbols(df, symbol_ids):
    return df.withColumn(
        "symbol",
        explode(
            split(lit(",".join(f"S{symbol_id:04d}" for symbol_id in symbol_ids)), ",")
        ),
    )


def count_scanned_rows(df):
    """Count the rows returned by the first Parquet scan in the plan of ``df``, before Spark filters them."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("kind", STATE_TABLES)
def test_late_event_does_not_load_old_state_for_other_symbols(
    spark, tmp_path, monkeypatch, kind
):
    service = kind(spark, str(tmp_path))

    def process_batch(batch_id, events):
        rows = [
            (1_000 * batch_id + i, symbol, *[START + day * DAY] * 2)
            for i, (symbol, day) in enumerate(events)
        ]
        ticks = spark.createDataFrame(
            rows, ["seq", "symbol", "ts", "received_at"]
        ).withColumn("price", lit(1.0))
        write_projection = "seq write_id, symbol, '6h' timeframe, ts date_time, ts updated_at, price slowd, price cci9"
        feeds = {
            "price_ticks": ticks,
            "indicator_writes": ticks.selectExpr(*write_projection.split(",")),
            "bar_revisions": spark.createDataFrame([], schemas.REVISIONS),
        }
        service.cycle(
            service.stream(*map(feeds.get, kind.feeds)).coalesce(1).cache(), batch_id
        )

    process_batch(
        0,
        [
            (symbol, day)
            for symbol in ("late", "timely", "silent")
            for day in range(100)
        ],
    )
    rows_read = spy_on_reads(
        getattr(service, STATE_TABLES[kind][0]), STATE_TABLES[kind][1], monkeypatch
    )
    process_batch(1, [("late", 3), ("timely", 99)])
    assert {symbol for symbol, _ in rows_read} == {"late", "timely"}
    assert (
        min(timestamp for symbol, timestamp in rows_read if symbol == "timely")
        >= START + 90 * DAY
    )


def test_pruning_filter_is_applied_to_every_scan_before_any_shuffle(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, tmp_path, schemas.TICKS, ["symbol", "ts"])
    ticks = (
        make_ticks(spark, [(day, day * DAY, 1.0) for day in range(400)])
        .coalesce(1)
        .cache()
    )
    for _ in range(3):
        table.upsert(ticks)
    pruned_df = table.read(
        BatchPruningFilter.of(ticks.where("seq % 10 = 0"), "ts").same_days("ts")
    )
    pruned_df.explain()
    plan_nodes = [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]
    scan_indices = [
        i for i, node in enumerate(plan_nodes) if node.startswith("FileScan")
    ]
    assert len(scan_indices) == 3
    for i in scan_indices:
        assert "BroadcastHashJoin" in next(
            node for node in plan_nodes[i::-1] if "Join" in node or "Exchange" in node
        )
        assert "Or(Or(" in plan_nodes[i].partition("PushedFilters")[2]
    days = {day for (day,) in collect_tuples(pruned_df, "seq")}
    assert days >= set(range(0, 400, 10)) and len(days) < 100


@pytest.mark.parametrize(
    ("numbers", "most_scanned"),
    [([7], 500), ([*range(20), 1999], 1000), (range(1500), 2000)],
)
def test_refresh_skips_lookbacks_of_other_symbols(
    spark, tmp_path, numbers, most_scanned
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history = replicate_for_symbols(
        make_bars(session, [(2, 3, 1, 2), (3, 4, 2, 3)]), range(2000)
    )
    service = RefreshService(session, str(tmp_path), history)
    batch_df = replicate_for_symbols(
        make_revisions(session, [(1, 2, (4, 5, 3, 4))]), numbers
    )

    assert (
        len(numbers)
        <= count_scanned_rows(service.lookbacks.read(build_series_filter(batch_df)))
        <= most_scanned
    )
    service.cycle(batch_df, 0)
    latest_rows = collect_tuples(
        service.result().where(col("date_time") == bucket(2)), "symbol", "cci3"
    )
    assert sorted(latest_rows) == [
        (f"S{symbol_id:04d}", pytest.approx(100)) for symbol_id in numbers
    ]


def test_repair_reads_bounded_lookback_before_each_correction(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)

    def make_random_bar():
        return 50, rng.randint(60, 99), rng.randint(1, 40), rng.randint(40, 60)

    bars = {
        bar_index: (7, 7, 7, 7) if 190 < bar_index < 260 else make_random_bar()
        for bar_index in range(400)
    }
    service = RepairService(spark, str(tmp_path))
    service.cycle(
        make_revisions(
            spark, [(bar_index, bar_index, bar) for bar_index, bar in bars.items()]
        ),
        0,
    )
    rows_read = spy_on_reads(service.bars, "date_time", monkeypatch)
    corrections = [
        (258, make_random_bar(), 100),
        (300, (0, 0, 0, 0), 40),
        (400, make_random_bar(), 40),
    ]
    for i, (bar_index, bar, max_lookback) in enumerate(corrections):
        rows_read.clear()
        bars[bar_index] = bar
        service.cycle(make_revisions(spark, [(1_000 + i, bar_index, bar)]), i + 1)
        assert min(timestamp for _, timestamp in rows_read) >= bucket(
            bar_index - max_lookback
        )
    backfill_df = add_indicators(
        drop_incomplete_bars(make_bars(spark, list(bars.values())))
    )
    assert_same_rows(
        service.result().toArrow(),
        backfill_df.select(*BAR_KEY, *INDICATORS).toArrow(),
        tolerance=1e-11,
    )
