"""Tests for schema enforcement on read and for the files that jobs write."""

from __future__ import annotations

import csv
import math
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, lit, rand

from barloom import DAILY, SIX_HOURS, storage
from barloom.operators.bars import drop_incomplete_bars
from barloom.plans import bar_tables, feed
from barloom.plans.backfill import backfill_rows
from barloom.settings import PRICES
from barloom.sources.csv_export import read_export, write_export
from barloom.sources.market_data import MarketData
from barloom.sources.schemas import SchemaError, normalize_bars
from tests.awkward_data import write_market
from tests.builders import (
    START,
    EXAMPLE_PRICES,
    bucket,
    make_bars,
    make_ticks,
    collect_tuples,
)
from tests.compare import assert_same_rows

MINUTE = timedelta(minutes=1)


def test_normalizes_single_instrument_table(strained):
    rows = [
        (datetime(2024, 1, 1), "1.5", 2, 1.0, 1.5, 0),
        (datetime(2024, 1, 2), "1.5", 2, math.nan, 1.5, 3),
    ]
    schema = "Bucket_Daily timestamp_ntz, OPEN string, High int, low float, close double, Vol int"
    source_df = strained.createDataFrame(rows, schema)
    bars_df = normalize_bars(source_df, DAILY, "A", keep_other_columns=True)
    assert collect_tuples(bars_df) == [
        ("A", "1d", START, 1.5, 2, 1, 1.5, 0),
        ("A", "1d", bucket(4), 1.5, 2, None, 1.5, 3),
    ]
    assert drop_incomplete_bars(bars_df).count() == 1
    assert drop_incomplete_bars(bars_df, [*PRICES, "vol"]).count() == 0


def test_missing_column_raises_schema_error(sample, tmp_path):
    sample.scan("ohlc_6h").drop("low").write.parquet(f"{tmp_path}/ohlc_6h.parquet")
    with pytest.raises(SchemaError, match="ohlc_6h must have one column 'low'"):
        MarketData(sample.spark, str(tmp_path)).bars(SIX_HOURS)


def test_export_writes_header_sorted_rows_and_nulls_as_empty_fields(spark, tmp_path):
    write_export(
        backfill_rows(make_bars(spark, EXAMPLE_PRICES, "OLD")),
        tmp_path,
        file_per_series=True,
    )
    write_export(
        backfill_rows(make_bars(spark, EXAMPLE_PRICES), bucket(12)),
        tmp_path,
        file_per_series=True,
    )
    (csv_path,) = tmp_path.glob("indicators.csv/*/*/*.csv")
    assert csv_path.parts[-3:-1] == ("symbol=A", "timeframe=6h")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == ["date_time", "updated_at", "slowd", "cci3", "cci9"]
    assert [datetime.fromisoformat(row[0]) for row in rows] == [
        bucket(i) for i in range(12)
    ]
    assert rows[0] == [
        "2024-01-01 00:00:00+00:00",
        "2024-01-04 00:00:00+00:00",
        "",
        "",
        "",
    ]


def test_multi_series_export_includes_keys_and_keeps_series_contiguous_and_sorted(
    spark, tmp_path
):
    bars_df = (
        make_bars(spark, EXAMPLE_PRICES)
        .union(make_bars(spark, EXAMPLE_PRICES, "B"))
        .orderBy(rand(0))
    )
    write_export(backfill_rows(bars_df, bucket(12)), tmp_path)
    series_blocks = []
    for csv_path in tmp_path.glob("indicators.csv/*.csv"):
        header, *rows = csv.reader(csv_path.read_text().splitlines())
        assert header == [
            "symbol",
            "timeframe",
            "date_time",
            "updated_at",
            "slowd",
            "cci3",
            "cci9",
        ]
        for series_key, series_rows in groupby(rows, key=lambda row: row[:2]):
            series_blocks.append(
                (series_key, [datetime.fromisoformat(row[2]) for row in series_rows])
            )
    assert sorted(series_blocks) == [
        ([symbol, "6h"], [bucket(i) for i in range(12)]) for symbol in "AB"
    ]


def test_partitioned_export_round_trips_edge_case_symbols(awkward, tmp_path):
    stored_df = awkward.stored_indicators().withColumn(
        "updated_at", lit(START + timedelta(microseconds=120))
    )
    write_export(stored_df, tmp_path, file_per_series=True)
    reloaded_df = read_export(awkward.spark, tmp_path, file_per_series=True).select(
        *stored_df.columns
    )
    assert_same_rows(reloaded_df.toArrow(), stored_df.toArrow(), tolerance=0)


def test_rollup_tables_are_overwritten_and_readable_as_market_data(awkward, tmp_path):
    first_result = (
        bar_tables.roll_up_feed(awkward, str(tmp_path)).drop("tick_count").toArrow()
    )
    bar_tables.roll_up_feed(awkward, str(tmp_path))
    assert_same_rows(
        MarketData(awkward.spark, str(tmp_path)).bars().toArrow(), first_result
    )


def test_late_tick_updates_open_price_idempotently(spark, tmp_path):
    def load_batch(batch_id, ticks):
        return bar_tables.load_ticks(
            bar_tables.loaded_bar_table(spark, tmp_path),
            make_ticks(spark, ticks),
            batch_id,
        )

    load_batch(1, [(1, 10 * MINUTE, 5.0), (2, 360 * MINUTE, 6.0)])
    for _ in range(2):
        assert collect_tuples(
            load_batch(2, [(3, MINUTE, 4.0)] * 2), "open", "added_ticks", "write_kind"
        ) == [(4.0, 1, "update")]
    stored_df = bar_tables.loaded_bar_table(spark, tmp_path).read()
    expected = [(START, 4.0, 5.0, 2), (bucket(1), 6.0, 6.0, 1)]
    assert (
        collect_tuples(stored_df, "date_time", "open", "close", "tick_count")
        == expected
    )


def test_older_revisions_do_not_overwrite_newer_ones(awkward, tmp_path):
    table = bar_tables.current_bar_table(awkward.spark, tmp_path, awkward.bars())
    bar_tables.merge_revisions(table, awkward.revisions())
    merged = table.read().toArrow()
    table.compact()
    bar_tables.merge_revisions(table, awkward.revisions().where("revision < 1000"))
    assert_same_rows(table.read().toArrow(), merged)


def test_rejected_files_and_lines_are_quarantined_with_a_reason(awkward, tmp_path):
    accepted_df = bar_tables.ingest_bar_files(awkward, str(tmp_path))
    assert collect_tuples(accepted_df.where("file_id = 5"), *PRICES) == [
        (0.0, None, -4.25, 7.0)
    ]
    rejected_df = (
        awkward.spark.read.parquet(f"{tmp_path}/quarantined_lines.parquet")
        .groupBy("file_id", "reason")
        .count()
    )
    assert collect_tuples(rejected_df) == [
        (0, "no_content", 1),
        (1, "missing_column", 1),
        (3, "missing_column", 1),
        (6, "missing_column", 1),
        (8, "repeated_column", 1),
        (9, "missing_column", 1),
        (10, "bad_close", 9),
        (10, "bad_time", 4),
        (10, "field_count", 3),
    ]


def test_overlapping_archive_loads_do_not_duplicate_or_drop_ticks(spark, tmp_path):
    def archive_batch(batch_name, ticks):
        rows = [(seq, symbol, START, price, START) for seq, symbol, price in ticks]
        input_dir = write_market(
            tmp_path / batch_name,
            {"price_ticks": rows, "instruments": [("A", *[None] * 5)]},
        )
        feed.archive_ticks(MarketData(spark, input_dir), str(tmp_path))

    archive_batch("morning", [(1, " a ", 1.0), (2, "A", 0.0), (3, "B", 1.0)])
    archive_batch("evening", [(2, "A", 0.0), (4, "A", 2.0), (4, "A", 2.0)])
    assert collect_tuples(
        feed.read_archive(spark, str(tmp_path)), "seq", "symbol", "status", "shelf"
    ) == [
        (1, "A", "accepted", "accepted"),
        (2, "A", "bad_price", "quarantine"),
        (3, "B", "unknown_symbol", "quarantine"),
        (4, "A", "accepted", "accepted"),
    ]
    assert (tmp_path / "ticks/shelf=accepted/tick_date=2024-01-01").is_dir()


def test_stage_materializes_rows_in_checkpoint_dir(spark):
    staged_df = storage.stage(spark.range(5).withColumn("drawn", expr("uuid()")))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert collect_tuples(staged_df) == collect_tuples(staged_df)
