"""Test CSV, table-backed and tiered bar histories. Symbols are synthetic and file corruption is simulated."""

from __future__ import annotations

import csv
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from barloom import DAILY, SIX_HOURS
from barloom.cli import main
from barloom.plans.audits import control_totals
from barloom.plans.backfill import backfill_rows
from barloom.plans.refresh import refresh_rows, run_refresh
from barloom.plans.store import indicator_table
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import SERIES_KEY
from barloom.sources.bar_history import CsvHistory, TableHistory
from barloom.sources.csv_export import read_export
from barloom.sources.csv_tables import csv_writer
from barloom.sources.market_data import MarketData
from barloom.sources.schemas import EXACT_BARS, SchemaError
from barloom.sources.tiered_history import (
    HistoryMismatchError,
    TieredHistory,
    list_superseded_runs,
    require_same_bars,
)
from tests.builders import START, collect_tuples
from tests.compare import assert_same_rows

MICROSECOND = timedelta(microseconds=1)
DECEMBER, JANUARY, FEBRUARY = (
    datetime(*month, 1, tzinfo=timezone.utc)
    for month in [(2024, 12), (2025, 1), (2025, 2)]
)
HEADER = "symbol,date_time,open,high,low,close"


def make_exact_bars(spark, rows):
    """Build 6h bars with decimal prices from (symbol, timestamp, open, high, low, close) tuples."""
    records = [
        (symbol, "6h", timestamp, *(price and Decimal(price) for price in prices))
        for symbol, timestamp, *prices in rows
    ]
    return spark.createDataFrame(records, EXACT_BARS)


def collect_sorted_reprs(df):
    return sorted(map(repr, df.toArrow().to_pylist()))


def corrupt_files_except(directory, *excluded_substrings):
    for file in directory.glob("**/part-*"):
        if not any(substring in str(file) for substring in excluded_substrings):
            file.write_text("spoilt")


@pytest.fixture
def table(request):
    return re.sub(r"\W", "_", request.node.name)


def test_edge_case_values_round_trip_through_both_tiers(strained, tmp_path, table):
    chars = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\x00", "﻿", "ß", "𝔸"]
    symbols = {
        *map("".join, product(chars, repeat=3)),
        "null",
        "NaN",
        "symbol",
        "x" * 30_000,
    }
    prices = ["999999999999.999999", "-0.000001", "0", None]
    timestamps = [
        JANUARY - MICROSECOND,
        JANUARY,
        datetime(1969, 12, 31, 23, 59, 59, 120, timezone.utc),
    ]
    bars = make_exact_bars(
        strained,
        [
            (symbol, timestamp, *prices)
            for symbol in symbols
            for timestamp in timestamps
        ],
    )
    history = TieredHistory.publish(bars, str(tmp_path), table, JANUARY)
    assert collect_sorted_reprs(history.bars(exact=True)) == collect_sorted_reprs(bars)
    assert set(collect_tuples(strained.table(table), "date_time")) == {(JANUARY,)}

    (file,) = tmp_path.glob("runs/*/archive/timeframe=6h/month=2024-12-01/*.csv")
    with file.open(newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == HEADER.split(",") and {row[0] for row in rows} == symbols
    assert rows[0][1:] == [
        "2024-12-31 23:59:59.999999+00:00",
        "999999999999.999999",
        "-0.000001",
        "0.000000",
        "",
    ]


def test_control_totals_distinguish_nulls_from_zeros(spark):
    rows = [
        ("A", START, "0.1", "0.2", None, "0"),
        ("A", JANUARY, None, None, None, "-1"),
        ("B", START, *[None] * 4),
    ]
    assert collect_tuples(control_totals(make_exact_bars(spark, rows))) == [
        ("A", "6h", 2, START, JANUARY, 4, -0.7),
        ("B", "6h", 1, START, START, 4, None),
    ]


def test_month_and_timeframe_filters_prune_partitions_in_both_tiers(
    awkward, tmp_path, table, capsys
):
    history = TieredHistory.publish(
        awkward.bars(exact=True), str(tmp_path), table, JANUARY
    )
    corrupt_files_except(
        tmp_path, "timeframe=1d/month=2024-12-01", "timeframe=6h/month=2025-01-01"
    )
    for timeframe, since, until in [
        (DAILY, DECEMBER, JANUARY),
        (SIX_HOURS, JANUARY, FEBRUARY),
    ]:
        month_df = history.bars(timeframe, since=since, until=until)
        assert (
            collect_sorted_reprs(month_df)
            == collect_sorted_reprs(awkward.bars(timeframe, since=since, until=until))
            != []
        )
        month_df.explain("formatted")
        partition_filters = re.findall(r"PartitionFilters: .*", capsys.readouterr().out)
        assert len(partition_filters) == 2 and all(
            "month" in line and "timeframe" in line for line in partition_filters
        )


def test_refresh_does_not_read_archive_tier(sample, tmp_path, table):
    history = TieredHistory.publish(
        sample.bars(exact=True, since=DECEMBER), str(tmp_path), table, JANUARY
    )
    corrupt_files_except(tmp_path, "/live/")
    store = indicator_table(sample.spark, str(tmp_path))
    run_refresh(
        MarketData(sample.spark, sample.folder, history=history), store, SNAPSHOT_TIME
    )
    expected = refresh_rows(sample.bars(), SNAPSHOT_TIME).join(
        sample.catalog(), SERIES_KEY, "left_semi"
    )
    assert_same_rows(store.read().toArrow(), expected.toArrow())


def test_backfill_is_identical_across_source_types(awkward, tmp_path, table):
    spark = awkward.spark
    exact_bars = awkward.bars(exact=True)
    spark.sql(f"CREATE DATABASE {table}")
    awkward.scan("ohlc_6h").write.saveAsTable(f"{table}.ohlc_6h")
    reordered_df = awkward.scan("ohlc_daily").selectExpr(
        "close CLOSE", "'x' note", "* EXCEPT (close)"
    )
    csv_writer(reordered_df.repartition(3)).csv(f"{tmp_path}/ohlc_daily.csv")
    exact_bars.createTempView(f"{table}_view")
    sources = [
        MarketData(spark, str(tmp_path), namespace=table),
        MarketData(spark, history=CsvHistory.create(exact_bars, f"{tmp_path}/csv")),
        MarketData(
            spark,
            history=TableHistory.create(exact_bars, f"{tmp_path}/a b", f"{table}.bars"),
        ),
        MarketData(spark, history=TableHistory(spark, f"{table}_view")),
    ]
    expected = backfill_rows(awkward.bars(), START).toArrow()
    for source in sources:
        assert_same_rows(
            backfill_rows(source.bars(), START).toArrow(), expected, tolerance=0
        )


def test_republish_replaces_both_tiers_when_reading_from_them(sample, tmp_path, table):
    spark, output_dir = sample.spark, str(tmp_path)
    main(
        [
            "tier",
            "--data",
            sample.folder,
            "--output",
            output_dir,
            "--table",
            table,
            "--boundary",
            "2025-01-01",
        ],
        spark,
    )
    initial_history = TieredHistory.open(spark, output_dir)
    main(
        [
            "tier",
            "--bars-tiers",
            output_dir,
            "--output",
            output_dir,
            "--table",
            table,
            "--boundary",
            "2025-02-10",
        ],
        spark,
    )
    assert (
        spark.table(table).count()
        == sample.bars(since=FEBRUARY.replace(day=10)).count()
    )
    assert list_superseded_runs(spark, output_dir) == [
        initial_history.archive.path.removesuffix("/archive")
    ]

    initial_history.live.unregister()
    main(
        [
            "backfill",
            "--bars-tiers",
            output_dir,
            "--output",
            output_dir,
            "--as-of",
            str(START),
        ],
        spark,
    )
    expected = backfill_rows(sample.bars(), START)
    assert_same_rows(
        read_export(spark, output_dir).select(*expected.columns).toArrow(),
        expected.toArrow(),
    )


def test_publish_aborts_on_precision_loss(spark, tmp_path, table):
    bars = make_exact_bars(spark, [("A", DECEMBER, *"1234"), ("A", JANUARY, *"1234")])
    TieredHistory.publish(bars, str(tmp_path), table, JANUARY)
    with pytest.raises(
        HistoryMismatchError, match=r"differs in 2024-12-01: the bar \['A', '6h'"
    ):
        TieredHistory.publish(
            bars.withColumn("low", col("low") + Decimal("1e-7")),
            str(tmp_path),
            table,
            DECEMBER,
        )
    assert (
        spark.table(table).count() == 1
        and len(spark.catalog.listTables(pattern=f"{table}*")) == 1
    )
    assert collect_tuples(
        TieredHistory.open(spark, str(tmp_path)).bars(exact=True)
    ) == collect_tuples(bars)


@pytest.mark.parametrize(
    "found",
    [[], [("A", START, "1", None, "2", "3")] * 2, [("A", START, None, "1", "2", "3")]],
)
def test_reconciliation_detects_missing_bars_duplicates_and_misplaced_nulls(
    spark, found
):
    with pytest.raises(HistoryMismatchError):
        require_same_bars(
            make_exact_bars(spark, [("A", START, "1", None, "2", "3")]),
            make_exact_bars(spark, found),
        )


def test_publish_rejects_name_collision_with_unrelated_table(spark, tmp_path, table):
    spark.range(3).write.saveAsTable(table)
    with pytest.raises(ValueError, match="was not made here"):
        TieredHistory.publish(make_exact_bars(spark, []), str(tmp_path), table, JANUARY)
    assert spark.table(table).count() == 3 and not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "content",
    [
        "symbol,date_time,open,high,close\nA,2024-12-01,1,2,3",
        "symbol,date_time,open,low,high,close\nA,2024-12-01,1,2,3,4",
        f"{HEADER}\nA,2024-12-01,1,2,3",
        f"{HEADER}\nA,2024-12-01,1,2,3,4,5",
        f"{HEADER}\nA,2024-12-32,1,2,3,4",
        f"{HEADER}\nA,2024-12-01,1,n/a,3,4",
    ],
)
def test_backfill_fails_on_header_mismatch_or_malformed_row(spark, tmp_path, content):
    partition_dir = tmp_path / "timeframe=6h/month=2024-12-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "bars.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backfill_rows(CsvHistory(spark, str(tmp_path)).bars()).collect()


def test_csv_reader_uses_utc_and_validates_required_columns(strained, tmp_path):
    (tmp_path / "ohlc_6h.csv").write_text(
        "Bucket_6h,symbol,open,high,low,close\r\n2024-01-01 00:00,007,1,2,,1.5\r\n"
    )
    (tmp_path / "ohlc_daily.csv").write_text(f"{HEADER}\n")
    data = MarketData(strained, str(tmp_path))
    assert collect_tuples(data.bars(SIX_HOURS)) == [
        ("007", "6h", START, 1, 2, None, 1.5)
    ]
    with pytest.raises(SchemaError, match="one column 'bucket_daily'"):
        data.bars(DAILY)
    with pytest.raises(FileNotFoundError, match="'price_ticks' is not in"):
        data.ticks()
