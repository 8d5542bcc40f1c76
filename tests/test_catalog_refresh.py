"""Test refreshes driven by each catalog row's source table, bucket width and target table."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from barloom.plans.catalog_refresh import refresh_from_ticks, refresh_targets
from barloom.plans.store import indicator_table
from barloom.sources.bar_history import CsvHistory
from barloom.sources.database import configured_or_embedded
from barloom.sources.market_data import MarketData
from barloom.sources.schemas import SchemaError
from barloom.sources.target_tables import FolderTargets
from tests.awkward_data import write_market
from tests.builders import (
    START,
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    bucket,
    collect_column,
    make_ticks,
    collect_tuples,
)

WEEK = timedelta(weeks=1)


def listing(
    target, symbol="A", source="ohlc_6h", width="6 hours", bucket_column="bucket_6h"
):
    return symbol, "6h", "desk", source, target, width, bucket_column


def market(spark, base_dir, catalog):
    bars = [
        ("A", bucket(i), *map(Decimal, prices))
        for i, prices in enumerate(EXAMPLE_PRICES)
    ]
    stored_indicators = [
        ("A", "6h", bucket(i), float("nan"), 1.0, 2.0, START) for i in (0, 11)
    ]
    tables = {
        "ohlc_6h": bars,
        "stored_indicators": stored_indicators,
        "series_catalog": catalog,
    }
    return MarketData(spark, write_market(base_dir / "data", tables))


@pytest.fixture(params=["folder", "database"])
def place(request, spark, tmp_path):
    if request.param == "folder":
        yield str(tmp_path / "out")
    else:
        with configured_or_embedded(spark) as database:
            yield database


def test_refresh_preserves_existing_rows_and_is_idempotent(
    spark, tmp_path, place, caplog
):
    catalog = [
        listing("own"),
        listing("own"),
        listing("both"),
        listing("both", "B"),
        listing("idle", "B"),
    ]
    data = market(spark, tmp_path, catalog)
    first_run_df = refresh_targets(data, place, bucket(11)).read()
    assert collect_column(first_run_df, "target_table") == ["own"] * 4
    assert collect_column(first_run_df, "slowd") == pytest.approx(
        [None, *EXPECTED_SLOWD[-3:]], abs=1e-6
    )
    assert collect_column(first_run_df, "updated_at") == [START, *[bucket(11)] * 3]
    assert "desk.both is left out" in caplog.text
    assert collect_tuples(
        refresh_targets(data, place, bucket(11)).read()
    ) == collect_tuples(first_run_df)


def test_output_is_partitioned_by_target_and_upsert_is_atomic(spark, tmp_path):
    data = market(spark, tmp_path, [listing("one"), listing("two")])
    targets = refresh_targets(data, str(tmp_path), bucket(11))
    targets.compact()
    before_df = targets.read()
    assert {Path(file).parent.name for file in before_df.inputFiles()} == {
        "table=desk.one",
        "table=desk.two",
    }

    failing_expr = when(col("target_table") == "one", 0.0).otherwise(
        raise_error("refused")
    )
    with pytest.raises(PySparkException, match="refused"):
        targets.upsert(before_df.withColumn("slowd", failing_expr))
    assert collect_tuples(FolderTargets(spark, str(tmp_path)).read()) == collect_tuples(
        before_df
    )


def test_refresh_adds_one_file_and_read_target_prunes_partitions(spark, tmp_path):
    target_names = [*(f"t{i}" for i in range(20)), "odd/name"]
    data = market(spark, tmp_path, [*map(listing, target_names), listing("idle", "B")])
    refresh_targets(data, str(tmp_path), bucket(10))
    files_before = set(tmp_path.glob("targets/**/*.parquet"))
    targets = refresh_targets(data, str(tmp_path), bucket(11))
    assert len(set(tmp_path.glob("targets/**/*.parquet")) - files_before) == 1

    for name in ("t7", "odd/name"):
        target_df = targets.read_target("desk", name)
        assert collect_column(target_df, "updated_at") == [
            START,
            *[bucket(11)] * 3,
        ] and set(collect_column(target_df, "target_table")) == {name}
        assert sum("table=" in file for file in target_df.inputFiles()) == 1
    assert targets.read_target("desk", "idle").isEmpty()


def test_history_source_overrides_default_bar_tables(spark, tmp_path):
    data = market(spark, tmp_path, [listing("own")])
    history = CsvHistory.create(
        data.bars(exact=True, until=bucket(11)), f"{tmp_path}/csv"
    )
    written_df = (
        refresh_targets(replace(data, history=history), str(tmp_path), bucket(11))
        .read()
        .dropna(subset="slowd")
    )
    assert collect_column(written_df, "slowd") == pytest.approx(
        EXPECTED_SLOWD[-4:-1], abs=1e-6
    )


def test_reads_bar_tables_from_database_when_present(spark, tmp_path):
    data = market(
        spark, tmp_path, [listing("filed"), listing("held", "B", source="own_bars")]
    )
    database_bars = (
        data.scan("ohlc_6h").where(col("bucket_6h") < bucket(11)).drop("symbol")
    )
    with configured_or_embedded(spark) as database:
        database.load(database_bars, "desk.own_bars")
        written_df = (
            refresh_targets(data, database, bucket(11))
            .read()
            .where("target_table = 'held'")
        )
        assert collect_column(written_df, "slowd") == pytest.approx(
            EXPECTED_SLOWD[-4:-1], abs=1e-6
        )


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"source": "nowhere"}, "source table 'nowhere'"),
        ({"bucket_column": "open"}, "bucket column 'open'"),
        ({"width": "0 hours"}, "bucket width '0 hours'"),
        ({"width": "1 month"}, "bucket width '1 month'"),
    ],
)
def test_invalid_catalog_row_fails_before_writing(spark, tmp_path, fault, message):
    data = market(spark, tmp_path, [listing("good"), listing("bad", **fault)])
    with pytest.raises(SchemaError, match=message):
        refresh_targets(data, str(tmp_path), bucket(11))
    assert not FolderTargets(spark, str(tmp_path)).exists


def test_each_width_has_its_own_buckets_and_lookback(spark, tmp_path):
    # The ticks for each example bar fall on a Sunday, the last day of its weekly bucket.
    quotes = [
        (4 * week + step, week * WEEK + timedelta(days=6), float(price))
        for week, prices in enumerate(EXAMPLE_PRICES)
        for step, price in enumerate(prices)
    ]
    catalog = spark.createDataFrame(
        [("A", "1 week"), ("A", "1 week"), ("A", "7 minutes")],
        ["symbol", "bucket_width"],
    )
    store = indicator_table(spark, str(tmp_path))
    refresh_from_ticks(make_ticks(spark, quotes * 2), catalog, store, START + 12 * WEEK)
    assert collect_tuples(store.read(), "timeframe", "date_time") == [
        ("1 week", START + week * WEEK) for week in (9, 10, 11)
    ]
    assert collect_column(store.read(), "slowd") == pytest.approx(
        EXPECTED_SLOWD[-3:], abs=1e-6
    )


def test_cci_is_null_when_prices_differ_only_by_floating_point_noise(spark, tmp_path):
    quotes = [
        (hour, timedelta(hours=hour), price)
        for hour, price in enumerate([1.0, 1 + 1e-13, 1.0, 2.0])
    ]
    catalog = spark.createDataFrame([("A", "1 hour")], ["symbol", "bucket_width"])
    store = indicator_table(spark, str(tmp_path))
    refresh_from_ticks(make_ticks(spark, quotes), catalog, store, START)
    assert collect_column(store.read(), "cci3") == pytest.approx([None, None, 100])
