"""Test JDBC reads and upserts against a Derby database embedded in the test process."""

from __future__ import annotations

import math

import pytest
from py4j.protocol import Py4JJavaError

from barloom.operators.history import in_lookback
from barloom.plans.backfill import export_database_backfill
from barloom.plans.refresh import refresh_database
from barloom.sources import schemas
from barloom.sources.csv_export import read_export
from barloom.sources.database import Database, configured_or_embedded
from tests.builders import (
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    bucket,
    collect_column,
    make_bars,
)


@pytest.fixture(scope="module")
def database(spark):
    with configured_or_embedded(spark) as db:
        yield db


def create_instrument_tables(database, schema, prices_by_symbol, buckets=()):
    """Create one bar table per instrument and return a catalog that lists each instrument twice."""
    for symbol, prices in prices_by_symbol.items():
        bars = make_bars(database.spark, prices, buckets=buckets).drop(
            "symbol", "timeframe"
        )
        writer = bars.withColumnRenamed("date_time", "BUCKET_6H").write.format("jdbc")
        writer.options(**database.options).save(dbtable=f"{schema}.bars_{symbol}")
    catalog_rows = [
        (name, "6h", schema, f"bars_{name}", f"ind_{name}", "6 hours", "bucket_6h")
        for name in prices_by_symbol
    ]
    return database.spark.createDataFrame(catalog_rows * 2, schemas.CATALOG).coalesce(1)


def test_database_backfill_drops_zero_volume_bars(database, tmp_path):
    catalog = create_instrument_tables(
        database, "history", {"a": [(5, 6, 4, 5), *EXAMPLE_PRICES], "b": EXAMPLE_PRICES}
    )
    database.execute(
        "ALTER TABLE history.bars_a ADD COLUMN volume INT DEFAULT 7",
        'UPDATE history.bars_a SET volume = 0 WHERE "open" = 5',
    )
    export_database_backfill(database, catalog, str(tmp_path))
    for symbol in "ab":
        exported_df = read_export(database.spark, tmp_path).where(
            f"symbol = '{symbol}'"
        )
        assert collect_column(exported_df, "slowd") == pytest.approx(
            EXPECTED_SLOWD, abs=1e-6
        )


def test_refresh_updates_all_target_tables_atomically(database):
    catalog = create_instrument_tables(
        database, "metals", {"a": EXAMPLE_PRICES, "b": EXAMPLE_PRICES[::-1]}
    )
    refresh_database(database, catalog, as_of=bucket(11))
    refresh_database(database, catalog, as_of=bucket(12))
    database.execute(
        """ALTER TABLE metals.ind_b ADD CHECK ("updated_at" < '2024-01-05 00:00:00')"""
    )
    with pytest.raises(Py4JJavaError):
        refresh_database(database, catalog, as_of=bucket(30))

    published_df = database.read("metals.ind_a", "date_time")
    assert published_df.columns == ["date_time", "slowd", "cci3", "cci9", "updated_at"]
    assert collect_column(published_df, "slowd") == pytest.approx(
        EXPECTED_SLOWD[-3:], abs=1e-6
    )
    assert collect_column(published_df, "updated_at") == [bucket(12)] * 3


# The URL and username are dummy test values.
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"url": "localhost"},
        {"url": "jdbc:postgresql://db.example/prices", "user": "me"},
    ],
)
def test_rejects_incomplete_connection_settings(spark, options):
    with pytest.raises(ValueError, match="incomplete database settings"):
        Database(spark, options)
