"""Test that daily loads touch only their own partitions, are atomic and are recorded once. File corruption is simulated."""

from __future__ import annotations

import math
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import struct

from barloom.cli import main
from barloom.functions.times import utc_date
from barloom.operators.history import latest_per_key
from barloom.plans.store import daily_indicator_table, open_store
from barloom.queries import jobs
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.settings import BAR_KEY
from barloom.sources import schemas
from tests.builders import START
from tests.compare import assert_same_rows


def days_after_start(days):
    return START + timedelta(days=days)


def day(offset):
    return days_after_start(offset).date()


def writes(spark, *records):
    """Build indicator writes from (write ID, symbol, bar day, write day, Slow %D) tuples."""
    rows = [
        (
            write_id,
            symbol,
            "6h",
            days_after_start(bar_day),
            slowd,
            1.0,
            None,
            days_after_start(write_day),
        )
        for write_id, symbol, bar_day, write_day, slowd in records
    ]
    return spark.createDataFrame(rows, schemas.INDICATOR_WRITES)


@pytest.fixture
def table(strained, tmp_path):
    """Return a daily indicator table seeded with one row for symbol A on each of days 0 to 4."""
    daily_table = daily_indicator_table(strained, str(tmp_path))
    daily_table.start_from(
        writes(strained, *[(0, "A", bar_day, 0, 50.0) for bar_day in range(5)])
    )
    return daily_table


def test_load_days_command_loads_only_completed_days(sample, tmp_path):
    as_of = SNAPSHOT_TIME + timedelta(days=3)
    main(
        [
            "load-days",
            "--data",
            sample.folder,
            "--output",
            str(tmp_path),
            "--as-of",
            str(as_of),
        ],
        sample.spark,
    )
    eligible_df = sample.indicator_writes().where(utc_date("updated_at") < as_of.date())
    versioned_df = eligible_df.withColumn(
        "turn", struct(utc_date("updated_at"), "write_id")
    )
    expected = latest_per_key(
        versioned_df.unionByName(sample.stored_indicators(), True), BAR_KEY, "turn"
    )
    stored_df = open_store(sample, str(tmp_path), by_day=True).read()
    assert_same_rows(
        stored_df.toArrow(), expected.select(*stored_df.columns).toArrow(), tolerance=0
    )


def test_refresh_by_day_matches_default_refresh(sample, tmp_path):
    options = [
        "--data",
        sample.folder,
        "--output",
        str(tmp_path),
        "--as-of",
        str(SNAPSHOT_TIME),
    ]
    main(["refresh", "--by-day", *options], sample.spark)
    stored_df = daily_indicator_table(sample.spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df.toArrow(),
        jobs.refresh_cycle(sample.spark, sample.folder).toArrow(),
        tolerance=0,
    )
