"""Tests for the refresh service with timeframes defined only in the catalog."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from barloom.cli import main
from barloom.settings import Timeframe
from barloom.sources import schemas
from barloom.streaming.refresh import LoggedRefreshService, RefreshService
from tests.builders import (
    EXAMPLE_PRICES,
    EXPECTED_SLOWD,
    bucket,
    collect_column,
    make_bars,
    make_revisions,
)

THREE_HOURS = Timeframe("3h", timedelta(hours=3), "ohlc_3h", "bucket_3h")
WEEKLY = Timeframe("1w", timedelta(weeks=1), "ohlc_weekly", "bucket_weekly")


def serve(spark, folder, service, timeframe, buckets):
    """Run the service once with eleven example bars as history and the twelfth as a revision."""
    entry = {
        "symbol": "A",
        "timeframe": timeframe.label,
        "schema_name": "a",
        "target_table": "indicators",
    }
    source = {"source_table": timeframe.table, "bucket_column": timeframe.bucket_column}
    width = {"bucket_width": f"{timeframe.width // timedelta(hours=1)} hours"}
    spark.createDataFrame([entry | source | width], schemas.CATALOG).write.parquet(
        f"{folder}/series_catalog.parquet"
    )
    history = make_bars(spark, EXAMPLE_PRICES[:11], buckets=buckets[:11]).drop(
        "timeframe"
    )
    history.withColumnRenamed("date_time", timeframe.bucket_column).write.parquet(
        f"{folder}/{timeframe.table}.parquet"
    )
    revision = make_revisions(spark, [(1, buckets[11], EXAMPLE_PRICES[11])]).withColumn(
        "timeframe", lit(timeframe.label)
    )
    revision.write.parquet(f"{folder}/in/bar_revisions")
    path_args = [
        "--data",
        str(folder),
        "--inbox",
        f"{folder}/in",
        "--output",
        f"{folder}/out",
    ]
    main(["serve", service, *path_args, "--once", "--max-failures", "1"], spark)
    return f"{folder}/out"


def test_weekly_timeframe_measures_lookback_in_weeks(spark, tmp_path):
    output = serve(
        spark, tmp_path, "logged-refresh", WEEKLY, [28 * week for week in range(12)]
    )
    result = LoggedRefreshService(spark, output, timeframes=[WEEKLY]).result()
    assert collect_column(result, "slowd") == pytest.approx(EXPECTED_SLOWD[-3:])
    assert collect_column(result, "status") == ["current"] * 3


def test_short_timeframe_drops_bars_outside_its_lookback(spark, tmp_path):
    output = serve(
        spark, tmp_path, "refresh", THREE_HOURS, [*(i / 2 for i in range(11)), 20.5]
    )
    result = RefreshService(spark, output, timeframes=[THREE_HOURS]).result()
    assert collect_column(result, "date_time") == [bucket(5), bucket(20.5)]
    with pytest.raises(ValueError, match="was built with"):
        RefreshService(spark, output)
