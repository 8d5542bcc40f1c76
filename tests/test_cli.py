"""Test that the CLI forwards its arguments to the jobs."""

from __future__ import annotations

import pytest

from barloom import Periods
from barloom.cli import build_parser, main
from barloom.plans.backfill import backfill_rows
from barloom.plans.store import indicator_table
from barloom.queries.snapshot import SNAPSHOT_TIME
from barloom.sources.csv_export import read_export
from barloom.streaming.monitors import ZoneAlertService
from tests.builders import collect_tuples
from tests.compare import assert_same_rows

AS_OF = ["--as-of", "2025-02-27 15:30"]


def test_backfill_applies_period_as_of_and_output_options(sample, tmp_path):
    main(
        [
            "backfill",
            "--data",
            sample.folder,
            "--output",
            str(tmp_path),
            *AS_OF,
            "--k-period",
            "5",
        ],
        sample.spark,
    )
    expected = backfill_rows(sample.bars(), SNAPSHOT_TIME, Periods(k_period=5))
    assert_same_rows(
        read_export(sample.spark, tmp_path).select(*expected.columns).toArrow(),
        expected.toArrow(),
    )


def test_refresh_applies_heal_buckets_and_compaction_preserves_output(
    sample, tmp_path, capsys
):
    main(
        [
            "refresh",
            "--data",
            sample.folder,
            "--output",
            str(tmp_path),
            *AS_OF,
            "--heal-buckets",
            "0",
        ],
        sample.spark,
    )
    main(["compact", "--output", str(tmp_path)], sample.spark)
    stored_df = indicator_table(sample.spark, tmp_path).read()
    refreshed_df = stored_df.where(stored_df.updated_at == SNAPSHOT_TIME)
    assert set(
        collect_tuples(refreshed_df.groupBy("symbol", "timeframe").count(), "count")
    ) == {(1,)}

    main(["list-unused", "--output", str(tmp_path), "--keep", "1"], sample.spark)
    unused_paths = capsys.readouterr().out.split()
    assert len(unused_paths) == 4 and not any(
        path in file for path in unused_paths for file in stored_df.inputFiles()
    )


def test_serve_once_processes_pending_input(sample, tmp_path):
    sample.indicator_writes().write.parquet(f"{tmp_path}/in/indicator_writes")
    main(
        [
            "serve",
            "zone-alerts",
            "--inbox",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
            "--once",
        ],
        sample.spark,
    )
    main(
        [
            "query",
            "stream_zone_alerts",
            "--data",
            sample.folder,
            "--save-to",
            str(tmp_path),
        ],
        sample.spark,
    )
    expected = sample.spark.read.parquet(f"{tmp_path}/stream_zone_alerts.parquet")
    assert collect_tuples(
        ZoneAlertService(sample.spark, f"{tmp_path}/out").result()
    ) == collect_tuples(expected)


@pytest.mark.parametrize(
    ("command", "made"),
    [
        (["repair"], "indicators"),
        (["repair-revised"], "indicators"),
        (["ticks-to-indicators"], "indicators"),
        (["catch-up"], "indicators"),
        (["upsert"], "indicators"),
        (["roll-up"], "ohlc_daily.parquet"),
        (["load-ticks", "--load", "1"], "bars_6h"),
        (["merge-revisions"], "bars"),
        (["ingest"], "delivered_bars.parquet"),
        (["archive"], "ticks"),
    ],
)
def test_jobs_write_to_output_directory(empty, tmp_path, command, made):
    main([*command, "--data", empty.folder, "--output", str(tmp_path)], empty.spark)
    assert (tmp_path / made).is_dir()


def test_publish_requires_database_settings(sample):
    with pytest.raises(ValueError, match="incomplete database settings"):
        main(["publish", "--data", sample.folder], sample.spark)


def test_services_pause_five_seconds_by_default():
    assert (
        build_parser()
        .parse_args(["serve", "refresh", "--inbox", "in", "--output", "out"])
        .pause
        == 5
    )
