"""Tests for the physical plan properties that determine the performance of the main jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from barloom.plans.refresh import listed_bars_as_of, refresh_rows
from barloom.queries import bars, jobs, steps, ticks
from barloom.queries.snapshot import SNAPSHOT_TIME


@pytest.fixture
def plan_of(sample, capsys):
    def explain(query, data=sample):
        query(data.spark, data.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("query", [jobs.backfill, jobs.refresh])
def test_indicators_use_one_shuffle_and_no_python_udfs_or_joins(plan_of, query):
    plan = plan_of(query)
    assert count_operators(plan, "Exchange") == 1
    assert not re.search("Python|InArrow|InPandas|Join", plan)


@pytest.mark.parametrize(
    "query",
    [steps.ohlc_bars, bars.intraday_bars, ticks.tick_ema, ticks.tick_spike_report],
)
def test_ticks_are_sorted_and_deduplicated_in_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert count_operators(plan, "Exchange") == 1
    assert "GreaterThan(price,0.0)" in plan and "SortAggregate" not in plan


def test_refresh_pushes_down_cutoff_to_both_scans_and_prunes_unused_columns(plan_of):
    plan = plan_of(jobs.refresh)
    assert (
        "GreaterThanOrEqual(bucket_6h," in plan
        and "GreaterThanOrEqual(bucket_daily," in plan
    )
    assert not re.search(r"ReadSchema:.*open", plan)


def test_refresh_pushes_down_cutoffs_to_revisions_scan(plan_of, sample):
    plan = plan_of(
        lambda *_: refresh_rows(listed_bars_as_of(sample, SNAPSHOT_TIME), SNAPSHOT_TIME)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*published_at.*", plan)
    assert pushed_filters.count("GreaterThanOrEqual(date_time,") == 2


def test_refresh_pushes_down_cutoffs_to_long_format_table_and_rejects_unknown_timeframe(
    plan_of, sample, tmp_path
):
    sample.bars().write.parquet(f"{tmp_path}/bars")
    plan = plan_of(
        lambda spark, _: refresh_rows(
            spark.read.parquet(f"{tmp_path}/bars"), SNAPSHOT_TIME
        )
    )
    assert (
        re.search(r"PushedFilters: .*", plan)[0].count("GreaterThanOrEqual(date_time,")
        == 2
    )

    sample.bars().where("year(date_time) = 2023").replace("6h", "2h").write.parquet(
        f"{tmp_path}/bars", mode="append"
    )
    with pytest.raises(
        PySparkException, match="no bucket width is known for the timeframe 2h"
    ):
        refresh_rows(
            sample.spark.read.parquet(f"{tmp_path}/bars"), SNAPSHOT_TIME
        ).collect()


@pytest.mark.parametrize(
    "query", [ticks.tick_ema, ticks.tick_spike_report, ticks.tick_stochastic]
)
def test_tick_windows_partition_skewed_symbols_by_segment(plan_of, awkward, query):
    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*?), ts#\d+ (?:ASC|DESC)", plan_of(query, awkward)
    )
    assert partition_specs
    assert all("_segment" in columns for columns in partition_specs)
