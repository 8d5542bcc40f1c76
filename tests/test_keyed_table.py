"""Tests that upserts are atomic, idempotent and restricted to a single writer."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from barloom.sources import versioned_table
from barloom.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from barloom.sources.versioned_table import (
    ConcurrentWriteError,
    LogTable,
    list_unused_paths,
)
from barloom.storage import Folder, stage, staging_scope
from tests.builders import collect_tuples


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, tmp_path, "id long, value double", ["id"])


@pytest.fixture
def rows(spark):
    def build(values, removed=()):
        records = [(key, value, False) for key, value in values.items()] + [
            (key, None, True) for key in removed
        ]
        return spark.createDataFrame(
            records, f"id long, value double, {TOMBSTONE_COLUMN} boolean"
        ).coalesce(2)

    return build


def test_upsert_inserts_updates_and_deletes(open_table, rows):
    assert collect_tuples(open_table().read()) == []
    open_table().upsert(rows({1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0}, removed=[9]))
    open_table().upsert(rows({2: None, 5: 5.0}, removed=[3, 4]))
    open_table().upsert(rows({4: 40.0}))
    expected = [(1, 1.0), (2, None), (4, 40.0), (5, 5.0)]
    assert collect_tuples(open_table().read()) == expected
    open_table().compact()
    assert collect_tuples(open_table().read()) == expected


def test_upsert_does_not_rewrite_existing_files(spark, open_table, rows):
    table = open_table()
    table.upsert(spark.range(1_000).withColumn("value", lit(0.0)))
    existing_files = set(table.read().inputFiles())
    table.upsert(rows({7: 1.0}))
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - existing_files).count()
        == 1
    )


def test_failed_upsert_leaves_table_unchanged(spark, open_table, rows):
    table = open_table()
    table.upsert(rows({1: 1.0}))
    failing_df = spark.range(8).withColumn(
        "value", when(col("id") < 7, 9.0).otherwise(raise_error("disk gone"))
    )
    with pytest.raises(Exception, match="disk gone"):
        table.upsert(failing_df)
    assert collect_tuples(open_table().read()) == [(1, 1.0)]


def test_duplicate_batch_is_skipped_after_reopening(open_table, rows):
    open_table().upsert(rows({1: 1.0}), batch=0)
    open_table().upsert(rows({1: 2.0}), batch=0)
    assert collect_tuples(open_table().read()) == [(1, 1.0)]


def test_claim_fences_previous_writer(open_table, rows):
    old_writer = open_table()
    new_writer = open_table()
    new_writer.claim()
    with pytest.raises(ConcurrentWriteError):
        old_writer.upsert(rows({1: 1.0}))
    new_writer.upsert(rows({2: 2.0}))
    assert collect_tuples(open_table().read()) == [(2, 2.0)]


def test_upsert_keeps_highest_revision_regardless_of_write_order(spark, tmp_path):
    def make_df(*records):
        return spark.createDataFrame(list(records), "id long, revision long").coalesce(
            1
        )

    table = KeyedTable(
        spark, tmp_path, "id long, revision long", ["id"], ranked_by="revision"
    )
    table.start_from(make_df((1, None), (2, None)))
    table.upsert(make_df((1, 7), (3, 5)))
    table.compact()
    table.upsert(make_df((1, 6), (3, 8)))
    assert collect_tuples(table.read()) == [(1, 7), (2, None), (3, 8)]
    assert collect_tuples(table.last_written()) == [(1, 6), (3, 8)]


def test_log_table_compacts_only_directories_of_equal_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "_FOLD_WIDTH", 2)
    log = LogTable(spark, tmp_path, "id long", sorted_by="id")
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_tuples(log.read()) == [(batch_id,) for batch_id in range(7)]
    assert collect_tuples(log.read().groupBy(input_file_name()).count(), "count") == [
        (1,),
        (2,),
        (4,),
    ]


def test_long_running_writer_compacts_and_deletes_only_its_own_files(
    open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "_FOLD_WIDTH", 3)
    monkeypatch.setattr(versioned_table, "_KEPT_VERSIONS", 2)
    open_table().upsert(rows({0: 0.0, 99: 0.0}))
    open_table().upsert(rows({}, removed=[99]))
    existing_paths = set(tmp_path.glob("*/*"))
    table = open_table()
    for step in range(1, 10):
        table.upsert(rows({step % 2 + 1: float(step)}))
    assert collect_tuples(open_table().read()) == [(0, 0.0), (1, 8.0), (2, 9.0)]
    assert existing_paths < set(tmp_path.glob("*/*"))
    assert len(list(tmp_path.glob("data/*"))) <= 7


def test_unused_paths_from_previous_runs_are_listed_and_safe_to_delete(
    spark, open_table, rows, tmp_path
):
    for step in range(4):
        open_table().upsert(rows({step: 1.0}))
        open_table().compact()
    for path in map(Path, list_unused_paths(spark, tmp_path, kept_versions=2)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert (
        len(list(tmp_path.glob("versions/*.json"))),
        len(list(tmp_path.glob("data/*"))),
    ) == (2, 3)
    assert collect_tuples(open_table().read()) == [(step, 1.0) for step in range(4)]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path, monkeypatch):
    folder = Folder(spark, tmp_path)
    monkeypatch.setattr(folder, "has", lambda name: False)
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(folder.create_text, "version", str(writer_id))
            for writer_id in range(8)
        ]
    (winner,) = [
        writer_id for writer_id, future in enumerate(futures) if not future.exception()
    ]
    assert folder.read_text("version") == str(winner)


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(1))
    with staging_scope() as run_in_outer_scope:
        inner_df = stage(spark.range(1))
        result = run_in_outer_scope(stage, inner_df)
    assert [
        Folder(spark, df.inputFiles()[0]).has("") for df in (outer_df, inner_df, result)
    ] == [True, False, True]
