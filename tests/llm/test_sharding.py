from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from barloom.llm import queries
from barloom.llm.sharding import (
    SlotMap,
    SlotMapStore,
    locate_documents,
    shard_documents,
    write_shards,
)
from tests.llm.corpora import make_documents_df, make_edge_case_documents, ordered


def assert_contiguous_positions(shard_positions):
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(row_counts)
        for position in range(row_counts[shard])
    ]


@pytest.mark.parametrize("shards", [23, 25])
def test_resharding_keeps_data_movement_near_minimum(shards):
    sizes = np.random.default_rng(12).lognormal(10, 1, 4096).astype(np.int64)
    before = SlotMap.blank(4096).rebalanced(sizes, 24)
    after = before.rebalanced(sizes, shards)
    shard_bytes = np.bincount(after.shard_of_slot, sizes)
    assert (after.version, len(shard_bytes)) == (2, shards) and np.ptp(
        shard_bytes
    ) <= 0.01 * shard_bytes.mean()
    assert (
        sizes[np.not_equal(before.shard_of_slot, after.shard_of_slot)].sum()
        < 1.5 * sizes.sum() / 24
    )
    assert after.rebalanced(sizes, shards) is after


def test_versions_are_stored_reused_and_never_overwritten(spark, tmp_path):
    docs = make_documents_df(spark, [(doc_id, "a copy") for doc_id in range(600)])
    store = SlotMapStore(spark, str(tmp_path))
    initial_rows = shard_documents(docs, store, 4).collect()
    assert max(Counter(row.shard for row in initial_rows).values()) <= 152
    assert ordered(shard_documents(docs.repartition(5), store, 4).collect()) == ordered(
        initial_rows
    )
    new_shard_by_doc_id = {
        row.doc_id: row.shard for row in shard_documents(docs, store, 5).collect()
    }
    assert store.versions() == [1, 2]
    assert all(
        store.read(1).shard_of_slot[row.virtual_slot] == row.shard
        for row in initial_rows[:5]
    )
    assert all(
        new_shard_by_doc_id[row.doc_id] in (row.shard, 4) for row in initial_rows
    )
    with pytest.raises(FileExistsError):
        store.publish(store.read(1))


def test_edge_case_rows_are_written_to_their_shards(spark, tmp_path):
    sharded_df = shard_documents(
        make_documents_df(spark, make_edge_case_documents()),
        SlotMapStore(spark, str(tmp_path / "maps")),
        3,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert ordered((row.doc_id, row.text) for row in rows) == ordered(
        make_edge_case_documents()
    )
    assert {row.first_position for row in rows} == {"first_position"}
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


@pytest.mark.parametrize(
    "crowd", [[(None, None)] * 1000, [(5, "one row")] * 1000, [(5, "long " * 40)] * 30]
)
def test_hot_key_rows_are_distributed_across_slots(spark, tmp_path, crowd):
    documents = [*((doc_id, "x") for doc_id in range(2000)), *crowd]
    docs = make_documents_df(spark, documents).withColumn(
        "tags", create_map(lit("kind"), lit("any"))
    )
    store = SlotMapStore(spark, str(tmp_path))
    rows = shard_documents(docs, store, 4, slots=64).collect()
    assert ordered((row.doc_id, row.text) for row in rows) == ordered(documents)
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert (
        max(Counter(row.virtual_slot for row in rows).values())
        < 2 * len(documents) / 64
    )
    shard_bytes = np.bincount(
        [row.shard for row in rows], [len(row.text or "") + 8 for row in rows]
    )
    assert np.ptp(shard_bytes) < 0.05 * shard_bytes.mean()
    assert ordered(shard_documents(docs.repartition(5), store, 4).collect()) == ordered(
        rows
    )


def test_assignments_are_stable_within_a_slot_map_version(spark, tmp_path):
    def collect_assignments(df):
        return sorted(
            (row.virtual_slot, row.shard) for row in df.where("doc_id = 5").collect()
        )

    store = SlotMapStore(spark, str(tmp_path))
    duplicates = [(5, "one row")] * 20
    duplicates_df = make_documents_df(spark, duplicates)
    mixed_df = make_documents_df(
        spark, duplicates + [(doc_id, "x") for doc_id in range(10, 3_000)]
    )
    colocated = collect_assignments(shard_documents(mixed_df, store, 4, slots=64))
    distributed = collect_assignments(shard_documents(duplicates_df, store, 4))
    assert (len(set(colocated)), len(set(distributed))) == (1, 20)
    assert [len(store.read(version).crowds) for version in store.versions()] == [0, 1]

    assert (
        collect_assignments(locate_documents(duplicates_df, store.read(1))) == colocated
    )
    assert collect_assignments(locate_documents(mixed_df, store.read(2))) == distributed
    assert (
        dict(collect_assignments(shard_documents(mixed_df, store, 4))).keys()
        == dict(distributed).keys()
    )


def test_hot_key_rows_preserve_extra_columns(spark, tmp_path):
    docs = spark.range(300).selectExpr(
        "bigint(NULL) AS doc_id", "'' AS text", "id AS copies", "id % 7 AS `end`"
    )
    rows = shard_documents(docs, SlotMapStore(spark, str(tmp_path)), 3).collect()
    assert sorted((row.copies, row.end) for row in rows) == [
        (i, i % 7) for i in range(300)
    ]
    assert set(Counter(row.shard for row in rows).values()) == {100}


def test_empty_input_assigns_slots_evenly_to_shards(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    assert shard_documents(make_documents_df(spark, []), store, 4).collect() == []
    assert set(Counter(store.latest().shard_of_slot).values()) == {2048}


def spark_hash(*values):
    """Compute Spark's xxhash64 over long and string values."""
    state = 42
    for value in values:
        content = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(content, state)
    return (state + 2**63) % 2**64 - 2**63


def test_query_matches_reference_slots_shards_and_positions(
    spark, corpus_dir, corpus_texts
):
    records = sorted(
        (spark_hash(doc_id, spark_hash(text)) % 8192, doc_id, text)
        for doc_id, text in corpus_texts.items()
    )
    slot_bytes = Counter()
    shard_bytes = [0] * 24
    shard_by_slot = {}
    for slot, _, text in records:
        slot_bytes[slot] += len(text.encode()) + 8
    for slot, size in slot_bytes.most_common():
        shard_by_slot[slot] = shard_bytes.index(min(shard_bytes))
        shard_bytes[shard_by_slot[slot]] += size
    row_counts, expected = Counter(), []
    for slot, doc_id, text in records:
        encoded = text.encode()
        shard = shard_by_slot[slot]
        expected.append(
            (
                doc_id,
                len(encoded) + 8,
                zlib.crc32(encoded),
                "bytes",
                shard,
                row_counts[shard],
                None,
                slot,
            )
        )
        row_counts[shard] += 1
    assert ordered(queries.slot_sharding(spark, corpus_dir).collect()) == ordered(
        expected
    )


def test_query_balances_bytes(spark, corpus_dir, corpus_texts):
    rows = queries.slot_sharding(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in corpus_texts.items()
    ]
    assert ordered(row[:3] for row in rows) == ordered(expected)
    shard_bytes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_bytes) == 24 and np.ptp(shard_bytes) < 0.01 * shard_bytes.mean()
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
