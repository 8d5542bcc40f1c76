"""Sharding with a fixed number of virtual slots.

A record's id and text determine its slot, and a small versioned map assigns each slot to a shard.
When the corpus grows unevenly or the number of shards changes, the map is rebalanced, and only the records in
reassigned slots have to move.

Rebalancing cannot fix a single slot that holds a third of the corpus. So a *hot key*, a duplicated record whose copies
exceed the mean slot size in rows or bytes, is distributed round-robin across the slots. The map lists hot keys in
``crowds`` and retains them in all later versions, so adding data never moves records under a given version.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from barloom.llm.corpus import RANK_COLUMNS, materialize, rank_columns, text_bytes
from barloom.storage import Folder

VIRTUAL_SLOTS = 8192

_RECORD_HEADER_BYTES = 8
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the assignment of virtual slots to shards. ``crowds`` holds the hashes of the hot keys."""

    version: int
    shards: int
    shard_of_slot: list[int]
    crowds: list[int] = field(default_factory=list)

    @classmethod
    def blank(cls, slots: int = VIRTUAL_SLOTS) -> SlotMap:
        return cls(0, 0, [_UNASSIGNED] * slots)

    def rebalanced(
        self, slot_bytes: np.ndarray, shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Return the next version of the map, moving few slots, or ``self`` if nothing changes.

        Unassigned slots go to the least loaded shard, largest first. Slots then move from larger shards to the least
        loaded one until shard sizes differ by at most ``tolerance`` times the mean, or no move improves the balance.
        """
        if not 1 <= shards <= len(self.shard_of_slot):
            raise ValueError(
                f"shards must be from 1 to the {len(self.shard_of_slot)} virtual slots"
            )
        assignments = np.array(self.shard_of_slot)
        assignments[assignments >= shards] = _UNASSIGNED
        _assign_to_least_loaded(assignments, slot_bytes, shards)
        _rebalance_shards(
            assignments, slot_bytes, shards, tolerance * slot_bytes.sum() / shards
        )
        unchanged = shards == self.shards and assignments.tolist() == self.shard_of_slot
        return (
            self
            if unchanged
            else SlotMap(self.version + 1, shards, assignments.tolist(), self.crowds)
        )


class SlotMapStore:
    """Stores each version of a slot map as a small JSON file in a directory. Versions are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"slots-(\d+)\.json", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(f"slots-{version}.json")))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def publish(self, slot_map: SlotMap) -> None:
        """Raises ``FileExistsError`` if another writer has published this version first."""
        self._folder.create_text(
            f"slots-{slot_map.version}.json", json.dumps(asdict(slot_map))
        )


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a header."""
    return length(text_bytes()).cast("long") + _RECORD_HEADER_BYTES


def shard_documents(
    docs: DataFrame, store: SlotMapStore, shards: int, slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 per shard), balancing shards by byte size.

    The store's latest map is rebalanced for these documents and published if it changes; ``slots`` applies only to
    a new store. The slot depends on both id and text, which spreads out duplicate texts and rows with a null or
    shared id. Duplicate rows get distinct positions, and share a slot unless they are a hot key. A null text takes
    only the header bytes. Existing columns with any of the three output names are replaced.
    """
    current_map = store.latest() or SlotMap.blank(slots)
    records = _to_records(docs)
    slots = len(current_map.shard_of_slot)
    key_counts = _count_duplicates(records)
    hot_keys = sorted({*current_map.crowds, *_find_hot_keys(key_counts, slots)})
    record_groups, slot_rows, slot_bytes = _assign_slots(
        records, key_counts, hot_keys, slots
    )
    balanced_map = replace(current_map.rebalanced(slot_bytes, shards), crowds=hot_keys)
    if balanced_map != current_map:
        store.publish(replace(balanced_map, version=current_map.version + 1))
    return _assign_shard_positions(record_groups, balanced_map, slot_rows)


def locate_documents(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add the same columns as :func:`shard_documents` using the given slot map, without rebalancing it."""
    records = _to_records(docs)
    record_groups, slot_rows, _ = _assign_slots(
        records,
        _count_duplicates(records),
        slot_map.crowds,
        len(slot_map.shard_of_slot),
    )
    return _assign_shard_positions(record_groups, slot_map, slot_rows)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Many tasks write to a shard, but each slot stays in one file."""
    by_slot = sharded.repartitionByRange("shard", "virtual_slot").sortWithinPartitions(
        "shard", "position"
    )
    by_slot.write.partitionBy("shard").parquet(path)


def _to_records(docs: DataFrame) -> DataFrame:
    payload = docs.drop("virtual_slot", "shard", "position")
    return payload.select(
        struct("*").alias("row"), *rank_columns(), record_size().alias("size")
    )


def _count_duplicates(records: DataFrame) -> DataFrame:
    return materialize(
        records.groupBy(*RANK_COLUMNS, "size").agg(count("*").alias("copies"))
    )


def _find_hot_keys(key_counts: DataFrame, slots: int) -> list[int]:
    """Return the hashes of duplicated records whose copies exceed the mean slot size in rows or bytes.

    The result is small enough to collect: fewer than ``slots`` keys can exceed the mean by each measure.
    """
    n_rows, n_bytes = (
        total or 0
        for total in key_counts.agg(
            F.sum("copies"), F.sum(_record_group_bytes())
        ).first()
    )
    is_hot = (col("copies") > 1) & (
        (col("copies") > n_rows / slots) | (_record_group_bytes() > n_bytes / slots)
    )
    return [
        key_hash
        for (key_hash,) in key_counts.where(is_hot)
        .select(xxhash64(*RANK_COLUMNS))
        .collect()
    ]


def _assign_slots(
    records: DataFrame, key_counts: DataFrame, hot_keys: list[int], slots: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return record groups with their ``virtual_slot`` and number of ``copies``, plus row and byte totals per slot."""
    hash_slot = pmod(xxhash64(*RANK_COLUMNS), lit(slots)).cast("int")
    record_groups = records.withColumns({"virtual_slot": hash_slot, "copies": lit(1)})
    loads = key_counts.withColumn("virtual_slot", hash_slot)
    if hot_keys:
        is_hot = xxhash64(*RANK_COLUMNS).isin(hot_keys)
        hot_groups = materialize(_distribute_round_robin(records.where(is_hot), slots))
        record_groups = record_groups.where(~is_hot).unionByName(hot_groups)
        loads = loads.where(~is_hot).unionByName(hot_groups.drop("row"))
    slot_rows, slot_bytes = np.zeros((2, slots), np.int64)
    for slot, n_rows, n_bytes in (
        loads.groupBy("virtual_slot")
        .agg(F.sum("copies"), F.sum(_record_group_bytes()))
        .collect()
    ):
        slot_rows[slot], slot_bytes[slot] = n_rows, n_bytes
    return record_groups, slot_rows, slot_bytes


def _assign_shard_positions(
    record_groups: DataFrame, slot_map: SlotMap, slot_rows: np.ndarray
) -> DataFrame:
    layout = broadcast(
        record_groups.sparkSession.createDataFrame(
            _build_slot_layout(slot_map, slot_rows)
        )
    )
    window = (
        Window.partitionBy("virtual_slot")
        .orderBy(*RANK_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = record_groups.join(layout, "virtual_slot").withColumn(
        "end", col("first_position") + F.sum("copies").over(window)
    )
    position = explode(sequence(col("end") - col("copies"), col("end") - 1)).alias(
        "position"
    )
    return positioned.select("row.*", "virtual_slot", "shard", position)


def _distribute_round_robin(records: DataFrame, slots: int) -> DataFrame:
    """Count identical rows with map-side aggregation and distribute them round-robin, as one record group per slot."""
    row_counts = records.groupBy("row", *RANK_COLUMNS, "size").agg(
        count("*").alias("total")
    )
    exploded = row_counts.withColumn(
        "turn", explode(sequence(lit(0), least("total", lit(slots)) - 1))
    )
    slot = pmod(
        F.hash(to_json("row", {"timeZone": "UTC"})) + col("turn"), lit(slots)
    ).cast("int")
    copies = ceil((col("total") - col("turn")) / slots)
    return exploded.withColumns({"virtual_slot": slot, "copies": copies}).drop(
        "total", "turn"
    )


def _record_group_bytes() -> Column:
    return col("copies") * col("size")


def _build_slot_layout(slot_map: SlotMap, slot_rows: np.ndarray) -> pa.Table:
    """Build a lookup table of each slot's shard and the position of its first record within that shard."""
    shard_rows = [0] * slot_map.shards
    first_positions = []
    for shard, n_rows in zip(slot_map.shard_of_slot, slot_rows.tolist()):
        first_positions.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    slot_ids = np.arange(len(slot_rows), dtype=np.int32)
    shard_ids = np.array(slot_map.shard_of_slot, np.int32)
    return pa.table(
        {
            "virtual_slot": slot_ids,
            "shard": shard_ids,
            "first_position": first_positions,
        }
    )


def _assign_to_least_loaded(
    assignments: np.ndarray, slot_bytes: np.ndarray, shards: int
) -> None:
    # Assign empty slots round-robin; otherwise all records added to them later would go to a single shard.
    empty_slots = np.flatnonzero((assignments == _UNASSIGNED) & (slot_bytes == 0))
    assignments[empty_slots] = np.arange(len(empty_slots)) % shards
    loads = [
        (int(slot_bytes[assignments == shard].sum()), shard) for shard in range(shards)
    ]
    heapq.heapify(loads)
    for slot in sorted(
        np.flatnonzero(assignments == _UNASSIGNED), key=lambda slot: -slot_bytes[slot]
    ):
        load, assignments[slot] = loads[0]
        heapq.heapreplace(loads, (load + int(slot_bytes[slot]), int(assignments[slot])))


def _rebalance_shards(
    assignments: np.ndarray, slot_bytes: np.ndarray, shards: int, max_skew_bytes: float
) -> None:
    """Greedily reassign slots in place, each time choosing the move that most reduces the variance of shard sizes."""
    loads = np.bincount(assignments, slot_bytes, shards)
    while np.ptp(loads) > max_skew_bytes:
        least_loaded = loads.argmin()
        gains = slot_bytes * (loads[assignments] - loads[least_loaded] - slot_bytes)
        slot = gains.argmax()
        if gains[slot] <= 0:
            return
        loads[assignments[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        assignments[slot] = least_loaded
