"""An index of lines shared by many documents, updated incrementally as documents are inserted and deleted.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z lower-cased, stored as a
128-bit hash. The index has three parts:

- ``documents``: the keys of each inserted document, so it can be deleted without its original text;
- ``counts``: the exact document frequency of each key;
- ``filters``: one cuckoo filter per shard, holding the *frequent* keys, whose count is at or above the threshold.

An update writes only the changed counts and the filters in which a key crosses the threshold in either direction.
All three parts are stored in one table, so updates are atomic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sort_array,
)

from barloom.llm.batches import group_slices, cache_per_worker, split_batches
from barloom.llm.corpus import RANK_COLUMNS, materialize, rank_columns, text_bytes
from barloom.llm.cuckoo import CuckooFilter, FilterBank
from barloom.llm.skew import salt
from barloom.operators.joins import broadcast_limit
from barloom.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from barloom.storage import Folder, staging_scope

# The two halves of a key's hash. The first selects the shard, and the second the position in that shard's filter.
KEY_COLUMNS = ("high", "low")
# A vectorised predicate that maps arrays of high and low halves to a boolean mask.
KeyPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_KEY_BYTES = 16
_LINES_SCHEMA = "lines array<struct<high long, low long, number int>>"
_INDEX_SCHEMA = "part string, high long, low long, keys array<struct<high long, low long>>, documents long, filter binary"
_RULE_FILE = "rule.json"


@dataclass(frozen=True)
class LineRule:
    """Settings that define a frequent line. They are fixed when the index is created.

    Attributes:
        min_documents: minimum number of documents a key must appear in to be frequent.
        min_length: minimum key length in code points. Shorter keys are not counted.
        shards: number of shards. A task loads one shard's frequent keys at a time, so allow a few million per shard.
    """

    min_documents: int = 10
    min_length: int = 1
    shards: int = 1024

    def __post_init__(self) -> None:
        if min(self.min_documents, self.shards) < 1 or self.min_length < 0:
            raise ValueError(
                "min_documents and shards must be at least 1, and min_length at least 0"
            )

    def shard(self) -> Column:
        return pmod("high", lit(self.shards)).alias("shard")

    def keyed_lines(
        self, docs: DataFrame, predicate: KeyPredicate | None = None
    ) -> DataFrame:
        """Return each row's rank and its ``lines``, as computed by :meth:`hash_lines`."""

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                yield batch.select(RANK_COLUMNS).append_column(
                    "lines", self.hash_lines(batch["text"], predicate)
                )

        texts = docs.select(*rank_columns(), text_bytes().alias("text"))
        return texts.mapInArrow(
            hash_batches, f"id_rank long, text_rank long, {_LINES_SCHEMA}"
        )

    def hash_lines(
        self, texts: pa.Array, predicate: KeyPredicate | None = None
    ) -> pa.ListArray:
        """Return each text's line keys and zero-based numbers, filtered by ``min_length`` and the optional ``predicate``."""
        hashes, line_numbers, offsets = [], [], [0]
        for text in texts:
            for line_number, key in enumerate(
                map(bytes.strip, text.as_py().lower().split(b"\n"))
            ):
                if len(key.decode(errors="replace")) >= self.min_length:
                    hashes.append(xxhash.xxh3_128_digest(key))
                    line_numbers.append(line_number)
            offsets.append(len(line_numbers))
        highs, lows = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        lines = pa.StructArray.from_arrays(
            [highs, lows, np.array(line_numbers, np.int32)], [*KEY_COLUMNS, "number"]
        )
        indices = (
            np.flatnonzero(predicate(highs, lows))
            if predicate
            else np.arange(len(lines))
        )
        return pa.ListArray.from_arrays(
            indices.searchsorted(offsets).astype(np.int32), lines.take(indices)
        )


class LineIndex:
    """A line frequency index stored at ``path``. It starts empty and does not support concurrent writers.

    Args:
        rule: defaults to the stored rule for an existing index, or ``LineRule()`` for a new one.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: LineRule | None = None
    ) -> None:
        folder = Folder(spark, path)
        if not folder.has(_RULE_FILE):
            folder.create_text(_RULE_FILE, json.dumps(asdict(rule or LineRule())))
        self.rule = LineRule(**json.loads(folder.read_text(_RULE_FILE)))
        if rule not in (None, self.rule):
            raise ValueError(
                f"{path} was built with {self.rule}; use a new folder for {rule}"
            )
        self._spark = spark
        self._table = KeyedTable(spark, path, _INDEX_SCHEMA, [*KEY_COLUMNS, "part"])

    def insert(self, docs: DataFrame) -> None:
        """Add documents to the index, skipping any already indexed with the same id and text."""
        keys = array_distinct(arrays_zip("lines.high", "lines.low")).alias("keys")
        incoming = (
            self.rule.keyed_lines(docs)
            .select(*RANK_COLUMNS, keys)
            .toDF(*KEY_COLUMNS, "keys")
            .dropDuplicates(KEY_COLUMNS)
        )
        with staging_scope():
            incoming = materialize(incoming)
            self._update(
                incoming.join(
                    self._part("documents", among=incoming),
                    list(KEY_COLUMNS),
                    "left_anti",
                ),
                1,
            )

    def delete(self, ids: DataFrame) -> None:
        """Remove every document whose ``doc_id`` is in ``ids``, as if it had never been inserted.

        Unknown and duplicate ids are safe to pass. A null id matches all documents without an id.
        """
        with staging_scope():
            ids_to_delete = materialize(
                ids.select(rank_columns()[0].alias("high")).distinct()
            )
            self._update(
                materialize(
                    self._part("documents", among=ids_to_delete).select(
                        *KEY_COLUMNS, "keys"
                    )
                ),
                -1,
            )

    def compact(self) -> None:
        """Compact all updates into one set of files. Run periodically to keep reads cheap."""
        self._table.compact()

    def counts(self) -> DataFrame:
        """Return every indexed key with the number of ``documents`` that contain it."""
        return self._part("counts").select(*KEY_COLUMNS, "documents")

    def filters(self) -> DataFrame:
        """Return the stored ``filter`` of each ``shard`` that has ever had a frequent key."""
        return self._part("filters").select(F.col("high").alias("shard"), "filter")

    def broadcast_test(self, docs: DataFrame) -> KeyPredicate | None:
        """Build a frequent-key predicate that is exact for ``docs``, or return ``None`` if too large to broadcast.

        The predicate combines the cuckoo filters with their false positives. To find those, only keys that pass the
        filters are checked against the exact counts, which avoids shuffling rare lines.
        """
        stored_filters = materialize(self.filters())
        num_shards = self.rule.shards
        remaining_bytes = broadcast_limit(self._spark) - (
            stored_filters.agg(F.sum(length("filter"))).first()[0] or 0
        )
        if remaining_bytes < 0:
            return None
        get_filters = cache_per_worker(
            self._spark,
            partial(FilterBank, shards=num_shards),
            dict(stored_filters.collect()),
        )

        def may_be_frequent(highs: np.ndarray, lows: np.ndarray) -> np.ndarray:
            return get_filters().may_contain(lows, highs % num_shards)

        candidates = (
            self.rule.keyed_lines(docs, may_be_frequent)
            .select(inline("lines"))
            .select(*KEY_COLUMNS)
            .distinct()
        )
        false_positives = materialize(
            candidates.join(self._frequent_keys(), list(KEY_COLUMNS), "left_anti")
        )
        if false_positives.count() * _KEY_BYTES > remaining_bytes:
            return None
        get_false_positives = cache_per_worker(
            self._spark, frozenset, list(map(tuple, false_positives.collect()))
        )

        def is_frequent(highs: np.ndarray, lows: np.ndarray) -> np.ndarray:
            mask = may_be_frequent(highs, lows)
            mask[mask.copy()] = [
                key not in get_false_positives()
                for key in zip(highs[mask].tolist(), lows[mask].tolist())
            ]
            return mask

        return is_frequent

    def frequent_lines(self, docs: DataFrame) -> DataFrame:
        """Return the rank and frequent line ``numbers`` of each document that has any. Works for any index size.

        Each distinct key is tested once against its shard's filter, and only matches are checked against the exact
        counts. The join is salted to spread a hot key's occurrences across all tasks.
        """
        lines = self.rule.keyed_lines(docs).select(*RANK_COLUMNS, inline("lines"))
        lines = materialize(lines.withColumn("salt", salt(lines, *RANK_COLUMNS)))
        keys = (
            lines.groupBy(*KEY_COLUMNS)
            .agg(collect_set("salt").alias("salt"))
            .select("*", self.rule.shard())
        )
        by_shard = keys.unionByName(
            self.filters(), allowMissingColumns=True
        ).repartition("shard")
        candidates = by_shard.sortWithinPartitions(
            "shard", isnull("filter")
        ).mapInArrow(_filter_keys, by_shard.schema)
        frequent_keys = candidates.join(
            self._frequent_keys(), list(KEY_COLUMNS), "left_semi"
        )
        salted_keys = frequent_keys.select(
            *KEY_COLUMNS, explode("salt").alias("salt")
        ).hint("merge")
        matched_lines = lines.join(salted_keys, [*KEY_COLUMNS, "salt"], "left_semi")
        return matched_lines.groupBy(*RANK_COLUMNS).agg(
            sort_array(collect_set("number")).alias("numbers")
        )

    def _update(self, documents: DataFrame, sign: int) -> None:
        """Increment the counts for the keys of ``documents``, or decrement them if ``sign`` is -1."""
        key_counts = materialize(
            documents.select(inline("keys")).groupBy(*KEY_COLUMNS).count()
        )
        old_count = coalesce("documents", lit(0))
        threshold = self.rule.min_documents
        new_count = old_count + sign * F.col("count")
        crossed_threshold = (
            (old_count >= threshold) != (new_count >= threshold)
        ).alias("crossed")
        joined_counts = key_counts.join(
            self._part("counts", among=key_counts), list(KEY_COLUMNS), "left"
        )
        counts = joined_counts.select(
            *KEY_COLUMNS, new_count.alias("documents"), crossed_threshold
        )
        filters = self._edited_filters(counts, sign).withColumnRenamed("shard", "high")
        parts = [
            documents.withColumns(
                {"part": lit("documents"), TOMBSTONE_COLUMN: lit(sign < 0)}
            ),
            counts.withColumns(
                {"part": lit("counts"), TOMBSTONE_COLUMN: F.col("documents") == 0}
            ),
            filters.withColumns(
                {"part": lit("filters"), "low": lit(0), TOMBSTONE_COLUMN: lit(False)}
            ),
        ]
        self._table.upsert(
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
        )

    def _edited_filters(self, counts: DataFrame, sign: int) -> DataFrame:
        """Return updated filters for the shards where a key in ``counts`` crossed the threshold.

        A filter does not store its keys and cannot be resized, so on overflow it is rebuilt from the exact counts.
        """
        changed_keys = counts.where("crossed").select(self.rule.shard(), "low")
        cogrouped = changed_keys.groupBy("shard").cogroup(
            self.filters().groupBy("shard")
        )
        updated = materialize(
            cogrouped.applyInArrow(
                lambda keys, existing: _update_shard_filter(keys, existing, sign),
                "shard long, filter binary",
            )
        )
        overflowed = updated.where(isnull("filter")).select("shard")
        if overflowed.isEmpty():
            return updated
        frequent_keys = (
            self._frequent_keys().select(self.rule.shard(), "low").union(changed_keys)
        )
        rebuilt = (
            frequent_keys.join(broadcast(overflowed), "shard")
            .groupBy("shard")
            .applyInArrow(_build_shard_filter, updated.schema)
        )
        return updated.where(isnotnull("filter")).union(rebuilt)

    def _frequent_keys(self) -> DataFrame:
        return self.counts().where(F.col("documents") >= self.rule.min_documents)

    def _part(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read one part, semi-joining any materialized ``among`` rows right after the scan so small updates shuffle little."""

        def filter_rows(rows: DataFrame) -> DataFrame:
            part = rows.where(F.col("part") == name)
            return (
                part
                if among is None
                else part.join(
                    among, [col for col in KEY_COLUMNS if col in among.columns], "semi"
                )
            )

        return self._table.read(filter_rows)


def _build_shard_filter(keys: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "filter": [CuckooFilter.holding(keys["low"].to_numpy()).to_bytes()],
        }
    )


def _update_shard_filter(keys: pa.Table, existing: pa.Table, sign: int) -> pa.Table:
    """Insert or delete ``keys`` in a shard's filter. Return a null filter on overflow, or no row if ``keys`` is empty."""
    if not len(keys):
        return existing[:0]
    if not len(existing):
        return _build_shard_filter(keys)
    cuckoo = CuckooFilter.from_bytes(existing["filter"][0].as_py())
    fits = True
    if sign > 0:
        fits = cuckoo.insert(keys["low"].to_numpy())
    else:
        cuckoo.delete(keys["low"].to_numpy())
    return pa.table(
        {
            "shard": existing["shard"],
            "filter": pa.array([cuckoo.to_bytes() if fits else None], pa.binary()),
        }
    )


def _filter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the keys that pass their shard's filter. Rows must be sorted by shard, with each filter before its keys."""
    current_filter: dict[int, CuckooFilter] = {}
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        lows = batch["low"].fill_null(0).to_numpy()
        mask = np.zeros(len(batch), bool)
        for rows in group_slices(batch, ["shard"]):
            shard = shards[rows.start]
            filter_bytes = batch["filter"][rows.start].as_py()
            if filter_bytes:
                current_filter = {shard: CuckooFilter.from_bytes(filter_bytes)}
                rows = slice(rows.start + 1, rows.stop)
            if shard in current_filter:
                mask[rows] = current_filter[shard].may_contain(lows[rows])
        yield batch.filter(mask)
