"""Exact byte-level substring deduplication, using a bucketed suffix array.

A window is a suffix truncated to the minimum duplicate length. The job finds the first occurrence of every window and
removes the bytes covered by later ones. Searching for first occurrences rather than duplicates makes each step an
aggregation, so even a passage shared by a third of all documents is reduced on the map side.

1. Bucket windows by anchor. If an anchor occurs only once in the corpus, its windows are first occurrences.
2. Shuffle each remaining run of windows as its context (the bytes it spans). Deduplicate these, keeping the earliest.
3. Sort each bucket's suffixes with the deep-shallow algorithm. The earliest of each tie is a first occurrence.
4. Join the first occurrences back to each document, and remove the bytes covered by its other windows.

Hashes only determine which windows are compared. Equality is always decided on the bytes themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    struct,
)

from barloom.llm.anchors import MAX_RUN_LENGTH, find_anchor_runs
from barloom.llm.batches import (
    concat_ranges,
    flatten_binary_array,
    group_start_mask,
    merge_spans,
    split_batches,
    run_start_mask,
    rebatch_by_group,
)
from barloom.llm.corpus import (
    RANK_COLUMNS,
    doc_id,
    materialize,
    rank_columns,
    text_bytes,
)
from barloom.llm.deep_shallow import rank_suffixes

# A run of windows is packed into one integer: its start offset in the high bits and its window count in the low bits.
_COUNT_BITS = MAX_RUN_LENGTH.bit_length()
_DOCUMENT_SCHEMA = "id_rank long, text_rank long"
# ``lead`` is the distance from the start of the context's first window to the anchor.
_CONTEXT_SCHEMA = (
    f"anchor long, lead long, context binary, {_DOCUMENT_SCHEMA}, start long"
)
_BUCKET_KEYS = ("anchor", "part")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CONTEXTS_PER_SORT = 50_000


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_contexts: int = 50_000
) -> DataFrame:
    """Remove from each UTF-8 text every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Earlier means in a lower-ranked document, or at a lower offset in the same one. Substrings never span documents,
    may overlap, and are matched against the original input. Returns each row's ``doc_id``, ``n_bytes``, the maximal
    ``removed`` byte spans, and the ``kept`` bytes, which stay binary because a removal can split a character.
    Null, empty and short texts have nothing removed. Rows with the same id and text are not duplicates of each other.

    Args:
        bucket_contexts: anchors with more distinct contexts are split across tasks. Does not affect the result.
    """
    if min_bytes < 1 or bucket_contexts < 1:
        raise ValueError("min_bytes and bucket_contexts must be at least 1")
    texts = docs.select(doc_id(), *rank_columns(), text_bytes().alias("text"))
    unique_runs = materialize(
        _group_runs_by_document(_find_unique_runs(texts, min_bytes))
    )
    contexts = materialize(
        _find_earliest_contexts(_with_runs(texts, unique_runs), min_bytes)
    )
    first_shared_runs = materialize(
        _group_runs_by_document(_find_first_runs(contexts, min_bytes, bucket_contexts))
    )
    first_runs = (
        unique_runs.union(first_shared_runs)
        .groupBy(*RANK_COLUMNS)
        .agg(flatten(collect_list("runs")).alias("runs"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return _with_runs(texts, materialize(first_runs)).mapInArrow(
        partial(_remove_repeated_spans, window=min_bytes), schema
    )


def _find_unique_runs(texts: DataFrame, window: int) -> DataFrame:
    runs = texts.mapInArrow(
        partial(_list_runs, window=window), f"anchor long, {_DOCUMENT_SCHEMA}, run long"
    )
    occurrence_cols = [F.min(name).alias(name) for name in (*RANK_COLUMNS, "run")]
    return (
        runs.groupBy("anchor")
        .agg(count("*").alias("seen"), *occurrence_cols)
        .where(col("seen") == 1)
    )


def _find_earliest_contexts(texts: DataFrame, window: int) -> DataFrame:
    contexts = texts.mapInArrow(
        partial(_list_shared_contexts, window=window), _CONTEXT_SCHEMA
    )
    earliest = contexts.groupBy("anchor", "lead", "context").agg(
        F.min(struct(*RANK_COLUMNS, "start")).alias("place")
    )
    return earliest.select("anchor", "lead", "context", "place.*")


def _find_first_runs(
    contexts: DataFrame, window: int, bucket_contexts: int
) -> DataFrame:
    part_counts = contexts.groupBy("anchor").agg(
        ceil(count("*") / bucket_contexts).alias("parts")
    )
    hot_anchors = materialize(part_counts.where(col("parts") > 1))
    partitioned = (
        contexts.join(hot_anchors, "anchor", "left")
        .fillna(1, "parts")
        .mapInArrow(
            partial(_partition_windows, window=window),
            f"{_CONTEXT_SCHEMA}, part long, windows long",
        )
    )
    buckets = partitioned.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, *RANK_COLUMNS, "start"
    )
    return buckets.mapInArrow(
        partial(_sort_buckets, window=window), f"{_DOCUMENT_SCHEMA}, run long"
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*RANK_COLUMNS).agg(collect_list("run").alias("runs"))


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    return texts.join(runs, list(RANK_COLUMNS), "left").withColumn(
        "runs", coalesce("runs", array())
    )


def _list_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        data, offsets = flatten_binary_array(batch["text"])
        for runs in find_anchor_runs(data, offsets, window):
            encoded = _encode_run_rows(
                batch, runs.rows, runs.starts - offsets[runs.rows], runs.counts
            )
            yield encoded.add_column(0, "anchor", pa.array(runs.anchors))


def _list_shared_contexts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        data, offsets = flatten_binary_array(batch["text"])
        text_starts = np.repeat(offsets[:-1], batch["runs"].value_lengths())
        unique_starts, unique_ends = (
            np.sort(text_starts + bounds)
            for bounds in _decode_run_bounds(batch["runs"].flatten().to_numpy())
        )
        raw = data.tobytes()
        for runs in find_anchor_runs(data, offsets, window):
            shared = runs.where(
                unique_starts.searchsorted(runs.starts, "right")
                == unique_ends.searchsorted(runs.starts, "right")
            )
            ends = shared.starts + shared.counts + window - 1
            contexts = [
                raw[start:end]
                for start, end in zip(shared.starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "anchor": shared.anchors,
                    "lead": shared.anchor_starts - shared.starts,
                    "context": pa.array(contexts, pa.binary()),
                    **{name: batch[name].take(shared.rows) for name in RANK_COLUMNS},
                    "start": shared.starts - offsets[shared.rows],
                }
            )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Assign contexts to sub-partitions (``part``) of their anchor, with a bitmask of the ``windows`` sorted in each.

    A hot anchor's windows are partitioned by a hash of all their bytes, so identical windows stay colocated.
    """
    for batch in split_batches(batches, "context"):
        data, offsets = flatten_binary_array(batch["context"])
        counts = np.diff(offsets) - window + 1
        num_parts = batch["parts"].to_numpy()
        unsplit_rows = np.flatnonzero(num_parts == 1)
        split_rows = np.flatnonzero(num_parts > 1)
        full_masks = ~np.uint64(0) >> (MAX_RUN_LENGTH - counts[unsplit_rows]).astype(
            np.uint64
        )
        yield _build_partitioned_rows(
            batch, unsplit_rows, np.zeros_like(unsplit_rows), full_masks.view(np.int64)
        )
        if len(split_rows):
            rows, window_indices = np.repeat(
                split_rows, counts[split_rows]
            ), concat_ranges(counts[split_rows])
            part_ids = (
                np.array(
                    [
                        zlib.crc32(data[pos : pos + window])
                        for pos in offsets[rows] + window_indices
                    ]
                )
                % num_parts[rows]
            )
            order = np.lexsort((part_ids, rows))
            group_starts = np.flatnonzero(run_start_mask(rows[order], part_ids[order]))
            window_masks = np.bitwise_or.reduceat(
                1 << window_indices[order], group_starts
            )
            yield _build_partitioned_rows(
                batch,
                rows[order[group_starts]],
                part_ids[order[group_starts]],
                window_masks,
            )


def _build_partitioned_rows(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    part_ids: np.ndarray,
    window_masks: np.ndarray,
) -> pa.RecordBatch:
    contexts = batch.drop_columns("parts").take(rows)
    return contexts.append_column("part", pa.array(part_ids)).append_column(
        "windows", pa.array(window_masks)
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first occurrences. Equal windows share an anchor offset, so each offset is sorted separately."""
    for batch in rebatch_by_group(batches, _BUCKET_KEYS, _CONTEXTS_PER_SORT):
        data, offsets = flatten_binary_array(batch["context"])
        leads, window_masks, starts = (
            batch[name].to_numpy() for name in ("lead", "windows", "start")
        )
        bucket_ids = np.cumsum(group_start_mask(batch, _BUCKET_KEYS))
        is_first = np.zeros((len(batch), MAX_RUN_LENGTH), bool)
        for distance in range(leads.max() + 1):
            rows = np.flatnonzero(
                (leads >= distance)
                & (window_masks >> np.maximum(leads - distance, 0) & 1 == 1)
            )
            ranks = rank_suffixes(
                data, offsets[rows] + leads[rows] - distance, bucket_ids[rows], window
            )
            # A bucket's contexts are ordered earliest first, so the lowest row index in a tie is the first occurrence.
            earliest = np.full(len(rows), len(batch))
            np.minimum.at(earliest, ranks, rows)
            is_first[rows, leads[rows] - distance] = earliest[ranks] == rows
        rows, bounds = np.nonzero(
            np.diff(is_first, axis=1, prepend=False, append=False)
        )
        yield _encode_run_rows(
            batch,
            rows[::2],
            starts[rows[::2]] + bounds[::2],
            bounds[1::2] - bounds[::2],
        )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sizes, removed_spans, kept_bytes = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
            run_starts, run_ends = _decode_run_bounds(np.sort(runs.values.to_numpy()))
            gap_starts = np.append(0, run_ends)
            gap_ends = np.append(run_starts, len(text) - window + 1)
            is_duplicate = gap_starts < gap_ends
            starts, ends = map(
                np.ndarray.tolist,
                merge_spans(
                    gap_starts[is_duplicate], gap_ends[is_duplicate] + window - 1
                ),
            )
            sizes.append(len(text))
            removed_spans.append(list(zip(starts, ends)))
            kept_bytes.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def _encode_run_rows(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return (
        batch.select(RANK_COLUMNS)
        .take(rows)
        .append_column("run", pa.array(starts << _COUNT_BITS | counts))
    )


def _decode_run_bounds(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = runs >> _COUNT_BITS
    return starts, starts + runs % 2**_COUNT_BITS
