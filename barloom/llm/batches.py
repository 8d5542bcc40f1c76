"""Helpers for executor-side code that works on Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Vectorized code needs tens of bytes of memory per byte of text, so texts are processed in chunks of this size.
_CHUNK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to one chunk, unless the session already sets a batch size.

    Batches are held off-heap, in Arrow vectors, the send buffer and the Python worker, and the allocators retain
    their peak allocation. At Spark's 64 MB default, this uses much of an executor's memory overhead.
    Spark reads the setting at execution time, so it stays set for the session. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _CHUNK_BYTES)


def cache_per_worker[S, T](
    spark: SparkSession, build: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that computes ``build(source)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about 1 MB of ``column`` data each."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(ends // _CHUNK_BYTES)), len(batch)]
        ):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans multiple batches. The input must be sorted by the numeric ``keys``."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
        continues_group = (
            buffer
            and not last_group_start
            and all(buffer[-1][key][-1] == batch[key][0] for key in keys)
        )
        if not continues_group and sum(map(len, buffer)) + last_group_start >= min_rows:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_start_mask(*(batch[key].to_numpy() for key in keys))


def group_slices(batch: pa.RecordBatch, keys: Sequence[str]) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(group_start_mask(batch, keys)).tolist(), len(batch)]
        )
    ]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary ``values``, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_binary_array``."""
    int32_offsets = pa.array(offsets).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, int32_offsets.buffers()[1], pa.py_buffer(data)],
    )


def sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the overlapping 64-bit words that start at each byte offset."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )
