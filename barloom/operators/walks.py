"""Sequential processing of sorted series with NumPy, for the few operations that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.operators.series import Series
from barloom.operators.tasks import shuffle_by

# Takes one series as consecutive chunks of rows and yields result batches.
SeriesMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# At Spark's default of 10,000 rows per Arrow batch, a chunk holds up to a million rows.
_BATCHES_PER_STRETCH = 100
_SERIES_AT_A_TIME = 256


def map_series(
    rows: DataFrame,
    series: Series,
    mapper: SeriesMapper,
    schema: str,
    row_count: int = 0,
) -> DataFrame:
    """Call ``mapper`` once per series. Spark sorts the rows, and only one chunk is held in memory at a time.

    Args:
        row_count: the ``row_count`` of the segments used to partition the rows, so that partitioning is preserved.
    """
    keys = series.keys
    batches_per_chunk = _BATCHES_PER_STRETCH

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_slices = (
            key_slice for batch in batches for key_slice in _split_by_key(batch, keys)
        )
        for _, series_slices in groupby(
            key_slices,
            key=lambda key_slice: [key_slice[key][0].as_py() for key in keys],
        ):
            yield from mapper(
                map(pa.concat_batches, batched(series_slices, batches_per_chunk))
            )

    sorted_df = shuffle_by(rows, *keys, row_count=row_count).sortWithinPartitions(
        *keys, *series.order
    )
    return sorted_df.mapInArrow(map_partition, schema)


def split_into_small_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones, for input where each row holds an entire series of bars."""
    for batch in batches:
        for start in range(0, len(batch), _SERIES_AT_A_TIME):
            yield batch.slice(start, _SERIES_AT_A_TIME)


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(batch)]
    ):
        yield batch[start:stop]
