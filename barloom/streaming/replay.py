"""Replay recorded feeds through a streaming job to test it or rebuild its tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.streaming.service import Service, keep_running


def split_into_batches(
    feed: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a recorded feed into at most ``num_batches`` batches covering equal ranges of ``sequence_col``."""
    min_seq, max_seq = feed.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return [feed]
    bounds = [
        min_seq + (max_seq - min_seq + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        feed.where(col(sequence_col).between(low, high - 1))
        for low, high in zip(bounds, bounds[1:])
        if low < high
    ]


def replay(
    make_service: Callable[[], Service],
    batches_by_feed: Mapping[str, Sequence[DataFrame]],
    max_failures: int | None = None,
) -> Service:
    """Write one batch per feed to the service's inbox at a time, running the service until it catches up.

    The service is stopped and recreated for each round, so it recovers only from the state persisted in its folder.
    Failed micro-batches are retried indefinitely unless ``max_failures`` is set.
    """
    service = make_service()
    inbox = f"{service.folder}/inbox"
    for batch_index in range(max(map(len, batches_by_feed.values()))):
        for feed_name, batches in batches_by_feed.items():
            for batch_df in batches[batch_index : batch_index + 1]:
                batch_df.write.parquet(f"{inbox}/{feed_name}", mode="append")
        service = keep_running(
            make_service, inbox, pause=None, max_failures=max_failures
        )
    return service
