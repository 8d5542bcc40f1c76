"""Shared infrastructure for streaming jobs: input streams, checkpointing and restart on failure."""

from __future__ import annotations

import logging
import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barloom.sources.keyed_table import KeyedTable
from barloom.sources.versioned_table import (
    ConcurrentWriteError,
    LogTable,
    VersionedTable,
)
from barloom.storage import Folder, staging_scope
from barloom.streaming.lease import Lease

DEFAULT_PAUSE = timedelta(seconds=5)
# Exceptions that a cluster, storage or database outage can raise.
RETRYABLE_ERRORS = (PySparkException, Py4JJavaError, OSError, ConcurrentWriteError)

_LOG = logging.getLogger(__name__)
_SETTINGS_FILE = "settings.txt"
_MIN_RETRY_DELAY = timedelta(milliseconds=200)
# Matches Spark analysis errors and Parquet type mismatches. Streaming queries expose batch errors only as text.
_SCHEMA_ERROR_PATTERN = re.compile(
    r"AnalysisException: (?!\[PATH_NOT_FOUND)|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
)


def read_feed(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``. A large backlog is split across micro-batches."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    )
    return reader.parquet(inbox)


def start_micro_batches(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, int], None],
    pause: timedelta | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, then sleep for ``pause``. With ``pause=None``, stop once caught up."""

    def process_and_sleep(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            process_batch(batch_df, batch_id)
        if pause:
            time.sleep(pause.total_seconds())

    writer = writer.foreachBatch(process_and_sleep)
    if pause is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{pause // timedelta(milliseconds=1)} milliseconds"
    ).start()


class Service(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one folder.

    Spark replays a batch if the job stopped before committing it, so :meth:`cycle` must be idempotent,
    even when retried after a partial failure.

    Attributes:
        feeds: the declared schema of each input stream, keyed by inbox name.
        cycles_per_compaction: number of micro-batches between compactions of the job's keyed tables.
    """

    feeds: dict[str, StructType]
    cycles_per_compaction = 10_000

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        """Open the job's folder, rejecting ``settings`` that differ from those its tables were first built with."""
        self.spark = spark
        self.folder = folder
        self._tables: list[VersionedTable] = []

        job_folder = Folder(spark, folder)
        requested_settings = repr(settings)
        if not job_folder.has(_SETTINGS_FILE):
            job_folder.create_text(_SETTINGS_FILE, requested_settings)
        elif (
            saved_settings := job_folder.read_text(_SETTINGS_FILE)
        ) != requested_settings:
            raise ValueError(
                f"{folder} was built with {saved_settings}; use a new folder for {requested_settings}"
            )

    @abstractmethod
    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def stream(self, *feeds: DataFrame) -> DataFrame:
        """Build the input stream for :meth:`cycle` from the feeds, which are passed in declaration order."""
        return feeds[0]

    def start(
        self, inbox: str, pause: timedelta | None = DEFAULT_PAUSE
    ) -> StreamingQuery:
        """Stream from ``<inbox>/<feed>/`` with a ``pause`` after each batch. With ``pause=None``, stop once caught up.

        Starting claims the job's tables to enforce a single writer: any other running instance is fenced off
        and fails on its next write. Use :func:`keep_running` to wait for the lease instead.
        """
        for table in self._tables:
            table.claim()
        feeds = [
            read_feed(self.spark, f"{inbox}/{name}", schema)
            for name, schema in self.feeds.items()
        ]
        writer = self.stream(*feeds).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return start_micro_batches(writer, self._cycle_and_compact, pause)

    def keep[Table: VersionedTable](self, table: Table) -> Table:
        """Register a table for which this job is the exclusive writer."""
        self._tables.append(table)
        return table

    def keyed_table(
        self, name: str, schema: StructType | str, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Open a table in the job's folder that holds one row per key."""
        return self.keep(
            KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_columns)
        )

    def log_table(
        self, name: str, schema: StructType | str, sorted_by: str
    ) -> LogTable:
        """Open an append-only table in the job's folder."""
        return self.keep(
            LogTable(self.spark, f"{self.folder}/{name}", schema, sorted_by)
        )

    def _cycle_and_compact(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cycle(batch_df, batch_id)
        if (batch_id + 1) % self.cycles_per_compaction == 0:
            for table in self._tables:
                if isinstance(table, KeyedTable):
                    table.compact()


def keep_running(
    make_service: Callable[[], Service],
    inbox: str,
    pause: timedelta | None = DEFAULT_PAUSE,
    max_failures: int | None = None,
) -> Service:
    """Run a service until it is stopped, then return it. Stay on standby while another instance holds the lease.

    Startup and micro-batch failures are logged and retried after the pause, indefinitely by default. With
    ``pause=None`` the caller is waiting for completion, so schema errors, which retries cannot fix, fail fast.

    Args:
        max_failures: number of consecutive failures after which the last error is re-raised.
    """
    service = lease = query = None
    consecutive_failures = 0

    def start_query() -> StreamingQuery:
        nonlocal query
        query = service.start(inbox, pause)
        return query

    while True:
        try:
            service = service or make_service()
            lease = lease or Lease(service.spark, f"{service.folder}/lease")
            lease.run(start_query)
            return service
        except RETRYABLE_ERRORS as error:
            consecutive_failures, query = (
                1 if query and query.lastProgress else consecutive_failures + 1
            ), None
            is_fatal = pause is None and _SCHEMA_ERROR_PATTERN.search(
                f"{type(error).__name__}: {error}"
            )
            if is_fatal or (
                max_failures is not None and consecutive_failures >= max_failures
            ):
                raise
            _LOG.warning("a cycle failed and will be tried again: %s", error)
            time.sleep((pause or _MIN_RETRY_DELAY).total_seconds())
