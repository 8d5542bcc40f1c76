"""Versioned tables with atomic writes on plain Parquet.

Overwriting partitions is not atomic, and ``MERGE INTO`` requires a table format that Spark does not ship.
Each write therefore goes to a new folder and is committed by a small numbered version file, a manifest of the
folders that make up the table. A job that fails mid-write commits nothing::

    <table>/data/<id>/                 data files from one write
    <table>/versions/0000000007.json
"""

from __future__ import annotations

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barloom.storage import Folder

# Filters a table's rows. Applied to each scan, before any shuffle.
RowFilter = Callable[[DataFrame], DataFrame]

_LOG = logging.getLogger(__name__)
# Number of similarly sized folders to compact into one. Size-tiered compaction limits write amplification.
_FOLD_WIDTH = 8
# Number of versions to retain. A reader that lags further behind may find its files deleted.
_KEPT_VERSIONS = 64


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified or claimed the table since this writer opened it."""


@dataclass(frozen=True)
class _Version:
    """A table snapshot: an optional ``base`` folder plus ``changes`` (delta folder to write count, oldest first)."""

    number: int = 0
    base: str | None = None
    changes: Mapping[str, int] = field(default_factory=dict)
    last_batch: int = -1

    @property
    def folders(self) -> set[str]:
        return {self.base, *self.changes} - {None}

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"


class VersionedTable(ABC):
    """A table pinned to the version that this instance opened or last committed.

    Files are sorted by ``sorted_by``. Use the time column, so that time filters can skip most Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, sorted_by: str
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._sorted_by = sorted_by
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._current = self._newest_version()
        self._own_versions: deque[_Version] = deque()
        self._own_folders: set[str] = set()

    @abstractmethod
    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered by key with ``row_filter``. Later writes do not affect the result."""

    @property
    def exists(self) -> bool:
        """Whether any write, even an empty one, has been committed."""
        return bool(self._current.folders)

    def has_applied(self, batch: int | None) -> bool:
        """Return whether a write with this batch ID or a higher one has been committed."""
        return batch is not None and batch <= self._current.last_batch

    def claim(self) -> None:
        """Become the sole writer. Writers that opened the table earlier are fenced off and fail on their next write."""
        self._current = self._newest_version()
        self._publish()

    @abstractmethod
    def _combine(self, folders: Collection[str]) -> DataFrame:
        """Merge consecutive delta folders into the rows that replace them during compaction."""

    def _typed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in self.schema
        ]
        return rows.selectExpr(*casts, *extra_exprs)

    def _scan(
        self,
        folders: Collection[str],
        schema: StructType,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema).where(lit(False))
        rows = self._spark.read.schema(schema).parquet(
            *map(self._data.child, folders), recursiveFileLookup=True
        )
        return row_filter(rows) if row_filter else rows

    def _add_changes(self, rows: DataFrame, batch: int | None) -> None:
        while to_compact := self._due_for_folding():
            remaining = {
                folder: count
                for folder, count in self._current.changes.items()
                if folder not in to_compact
            }
            self._publish(
                changes={
                    **remaining,
                    self._write(self._combine(to_compact)): sum(to_compact.values()),
                }
            )
        self._publish(batch, changes={**self._current.changes, self._write(rows): 1})

    def _due_for_folding(self) -> dict[str, int]:
        candidates = dict(list(self._current.changes.items())[-_FOLD_WIDTH:])
        return (
            candidates
            if len(candidates) == _FOLD_WIDTH and len(set(candidates.values())) == 1
            else {}
        )

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        self._laid_out(rows).parquet(self._data.child(folder))
        self._own_folders.add(folder)
        return folder

    def _laid_out(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(self._sorted_by).write

    def _newest_version(self) -> _Version:
        latest_file = self._newest_file()
        return (
            _Version(**json.loads(self._versions.read_text(latest_file)))
            if latest_file
            else _Version()
        )

    def _newest_file(self) -> str | None:
        return max(
            (name for name in self._versions.names() if name.endswith(".json")),
            default=None,
        )

    def _publish(self, batch: int | None = None, **updates) -> None:
        last_batch = self._current.last_batch if batch is None else batch
        version = replace(
            self._current,
            number=self._current.number + 1,
            last_batch=last_batch,
            **updates,
        )
        conflict_error = ConcurrentWriteError(
            f"another writer has taken over {self._versions.path}"
        )
        if self._newest_file() not in (None, self._current.file_name):
            raise conflict_error
        try:
            self._versions.create_text(version.file_name, json.dumps(asdict(version)))
        except FileExistsError as error:
            raise conflict_error from error
        _LOG.info("published %s", self._versions.child(version.file_name))
        self._current = version
        self._own_versions.append(version)
        self._expire()

    def _expire(self) -> None:
        """Delete this writer's expired versions and unreferenced folders so long-running jobs don't accumulate files."""
        if len(self._own_versions) > _KEPT_VERSIONS:
            expired = self._own_versions.popleft()
            self._versions.remove(expired.file_name)
            for folder in (
                expired.folders - self._own_versions[0].folders
            ) & self._own_folders:
                self._data.remove(folder)
                self._own_folders.remove(folder)


def list_unused_paths(
    spark: SparkSession, path: str, kept_versions: int = _KEPT_VERSIONS
) -> list[str]:
    """List the expired version files of the table at ``path``, and the data folders that only they reference.

    A writer deletes only its own files, so these accumulate across restarts. They are safe to delete, even while
    a job is writing, unless a reader is more than ``kept_versions`` versions behind.
    """
    if kept_versions < 1:
        raise ValueError("at least one version must be kept")
    versions_dir = Folder(spark, f"{path}/versions")
    data_dir = Folder(spark, f"{path}/data")
    version_files = sorted(
        name for name in versions_dir.names() if name.endswith(".json")
    )
    expired = version_files[:-kept_versions]
    retained = version_files[-kept_versions:]

    def get_referenced_folders(files: list[str]) -> set[str]:
        return {
            folder
            for name in files
            for folder in _Version(**json.loads(versions_dir.read_text(name))).folders
        }

    unreferenced = filter(
        data_dir.has, get_referenced_folders(expired) - get_referenced_folders(retained)
    )
    return [
        *map(data_dir.child, sorted(unreferenced)),
        *map(versions_dir.child, expired),
    ]


class LogTable(VersionedTable):
    """An append-only table, so reads are plain scans."""

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        return self._scan(self._current.changes, self.schema, row_filter)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows. Pass an increasing ``batch`` ID for idempotent retries: committed batches are skipped."""
        if not self.has_applied(batch):
            self._add_changes(self._typed(rows), batch)

    def _combine(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders, self.schema).hint("rebalance")
