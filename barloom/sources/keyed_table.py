"""Merge-on-read tables that support upserts without rewriting existing data.

A refresh changes three rows per series, so an upsert writes only the changed rows. Readers merge
these changes with the latest base snapshot.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barloom.operators.history import latest_per_key
from barloom.operators.tasks import deal
from barloom.sources.versioned_table import RowFilter, VersionedTable

# Optional delete marker: upserting a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_removed"

_RANK_COLUMN = "_rank"


class KeyedTable(VersionedTable):
    """A table with one row per key. Its files are sorted by the last key column.

    Args:
        ranked_by: sequence column that orders the versions of a key, such as a revision number. The highest value
            wins regardless of write order, so upserts need not read the table. Defaults to last-write-wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        ranked_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, sorted_by=key[-1])
        self.key = list(key)
        self._ranked_by = ranked_by

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        return self._overlay(self._current.base, row_filter)

    def last_written(self) -> DataFrame:
        """Read back the rows of the latest upsert so that jobs can avoid recomputing them."""
        latest_dirs = list(self._current.changes)[-1:]
        return self._present(self._combine(latest_dirs)) if latest_dirs else self.read()

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with base rows that any upsert overrides. No-op if the table already exists."""
        if not self.exists:
            self._publish(base=self._write(self._typed(df)))

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert new keys and update existing ones. Keys in ``df`` must be unique.

        Args:
            batch: increasing batch ID that makes retries idempotent. Already applied batches are skipped.
        """
        if self.has_applied(batch):
            return
        is_deleted = TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in df.columns else "false"
        if self.exists or self._ranked_by:
            rank = self._ranked_by or self._current.number
            self._add_changes(
                self._typed(
                    df,
                    f"{is_deleted} AS {TOMBSTONE_COLUMN}",
                    f"bigint({rank}) AS {_RANK_COLUMN}",
                ),
                batch,
            )
        else:
            self._publish(
                batch, base=self._write(self._typed(df.where(f"NOT {is_deleted}")))
            )

    def compact(self) -> None:
        """Compact all changes into one set of files, range-partitioned by time. Run periodically to keep reads fast."""
        changes = self._current.changes
        range_columns = self.key[::-1]
        if self._ranked_by:
            # Preserve ranks through compaction, or a replayed stale version would overwrite a newer one.
            compacted_dir = self._write(
                self._combine(changes).repartitionByRange(*range_columns)
            )
            self._publish(changes={compacted_dir: sum(changes.values())})
        else:
            self._publish(
                base=self._write(self.read().repartitionByRange(*range_columns)),
                changes={},
            )

    def _overlay(self, base: str | None, row_filter: RowFilter | None) -> DataFrame:
        """Merge all changes with the snapshot in the ``base`` directory, if any."""
        changes = self._current.changes
        if not changes:
            return self._scan([base] if base else [], self.schema, row_filter)
        change_rows = self._scan_changes(changes, row_filter)
        upserted_rows = self._present(self._winners(change_rows, changes))
        if not base:
            return upserted_rows
        # Large change sets are joined in bounded-size tasks. Small ones are still broadcast to avoid shuffling the base.
        changed_keys = change_rows if row_filter else deal(change_rows, *self.key)
        return upserted_rows.unionByName(
            self._scan([base], self.schema, row_filter).join(
                changed_keys, self.key, "left_anti"
            )
        )

    def _combine(self, change_dirs: Collection[str]) -> DataFrame:
        return self._winners(self._scan_changes(change_dirs), change_dirs)

    def _scan_changes(
        self, change_dirs: Collection[str], row_filter: RowFilter | None = None
    ) -> DataFrame:
        return self._scan(
            change_dirs,
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_RANK_COLUMN, "long"),
            row_filter,
        )

    def _winners(self, changes: DataFrame, change_dirs: Collection[str]) -> DataFrame:
        return (
            latest_per_key(changes, self.key, _RANK_COLUMN)
            if len(change_dirs) > 1
            else changes
        )

    def _present(self, changes: DataFrame) -> DataFrame:
        return changes.where(~col(TOMBSTONE_COLUMN)).select(*self.schema.names)
