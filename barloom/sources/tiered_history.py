"""Tiered storage for bar history: old bars in a CSV archive, and recent bars in a named table.

Each run writes both tiers to its own folder, validates them against its input, and only then publishes them with a
small version file (write-audit-publish). Readers therefore get both tiers from the same run and never see a failed run,
and a run can use the published tiers as its input to advance the tier boundary::

    <folder>/runs/<id>/archive/timeframe=6h/month=2024-12-01/*.csv
    <folder>/runs/<id>/live/timeframe=6h/month=2025-01-01/*.parquet
    <folder>/published/0000000002.json
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from barloom.functions.times import as_utc, utc_month, format_utc
from barloom.settings import PRICES
from barloom.sources.bar_history import (
    BarHistory,
    CsvHistory,
    TableHistory,
    make_staging_table_name,
)
from barloom.sources.schemas import EXACT_BARS, conform
from barloom.storage import Folder


class HistoryMismatchError(RuntimeError):
    """Raised when the bars read back from storage do not match the input."""


@dataclass(frozen=True)
class TieredHistory(BarHistory):
    """A unified view of both tiers. :meth:`stored` adds a ``tier`` column set to 'archive' or 'live'."""

    archive: CsvHistory
    live: TableHistory

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TieredHistory:
        """Open the latest tiers published under ``folder``, registering the live table in this session if needed."""
        versions_dir = Folder(spark, f"{folder}/published")
        if not (version_files := _list_version_files(versions_dir)):
            raise FileNotFoundError(f"no tiers have been published under {folder}")
        latest = json.loads(versions_dir.read_text(version_files[-1]))
        run_path = f"{folder}/runs/{latest['run']}"
        return cls(
            CsvHistory(spark, f"{run_path}/archive"),
            TableHistory.register(spark, f"{run_path}/live", latest["table"]),
        )

    @classmethod
    def publish(
        cls, bars: DataFrame, folder: str, table: str, boundary: datetime
    ) -> TieredHistory:
        """Replace both tiers, writing ``bars`` before ``boundary`` to the archive and the rest to the live ``table``.

        The data is not cleaned. If the write would lose anything, such as a price's seventh decimal place, this raises
        :class:`HistoryMismatchError` and leaves the published tiers unchanged. Earlier runs are not deleted;
        use :func:`list_superseded_runs` to find them.
        """
        spark = bars.sparkSession
        run_id = uuid.uuid4().hex
        should_archive = col("date_time") < as_utc(boundary)
        versions_dir = Folder(spark, f"{folder}/published")
        run_path = f"{folder}/runs/{run_id}"
        version = (
            max(
                (
                    int(name.removesuffix(".json"))
                    for name in _list_version_files(versions_dir)
                ),
                default=0,
            )
            + 1
        )
        TableHistory(spark, table).registered_location()

        archive = CsvHistory.create(bars.where(should_archive), f"{run_path}/archive")
        staging = TableHistory.create(
            bars.where(~should_archive),
            f"{run_path}/live",
            make_staging_table_name(table),
        )
        try:
            require_same_bars(bars, cls(archive, staging).stored())
        finally:
            staging.unregister()
        versions_dir.create_text(
            f"{version:010d}.json", json.dumps({"run": run_id, "table": table})
        )
        return cls.open(spark, folder)

    def stored(self) -> DataFrame:
        archive_df = self.archive.stored()
        live_df = self.live.stored()
        return archive_df.withColumn("tier", lit("archive")).unionByName(
            live_df.withColumn("tier", lit("live"))
        )


def list_superseded_runs(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of superseded runs. They are safe to delete once no reader is using them."""
    versions_dir = Folder(spark, f"{folder}/published")
    runs_dir = Folder(spark, f"{folder}/runs")
    run_ids = (
        json.loads(versions_dir.read_text(name))["run"]
        for name in _list_version_files(versions_dir)[:-1]
    )
    return [runs_dir.child(run_id) for run_id in run_ids if runs_dir.has(run_id)]


def require_same_bars(expected: DataFrame, actual: DataFrame) -> None:
    """Raise :class:`HistoryMismatchError` with an example bar unless both inputs match, including duplicate counts.

    Months are reconciled by row count and a sum of 64-bit row hashes, which avoids shuffling the bars. Only a
    mismatched month is then compared row by row.
    """
    expected = expected.select(*EXACT_BARS.names)
    actual = conform(actual, expected.schema)
    combined = expected.withColumn("weight", lit(1)).union(
        actual.withColumn("weight", lit(-1))
    )
    combined = combined.withColumn("month", utc_month("date_time"))
    # xxhash64 skips nulls, so hash the null flags too to distinguish which values are missing.
    checksum = xxhash64(*EXACT_BARS.names, *map(isnull, ["symbol", *PRICES])).cast(
        "decimal(20)"
    ) * col("weight")
    monthly_diffs = combined.groupBy("month").agg(
        F.sum("weight").alias("bars"), F.sum(checksum).alias("checksum")
    )
    if (
        mismatch := monthly_diffs.where("bars != 0 OR checksum != 0")
        .orderBy("month")
        .first()
    ):
        month_df = combined.where(col("month").eqNullSafe(mismatch.month)).withColumn(
            "date_time", format_utc("date_time")
        )
        *bar, count_diff = (
            month_df.groupBy(*EXACT_BARS.names)
            .agg(F.sum("weight").alias("n"))
            .where("n != 0")
            .first()
        )
        reason = "was lost or changed" if count_diff > 0 else "was not in the input"
        raise HistoryMismatchError(
            f"the history read back differs in {mismatch.month}: the bar {bar} {reason}"
        )


def _list_version_files(versions_dir: Folder) -> list[str]:
    return sorted(name for name in versions_dir.names() if name.endswith(".json"))
