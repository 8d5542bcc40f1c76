"""Access to job input tables in the Spark catalog, Parquet or CSV."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.times import is_within
from barloom.operators.bars import union_series
from barloom.settings import TIMEFRAMES, Timeframe
from barloom.sources import schemas
from barloom.sources.bar_history import BarHistory
from barloom.sources.csv_tables import read_by_header
from barloom.storage import Folder


@dataclass(frozen=True)
class MarketData:
    """Reader for job input tables. Each table is resolved in this order:

    1. the Spark catalog table ``<namespace>.<table>``;
    2. the Parquet file or directory ``<folder>/<table>.parquet``;
    3. the CSV file or directory ``<folder>/<table>.csv``, with headers.

    Each table is validated against its declared schema on read, so a missing column fails the job
    immediately instead of producing nulls.

    Attributes:
        history: a single bar source for all timeframes, used instead of the per-timeframe tables.
    """

    spark: SparkSession
    folder: str | None = None
    namespace: str | None = None
    history: BarHistory | None = None

    def bars(
        self,
        *timeframes: Timeframe,
        exact: bool = False,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return raw, long-format bars in ``[since, until)`` for the given timeframes (6-hour and daily by default)."""
        if self.history:
            return self.history.bars(*timeframes, exact=exact, since=since, until=until)
        bars = union_series(
            schemas.normalize_bars(self.bar_table(tf), tf, exact=exact)
            for tf in timeframes or TIMEFRAMES
        )
        return (
            bars.where(is_within("date_time", since, until)) if since or until else bars
        )

    def bar_table(self, timeframe: Timeframe) -> DataFrame:
        """Read all rows and columns of a timeframe's source table."""
        return self.scan(timeframe.table, schemas.bar_table(timeframe))

    def ticks(self) -> DataFrame:
        """Read the raw quote feed, including duplicates and invalid prices."""
        return self._read("price_ticks", schemas.TICKS)

    def revisions(self) -> DataFrame:
        """Read bar revisions, which are numbered in creation order."""
        return self._read("bar_revisions", schemas.REVISIONS)

    def stored_indicators(self) -> DataFrame:
        """Read the initial snapshot of the indicator table, from before any job ran."""
        return self._read("stored_indicators", schemas.INDICATOR_ROWS)

    def indicator_writes(self) -> DataFrame:
        """Read the sequenced writes targeting the indicator table."""
        return self._read("indicator_writes", schemas.INDICATOR_WRITES)

    def bar_files(self) -> DataFrame:
        """Read incoming bar CSV files, one file per row."""
        return self._read("bar_files", schemas.BAR_FILES)

    def instruments(self) -> DataFrame:
        return self._read("instruments", schemas.INSTRUMENTS)

    def catalog(self) -> DataFrame:
        """Read the manually maintained catalog of series to refresh. May contain duplicate series."""
        return self._read("series_catalog", schemas.CATALOG)

    def closures(self) -> DataFrame:
        """Read each market's non-trading UTC dates. May contain duplicate dates."""
        return self._read("market_closures", schemas.CLOSURES)

    def profiles(self) -> DataFrame:
        """Read named sets of indicator periods. May contain invalid profiles."""
        return self._read("indicator_settings", schemas.PROFILES)

    def scan(self, table: str, schema: StructType = StructType()) -> DataFrame:
        """Read all rows and columns of a table as stored. CSV is untyped, so its column types come from ``schema``."""
        if not (reader := self._reader_of(table)):
            locations = (
                " or ".join(filter(None, [self.namespace, self.folder]))
                or "any place that was given"
            )
            raise FileNotFoundError(f"the table {table!r} is not in {locations}")
        return reader(schema)

    def has(self, table: str) -> bool:
        return self._reader_of(table) is not None

    def path(self, table: str) -> str:
        """Return the table's Parquet path in the data directory."""
        return f"{self.folder}/{table}.parquet"

    def _reader_of(self, table: str) -> Callable[[StructType], DataFrame] | None:
        if self.namespace and self.spark.catalog.tableExists(
            f"{self.namespace}.{table}"
        ):
            return lambda _: self.spark.read.table(f"{self.namespace}.{table}")
        data_dir = self.folder and Folder(self.spark, self.folder)
        if data_dir and data_dir.has(f"{table}.parquet"):
            return lambda _: self.spark.read.parquet(self.path(table))
        if data_dir and data_dir.has(f"{table}.csv"):
            return lambda schema: read_by_header(
                self.spark, data_dir.child(f"{table}.csv"), schema
            )
        return None

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return schemas.conform(self.scan(table, schema), schema, table)
