"""Long-format bar history, stored as partitioned CSV files or a catalog table.

Both are partitioned by timeframe and UTC month. This avoids the small files that partitioning by symbol would
produce, and enables partition pruning for time range reads.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barloom.functions.times import as_utc, is_within, utc_month
from barloom.settings import TIMEFRAMES, Timeframe
from barloom.sources.csv_tables import csv_reader, csv_writer, fill_null_symbols
from barloom.sources.schemas import EXACT_BARS, conform, conform_bars
from barloom.storage import Folder

_MONTH = "month"
_PARTITION_COLUMNS = ["timeframe", _MONTH]
_STORAGE_SCHEMA = StructType(list(EXACT_BARS)).add(_MONTH, "date")
# Table property that identifies tables registered by this module and records their data location.
_LOCATION_PROPERTY = "barloom.location"


class BarHistory(ABC):
    """A bar source that jobs can use instead of the bar tables in a data directory."""

    def bars(
        self,
        *timeframes: Timeframe,
        exact: bool = False,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return raw bars in ``[since, until)`` for the given timeframes (6-hour and daily by default).

        Args:
            exact: return prices as decimals instead of doubles.
        """
        df = self.stored()
        if (_MONTH, "date") in df.dtypes:
            # Spark cannot derive the month partitions from a timestamp filter, so filter on them to enable pruning.
            if since:
                df = df.where(col(_MONTH) >= utc_month(lit(as_utc(since))))
            if until:
                df = df.where(
                    col(_MONTH)
                    <= utc_month(lit(as_utc(until) - timedelta(microseconds=1)))
                )
        in_timeframes = col("timeframe").isin(
            [timeframe.label for timeframe in timeframes or TIMEFRAMES]
        )
        return conform_bars(df, str(self), exact=exact).where(
            in_timeframes & is_within("date_time", since, until)
        )

    @abstractmethod
    def stored(self) -> DataFrame:
        """Return all rows and columns as stored."""


@dataclass(frozen=True)
class CsvHistory(BarHistory):
    """CSV files partitioned as ``<path>/timeframe=<label>/month=<first day>/``, also readable outside Spark.

    Each file has the header ``symbol,date_time,open,high,low,close``. Reads fail on a header mismatch or malformed row.
    """

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    @classmethod
    def create(cls, bars: DataFrame, path: str) -> CsvHistory:
        """Write bars to a new directory. Large partitions are split across multiple tasks and files."""
        sorted_bars = _partition_by_month(bars).sortWithinPartitions(
            *_PARTITION_COLUMNS, "symbol", "date_time"
        )
        csv_writer(sorted_bars).partitionBy(_PARTITION_COLUMNS).csv(path)
        return cls(bars.sparkSession, path)

    def stored(self) -> DataFrame:
        return fill_null_symbols(
            csv_reader(self.spark).schema(_STORAGE_SCHEMA).csv(self.path)
        )


@dataclass(frozen=True)
class TableHistory(BarHistory):
    """A Spark catalog table or view with ``symbol``, ``timeframe``, ``date_time`` and OHLC columns.

    If a ``month`` date column is present, it must contain the first day of each bar's UTC month.
    """

    spark: SparkSession
    name: str

    def __str__(self) -> str:
        return self.name

    @classmethod
    def create(cls, bars: DataFrame, path: str, name: str) -> TableHistory:
        """Write bars to a new directory as Parquet, sorted by time, and :meth:`register` the table."""
        _partition_by_month(bars).sortWithinPartitions(
            *_PARTITION_COLUMNS, "date_time"
        ).write.partitionBy(_PARTITION_COLUMNS).parquet(path)
        return cls.register(bars.sparkSession, path, name)

    @classmethod
    def register(cls, spark: SparkSession, path: str, name: str) -> TableHistory:
        """Register the bars at ``path`` as table ``name``, replacing any previous registration.

        The table is external, so dropping it never deletes files. Fails if ``name`` is a table not created by barloom.
        """
        table = cls(spark, name)
        location = Folder(spark, path).address
        if table.registered_location() != location:
            staging_table = make_staging_table_name(name)
            spark.sql(
                f"""CREATE TABLE IDENTIFIER(:draft) ({_STORAGE_SCHEMA.toDDL()}) USING parquet
                PARTITIONED BY ({", ".join(_PARTITION_COLUMNS)}) LOCATION :location
                TBLPROPERTIES ('{_LOCATION_PROPERTY}' = :location)""",
                {"draft": staging_table, "location": location},
            )
            spark.catalog.recoverPartitions(staging_table)
            table.unregister()
            spark.sql(
                "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:name)",
                {"draft": staging_table, "name": name},
            )
        return table

    def unregister(self) -> None:
        """Drop a table created by :meth:`register`, keeping its data files."""
        if self.registered_location():
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": self.name})

    def stored(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def registered_location(self) -> str | None:
        """Return the table's location, or ``None`` if it does not exist. Raise if not created by :meth:`register`."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(
            self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
            ).collect()
        )
        if _LOCATION_PROPERTY not in properties:
            raise ValueError(
                f"the name {self.name} belongs to a table that was not made here; choose another"
            )
        return properties[_LOCATION_PROPERTY]


def make_staging_table_name(name: str) -> str:
    """Generate a unique name in the same database for staging a table before it is published to readers."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _partition_by_month(bars: DataFrame) -> DataFrame:
    return (
        conform(bars, EXACT_BARS)
        .withColumn(_MONTH, utc_month("date_time"))
        .hint("rebalance", *_PARTITION_COLUMNS)
    )
