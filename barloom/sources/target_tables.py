"""Indicator tables, one per catalog target, in a folder or a database. Writes are atomic across all tables."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, sha1, to_json, when

from barloom.operators.series import repartition_for_compute
from barloom.settings import TARGET_KEY
from barloom.sources.catalog import read_in_batches
from barloom.sources.database import Database
from barloom.sources.database_tables import publish_to_listed_tables
from barloom.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from barloom.sources.schemas import TARGET_ROWS, conform
from barloom.storage import stage_union


class FolderTargets(KeyedTable):
    """Target tables stored as one Parquet partition each and committed through a single version file.

    A cycle produces only three rows per target, so it writes them to a few shared delta files, sorted by target.
    These are merged on read until :meth:`compact` rewrites them into the partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, f"{folder}/targets", TARGET_ROWS, [*TARGET_KEY, "date_time"]
        )

    def read_target(self, schema_name: str, target_table: str) -> DataFrame:
        """Read one target. Its partition path is built directly, which avoids listing the other partitions."""

        def filter_to_target(df: DataFrame) -> DataFrame:
            return df.where(
                (col("schema_name") == schema_name)
                & (col("target_table") == target_table)
            )

        (partition_value,) = (
            self._spark.range(1)
            .select(_folder_name(lit(schema_name), lit(target_table)))
            .first()
        )
        partition_path = f"{self._current.base}/table={partition_value}"
        return self._overlay(
            partition_path if self._data.has(partition_path) else None, filter_to_target
        )

    def _laid_out(self, df: DataFrame) -> DataFrameWriter:
        if TOMBSTONE_COLUMN in df.columns:
            return df.sortWithinPartitions(*self.key).write
        partitioned_df = repartition_for_compute(
            df.withColumn("table", _folder_name(*TARGET_KEY)), "table"
        )
        return partitioned_df.sortWithinPartitions(
            "table", "date_time"
        ).write.partitionBy("table")


@dataclass(frozen=True)
class DatabaseTargets:
    """The ``<schema_name>.<target_table>`` tables in ``listed`` (one row per table). Missing tables are created."""

    database: Database
    listed: DataFrame

    def start_from(self, df: DataFrame) -> None:
        """Insert rows for new bars, leaving existing rows unchanged."""
        publish_to_listed_tables(
            self.database, self.listed, df, TARGET_KEY, overwrite=False
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert new bars and update existing ones in a single transaction."""
        publish_to_listed_tables(self.database, self.listed, df, TARGET_KEY)

    def read(self) -> DataFrame:
        """Return the union of all target tables, staged in scratch space."""
        spark = self.database.spark
        table_dfs = read_in_batches(self.listed.select(*TARGET_KEY), self._read_one)
        return stage_union(
            spark, chain([spark.createDataFrame([], TARGET_ROWS)], table_dfs)
        )

    def _read_one(self, target: Row) -> DataFrame:
        table = ".".join(target)
        key_cols = {name: lit(target[name]) for name in TARGET_KEY}
        return conform(
            self.database.read(table, "date_time").withColumns(key_cols),
            TARGET_ROWS,
            table,
        )


TargetTables = FolderTargets | DatabaseTargets


def _folder_name(*key_cols: Column | str) -> Column:
    """Return ``<schema_name>.<target_table>``, or a hash of both parts if that name may be unsafe in a path."""
    name = concat_ws(".", *key_cols)
    return when(name.rlike(r"\A\w{1,100}\.\w{1,100}\z"), name).otherwise(
        sha1(to_json(array(*key_cols)))
    )
