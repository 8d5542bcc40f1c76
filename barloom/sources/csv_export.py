"""CSV export of indicator history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_decode, url_encode
from pyspark.sql.types import StructType

from barloom.operators.tasks import shuffle_by
from barloom.settings import BAR_KEY, INDICATORS, SERIES_KEY
from barloom.sources.csv_tables import csv_reader, csv_writer, fill_null_symbols
from barloom.sources.schemas import INDICATOR_ROWS

_COLUMNS = [*BAR_KEY, "updated_at", *INDICATORS]


def write_export(
    indicators: DataFrame, export_dir: str, *, file_per_series: bool = False
) -> None:
    """Write indicator rows to ``<export_dir>/indicators.csv/``, overwriting any previous export.

    Each series is written to a single file, sorted by time, with nulls as empty fields. By default a file
    contains multiple series and each row starts with symbol and timeframe. ``file_per_series`` partitions by
    these columns instead, which is convenient for a few instruments but produces small files for a whole market.
    """
    df = indicators.select(*_COLUMNS)
    if file_per_series:
        df = df.withColumn("symbol", url_encode("symbol"))
    sorted_df = shuffle_by(df, *SERIES_KEY).sortWithinPartitions(*BAR_KEY)
    csv_writer(sorted_df).partitionBy(SERIES_KEY if file_per_series else []).csv(
        _export_path(export_dir), mode="overwrite"
    )


def read_export(
    spark: SparkSession, export_dir: str, *, file_per_series: bool = False
) -> DataFrame:
    """Read an export using its declared schema. Fails on a header mismatch or malformed row."""
    df = (
        csv_reader(spark)
        .schema(StructType([INDICATOR_ROWS[name] for name in _COLUMNS]))
        .csv(_export_path(export_dir))
    )
    if file_per_series:
        df = df.withColumn("symbol", url_decode("symbol"))
    return fill_null_symbols(df).select(*_COLUMNS)


def _export_path(export_dir: str) -> str:
    return f"{export_dir}/indicators.csv"
