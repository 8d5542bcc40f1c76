"""Readers and writers for the CSV dialect shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from barloom.functions.times import format_utc

_CSV_OPTIONS = {
    "header": True,
    "nullValue": "",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # Preserve whitespace: symbols that differ only by padding are different instruments.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a header, UTC timestamps with microsecond precision, and nulls as empty fields."""
    timestamps = {
        field.name: format_utc(field.name)
        for field in df.schema
        if isinstance(field.dataType, TimestampType)
    }
    return df.withColumns(timestamps).write.options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails fast if a header or row does not match the schema.

    Quoted fields may contain line breaks, so files are not splittable. Timestamps without a zone are parsed as UTC.
    """
    return spark.read.options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        timeZone="UTC",
    )


def read_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with columns in any order and case. All files must have the same header.

    Column types come from ``schema``. Types are not inferred, so extra columns are read as strings.
    """
    column_types = {field.name: field.dataType for field in schema}
    csv_schema = csv_reader(spark).csv(path).schema
    fields = [
        StructField(field.name, column_types.get(field.name.lower(), field.dataType))
        for field in csv_schema
    ]
    return fill_null_symbols(csv_reader(spark).schema(StructType(fields)).csv(path))


def fill_null_symbols(df: DataFrame) -> DataFrame:
    """Restore empty-string symbols. Spark reads empty strings as null, but symbols are never null."""
    return df.fillna("", [name for name in df.columns if name.lower() == "symbol"])
