"""Schemas for all input tables, and helpers that validate and cast sources against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from barloom.functions.numbers import finite_or_null
from barloom.settings import BAR_KEY, INDICATORS, PRICES, Timeframe

_TEXT = StringType()
_TIME = TimestampType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
EXACT_PRICE = DecimalType(18, 6)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BAR_KEY = {"symbol": _TEXT, "timeframe": _TEXT, "date_time": _TIME}
_INDICATOR_VALUE_FIELDS = {**dict.fromkeys(INDICATORS, _DOUBLE), "updated_at": _TIME}
_INDICATOR_ROW_FIELDS = {**_BAR_KEY, **_INDICATOR_VALUE_FIELDS}

BAR_KEY_COLUMNS = "symbol string, timeframe string, date_time timestamp"
TICKS = _table(seq=_LONG, symbol=_TEXT, ts=_TIME, price=_DOUBLE, received_at=_TIME)
EXACT_BARS = _table(**_BAR_KEY, **dict.fromkeys(PRICES, EXACT_PRICE))
REVISIONS = _table(
    revision=_LONG, **_BAR_KEY, **dict.fromkeys(PRICES, EXACT_PRICE), published_at=_TIME
)
CURRENT_BARS = _table(**_BAR_KEY, **dict.fromkeys(PRICES, _DOUBLE), revision=_LONG)
INDICATOR_ROWS = _table(**_INDICATOR_ROW_FIELDS)
INDICATOR_WRITES = _table(write_id=_LONG, **_INDICATOR_ROW_FIELDS)
TARGET_ROWS = _table(
    schema_name=_TEXT, target_table=_TEXT, date_time=_TIME, **_INDICATOR_VALUE_FIELDS
)
BAR_FILES = _table(file_id=_LONG, symbol=_TEXT, timeframe=_TEXT, content=_TEXT)
INSTRUMENTS = _table(
    symbol=_TEXT,
    asset_class=_TEXT,
    sector=_TEXT,
    market=_TEXT,
    time_zone=_TEXT,
    fx_symbol=_TEXT,
)
CATALOG = _table(
    symbol=_TEXT,
    timeframe=_TEXT,
    schema_name=_TEXT,
    source_table=_TEXT,
    target_table=_TEXT,
    bucket_width=_TEXT,
    bucket_column=_TEXT,
)
CLOSURES = _table(market=_TEXT, closed_on=DateType())
PROFILES = _table(
    profile=_TEXT,
    k_period=_INT,
    d_period=_INT,
    cci_short=_INT,
    cci_long=_INT,
    heal_buckets=_INT,
)


class SchemaError(ValueError):
    """Raised when a required column is missing from a source or appears more than once."""


def conform(
    source: DataFrame, schema: StructType, source_name: str = "the source"
) -> DataFrame:
    """Select the columns in ``schema`` and cast them to its types, matching names case-insensitively."""
    select_exprs = []
    for expected_field in schema:
        matches = [
            field
            for field in source.schema
            if field.name.lower() == expected_field.name
        ]
        if len(matches) != 1:
            raise SchemaError(
                f"{source_name} must have one column {expected_field.name!r}, but has {source.columns}"
            )
        select_exprs.append(
            f"{_build_cast_expr(matches[0], expected_field.dataType)} AS `{expected_field.name}`"
        )
    return source.selectExpr(*select_exprs)


def bar_table(timeframe: Timeframe) -> StructType:
    """Return the schema of the bar table for ``timeframe``."""
    return _table(
        **{
            "symbol": _TEXT,
            timeframe.bucket_column: _TIME,
            **dict.fromkeys(PRICES, EXACT_PRICE),
        }
    )


def conform_bars(
    source: DataFrame, source_name: str, *, exact: bool = False
) -> DataFrame:
    """Validate and cast bars that are already in long format. See :func:`normalize_bars`."""
    return _conform_with_prices(source, _BAR_KEY, PRICES, source_name, exact)


def normalize_bars(
    source: DataFrame,
    timeframe: Timeframe,
    symbol: str | None = None,
    *,
    exact: bool = False,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Convert a bar table from any reader to long format: symbol, timeframe, date_time and the price columns.

    Args:
        symbol: The instrument, for a single-instrument table with no symbol column.
        exact: Keep prices as decimals. Otherwise they are cast to doubles, with NaN and infinities set to null.
        keep_other_columns: Keep any extra columns, such as volume, and treat them as prices.
    """
    if symbol is not None:
        source = source.withColumn("symbol", lit(symbol))
    keys = {"symbol": _TEXT, timeframe.bucket_column: _TIME}
    extra_cols = [
        col
        for col in map(str.lower, source.columns)
        if keep_other_columns and col not in [*keys, *PRICES]
    ]
    bars = _conform_with_prices(
        source, keys, PRICES + extra_cols, timeframe.table, exact
    )
    long_df = bars.withColumns(
        {"timeframe": lit(timeframe.label), "date_time": F.col(timeframe.bucket_column)}
    )
    return long_df.select(*BAR_KEY, *PRICES, *extra_cols)


def _conform_with_prices(
    source: DataFrame,
    keys: dict[str, DataType],
    price_cols: list[str],
    source_name: str,
    exact: bool,
) -> DataFrame:
    bars = conform(
        source,
        _table(**keys, **dict.fromkeys(price_cols, EXACT_PRICE if exact else _DOUBLE)),
        source_name,
    )
    decimal_cols = {
        field.name.lower()
        for field in source.schema
        if isinstance(field.dataType, DecimalType)
    }
    finite_exprs = {
        col: finite_or_null(col)
        for col in price_cols
        if not exact and col not in decimal_cols
    }
    return bars.withColumns(finite_exprs) if finite_exprs else bars


def _build_cast_expr(field: StructField, target_type: DataType) -> str:
    if isinstance(field.dataType, TimestampNTZType) and target_type == _TIME:
        # Treat TIMESTAMP_NTZ as UTC; a plain cast would interpret it in the session time zone.
        return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{field.name}`))"
    return f"CAST(`{field.name}` AS {target_type.simpleString()})"
