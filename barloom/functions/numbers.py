"""Helpers for missing and invalid numbers. NaN and infinities are normalized to null, the only missing value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_valid_price(price: Column | str) -> Column:
    """Check whether a price is finite and positive, in a form that supports Parquet predicate pushdown."""
    price = as_column(price)
    return price.isNotNull() & (price > 0) & (price < math.inf)


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for any 64-bit value."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)
