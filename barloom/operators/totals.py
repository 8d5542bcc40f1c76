"""Aggregates that support partial aggregation and merging."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate expression and the functions that merge its partial results. All of them ignore nulls.

    Attributes:
        aggregate: the aggregate expression over raw rows.
        merge: aggregates a column of partial results.
        combine: combines two partial results in the same row.
        ignores_copies: whether the result is unaffected by duplicate rows.
    """

    aggregate: Column
    merge: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool = False

    @classmethod
    def count(cls, condition: Column | None = None) -> MergeableAggregate:
        """Count all rows, or only those that match ``condition``."""
        return cls(
            F.count(lit(1) if condition is None else when(condition, 1)),
            F.sum,
            _null_safe_add,
        )

    @classmethod
    def count_of(cls, column: Column | str) -> MergeableAggregate:
        """Count the non-null values in ``column``."""
        return cls(F.count(column), F.sum, _null_safe_add)

    @classmethod
    def sum(cls, column: Column | str) -> MergeableAggregate:
        return cls(F.sum(column), F.sum, _null_safe_add)

    @classmethod
    def min(cls, column: Column | str) -> MergeableAggregate:
        return cls(F.min(column), F.min, least, ignores_copies=True)

    @classmethod
    def max(cls, column: Column | str) -> MergeableAggregate:
        return cls(F.max(column), F.max, greatest, ignores_copies=True)


def aggregate_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Group by ``keys`` and return one row per group, with a column for each aggregate."""
    return df.groupBy(*keys).agg(
        *[agg.aggregate.alias(name) for name, agg in aggregates.items()]
    )


def merge_partial_aggregates(
    partials: DataFrame,
    keys: Sequence[Column | str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Merge partial results from :func:`aggregate_by`, grouping by ``keys``."""
    return partials.groupBy(*keys).agg(
        *[agg.merge(name).alias(name) for name, agg in aggregates.items()]
    )


def merge_previous_aggregates(
    df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Combine the aggregates in ``df`` with those in ``previous_df`` for the same key, if any."""
    prefixed_df = previous_df.select(
        *keys, *[col(name).alias(f"_earlier_{name}") for name in aggregates]
    )
    combined = {
        name: agg.combine(col(name), col(f"_earlier_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        df.join(prefixed_df, list(keys), "left")
        .withColumns(combined)
        .select(*df.columns)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
