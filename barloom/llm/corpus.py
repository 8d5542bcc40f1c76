"""Helpers for identifying and ordering documents and for materializing intermediate results."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from barloom.storage import stage

# Composite key that identifies a document and defines its sort order.
RANK_COLUMNS = ("id_rank", "text_rank")

_MAX_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def rank_columns() -> list[Column]:
    """Return the expressions for ``RANK_COLUMNS``, which are never null."""
    return [
        coalesce(doc_id(), lit(_MAX_RANK)).alias(RANK_COLUMNS[0]),
        xxhash64(text_or_empty()).alias(RANK_COLUMNS[1]),
    ]


def digest(content: Column) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, to shuffle in place of ``content``."""
    return unhex(substring(sha2(content, 256), 1, 32))


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns. It is evaluated once, as its filters are not pushed below a generator."""
    return inline(array(struct_col))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and let Spark clean up the upstream shuffle files.

    Downstream steps read the written table, so they tolerate executor loss, and a multi-step job only
    needs enough local disk for its largest step rather than for all steps combined.

    Shuffle cleanup is configured per session, not per write. If it is disabled, it is enabled for the duration of the
    write; a query that starts concurrently then also cleans up its shuffle files, which does not affect its result.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_SHUFFLE_CLEANUP_SETTING) != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(conf.set, _SHUFFLE_CLEANUP_SETTING, "false")
        return stage(rows, compression="zstd")
