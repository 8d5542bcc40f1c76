"""Report how well fingerprints separate edited texts from unrelated ones, to help choose a Hamming radius."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lead,
    length,
    lit,
    lower,
    lpad,
    rank,
    row_number,
    sequence,
    sha2,
    size,
    stack,
    struct,
    when,
)

from barloom.llm.corpus import (
    RANK_COLUMNS,
    doc_id,
    materialize,
    rank_columns,
    text_or_empty,
)
from barloom.llm.simhash import hamming_similarity, simhash, with_neighbours

_NEXT_RANK_COLUMNS = tuple(f"next_{name}" for name in RANK_COLUMNS)
_RANGES_PER_PARTITION = 16


def compare_fingerprints(paired_docs: DataFrame) -> DataFrame:
    """Return each document's hex ``fingerprint`` and its Hamming similarity to its edited version and next document.

    ``paired_docs`` is the output of :func:`with_next_document`, with the edited version of ``text`` in ``edited``.
    Duplicate rows are preserved. ``n_near`` and ``first_near`` come from ``with_neighbours``.
    """
    metadata = struct(
        "doc_id",
        "rows",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        *(
            col("next")[name].alias(next_name)
            for name, next_name in zip(RANK_COLUMNS, _NEXT_RANK_COLUMNS)
        ),
    )
    # Only the edited row carries the metadata; ``facts`` is null for the original.
    versions = stack(lit(2), metadata, col("edited"), lit(None), col("text")).alias(
        "facts", "text"
    )
    fingerprints = materialize(
        simhash(paired_docs.select(*RANK_COLUMNS, versions), [*RANK_COLUMNS, "facts"])
    )

    originals = fingerprints.where(col("facts").isNull()).select(
        *RANK_COLUMNS, "fingerprint"
    )
    joined = (
        fingerprints.where(col("facts").isNotNull())
        .select(
            *RANK_COLUMNS, "facts.*", col("fingerprint").alias("edited_fingerprint")
        )
        .join(originals, list(RANK_COLUMNS))
        .join(
            originals.toDF(*_NEXT_RANK_COLUMNS, "next_fingerprint"),
            list(_NEXT_RANK_COLUMNS),
        )
        .withColumn("rows", explode(sequence(lit(1), "rows")))
    )
    return with_neighbours(materialize(joined)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        *(
            lower(lpad(F.hex(name), 16, "0")).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        hamming_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
            "near_edited"
        ),
        hamming_similarity(col("fingerprint"), col("next_fingerprint")).alias(
            "near_next"
        ),
        "n_near",
        "first_near",
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return each distinct document with its ``rows`` count and the ``next`` one by descending rank, wrapping around.

    Documents are range-partitioned by id. The highest-ranked document of each range is replicated to the range above,
    where it follows the lowest-ranked one. The overall highest wraps around to the lowest range. Texts are shuffled
    once. Null text becomes an empty string, and if there is only one document, it is its own ``next``.
    """
    texts = docs.select(doc_id(), *rank_columns(), text_or_empty().alias("text"))
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bounds = sorted(
        set(
            texts.approxQuantile(
                RANK_COLUMNS[0],
                [i / n_ranges for i in range(1, n_ranges + 1)],
                0.25 / n_ranges,
            )
        )
    )
    bounds_below = F.filter(
        lit(np.array(bounds[:-1], float)), lambda bound: bound < col(RANK_COLUMNS[0])
    )
    with_range = texts.withColumn("range", size(bounds_below))
    max_ids = with_range.groupBy("range").agg(F.max(RANK_COLUMNS[0]).alias("top_id"))

    range_above = struct(
        ((col("range") + 1) % max(len(bounds), 1)).alias("range"),
        lit(True).alias("visiting"),
    )
    own_range = array(struct("range", lit(False).alias("visiting")))
    targets = when(
        col(RANK_COLUMNS[0]) == col("top_id"), array_append(own_range, range_above)
    ).otherwise(own_range)
    replicated = with_range.join(broadcast(max_ids), "range").select(
        *texts.columns, inline(targets)
    )

    window = Window.partitionBy("range").orderBy("visiting", *map(desc, RANK_COLUMNS))
    with_next = replicated.withColumns(
        {
            "next": lead(struct("visiting", *RANK_COLUMNS, "text")).over(window),
            "rows": (row_number().over(window) - rank().over(window) + 1),
        }
    )
    is_last_occurrence = col("next").dropFields("text") != struct(
        "visiting", *RANK_COLUMNS
    )
    return with_next.where(~col("visiting") & is_last_occurrence)
