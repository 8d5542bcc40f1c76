"""Exact similarity links within dense vector clusters, with most pairwise comparisons pruned.

A *ball* is a set of vectors with a centroid. Angular distance satisfies the triangle inequality, so if ``max_angle``
is the largest angle at which two vectors are linked:

- members within ``max_angle / 2`` of the centroid (the *core*) are all linked to each other and only need counting;
- a vector further from the centroid than the ball's radius plus ``max_angle`` cannot be linked to any member.

Only non-core members and nearby non-members are compared against the ball, in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from barloom.llm.batches import group_slices, rebatch_by_group
from barloom.llm.corpus import materialize
from barloom.llm.skew import (
    TILE_KEYS,
    deal_into_tiles,
    sample_groups,
    with_group_totals,
)
from barloom.llm.vector_tiles import (
    LINKS_SCHEMA,
    to_scaled_matrix,
    group_by_dimension,
    link_tile,
    tile_pair_mask,
)
from barloom.operators.joins import lookup_join

# In radians. Far larger than any rounding error, so pruning always agrees with a direct comparison.
_MARGIN = 1e-6
_CENTRE_SAMPLE = 128
_TILE = ("ball", *TILE_KEYS)


def compute_ball_centroids(members: DataFrame, min_members: int) -> DataFrame:
    """Estimate the ``centre`` of each ``ball`` with at least ``min_members`` as the mean direction of a sample.

    The choice of centroid does not affect which links are found.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        unit_vectors = _normalize_vectors(sample["vector"].combine_chunks())
        vector_sum = unit_vectors.sum(axis=0)
        centroid = pa.table(
            {
                "ball": sample["ball"][:1],
                "centre": [vector_sum if vector_sum.any() else unit_vectors[0]],
            }
        )
        return centroid[: int(sample["count"].to_numpy().sum() >= min_members)]

    sample_df = sample_groups(members, "ball", "node", "vector", _CENTRE_SAMPLE)
    return sample_df.groupBy("ball").applyInArrow(
        compute_centroid, "ball long, centre array<double>"
    )


def link_within_balls(
    candidates: DataFrame, centres: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return links (``LINKS_SCHEMA``) among each ball's candidates, for pairs where at least one ``is_member``."""
    max_angle = math.acos(threshold)
    angle = col("angle")
    is_member = col("is_member")
    joined_df = lookup_join(candidates, centres, "ball", "node")
    angles_df = joined_df.withColumn(
        "angle", arrow_udf(_compute_angles, "double")("vector", "centre")
    ).drop("centre")
    in_core = is_member & (angle <= max_angle / 2 - _MARGIN)
    aggregations = {
        "radius": F.max(when(is_member, angle)),
        "core_copies": F.sum(when(in_core, col("copies"))),
        "root": F.min(when(in_core, col("node"))),
    }
    stats_df = with_group_totals(materialize(angles_df), ["ball"], "node", aggregations)
    nearby_df = materialize(
        stats_df.where(angle <= col("radius") + max_angle + _MARGIN).withColumn(
            "in_core", in_core
        )
    )

    core_links_df = nearby_df.where("in_core").select(
        "node", "root", (col("core_copies") - col("copies")).alias("links")
    )
    tile_input_df = nearby_df.select(
        "ball", "node", "copies", "vector", "is_member", "in_core"
    )
    tiles_df = deal_into_tiles(
        tile_input_df, ["ball"], "node", block_rows, settled=col("in_core")
    )
    sorted_df = tiles_df.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return core_links_df.union(
        sorted_df.mapInArrow(partial(_link_tiles, threshold=threshold), LINKS_SCHEMA)
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE):
        for tile in (batch[rows] for rows in group_slices(batch, _TILE)):
            is_member = tile["is_member"].to_numpy(zero_copy_only=False)
            pair_mask = tile_pair_mask(
                *(tile[name].to_numpy() for name in ("block", *TILE_KEYS))
            )
            yield link_tile(
                tile, pair_mask & (is_member[:, None] | is_member), threshold
            )


def _compute_angles(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    cosines = np.empty(len(vectors))
    for rows in group_by_dimension(vectors):
        cosines[rows] = (
            _normalize_vectors(vectors.take(rows))
            * _normalize_vectors(centres.take(rows))
        ).sum(axis=1)
    return pa.array(np.arccos(cosines.clip(-1, 1)))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
