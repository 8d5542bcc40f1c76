"""Approximate nearest neighbour search that avoids an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, row_number, sha1, to_json

from barloom.operators.series import Series
from barloom.storage import stage

# The pivots are sent to every task; with 16 dimensions, this limit amounts to 8 MB.
_MAX_PIVOTS = 65_536
_MAX_DISTANCES_PER_BATCH = 4_000_000
_PROBE_SCHEMA = (
    "symbol string, shape array<double>, shape_id string, copy int, cells array<long>"
)
_CANDIDATE_SCHEMA = "shape_id string, neighbour string, distance double"


def nearest_neighbours(
    shapes: DataFrame, k: int, probes: int = 24, min_cell: int = 64, sigmas: float = 1.8
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``symbol`` by its ``shape`` (an array of doubles).

    Randomly sampled shapes act as pivots that partition the space into Voronoi cells with similar row counts,
    regardless of density. Each shape first probes the cells of its ``probes`` nearest pivots to bound its search
    radius. It then probes every other cell whose boundary is close enough, with no limit on their number, so recall
    does not drop as the dataset grows. Identical shapes are queried once, and only as many duplicates are indexed as
    a result can hold. Returns ``symbol``, ``place``, ``neighbour`` and their exact Euclidean ``distance``.

    Args:
        sigmas: a neighbour at distance ``r`` is typically offset by ``r / sqrt(dimensions)`` along any one direction.
            Cells with a boundary within this many offsets are probed. At ``sqrt(dimensions)`` or more the search is exact.
    """
    num_candidates = k + 1
    by_distance = ["distance", "neighbour"]
    hashed_df = stage(
        shapes.select("symbol", "shape", sha1(to_json("shape")).alias("shape_id"))
    )
    points_df = _first(
        hashed_df, Series(["shape_id"], ["symbol"]), num_candidates, "copy"
    )

    num_shapes = hashed_df.count()
    num_cells = min(
        math.ceil(num_shapes / min_cell),
        math.ceil(4 * math.sqrt(num_shapes)),
        _MAX_PIVOTS,
    )
    pivots = (
        points_df.where(col("copy") == 1)
        .orderBy("shape_id")
        .limit(num_cells)
        .toArrow()["shape"]
        .combine_chunks()
    )
    # Every cell contains its own pivot, so probing this many cells always yields enough neighbours.
    probes = max(probes, num_candidates)

    assigned_df = stage(
        points_df.mapInArrow(
            lambda batches: _locate(batches, pivots, probes), _PROBE_SCHEMA
        )
    )
    nearest_df = _first(
        _search_probed_cells(assigned_df, num_candidates),
        Series(["shape_id"], by_distance),
        num_candidates,
        "place",
    ).drop("place")
    if len(pivots) > probes:
        nearest_df = stage(nearest_df)
        with_radius_df = assigned_df.join(
            nearest_df.groupBy("shape_id").agg(F.max("distance").alias("radius")),
            "shape_id",
        )
        expanded_df = with_radius_df.mapInArrow(
            lambda batches: _expand_probe_cells(batches, pivots, sigmas), _PROBE_SCHEMA
        )
        candidates_df = nearest_df.union(
            _search_probed_cells(expanded_df, num_candidates, searched=1)
        )
        nearest_df = _first(
            candidates_df, Series(["shape_id"], by_distance), num_candidates, "place"
        )
    neighbours_df = hashed_df.join(nearest_df, "shape_id").where(
        col("neighbour") != col("symbol")
    )
    ranked_df = _first(neighbours_df, Series(["symbol"], by_distance), k, "place")
    return ranked_df.select("symbol", "place", "neighbour", "distance")


def _first(df: DataFrame, series: Series, limit: int, rank_column: str) -> DataFrame:
    return df.withColumn(rank_column, row_number().over(series.ordered)).where(
        col(rank_column) <= limit
    )


def _locate(
    batches: Iterator[pa.RecordBatch], pivots: pa.Array, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _nearest_indices(_as_matrix(batch["shape"]), _as_matrix(pivots), probes)
        yield batch.append_column("cells", pa.array(list(cells)))


def _expand_probe_cells(
    batches: Iterator[pa.RecordBatch], pivots: pa.Array, sigmas: float
) -> Iterator[pa.RecordBatch]:
    """Replace ``cells`` with each point's own cell and the unprobed cells with a boundary within its probe radius."""
    centres = _as_matrix(pivots)
    chunk_size = max(1, _MAX_DISTANCES_PER_BATCH // len(pivots))
    for batch in batches:
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            probed, squared_distances = _as_matrix(chunk["cells"]), _squared_distances(
                _as_matrix(chunk["shape"]), centres
            )
            pivot_distances = np.sqrt(
                _squared_distances(centres[probed[:, 0]], centres).clip(0)
            )
            probe_radius = chunk["radius"].to_numpy()[:, None] * min(
                1, sigmas / math.sqrt(centres.shape[1])
            )
            is_near = (
                squared_distances - squared_distances.min(axis=1, keepdims=True)
                <= 2 * pivot_distances * probe_radius
            )
            np.put_along_axis(is_near, probed, False, axis=1)
            cells = [
                np.append(own_cell, near_mask.nonzero())
                for own_cell, near_mask in zip(probed[:, 0], is_near)
            ]
            yield chunk.select(["symbol", "shape", "shape_id", "copy"]).append_column(
                "cells", pa.array(cells)
            )


def _search_probed_cells(points_df: DataFrame, k: int, searched: int = 0) -> DataFrame:
    """Index each point in the first of its ``cells``, and query all but the first ``searched`` for neighbours."""
    probes_df = points_df.select("*", posexplode("cells").alias("probe", "cell")).drop(
        "cells"
    )
    role_flags = {
        "resides": col("probe") == 0,
        "asks": (col("copy") == 1) & (col("probe") >= searched),
    }
    by_cell = probes_df.withColumns(role_flags).where("resides OR asks").groupBy("cell")
    return by_cell.applyInArrow(lambda cell: _search_cell(cell, k), _CANDIDATE_SCHEMA)


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    shapes = _as_matrix(cell["shape"].combine_chunks())
    query_rows = np.flatnonzero(cell["asks"].to_numpy())
    candidate_rows = np.flatnonzero(cell["resides"].to_numpy())
    nearest = candidate_rows[
        _nearest_indices(shapes[query_rows], shapes[candidate_rows], k)
    ]
    query_idx = np.repeat(query_rows, nearest.shape[1])
    neighbour_idx = nearest.ravel()
    return pa.table(
        {
            "shape_id": cell["shape_id"].take(query_idx),
            "neighbour": cell["symbol"].take(neighbour_idx),
            "distance": np.linalg.norm(
                shapes[query_idx] - shapes[neighbour_idx], axis=1
            ),
        }
    )


def _squared_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ candidates.T
        + (candidates**2).sum(axis=1)
    )


def _nearest_indices(points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest ``candidates`` for each point, nearest first."""
    k = min(k, len(candidates))
    nearest = np.empty((len(points), k), dtype=np.int64)
    chunk_size = max(1, _MAX_DISTANCES_PER_BATCH // max(1, len(candidates)))
    for start in range(0, len(points) if k else 0, chunk_size):
        # Squared distance minus the point's own squared norm, which does not affect the ranking.
        scores = (candidates**2).sum(axis=1) - 2 * points[
            start : start + chunk_size
        ] @ candidates.T
        top_k = np.argpartition(scores, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(scores, top_k, axis=1).argsort(axis=1)
        nearest[start : start + chunk_size] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
