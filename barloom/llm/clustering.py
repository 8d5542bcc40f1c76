"""Centroid clustering of embeddings in whole numbers, so that any cluster of machines gets the very same result.

The vectors are quantised and packed into bit planes once; a unit vector of 64 components then takes about 50 bytes.
Each round scans that table. Tasks find the nearest centroids by AND and popcount, and count the set bits of each
cluster. Only those counts are shuffled, so the vectors never move and a cluster may hold any share of them.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    expr,
    lit,
    sha2,
    try_add,
    try_sum,
    when,
)

from barloom.llm import bit_planes
from barloom.llm.corpus import materialize

_CLUSTER_STATS_SCHEMA = "cluster long, plane long, size long, bits array<long>"
_WORDS_PER_CHUNK = 2**18
_MAX_DISTANCE = 2**63 - 1


@dataclass(frozen=True)
class Quantizer:
    """Which vectors take part, and how a component ``x`` becomes the whole number ``floor(scale * x)``."""

    dimensions: int = 64
    scale: float = 64

    def __post_init__(self) -> None:
        if self.dimensions < 1 or not 0 < self.scale < math.inf:
            raise ValueError("dimensions and scale must be positive")

    def encode(self, vectors: DataFrame) -> DataFrame:
        """The ``vec_id`` and bit ``planes`` of each usable ``embedding``, as many planes as its own values need.

        A vector is left out if it is null, has another length, or has a component that is null or, once scaled, not
        finite. Null ids and repeated rows stay. Other columns are left out.
        """
        fitting = vectors.where(F.size("embedding") == self.dimensions)
        typed = fitting.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        return typed.toDF("vec_id", "embedding").mapInArrow(
            self._pack, "vec_id long, planes array<long>"
        )

    @property
    def words(self) -> int:
        return math.ceil(self.dimensions / bit_planes.WORD_BITS)

    def as_planes(self, stored: pa.Array) -> np.ndarray:
        """Stored vectors of equal depth as one array."""
        return (
            stored.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(stored), -1, self.words)
        )

    def total(self, counts: dict[int, np.ndarray]) -> np.ndarray:
        """The sum of some vectors, from the signed counts of each of their planes."""
        return sum(
            counted[: self.dimensions].astype(object) << plane
            for plane, counted in counts.items()
        )

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore"):
                values = np.floor(components * self.scale).reshape(-1, self.dimensions)
            usable = np.flatnonzero(np.isfinite(values).all(axis=1))
            depths = bit_planes.bit_depths(values[usable])
            for depth in np.unique(depths).tolist():
                rows = usable[depths == depth]
                words = (
                    bit_planes.pack_bit_planes(values[rows], depth)
                    .view(np.int64)
                    .ravel()
                )
                planes = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1, dtype=np.int32) * depth * self.words, words
                )
                yield pa.record_batch(
                    {"vec_id": batch["vec_id"].take(rows), "planes": planes}
                )


@dataclass(frozen=True)
class Centroids:
    """The ``components`` of each cluster's centre, on the ``grid``. They go to every task."""

    components: tuple[tuple[int, ...], ...]
    grid: Quantizer

    @classmethod
    def drawn_from(
        cls, encoded: DataFrame, grid: Quantizer, clusters: int, seed: int
    ) -> Centroids:
        """The vectors with the least SHA-256 of ``<seed>:<vec_id>``. Null ids come last, and planes break ties."""
        lot = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        drawn = (
            encoded.orderBy(lot.asc_nulls_last(), "planes")
            .limit(clusters)
            .toArrow()["planes"]
            .combine_chunks()
        )
        counts = (
            bit_planes.signed_bit_counts(grid.as_planes(drawn[row : row + 1]))
            for row in range(len(drawn))
        )
        return cls(
            tuple(tuple(grid.total(dict(enumerate(own)))) for own in counts), grid
        )

    def moved_to_means(self, encoded: DataFrame) -> Centroids:
        """After one round: each centroid at the mean of the vectors nearest to it, rounded down. Idle ones stay."""
        tallies = encoded.select("planes").mapInArrow(
            self._tally, _CLUSTER_STATS_SCHEMA
        )
        bits = array(
            *(
                expr(f"sum(bits[{component}])")
                for component in range(self.grid.dimensions)
            )
        )
        sizes, counts = {}, defaultdict(dict)
        for cluster, plane, size, counted in (
            tallies.groupBy("cluster", "plane").agg(F.sum("size"), bits).collect()
        ):
            sizes[cluster, plane], counts[cluster][plane] = size, np.array(counted)
        means = {
            cluster: tuple(self.grid.total(own) // sizes[cluster, 0])
            for cluster, own in counts.items()
        }
        return Centroids(
            tuple(
                means.get(cluster, old) for cluster, old in enumerate(self.components)
            ),
            self.grid,
        )

    def assign(self, encoded: DataFrame) -> DataFrame:
        """Each ``vec_id`` with its nearest ``cluster``, the first of several, and the squared ``distance`` to it.

        The choice is exact for values of any size; a distance that does not fit a long is given as null.
        """
        return encoded.mapInArrow(
            self._label, "vec_id long, cluster int, distance long"
        )

    def digests(self) -> list[str]:
        """For each centroid, the SHA-256 of its components in decimal, joined by commas."""
        return [
            hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()
            for centre in self.components
        ]

    def _nearest(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Portions of rows of equal depth, each with its planes and its distances to all centroids."""
        centres = None
        for batch in filter(len, batches):
            centres = self._planes() if centres is None else centres
            lengths = batch["planes"].value_lengths().to_numpy()
            step = max(1, _WORDS_PER_CHUNK // centres.size)
            for length in np.unique(lengths):
                alike = batch.filter(lengths == length)
                for rows in (
                    alike[start : start + step] for start in range(0, len(alike), step)
                ):
                    planes = self.grid.as_planes(rows["planes"])
                    yield rows, planes, bit_planes.squared_distances(planes, centres)

    def _planes(self) -> np.ndarray:
        values = np.array(self.components, object)
        return bit_planes.pack_bit_planes(
            values, max(values.max(), ~values.min()).bit_length() + 1
        )

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, bits = defaultdict(int), defaultdict(int)
        for _, planes, distances in self._nearest(batches):
            clusters = distances.argmin(axis=1)
            for cluster in np.unique(clusters).tolist():
                members = planes[clusters == cluster]
                for plane, counted in enumerate(bit_planes.signed_bit_counts(members)):
                    sizes[cluster, plane] += len(members)
                    bits[cluster, plane] += counted
        if sizes:
            rows = [(*cell, size, bits[cell]) for cell, size in sizes.items()]
            yield pa.record_batch(
                list(zip(*rows)), ["cluster", "plane", "size", "bits"]
            )

    def _label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, distances in self._nearest(batches):
            least = distances.min(axis=1)
            distance = pa.array(
                np.minimum(least, _MAX_DISTANCE).astype(np.int64),
                mask=least > _MAX_DISTANCE,
            )
            cluster = distances.argmin(axis=1).astype(np.int32)
            yield pa.record_batch(
                {"vec_id": rows["vec_id"], "cluster": cluster, "distance": distance}
            )


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    grid: Quantizer = Quantizer(),
) -> tuple[Centroids, DataFrame]:
    """Fit centroids to all usable vectors (see :meth:`Grid.encode`), and assign each vector to its nearest.

    Each row of the result has ``vec_id``, ``cluster``, the squared ``distance``, and that distance summed over its
    cluster and over all, as ``cluster_inertia`` and ``inertia``. Any of the three is null if it does not fit a long.

    Repeated rows count each time. With fewer vectors than ``clusters`` there are as many centroids as vectors, and
    with none the result is empty. Of equal centroids the first takes all vectors.
    """
    if clusters < 1 or rounds < 0:
        raise ValueError("clusters must be at least 1, and rounds at least 0")
    encoded = materialize(grid.encode(vectors))
    centroids = Centroids.drawn_from(encoded, grid, clusters, seed)
    for _ in range(rounds):
        centroids = centroids.moved_to_means(encoded)

    assigned = materialize(centroids.assign(encoded))
    inertias = dict(assigned.groupBy("cluster").agg(_strict_sum("distance")).collect())
    by_cluster = array(
        *(lit(inertias.get(cluster, 0)) for cluster in range(clusters))
    ).cast("array<long>")
    overall = aggregate(by_cluster, lit(0).cast("long"), try_add)
    return centroids, assigned.withColumns(
        {"cluster_inertia": by_cluster[col("cluster")], "inertia": overall}
    )


def _strict_sum(column: str) -> Column:
    return when(count(column) == count("*"), try_sum(column))
