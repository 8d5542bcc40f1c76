"""Near-duplicate detection for embeddings using random-hyperplane locality-sensitive hashing (LSH).

A vector's hash key consists of the signs of its random projections, so similar vectors are more likely to collide.
Vectors that share a bucket in any of several tables are compared in tiles of bounded size, first using only a short
sketch of additional sign bits. Full vectors are fetched only for candidates with similar sketches, which are then
verified by exact cosine similarity. Each tile emits link counts and a spanning forest rather than all of its pairs.

A dense cluster would create a hot bucket in every table. Its vectors are therefore removed from the tables and grouped
into a ball, where most pairs are resolved from their angles to the centroid (``barloom.llm.balls``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    xxhash64,
)

from barloom.llm.balls import compute_ball_centroids, link_within_balls
from barloom.llm.batches import group_slices, rebatch_by_group
from barloom.llm.components import components
from barloom.llm.corpus import digest, expand_struct, materialize
from barloom.llm.skew import (
    TILE_KEYS,
    deal_into_tiles,
    salted_lookup,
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

SKETCH_BITS = 256

_BUCKET = ("space", "table", "key")
_TILE = (*_BUCKET, *TILE_KEYS)
_STRANGERS_PER_BUCKET = 64
_MIN_BITS = 8
_MIN_BALL = 128


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: ``count`` tables with ``bits``-bit keys, plus a sketch of ``SKETCH_BITS`` additional sign bits.

    Two vectors are a candidate pair if they share a key and their sketches differ in at most ``max_distance`` bits.
    """

    bits: int
    count: int
    max_distance: int
    seed: int

    @classmethod
    def for_size(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> HashTables:
        """Size the keys to keep buckets small, then split ``miss_rate`` evenly between the tables and sketch filter."""
        bits = max(_MIN_BITS, math.ceil(math.log2(n_vectors / _STRANGERS_PER_BUCKET)))
        flip_prob = math.acos(threshold) / math.pi
        n_tables = math.ceil(
            math.log(miss_rate / 2) / math.log1p(-((1 - flip_prob) ** bits))
        )
        n_flips = np.arange(SKETCH_BITS)
        log_ratios = np.log(
            (SKETCH_BITS - n_flips) / (n_flips + 1) * flip_prob / (1 - flip_prob)
        )
        binomial_pmf = np.exp(
            SKETCH_BITS * math.log1p(-flip_prob) + np.append(0, log_ratios.cumsum())
        )
        return cls(
            bits,
            n_tables,
            int(binomial_pmf.cumsum().searchsorted(1 - miss_rate / 2)),
            seed,
        )

    def hash(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's ``sketch`` and ``keys`` as arrays of longs."""
        sketches, keys = (
            np.empty((len(vectors), width), np.int64)
            for width in (SKETCH_BITS // 64, self.count)
        )
        for rows in group_by_dimension(vectors):
            matrix = to_scaled_matrix(vectors.take(rows))
            dim = matrix.shape[1]
            n_hyperplanes = SKETCH_BITS + self.count * self.bits
            signs = (
                matrix
                @ np.random.default_rng([self.seed, dim]).standard_normal(
                    (dim, n_hyperplanes)
                )
                > 0
            )
            sketches[rows] = np.packbits(signs[:, :SKETCH_BITS], axis=1).view(np.int64)
            keys[rows] = signs[:, SKETCH_BITS:].reshape(
                len(rows), self.count, self.bits
            ) @ 2 ** np.arange(self.bits)
        list_arrays = [
            pa.array(list(values), pa.list_(pa.int64())) for values in (sketches, keys)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["sketch", "keys"])

    def are_alike(self, sketch: Column, other: Column) -> Column:
        word_distances = (
            bit_count(sketch[word].bitwiseXOR(other[word]))
            for word in range(SKETCH_BITS // 64)
        )
        return sum(word_distances) <= self.max_distance

    def candidates(self, tiles: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and candidate pair mask of each tile that has candidates."""
        sketches = (
            tiles["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tiles), -1)
        )
        tile_columns = [tiles[name].to_numpy() for name in ("block", *TILE_KEYS)]
        for rows in group_slices(tiles, _TILE):
            distances = sum(
                np.bitwise_count(word[:, None] ^ word).astype(np.int16)
                for word in sketches[rows].T
            )
            is_candidate = (distances <= self.max_distance) & tile_pair_mask(
                *(column[rows] for column in tile_columns)
            )
            if is_candidate.any():
                yield rows, is_candidate


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity (float64) of at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions never link. Duplicate rows link to each other and get the same result.
    A row with a null id links normally, but never supplies a component id and is never kept. Other columns are dropped.

    Args:
        miss_rate: false negative rate for pairs exactly at the threshold; it is far lower for more similar pairs.
            It holds at any input size, because larger inputs get longer keys and correspondingly more tables.
        block_rows: approximate number of vectors on each side of a tile. Does not affect the result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    rows = materialize(_add_node_keys(vectors))
    distinct_vectors = materialize(
        rows.where("usable")
        .groupBy("node", "space")
        .agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    max_space_size = (
        distinct_vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    )
    tables = HashTables.for_size(max_space_size, threshold, miss_rate, seed)
    links = materialize(_compare(distinct_vectors, tables, threshold, block_rows))

    roots = components(links.select("node", "root").where(col("node") != col("root")))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = materialize(
        distinct_vectors.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "node",
            "least_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    node_components = with_group_totals(
        nodes, ["root"], "node", {"component_id": F.min("least_id")}
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_lookup(
        rows.select("vec_id", "node"), node_components, ["node"], "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _add_node_keys(vectors: DataFrame) -> DataFrame:
    """Add ``node``, shared by exact duplicates, and ``space``, the blocking key derived from label and dimension."""
    vector = col("embedding")
    finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    usable = coalesce(
        col("label").isNotNull() & finite & exists(vector, lambda value: value != 0),
        lit(False),
    )
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        digest(to_json(struct("label", "embedding"))).alias("node"),
        xxhash64("label", size(vector)).alias("space"),
        vector.alias("vector"),
        usable.alias("usable"),
    )


def _compare(
    distinct_vectors: DataFrame, tables: HashTables, threshold: float, block_rows: int
) -> DataFrame:
    """Return the links of all nodes as ``LINKS_SCHEMA`` rows, counting each linked pair once."""
    hashes = arrow_udf(
        lambda vectors: tables.hash(vectors), "sketch array<long>, keys array<long>"
    )("vector")
    nodes = materialize(
        distinct_vectors.select(
            "space", "node", "copies", "vector", expand_struct(hashes)
        )
    )
    members, centroids = _build_balls(nodes, tables, min(_MIN_BALL, block_rows))
    if centroids.isEmpty():
        return _link_in_tables(nodes, tables, threshold, block_rows)
    nodes = materialize(
        nodes.join(
            lookup_join(members, centroids.select("ball"), "ball", "node", "inner"),
            "node",
            "left",
        )
    )
    table_links = _link_in_tables(
        nodes.where(isnull("ball")), tables, threshold, block_rows
    )
    return table_links.union(
        link_within_balls(_get_ball_candidates(nodes), centroids, threshold, block_rows)
    )


def _explode_hash_keys(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("space", *columns, posexplode("keys").alias("table", "key"))


def _assign_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return _explode_hash_keys(nodes, *columns).select(
        *columns, struct(*_BUCKET).alias("bucket")
    )


def _build_balls(
    nodes: DataFrame, tables: HashTables, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``ball`` of each ``node`` similar to a hot bucket's minimum node, and the centroids of large balls.

    Nearly every vector in a cluster shares a bucket with the cluster's minimum node, so it is assigned the same ball.
    """
    sizes = _explode_hash_keys(nodes).groupBy(*_BUCKET).count()
    hot_buckets = materialize(
        sizes.where(col("count") >= 2 * min_size).select(
            struct(*_BUCKET).alias("bucket")
        )
    )
    hot_entries = materialize(
        lookup_join(
            _assign_buckets(nodes, "node", "sketch"),
            hot_buckets,
            "bucket",
            "node",
            "inner",
        )
    )
    with_leader = with_group_totals(
        hot_entries, ["bucket"], "node", {"leader": F.min(struct("node", "sketch"))}
    )
    matches_by_node = with_leader.where(
        tables.are_alike(col("sketch"), col("leader.sketch"))
    ).groupBy("node")
    members = materialize(
        matches_by_node.agg(xxhash64(F.min("leader.node")).alias("ball"))
    )
    return members, materialize(
        compute_ball_centroids(members.join(nodes, "node"), min_size)
    )


def _get_ball_candidates(nodes: DataFrame) -> DataFrame:
    """Return each ball's members and the nodes that share a bucket with any of them.

    Pairs that span two balls are compared in the ball with the larger id.
    """
    entries = _assign_buckets(nodes.withColumnRenamed("ball", "home"), "node", "home")
    bucket_balls = materialize(
        entries.where(isnotnull("home"))
        .groupBy("bucket")
        .agg(collect_set("home").alias("hosts"))
    )
    candidates = lookup_join(entries, bucket_balls, "bucket", "node", "inner").select(
        "node", "home", explode("hosts").alias("ball")
    )
    candidates = candidates.where(
        isnull("home") | (col("home") <= col("ball"))
    ).distinct()
    candidates = candidates.select(
        "ball", "node", col("home").eqNullSafe(col("ball")).alias("is_member")
    )
    return candidates.join(nodes.select("node", "copies", "vector"), "node")


def _link_in_tables(
    nodes: DataFrame, tables: HashTables, threshold: float, block_rows: int
) -> DataFrame:
    tiles = _partition_by_tile(
        deal_into_tiles(
            _explode_hash_keys(nodes, "node", "sketch"), _BUCKET, "node", block_rows
        )
    )
    candidates = tiles.mapInArrow(
        partial(_filter_candidates, tables=tables), tiles.schema
    )
    with_vectors = _partition_by_tile(
        candidates.join(nodes.select("node", "copies", "vector", "keys"), "node")
    )
    return with_vectors.mapInArrow(
        partial(_link_tiles, tables=tables, threshold=threshold), LINKS_SCHEMA
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE).sortWithinPartitions(*_TILE)


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], tables: HashTables
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE):
        has_candidate = np.zeros(len(batch), bool)
        for rows, is_candidate in tables.candidates(batch):
            has_candidate[rows] = is_candidate.any(axis=1)
        yield batch.filter(has_candidate)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], tables: HashTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs, counting a pair only in the first table where its keys collide."""
    for batch in rebatch_by_group(batches, _TILE):
        keys = batch["keys"].flatten().to_numpy().reshape(len(batch), -1)
        link_batches = []
        for rows, is_candidate in tables.candidates(batch):
            for earlier_keys in keys[rows].T[: batch["table"][rows.start].as_py()]:
                is_candidate &= earlier_keys[:, None] != earlier_keys
            if is_candidate.any():
                link_batches.append(link_tile(batch[rows], is_candidate, threshold))
        if link_batches:
            yield pa.concat_batches(link_batches)
