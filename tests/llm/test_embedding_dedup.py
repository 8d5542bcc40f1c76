from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.llm import balls, embedding_dedup, queries
from barloom.llm.components import components, find_local_roots
from barloom.llm.embedding_dedup import (
    SKETCH_BITS,
    HashTables,
    find_near_duplicate_vectors,
)
from barloom.llm.skew import deal_into_tiles
from tests.llm.corpora import (
    find_connected_components,
    ordered,
    make_df_with_colliding_columns,
)


def make_vectors_df(spark, rows):
    ids, vectors, labels = zip(*rows) if rows else ((), (), ())
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
        pa.array(labels, pa.int32()),
    ]
    return make_df_with_colliding_columns(
        spark, dict(zip(["vec_id", "embedding", "label"], columns))
    )


def brute_force_dedup(rows):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    edges = [
        (src, dst)
        for src in unit_vectors
        for dst in unit_vectors
        if src != dst
        and rows[src][2] == rows[dst][2]
        and len(unit_vectors[src]) == len(unit_vectors[dst])
        if unit_vectors[src] @ unit_vectors[dst] >= 0.93
    ]
    roots = find_connected_components(range(len(rows)), edges)
    for index, (vec_id, _, _) in enumerate(rows):
        member_ids = [
            row[0]
            for node, row in enumerate(rows)
            if roots[node] == roots[index] and row[0] is not None
        ]
        component_id = min(member_ids, default=None)
        yield vec_id, sum(
            src == index for src, _ in edges
        ), component_id, vec_id is not None and vec_id == component_id


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    centroid = rng.standard_normal(16)
    cluster = [(centroid + 0.25 * rng.standard_normal(16)).tolist() for _ in range(70)]
    arc = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in rng.permutation(18)]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([*cluster, *cluster[:3] * 5, *arc])
    ]
    rows += [
        (500, cluster[0], 1),
        (501, cluster[0], None),
        (502, cluster[0], None),
        *(
            (510 + i, vector, 0)
            for i, vector in enumerate([None, [], [0.0, 0.0], [1.0, None]] * 2)
        ),
        *(
            (520 + i, [1.0, value], 0)
            for i, value in enumerate([math.nan, math.inf, -math.inf] * 2)
        ),
        (530, [1e200, 1e200], 2),
        (531, [1e-200, 1e-200], 2),
        (540, [1.0, 2.0], 3),
        (540, [1.0, 2.0], 3),
        (None, [1.0, 2.1], 3),
        (None, [5.0], 3),
    ]
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), miss_rate=1e-7, block_rows=block_rows
    )
    assert ordered(result_df.collect()) == ordered(brute_force_dedup(rows))


def sample_cluster(rng, centroid, stddev, count):
    return centroid + stddev * rng.standard_normal((count, len(centroid)))


def assert_matches_brute_force(spark, matrix, block_rows):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    vectors_df = make_vectors_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    )
    actual = (
        find_near_duplicate_vectors(vectors_df, miss_rate=1e-7, block_rows=block_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    assert actual["n_links"].to_pylist() == (adjacency.sum(axis=1) - 1).tolist()
    assert (
        actual["component_id"].to_pylist()
        == find_local_roots(len(matrix), *adjacency.nonzero()).tolist()
    )


def test_overlapping_clusters_of_varying_density_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_centroid = rng.standard_normal(32)
    centroids = [
        base_centroid,
        *sample_cluster(rng, base_centroid, 0.4, 1),
        *sample_cluster(rng, base_centroid, 0.9, 2),
    ]
    clusters = [
        sample_cluster(rng, centroid, stddev, 100)
        for centroid in centroids
        for stddev in (0.05, 0.2, 0.3, 0.5)
    ]
    assert_matches_brute_force(spark, np.vstack(clusters), block_rows=50)


def test_dense_cluster_is_counted_without_pairwise_tiling(spark, monkeypatch):
    def record_tile_row_count(*args, **kwargs):
        tiles_df = deal_into_tiles(*args, **kwargs)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    rng = np.random.default_rng(2)
    tile_row_counts = []
    for module in (balls, embedding_dedup):
        monkeypatch.setattr(module, "deal_into_tiles", record_tile_row_count)
    random_vectors = rng.standard_normal((50, 64))
    assert_matches_brute_force(
        spark,
        np.vstack([sample_cluster(rng, random_vectors[0], 0.1, 3_000), random_vectors]),
        block_rows=128,
    )
    assert sum(tile_row_counts) < 2 * 3_000


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [1, 10**4, 10**7, 10**10])
def test_miss_rate_is_bounded_across_dataset_sizes(vectors):
    tables = HashTables.for_size(vectors, 0.93, 1e-4)
    flip_probability = math.acos(0.93) / math.pi
    exceeds_max_distance = (
        np.random.default_rng(0).binomial(SKETCH_BITS, flip_probability, 4_000_000)
        > tables.max_distance
    )
    assert (
        1 - (1 - flip_probability) ** tables.bits
    ) ** tables.count + exceeds_max_distance.mean() <= 1e-4
    assert vectors / 2**tables.bits <= 64


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    rng = random.Random(6)
    nodes = rng.sample(range(1000), 400)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[101], node) for node in nodes[102:200]),
        (nodes[0], nodes[0]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(100)]
    expected = find_connected_components(range(1000), edges)
    actual = components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    ).collect()
    assert ordered(actual) == ordered(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    ]
    assert ordered(
        queries.embedding_near_dedup(spark, corpus_dir).collect()
    ) == ordered(brute_force_dedup(rows))
