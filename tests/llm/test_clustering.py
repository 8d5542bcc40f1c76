"""Tests for centroid clustering against a pure-Python reference that uses exact integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import bit_planes, queries
from barloom.llm.clustering import Quantizer, cluster_vectors
from tests.llm.corpora import ordered, make_df_with_colliding_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def reference_clustering(rows, clusters=16, iterations=3, dimensions=64):
    valid_rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_sorted_rows = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"))
    )
    centroids = [vector for _, vector in hash_sorted_rows[:clusters]]

    def assign_clusters():
        return [
            min(
                (squared_distance(vector, centroid), n)
                for n, centroid in enumerate(centroids)
            )
            for _, vector in valid_rows
        ]

    for _ in range(iterations):
        assignments = assign_clusters()
        for cluster in {cluster for _, cluster in assignments}:
            members = [
                vector
                for (_, vector), (_, label) in zip(valid_rows, assignments)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = assign_clusters()
    inertias = [
        sum(distance for distance, label in assignments if label == cluster)
        for cluster in range(len(centroids))
    ]
    return [
        (
            vec_id,
            cluster,
            *(
                value if value < 2**63 else None
                for value in (distance, inertias[cluster], sum(inertias))
            ),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for (vec_id, _), (distance, cluster) in zip(valid_rows, assignments)
    ]


def run_clustering(spark, rows, **options):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    centroids, assignments_df = cluster_vectors(
        make_df_with_colliding_columns(spark, columns), **options
    )
    return ordered(
        (*row, centroids.digests()[row.cluster]) for row in assignments_df.collect()
    )


def random_rows(count, dimensions=64, seed=0):
    rng = random.Random(seed)
    return [
        (vec_id, [rng.gauss(0, 0.2) for _ in range(dimensions)])
        for vec_id in range(count)
    ]


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 130), st.sampled_from([1, 7, 27, 28, 29, 63, 90]), st.randoms())
def test_popcount_distances_are_exact_at_any_bit_depth(dimensions, depth, rng):
    limits = -(2 ** (depth - 1)), 2 ** (depth - 1) - 1
    vectors = [[limit] * dimensions for limit in limits] + [
        [rng.randint(*limits) for _ in range(dimensions)]
    ]
    low_depth_vectors = [[rng.randint(-4, 3) for _ in range(dimensions)]]
    planes = bit_planes.pack_bit_planes(np.array(vectors, object), depth)
    for right_vectors, right_planes in (
        (vectors, planes),
        (low_depth_vectors, bit_planes.pack_bit_planes(np.array(low_depth_vectors), 3)),
    ):
        expected = [
            [squared_distance(left, right) for right in right_vectors]
            for left in vectors
        ]
        assert bit_planes.squared_distances(planes, right_planes).tolist() == expected


def test_bit_depth_is_minimal_for_each_vector():
    vectors = np.array([[0, -1], [1, 0], [63, -64], [64, 0], [0, -65], [2.0**70, 0]])
    assert bit_planes.bit_depths(vectors).tolist() == [1, 2, 7, 8, 8, 72]


def test_query_matches_reference_implementation(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    result_df = queries.centroid_clustering(spark, corpus_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,centroid_sha256:string>"
    )
    expected = reference_clustering(
        list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    )
    assert ordered(result_df.collect()) == ordered(expected)


def test_drops_invalid_vectors_and_preserves_ties_and_duplicates(spark):
    rows = random_rows(40)
    rows += [(100 + i, rows[0][1]) for i in range(40)] + rows[:3]
    rows += [
        (None, rows[5][1]),
        (200, [0.0] * 64),
        (201, [-1e-9] * 64),
        (202, [1 / 64] * 64),
        (203, [-300.5] * 64),
    ]
    rows += [(300, None), (301, []), (302, [0.1] * 63), (303, [0.1] * 65)]
    rows += [
        (310 + i, [invalid] + [0.1] * 63)
        for i, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    assert run_clustering(spark, rows) == ordered(reference_clustering(rows))


def test_large_magnitude_vectors_are_assigned_exactly_and_overflowing_distances_are_null(
    spark,
):
    rows = random_rows(12) + [
        (50, [3e38] * 64),
        (51, [-1e9, 1e9] * 32),
        (52, [-1e9, 1e9 + 1] * 32),
    ]
    rows += [(53, [-3e38] * 64), (54, [1e9] * 64)]
    result = run_clustering(spark, rows, clusters=3)
    assert result == ordered(reference_clustering(rows, clusters=3))
    assert {row[2] is None for row in result} == {True, False}


@pytest.mark.parametrize(
    ("count", "dimensions"), [(0, 64), (5, 64), (60, 3), (60, 150)]
)
def test_small_inputs_and_non_default_dimensions(spark, count, dimensions):
    rows = random_rows(count, dimensions)
    assert run_clustering(spark, rows, grid=Quantizer(dimensions)) == ordered(
        reference_clustering(rows, dimensions=dimensions)
    )
