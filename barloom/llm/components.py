"""Connected components for graphs of documents or vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from barloom.llm.corpus import materialize
from barloom.llm.skew import salted_lookup


def components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type. Roots have no output row of their own.

    Each task first reduces a bounded partition of the edges to stars, which removes most edges of a dense component.
    Components that span partitions are merged by alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Edges always point from the larger node to the smaller,
    so the ``root`` of a huge component is a hot key. The one join that it would skew is salted.
    """
    edges = materialize(edges.toDF("node", "root"))
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    edges = materialize(
        edges.repartition(num_partitions).mapInArrow(_reduce_to_stars, edges.schema)
    )
    while num_partitions > 1:
        min_neighbors = materialize(
            edges.groupBy("node").agg(
                F.min("root").alias("least"), count("*").alias("links")
            )
        )
        parents = min_neighbors.select(
            col("node").alias("root"), col("least").alias("onward")
        )
        roots = edges.select("root").distinct()
        if (
            min_neighbors.where(col("links") > 1).isEmpty()
            and roots.join(parents, "root", "left_semi").isEmpty()
        ):
            break
        with_parents = salted_lookup(edges, parents, ["root"], "node")
        large_star_edges = with_parents.select(
            "node", coalesce("onward", "root").alias("root")
        )
        edges = materialize(_small_star(large_star_edges.distinct()))
    return edges


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between zero-based node indices.

    This lets a task emit one edge per node instead of every pair it found, without changing the components.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        endpoints = pa.concat_arrays(pa.concat_batches(partition_batches).columns)
        nodes = endpoints.unique().sort()
        roots = find_local_roots(
            len(nodes),
            *pc.index_in(endpoints, nodes).to_numpy().astype(np.int64).reshape(2, -1),
        )
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)}).filter(
            roots != np.arange(len(nodes))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbors, "node")
        .select(src.alias("node"), col("least").alias("root"))
        .distinct()
    )
