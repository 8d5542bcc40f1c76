"""Connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from barloom.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest label in its component (``root``), given edges between string labels.

    Root nodes have no output row. Each batch of edges is first contracted locally into stars, which
    resolves any component contained in one batch. The rest are resolved by the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in few iterations
    even for long paths and use only aggregations and joins.
    """
    edges_df = stage(
        edges.toDF("node", "root").mapInArrow(
            _contract_batches, "node string, root string"
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges always point to the smaller label."""
    min_labels_df = edges.groupBy(col("node").alias("_via")).agg(
        F.min("root").alias("_least")
    )
    joined_df = edges.join(min_labels_df, col("root") == col("_via"), "left")
    return joined_df.select("node", coalesce("_least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum label among them."""
    min_labels_df = edges.groupBy("node").agg(F.min("root").alias("_least"))
    src = when(col("root") == col("_least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_labels_df, "node")
        .select(src.alias("node"), col("_least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints_df = edges.unpivot([], ["node", "root"], "role", "label")
    degrees_df = endpoints_df.groupBy("label").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("points")
    )
    return degrees_df.where(col("points") & (col("links") > 1)).isEmpty()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents: dict[str, str] = {}
        for src, dst in zip(*batch.to_pydict().values()):
            smaller_root, larger_root = sorted(
                [_find_root(parents, src), _find_root(parents, dst)]
            )
            if smaller_root != larger_root:
                parents[larger_root] = smaller_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], schema=batch.schema
        )


def _find_root(parents: dict[str, str], node: str) -> str:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
