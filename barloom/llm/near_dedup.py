"""Near-duplicate document detection using BagMinHash LSH, verified by exact weighted Jaccard similarity.

Texts whose signatures match in a band share a bucket, and overlapping buckets form a candidate group (``family``).
Duplicate classes are the connected components of all similar pairs in those groups, found without listing every pair:

1. Exact duplicates are collapsed into one node.
2. Each text is shuffled to one comparison block (``tile``). A small group fits in one tile and is fully resolved there.
   In a large group, a tile holds one block of a bucket plus that bucket's minimum node, which links most of any set of
   near duplicates at a cost linear in its size.
3. A large group that still spans several classes (``crowd``) is resolved by ``barloom.llm.crowds`` without its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from barloom.llm.bag_minhash import (
    build_shingle_bag,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from barloom.llm.batches import group_slices, split_batches, mix64, rebatch_by_group
from barloom.llm.components import components, find_local_roots
from barloom.llm.corpus import (
    RANK_COLUMNS,
    digest,
    doc_id,
    materialize,
    rank_columns,
    text_bytes,
)
from barloom.llm.crowds import link_dense_groups
from barloom.llm.skew import assign_block, salted_lookup, with_group_totals

_BAGS_PER_DRAW = 1024
# Minimum weight of a text in bytes, so that a block is bounded in row count as well as in size.
_MIN_WEIGHT = 4096
_SIGNATURE_BUDGET = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity between the shingle bags of two near duplicates.
        miss_rate: Maximum false negative rate for pairs exactly at the threshold. It is far lower for closer pairs.
        block_bytes: Approximate number of bytes a task compares at a time. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 5e-5
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1)
            or min(self.shingle_words, self.block_bytes) < 1
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and the sizes be at least 1"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest bands that meet the miss rate within 128 hashes, if any do."""

        def required_bands(rows: int) -> int:
            collision_prob = self.threshold**rows
            return (
                math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= _SIGNATURE_BUDGET:
            rows += 1
        return required_bands(rows), rows


def find_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``class_id`` and ``class_size`` of its duplicate class, and a ``kept`` flag.

    The lowest-ranked document in a class is kept and provides the class id. A text shorter than one shingle matches
    only texts with the same words; null, empty and blank texts form one class. Duplicate rows get the same result
    and count towards the size. ``class_id`` is null only if no member has an id. Other columns are dropped.
    """
    return _assign_duplicate_classes(docs, similarity).drop(*RANK_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per ``find_near_duplicate_classes`` class, breaking ties arbitrarily."""
    representatives = _assign_duplicate_classes(docs, similarity).where("kept")
    unique_rows = docs.select(struct("*").alias("row"), *rank_columns()).dropDuplicates(
        RANK_COLUMNS
    )
    return unique_rows.join(representatives, list(RANK_COLUMNS), "left_semi").select(
        "row.*"
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(
        doc_id(),
        *rank_columns(),
        digest(text_bytes()).alias("node"),
        text_bytes().alias("text"),
    )
    bucket_schema = "doc_id long, id_rank long, text_rank long, node binary, weight long, buckets array<long>"
    rows = materialize(
        texts.mapInArrow(
            partial(_compute_lsh_buckets, similarity=similarity), bucket_schema
        )
    )
    roots = _link_nodes(
        materialize(_find_candidates(rows, texts, similarity.block_bytes)), similarity
    )

    with_roots = salted_lookup(
        rows.select("doc_id", *RANK_COLUMNS, "node"), roots, ["node"], "doc_id"
    )
    members = materialize(
        with_roots.select(
            "doc_id", *RANK_COLUMNS, coalesce("root", "node").alias("root")
        )
    )
    sort_key = struct(*RANK_COLUMNS, "doc_id")
    with_stats = with_group_totals(
        members,
        ["root"],
        "doc_id",
        {"first": F.min(sort_key), "class_size": count("*")},
    )
    is_kept = (col("first") == sort_key).alias("kept")
    return with_stats.select(
        "doc_id",
        *RANK_COLUMNS,
        col("first.doc_id").alias("class_id"),
        "class_size",
        is_kept,
    )


def _find_candidates(rows: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``node`` that shares an LSH bucket with another node, along with its text.

    ``leaders`` holds the minimum node of each shared bucket, and ``home`` describes the largest of those buckets.
    """
    entries = rows.select(
        "doc_id", "node", "weight", explode("buckets").alias("bucket")
    )
    bucket_aggs = {
        "total": F.sum("weight"),
        "leader": F.min("node"),
        "last": F.max("node"),
    }
    members = with_group_totals(
        entries, ["bucket"], "doc_id", bucket_aggs, having=col("leader") != col("last")
    )
    bucket = struct(
        "total",
        "bucket",
        "leader",
        assign_block("node", "bucket", "total", block_bytes).alias("block"),
    )
    nodes = members.groupBy("node").agg(
        F.max("weight").alias("weight"),
        collect_set("leader").alias("leaders"),
        F.max(bucket).alias("home"),
    )
    return nodes.join(texts.select("node", "text").dropDuplicates(["node"]), "node")


def _link_nodes(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its class. Root nodes themselves are omitted."""
    candidate_groups = components(candidates.select("node", explode("leaders"))).toDF(
        "node", "family"
    )
    nodes = candidates.select("node", "weight", "home").join(
        candidate_groups, "node", "left"
    )
    nodes = nodes.withColumn("family", coalesce("family", "node"))
    is_large = F.sum("weight") > similarity.block_bytes
    nodes = materialize(
        with_group_totals(nodes, ["family"], "node", {"large": is_large})
    )

    tile = (
        when(col("large"), col("home.block"))
        .otherwise(xxhash64("family"))
        .alias("tile")
    )
    tile_nodes = when(col("large"), array("node", "home.leader")).otherwise(
        array("node")
    )
    roots = components(
        _verify(
            nodes.select(tile, explode(tile_nodes).alias("node")),
            candidates,
            similarity,
        )
    )

    labeled = nodes.where("large").join(roots, "node", "left")
    labeled = labeled.select(
        col("family").alias("crowd"), "node", coalesce("root", "node").alias("root")
    )
    pending = with_group_totals(
        labeled,
        ["crowd"],
        "node",
        {"mixed": F.min("root") != F.max("root")},
        col("mixed"),
    )
    members = materialize(
        pending.join(candidates, "node").select(*labeled.columns, "text")
    )
    if members.isEmpty():
        return roots
    extra_edges = link_dense_groups(
        members, similarity.threshold, similarity.shingle_words, similarity.block_bytes
    )
    return components(roots.union(extra_edges))


def _verify(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each tile and return edges with the same connected components as all its similar pairs."""
    node_tiles = (
        tiles.groupBy("node")
        .agg(collect_set("tile").alias("tiles"))
        .join(candidates, "node")
    )
    tile_texts = node_tiles.select(explode("tiles").alias("tile"), "node", "text")
    sorted_texts = tile_texts.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_texts.mapInArrow(
        partial(_link_tiles, similarity=similarity), "node binary, root binary"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(split_batches(batches, "text"), ["tile"]):
        bags = [
            build_shingle_bag(text, similarity.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        roots = np.arange(len(batch))
        for tile_slice in group_slices(batch, ["tile"]):
            is_similar = (
                pairwise_weighted_jaccard(bags[tile_slice]) >= similarity.threshold
            )
            roots[tile_slice] = tile_slice.start + find_local_roots(
                len(is_similar), *is_similar.nonzero()
            )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "node": batch["node"].take(non_roots),
                "root": batch["node"].take(roots[non_roots]),
            }
        )


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its weight for block sizing and one LSH bucket per signature band."""
    shape = similarity.banding
    for batch in split_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        bags = (build_shingle_bag(text, similarity.shingle_words) for text in texts)
        hashes = np.concatenate(
            [
                compute_signatures(chunk, np.prod(shape))
                for chunk in batched(bags, _BAGS_PER_DRAW)
            ]
        )
        buckets = (
            mix64(hashes.view(np.uint64)).reshape(-1, *shape).sum(axis=2).view(np.int64)
        )
        weights = pa.array([max(len(text), _MIN_WEIGHT) for text in texts])
        with_weights = batch.drop_columns("text").append_column("weight", weights)
        yield with_weights.append_column(
            "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
        )
