"""Exact near-duplicate clustering within dense groups.

A dense group (the ``crowd`` column) is a very large set of similar texts in which not all pairs meet the threshold.

Treat a bag of shingles as a set in which repeated shingles are distinct elements. Let ``C`` be the *centroid*, the
shingles found in most texts of the group, and let a text's *differences* be its symmetric difference with ``C``. Two
texts reach a Jaccard similarity of ``t`` if and only if they share at least ``need(x) + need(y)`` differences, where
``need`` is a text's contribution to the required overlap::

    need(x) = t / (1 + t) * |x| - |x & C| + |C| / 2

This holds for any ``C``, so the centroid only affects performance. Most pairs are resolved without a comparison:

- Pairs whose ``need`` values sum to zero or less always match. All such texts are linked to the one with the smallest.
- A difference unique to one text cannot contribute to an overlap and is dropped.
- Prefix filter: with differences sorted by ascending frequency, both texts of a matching pair must have enough left,
  from their first shared one onward, to cover the required overlap. A text is only compared where this is possible.

The remaining candidates are compared in tiles. Only shared differences are shuffled there, some hundred bytes per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sign,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barloom.llm.bag_minhash import bag_to_set, build_shingle_bag
from barloom.llm.batches import (
    concat_ranges,
    group_slices,
    split_batches,
    rebatch_by_group,
)
from barloom.llm.components import find_local_roots
from barloom.llm.corpus import materialize
from barloom.llm.skew import (
    assign_block,
    salted_lookup,
    sample_groups,
    with_group_totals,
)

_CENTRE_SAMPLE = 15
# Minimum weight in bytes for texts with few differences, which bounds the number of texts per block.
_MIN_WEIGHT = 256
# Subtracted from ``need`` so that floating-point error cannot reject a pair exactly at the threshold.
_ROUNDING = 1e-7
_NEED_STEPS_PER_DOUBLING = 8
_ROWS_PER_STRIP = 64
# Differences found in more than 1 / _DENSE_SHARE of a tile's texts are counted by matrix multiplication.
_DENSE_SHARE = 32
_NO_CLASS = b""


def link_dense_groups(
    members: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Return edges that, with the known components, connect the same nodes as all similar pairs in each dense group.

    ``members`` has one row per ``node``, with its group (``crowd``), its current component ``root``, and its ``text``.
    """
    sample = sample_groups(members, "crowd", "node", "text", _CENTRE_SAMPLE).groupBy(
        "crowd"
    )
    centroids = sample.applyInArrow(
        lambda texts: _compute_majority_shingles(texts, shingle_words),
        "crowd binary, centre binary",
    )
    compute_diffs = partial(
        _diff_against_centroids, threshold=threshold, shingle_words=shingle_words
    )
    diff_schema = "crowd binary, node binary, root binary, need double, least_shared long, differences array<long>"
    diffs = materialize(
        salted_lookup(members, centroids, ["crowd"], "node").mapInArrow(
            compute_diffs, diff_schema
        )
    )

    aggregations = {"least": F.min(struct("need", "node"))}
    with_min_need = with_group_totals(
        diffs.select("crowd", "node", "need"), ["crowd"], "node", aggregations
    )
    guaranteed_edges = with_min_need.where(col("need") + col("least.need") <= 0).select(
        "node", col("least.node").alias("root")
    )

    profiles = materialize(
        diffs.drop("crowd", "differences").join(_find_shared_differences(diffs), "node")
    )
    tiles = _build_cross_class_tiles(
        materialize(_filter_by_prefix(profiles)), block_bytes
    )
    return guaranteed_edges.union(_compare(tiles, profiles))


def _compute_majority_shingles(sample: pa.Table, shingle_words: int) -> pa.Table:
    shingle_sets = [
        bag_to_set(build_shingle_bag(text.as_py(), shingle_words))
        for text in sample["text"]
    ]
    shingles, doc_freqs = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": [shingles[2 * doc_freqs > len(shingle_sets)].tobytes()],
        }
    )


def _diff_against_centroids(
    batches: Iterator[pa.RecordBatch], threshold: float, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's ``differences`` from its centroid, along with ``need`` and ``least_shared``.

    ``least_shared`` is the length filter bound: any matching text must share at least that many differences.
    """
    for batch in split_batches(batches, "text"):
        required_overlaps = []
        lower_bounds = []
        differences = []
        for text, centroid_bytes in zip(batch["text"], batch["centre"]):
            shingles = bag_to_set(build_shingle_bag(text.as_py(), shingle_words))
            centroid = np.frombuffer(centroid_bytes.as_py(), np.uint64)
            differences.append(
                np.setxor1d(shingles, centroid, assume_unique=True).view(np.int64)
            )
            centroid_overlap = (
                len(shingles) + len(centroid) - len(differences[-1])
            ) // 2
            required_overlaps.append(
                threshold / (1 + threshold) * len(shingles)
                - centroid_overlap
                + len(centroid) / 2
                - _ROUNDING
            )
            lower_bounds.append(
                max(int(threshold * len(shingles)) - centroid_overlap, 1)
            )
        new_columns = {
            "need": required_overlaps,
            "least_shared": lower_bounds,
            "differences": pa.array(differences, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("crowd", "node", "root")} | new_columns
        )


def _find_shared_differences(diffs: DataFrame) -> DataFrame:
    """Collect the differences each ``node`` has in common with others in its group as ``shared``, rarest first."""
    exploded = diffs.select("crowd", "node", explode("differences").alias("shingle"))
    exploded = exploded.select("node", xxhash64("crowd", "shingle").alias("difference"))
    with_counts = with_group_totals(
        exploded,
        ["difference"],
        "node",
        {"holders": count("*")},
        having=col("holders") > 1,
    )
    by_frequency = sort_array(collect_list(struct("holders", "difference")))
    return with_counts.groupBy("node").agg(by_frequency["difference"].alias("shared"))


def _filter_by_prefix(profiles: DataFrame) -> DataFrame:
    """Return each ``node`` that may have a match in another component, with the candidate differences as ``buckets``.

    A text's slack (``spare``) at a difference is the number of differences from that position onward, minus its
    ``need``. That difference can only be a matching pair's first shared one if each text's slack covers the other's
    ``need``. The texts containing a difference are aggregated into a few ``need`` bins to avoid enumerating pairs.
    """
    weight = greatest(8 * size("shared"), lit(_MIN_WEIGHT)).alias("weight")
    prefix = F.slice(
        "shared",
        1,
        greatest(size("shared") - col("least_shared") + 1, lit(0)).cast("int"),
    )
    slack = (size("shared") - col("place") - col("need")).alias("spare")
    exploded = profiles.select("*", posexplode(prefix).alias("place", "bucket"))
    entries = exploded.select("node", "root", "need", "bucket", weight, slack)

    need_bin = floor(sign("need") * log2(1 + F.abs("need")) * _NEED_STEPS_PER_DOUBLING)
    unique_root = when(F.min("root") == F.max("root"), F.min("root"))
    bin_summary = struct(
        F.min("need").alias("need"),
        F.max("spare").alias("spare"),
        unique_root.alias("root"),
    )
    summaries = entries.groupBy("bucket", need_bin).agg(bin_summary.alias("best"))
    summaries = summaries.groupBy("bucket").agg(collect_list("best").alias("offers"))

    def may_match(summary: Column) -> Column:
        is_other_component = ~summary["root"].eqNullSafe(col("root"))
        return (
            is_other_component
            & (summary["need"] <= col("spare"))
            & (col("need") <= summary["spare"])
        )

    candidates = salted_lookup(entries, summaries, ["bucket"], "node").where(
        exists("offers", may_match)
    )
    return candidates.groupBy("node", "root", "weight").agg(
        collect_list("bucket").alias("buckets")
    )


def _build_cross_class_tiles(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Assign nodes to tiles so that any two in the same bucket but different components share a tile.

    Each node belongs to one block, and a tile is a pair of blocks. A large component gets dedicated blocks, which
    do not need to be compared with each other. All other nodes are blocked by their largest bucket, so that each
    bucket spans few blocks.
    """
    with_totals = materialize(
        with_group_totals(
            candidates, ["root"], "node", {"class_total": F.sum("weight")}
        )
    )
    is_large = col("class_total") >= block_bytes
    aggregations = {
        "mixed": F.min("root") != F.max("root"),
        "total": F.sum(when(~is_large, col("weight"))),
    }
    entries = with_totals.withColumn("bucket", explode("buckets")).drop("buckets")
    mixed_entries = with_group_totals(
        entries, ["bucket"], "node", aggregations, having=col("mixed")
    )
    component_block = assign_block("node", "root", "class_total", block_bytes)
    bucket_block = assign_block("node", "home.bucket", "home.total", block_bytes)
    assignments = materialize(
        mixed_entries.groupBy("node", "root", "class_total")
        .agg(
            F.max(struct("total", "bucket")).alias("home"),
            collect_set("bucket").alias("buckets"),
        )
        .select(
            "node",
            when(is_large, col("root")).otherwise(_NO_CLASS).alias("large_class"),
            when(is_large, component_block).otherwise(bucket_block).alias("block"),
            explode("buckets").alias("bucket"),
        )
    )

    blocks = assignments.select(
        "bucket", col("block").alias("other"), col("large_class").alias("other_class")
    )
    should_compare = (col("large_class") != col("other_class")) | (
        col("large_class") == lit(_NO_CLASS)
    )
    comparisons = (
        assignments.select("bucket", "large_class")
        .distinct()
        .join(blocks.distinct(), "bucket")
        .where(should_compare)
    )
    candidate_blocks = comparisons.groupBy("bucket", "large_class").agg(
        collect_list("other").alias("others")
    )
    # A node's buckets mostly contain the same blocks, so deduplicate them before exploding into pairs.
    distinct_blocks = array_distinct(flatten(collect_list("others")))
    by_node = assignments.join(candidate_blocks, ["bucket", "large_class"]).groupBy(
        "node"
    )
    block_pairs = by_node.agg(
        F.max("block").alias("block"), explode(distinct_blocks).alias("other")
    )
    return block_pairs.select(
        xxhash64(least("block", "other"), greatest("block", "other")).alias("tile"),
        "node",
    )


def _compare(tiles: DataFrame, profiles: DataFrame) -> DataFrame:
    node_tiles = (
        tiles.groupBy("node")
        .agg(collect_set("tile").alias("tiles"))
        .join(profiles, "node")
    )
    tile_rows = node_tiles.select(
        explode("tiles").alias("tile"), "node", "need", "shared"
    )
    return (
        tile_rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_link_tiles, "node binary, root binary")
    )


def _link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["tile"]):
        roots = np.arange(len(batch))
        for rows in group_slices(batch, ["tile"]):
            roots[rows] = rows.start + _find_tile_roots(
                batch["shared"][rows], batch["need"][rows].to_numpy()
            )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "node": batch["node"].take(non_roots),
                "root": batch["node"].take(roots[non_roots]),
            }
        )


def _find_tile_roots(
    shared_diffs: pa.ListArray, required_overlaps: np.ndarray
) -> np.ndarray:
    """Return the component root of each row in a tile, connecting all pairs that meet their required overlap."""
    roots = np.arange(len(required_overlaps))
    for start, counts in _count_intersections(shared_diffs):
        left, right = (
            counts
            >= required_overlaps[start : start + len(counts), None]
            + required_overlaps[start:]
        ).nonzero()
        roots = find_local_roots(len(roots), roots[start + left], roots[start + right])[
            roots
        ]
    return roots


def _count_intersections(sets: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """For each strip of rows, yield its start index and its intersection sizes with all rows from that index onward."""
    row_ids = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, element_ids, doc_freqs = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_dense = doc_freqs > max(len(sets) // _DENSE_SHARE, 1)
    matrix = np.zeros((len(sets), is_dense.sum()), np.float32)
    in_matrix = is_dense[element_ids]
    matrix[row_ids[in_matrix], (is_dense.cumsum() - 1)[element_ids[in_matrix]]] = 1
    postings = row_ids[element_ids.argsort()]
    posting_offsets = doc_freqs.cumsum() - doc_freqs
    row_ids = row_ids[~in_matrix]
    element_ids = element_ids[~in_matrix]

    for start in range(0, len(sets), _ROWS_PER_STRIP):
        counts = matrix[start : start + _ROWS_PER_STRIP] @ matrix[start:].T
        strip = slice(*row_ids.searchsorted([start, start + _ROWS_PER_STRIP]))
        lengths = doc_freqs[element_ids[strip]]
        left = np.repeat(row_ids[strip], lengths) - start
        right = (
            postings[
                np.repeat(posting_offsets[element_ids[strip]], lengths)
                + concat_ranges(lengths)
            ]
            - start
        )
        np.add.at(counts, (left[right >= 0], right[right >= 0]), 1)
        yield start, counts
