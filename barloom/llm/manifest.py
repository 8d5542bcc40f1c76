"""A Merkle manifest: a root digest that commits to a whole dataset, with short inclusion proofs for its documents.

Every row is a leaf. The leaves of each group, such as a language, form a tree ordered by id. The roots of those
trees, the *subroots*, are the leaves of the top tree (``crown``), ordered by group. All digests are SHA-256 in
lower-case hex, and a parent is the digest of its children's concatenated digests.

Proofs are generated per partition rather than per leaf. Each partition of adjacent leaves lists the few sibling nodes
it cannot compute locally, fetches them in one join, derives the remaining nodes, and only then expands them into
per-leaf proofs. A proof is several kilobytes, so it is never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from barloom.functions.numbers import floor_divide
from barloom.llm.corpus import doc_id, materialize
from barloom.llm.octopus import TreeShape
from barloom.llm.skew import salted_lookup
from barloom.operators.ranking import add_group_positions
from barloom.storage import Folder, staging_scope

# Group trees are numbered from 0, and each id is also that tree's position in the top tree.
_TOP_TREE_ID = -1
_NODE_KEYS = ["tree", "level", "position"]
_PARTITION_KEYS = ["tree", "partition"]
_PROOF_STEP_TYPE = pa.struct([("left", pa.string()), ("right", pa.string())])
_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class MerkleLayout:
    """Settings for leaf hashing and tree structure.

    Attributes:
        fields: the columns hashed into a leaf. Each is encoded as ``-`` if null, otherwise as ``<byte count>:<text>``.
        group: the column to group by, with one tree per value. Null forms its own group and sorts first.
        partition_levels: height of the subtrees a task processes at a time. Does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    partition_levels: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.partition_levels < 1 or not self.fields:
            raise ValueError(
                "a layout needs a field, a fan-out of at least 2, and at least one level to a partition"
            )

    def leaves_of(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``group``, ``doc_id`` and ``leaf`` digest."""
        values = [col(name).cast("string") for name in self.fields]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        group = col(self.group).cast("string").alias("group")
        return docs.select(group, doc_id(), sha2(concat(*encoded), 256).alias("leaf"))

    def partition(self) -> Column:
        return floor_divide(
            col("position"), self.fan_out**self.partition_levels
        ).alias("partition")


class Manifest:
    """A Merkle manifest stored at ``path``. Its ``root`` is ``None`` for an empty dataset."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        summary = json.loads(self._folder.read_text(_SUMMARY_FILE))
        self.layout = MerkleLayout(**summary["layout"])
        self.root: str | None = summary["root"]
        self._crown = TreeShape(summary["groups"], self.layout.fan_out)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, layout: MerkleLayout = MerkleLayout()
    ) -> Manifest:
        """Write the manifest of ``docs`` to a new folder. It cannot be opened until the write completes.

        Texts are read once, and only their digests are shuffled. Null ids sort first within a group, and ties on id are
        broken by leaf digest, so the root is independent of input order. Duplicate rows each get a leaf. Null and empty
        fields hash differently. Columns outside the layout are ignored.
        """
        spark = docs.sparkSession
        folder = Folder(docs.sparkSession, path)
        with staging_scope():
            ranked_leaves = add_group_positions(
                materialize(layout.leaves_of(docs)), ["group"], ["doc_id", "leaf"]
            )
            ranked_leaves = materialize(
                ranked_leaves.toDF("group", "doc_id", "leaf", "position", "size")
            )
            groups = add_group_positions(
                ranked_leaves.where(col("position") == 0).select("group"), [], ["group"]
            )
            tree_ids = groups.select(
                struct("group").alias("key"), col("place").alias("tree")
            )
            leaves = salted_lookup(
                ranked_leaves.withColumn("key", struct("group")),
                tree_ids,
                ["key"],
                "position",
            )
            leaves.drop("key").write.parquet(folder.child("leaves"))

            group_nodes, subroots = _build_trees(
                spark.read.parquet(folder.child("leaves")), layout
            )
            num_groups = subroots.count()
            top_columns = {
                "tree": lit(_TOP_TREE_ID).cast("long"),
                "position": col("tree"),
                "size": lit(num_groups).cast("long"),
            }
            top_nodes, root = _build_trees(
                subroots.withColumns(top_columns).withColumnRenamed("digest", "leaf"),
                layout,
            )
            group_nodes.union(top_nodes).write.parquet(folder.child("nodes"))
            summary = {
                "layout": asdict(layout),
                "groups": num_groups,
                "root": root.first().digest if num_groups else None,
            }
        folder.create_text(_SUMMARY_FILE, json.dumps(summary))
        return cls(spark, path)

    def leaves(self) -> DataFrame:
        """Return each ``leaf`` with its ``doc_id``, ``group`` and ``position`` in a ``tree`` of ``size`` leaves."""
        return self._spark.read.parquet(self._folder.child("leaves"))

    def multiproofs(self, leaves: DataFrame) -> DataFrame:
        """Build one multiproof per partition from rows of :meth:`leaves`: its ``members`` and sibling digests (``helpers``).

        Use this compact form to store or transfer proofs. Every partition requests the nodes near the root, so the
        lookup join is salted to avoid skew.
        """
        member_columns = [
            name for name in leaves.columns if name not in ("tree", "size", "position")
        ]
        members = sort_array(collect_list(struct("position", *member_columns))).alias(
            "members"
        )
        partitions = materialize(
            leaves.groupBy("tree", self.layout.partition(), "size").agg(members)
        )
        requests = partitions.select(
            *_PARTITION_KEYS, "size", col("members.position").alias("positions")
        ).mapInArrow(
            partial(_list_required_siblings, crown=self._crown),
            "asker long, partition long, turn long, tree long, level long, position long",
        )
        nodes = self._spark.read.parquet(self._folder.child("nodes"))
        fetched_nodes = salted_lookup(
            materialize(requests), nodes, _NODE_KEYS, "partition"
        )
        ordered_digests = sort_array(collect_list(struct("turn", "digest")))[
            "digest"
        ].alias("helpers")
        siblings = fetched_nodes.groupBy(col("asker").alias("tree"), "partition").agg(
            ordered_digests
        )
        return partitions.join(siblings, _PARTITION_KEYS, "left").withColumn(
            "helpers", coalesce("helpers", array())
        )

    def expand(self, multiproofs: DataFrame) -> DataFrame:
        """Expand multiproofs into one row per member, with its ``proof`` and the resulting ``subroot`` and ``root``.

        A proof has one step per level below the root, holding the sibling digests ``left`` and ``right`` of the path.
        """
        schema = StructType(list(multiproofs.schema["members"].dataType.elementType))
        schema.add("subroot", "string").add("root", "string").add(
            "proof", from_arrow_type(pa.list_(_PROOF_STEP_TYPE))
        )
        return multiproofs.mapInArrow(
            partial(_expand_proofs, crown=self._crown), schema
        )

    def prove(self, ids: DataFrame) -> DataFrame:
        """Return inclusion proofs, in the format of :meth:`expand`, for all leaves whose ``doc_id`` is in ``ids``."""
        requested_ids = ids.select(doc_id().alias("wanted")).distinct()
        matched_leaves = self.leaves().join(
            requested_ids, col("doc_id").eqNullSafe(col("wanted")), "left_semi"
        )
        return self.expand(self.multiproofs(matched_leaves))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning every manifest leaf with its proof, ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the proof and the row of ``docs`` with the same group and id, or null if that
        row is missing. If several rows match, an unchanged one is preferred, then the one with the smallest leaf digest.
        """
        join_key = struct("group", "doc_id").alias("address")
        actual = materialize(self.layout.leaves_of(docs))
        actual_digests = actual.select("leaf", lit(True).alias("unchanged")).distinct()
        fallback_leaves = actual.groupBy(join_key).agg(F.min("leaf").alias("rival"))
        expected = materialize(
            salted_lookup(self.leaves(), actual_digests, ["leaf"], "position")
        ).select("*", join_key)
        mismatched = salted_lookup(
            expected.where(isnull("unchanged")),
            fallback_leaves,
            ["address"],
            "position",
        )
        leaves = (
            expected.where("unchanged")
            .withColumn("rival", col("leaf"))
            .unionByName(mismatched)
        )

        proofs = self.expand(self.multiproofs(leaves.drop("address", "unchanged")))
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(col("rival"), col("proof"))
        ).drop("rival")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(self.root)
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``group``, ``doc_id`` and ``leaf`` of rows modified or added relative to the manifest."""
        actual = self.layout.leaves_of(docs).distinct()
        expected = self.leaves().select("leaf").distinct()
        return actual.join(expected, "leaf", "left_anti").select(*actual.columns)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof. This is enough to verify a document against a trusted root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _build_trees(
    leaves: DataFrame, layout: MerkleLayout
) -> tuple[DataFrame, DataFrame]:
    """Return all tree nodes and the root ``digest`` of each ``tree``, building several levels per shuffle."""
    nodes = leaves.selectExpr(
        "tree",
        "0L AS level",
        "position",
        "leaf AS digest",
        "size",
        "size = 1 AS is_top",
    )
    height = len(
        TreeShape(leaves.agg(F.max("size")).first()[0] or 0, layout.fan_out).widths
    )
    for level in range(0, height, layout.partition_levels):
        digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ].alias("digests")
        child_nodes = nodes.where((col("level") == level) & ~col("is_top"))
        subtrees = child_nodes.groupBy("tree", layout.partition(), "size").agg(digests)
        new_nodes = subtrees.mapInArrow(
            partial(_build_subtrees, base=level, layout=layout),
            nodes.schema.toNullable(),
        )
        nodes = nodes.union(materialize(new_nodes))
    return nodes.select(*_NODE_KEYS, "digest"), nodes.where("is_top").select(
        "tree", "digest"
    )


def _build_subtrees(
    batches: Iterator[pa.RecordBatch], base: int, layout: MerkleLayout
) -> Iterator[pa.RecordBatch]:
    for subtree in _iter_rows(batches):
        tree, partition, size, digests = subtree.as_py().values()
        shape, nodes = TreeShape(size, layout.fan_out), []
        height, max_level = len(shape.widths), base + layout.partition_levels
        for level in range(base + 1, min(max_level, height) + 1):
            digests, offset = shape.parents(digests), partition * layout.fan_out ** (
                max_level - level
            )
            nodes += [
                (tree, level, position, digest, size, level == height)
                for position, digest in enumerate(digests, offset)
            ]
        yield pa.record_batch(
            list(zip(*nodes)), [*_NODE_KEYS, "digest", "size", "is_top"]
        )


def _list_required_siblings(
    batches: Iterator[pa.RecordBatch], crown: TreeShape
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        tree, partition, size, positions = row.as_py().values()
        missing_nodes = [
            (tree, *node) for node in TreeShape(size, crown.fan_out).helpers(positions)
        ]
        missing_nodes += [(_TOP_TREE_ID, *node) for node in crown.helpers([tree])]
        if requests := [
            (tree, partition, index, *node) for index, node in enumerate(missing_nodes)
        ]:
            yield pa.record_batch(
                list(zip(*requests)), ["asker", "partition", "turn", *_NODE_KEYS]
            )


def _expand_proofs(
    batches: Iterator[pa.RecordBatch], crown: TreeShape
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        members = pa.RecordBatch.from_struct_array(row["members"].values)
        tree = row["tree"].as_py()
        positions = members["position"].to_numpy()
        siblings = iter(row["helpers"].as_py())
        shape = TreeShape(row["size"].as_py(), crown.fan_out)
        group_levels, subroot = shape.derive(
            dict(zip(positions.tolist(), members["leaf"].to_pylist())), siblings
        )
        top_levels, root = crown.derive({tree: subroot}, siblings)

        # Build each distinct step once, then assemble the proofs by index.
        steps, step_indices = [], []
        for levels, path in (
            (group_levels, positions),
            (top_levels, np.full(len(members), tree)),
        ):
            for level in levels:
                unique_positions, inverse = np.unique(path, return_inverse=True)
                step_indices.append(len(steps) + inverse)
                steps += [
                    shape.siblings(level, position)
                    for position in unique_positions.tolist()
                ]
                path = path // crown.fan_out
        proof_steps = pa.array(steps, _PROOF_STEP_TYPE).take(
            np.array(step_indices, np.int64).T.ravel()
        )
        proofs = pa.ListArray.from_arrays(
            np.arange(len(members) + 1, dtype=np.int32) * len(step_indices), proof_steps
        )
        root_columns = [pa.repeat(digest, len(members)) for digest in (subroot, root)]
        yield pa.record_batch(
            [*members.columns, *root_columns, proofs],
            [*members.column_names, "subroot", "root", "proof"],
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
