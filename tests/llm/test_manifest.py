"""Test the Merkle manifest against reference trees built and traversed leaf by leaf. All rows are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, isnull

from barloom.llm import queries
from barloom.llm.manifest import MerkleLayout, Manifest, compute_root_from_proof
from barloom.llm.octopus import TreeShape
from tests.llm.corpora import (
    make_edge_case_documents,
    ordered,
    make_df_with_colliding_columns,
)

TYPES = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int32(),
    "text": pa.string(),
}


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_levels(digests, fan_out):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha256(*children) for children in batched(levels[-1], fan_out)])
    return levels


def get_merkle_path(levels, position, fan_out):
    for level in levels[:-1]:
        first_sibling = position - position % fan_out
        yield "".join(level[first_sibling:position]), "".join(
            level[position + 1 : first_sibling + fan_out]
        )
        position //= fan_out


def reference_proofs(rows, fan_out=8):
    """Yield each row with its leaf hash, subtree root, Merkle root and inclusion proof."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            r[2] or "",
            r[0] is not None,
            r[0] or 0,
            leaf_of(r),
        ),
    )
    groups = [
        list(group_rows) for _, group_rows in groupby(rows, key=lambda row: row[2])
    ]
    subtrees = [
        build_merkle_levels(list(map(leaf_of, group_rows)), fan_out)
        for group_rows in groups
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees], fan_out)
    for group_index, (group_rows, subtree) in enumerate(zip(groups, subtrees)):
        for position, row in enumerate(group_rows):
            proof = [
                *get_merkle_path(subtree, position, fan_out),
                *get_merkle_path(top_tree, group_index, fan_out),
            ]
            yield row, subtree[0][position], subtree[-1][0], top_tree[-1][0], proof


def reference_audit(rows, transform_row=lambda row: row):
    for row, leaf, subroot, root, proof in reference_proofs(rows):
        digest = leaf_of(transform_row(row))
        for left, right in proof:
            digest = sha256(left, digest, right)
        yield row[0], leaf, subroot, root, sha256(
            *map("".join, proof)
        ), digest, digest == root


def make_dataset_df(spark, rows):
    columns = zip(*rows) if rows else [()] * len(TYPES)
    return make_df_with_colliding_columns(
        spark,
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(TYPES.items(), columns)
        },
    )


def read_corpus_rows(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=[*TYPES])
    return [tuple(row.values()) for row in table.to_pylist()]


def make_edge_case_rows():
    """Build rows for trees of 1, 8, 9, 64, 65 and more leaves, more groups than the fan-out, and many duplicates."""
    sizes = {
        "en": 200,
        "": 1,
        "Z": 8,
        "a": 9,
        "é": 64,
        "～": 65,
        "😀": 2,
        "b": 1,
        "c": 1,
    }
    rows = [
        (7 * n - 300, "web", lang, n, f"Text {n}")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (doc_id, None, None, None, text)
        for doc_id, text in make_edge_case_documents(long_words=400_000)
    ]
    return [*rows, (1, "-", "en", 0, ""), *[(None, "", "en", None, None)] * 150]


@given(st.integers(1, 200), st.integers(2, 9), st.data())
def test_helper_nodes_are_off_path_siblings_that_reconstruct_root(
    num_leaves, fan_out, data
):
    target_leaves = data.draw(st.sets(st.integers(0, num_leaves - 1), min_size=1))
    levels = build_merkle_levels([sha256(str(n)) for n in range(num_leaves)], fan_out)
    shape = TreeShape(num_leaves, fan_out)
    path_nodes = {
        (level, leaf // fan_out**level)
        for leaf in target_leaves
        for level in range(len(levels))
    }
    nodes = [
        (level, position)
        for level, digests in enumerate(levels)
        for position in range(len(digests))
    ]
    expected = [
        node
        for node in nodes
        if node not in path_nodes and (node[0] + 1, node[1] // fan_out) in path_nodes
    ]
    assert list(shape.helpers(target_leaves)) == expected

    helper_digests = (levels[level][position] for level, position in expected)
    assert (
        shape.derive({leaf: levels[0][leaf] for leaf in target_leaves}, helper_digests)[
            1
        ]
        == levels[-1][0]
    )


def test_audit_matches_reference_trees(spark, corpus_dir):
    assert ordered(queries.manifest_audit(spark, corpus_dir).collect()) == ordered(
        reference_audit(read_corpus_rows(corpus_dir))
    )


@pytest.mark.parametrize(("fan_out", "levels"), [(8, 1), (3, 2)])
def test_proofs_match_reference_for_edge_case_rows_in_small_partitions(
    spark, tmp_path, fan_out, levels
):
    rows = make_edge_case_rows()
    manifest = Manifest.build(
        make_dataset_df(spark, rows),
        str(tmp_path),
        MerkleLayout(fan_out=fan_out, partition_levels=levels),
    )
    result = manifest.verify(make_dataset_df(spark, rows[::-1])).collect()
    assert all(row.verified for row in result)
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in result
    ]
    assert ordered(actual) == ordered(
        (row[0], *rest) for row, *rest in reference_proofs(rows, fan_out)
    )


def test_generates_proofs_for_document_subset_from_stored_manifest(spark, tmp_path):
    rows = [(n, "web", "en" if n < 600 else "de", 1, str(n)) for n in range(700)]
    Manifest.build(make_dataset_df(spark, rows), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        Manifest.build(make_dataset_df(spark, rows[:1]), str(tmp_path))

    manifest = Manifest(spark, str(tmp_path))
    doc_ids = random.Random(0).sample(range(700), 20)
    proofs_df = manifest.prove(
        spark.createDataFrame([(n,) for n in [*doc_ids, *doc_ids, 999]], "doc_id long")
    )
    roots_df = proofs_df.select(
        "doc_id", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert sorted(roots_df.collect()) == [
        (n, next(reference_proofs(rows))[3]) for n in sorted(doc_ids)
    ]

    # 64 adjacent leaves need 7 level-2 nodes, 1 level-3 node and the other subroot, versus 1,472 in separate proofs.
    assert (
        len(
            manifest.multiproofs(manifest.leaves().where("doc_id < 64")).first().helpers
        )
        == 9
    )


def test_distinguishes_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "web", "en", 6, f"Text {n}") for n in range(12)] + [
        (5, "web", "en", 6, "Second")
    ]
    manifest = Manifest.build(make_dataset_df(spark, rows), str(tmp_path))
    modified_rows = [
        (0, "web", "en", 6, "text 0"),
        (1, "web", "en", None, "Text 1"),
        (5, "web", "en", 6, "second"),
    ]
    modified_df = make_dataset_df(
        spark, [*modified_rows, *rows[3:12], (77, "web", "en", 1, "x")]
    )
    failures_df = (
        manifest.verify(modified_df)
        .where("NOT verified")
        .select("doc_id", isnull("folded_root"))
    )
    assert sorted(failures_df.collect()) == [
        (0, False),
        (1, False),
        (2, True),
        (5, False),
    ]
    assert sorted(row.doc_id for row in manifest.unlisted(modified_df).collect()) == [
        0,
        1,
        5,
        77,
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(
    spark, tmp_path, rows
):
    manifest = Manifest.build(make_dataset_df(spark, rows), str(tmp_path))
    assert manifest.root == (sha256("-----") if rows else None)
    assert manifest.verify(make_dataset_df(spark, rows)).select(
        "proof", "verified"
    ).collect() == [([], True)] * len(rows)
