from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, substr

from barloom.llm.fingerprint_report import compare_fingerprints, with_next_document
from barloom.llm.simhash import find_near_pairs, simhash, with_neighbours
from tests.llm.corpora import (
    make_documents_df,
    collect_ranked_documents,
    make_edge_case_documents,
    ordered,
    random_text,
    make_df_with_colliding_columns,
    apply_random_edits,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    bit_weights = [0] * 64
    for word, count in Counter(
        re.findall(r"\S+", (text or "").lower(), re.ASCII)
    ).items():
        term = xxhash.xxh64_intdigest(word.encode(), 42) // 16 * 16 + min(len(word), 15)
        term_hash = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), 42)
        for bit in range(64):
            bit_weights[bit] += (
                (1 if term_hash >> bit & 1 else -1)
                * min(len(word), 15)
                * count.bit_length()
            )
    return to_signed_int64(sum(2**bit for bit in range(64) if bit_weights[bit] > 0))


def make_fingerprints_df(spark, rows):
    ids, fingerprints = zip(*rows) if rows else ((), ())
    return make_df_with_colliding_columns(
        spark,
        {
            "doc_id": pa.array(ids, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.int64()),
        },
    )


def test_fingerprints_match_reference_without_python_udfs(spark):
    documents = [*make_edge_case_documents(5000), (1, "Tie tie TIE one"), (2, "ab cd")]
    actual_df = simhash(make_documents_df(spark, documents), ["doc_id", "terms"])
    assert ordered(actual_df.collect()) == ordered(
        (doc_id, "terms", reference_simhash(text)) for doc_id, text in documents
    )
    assert not re.search(
        "Python|Pandas|Arrow", actual_df._jdf.queryExecution().executedPlan().toString()
    )


def test_hamming_distance_increases_with_edit_count(spark):
    rng = random.Random(13)
    base_text = random_text(rng, 1000)
    docs = make_documents_df(
        spark,
        [
            (edit_count, apply_random_edits(rng, base_text, edit_count))
            for edit_count in (0, 2, 200, 1000)
        ],
    )
    fingerprints = dict(simhash(docs).collect())
    assert (
        hamming_distance(fingerprints[0], fingerprints[2])
        <= 3
        < hamming_distance(fingerprints[0], fingerprints[200])
        < 22
        < hamming_distance(fingerprints[0], fingerprints[1000])
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "bucket_rows"), [(3, 6, 512), (3, 6, 1), (3, 4, 5), (5, 7, 20)]
)
def test_block_tables_find_all_pairs_within_hamming_radius(
    spark, radius, blocks, bucket_rows
):
    rng = random.Random(14)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(240)
    )
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]
    rows += [rows[0], (None, 0), (900, None), (901, None)]
    fingerprints_df = make_fingerprints_df(spark, rows)

    distinct = sorted(
        {fingerprint for _, fingerprint in rows if fingerprint is not None}
    )
    expected_pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(distinct, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert ordered(
        find_near_pairs(fingerprints_df, radius, blocks, bucket_rows).collect()
    ) == ordered(expected_pairs)

    expected = []
    for doc_id, fingerprint in rows:
        neighbour_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if None not in (fingerprint, other_fingerprint)
            and hamming_distance(fingerprint, other_fingerprint) <= radius
        ]
        expected.append(
            (
                doc_id,
                max(len(neighbour_ids) - 1, 0),
                min({doc_id, *neighbour_ids} - {None}),
            )
        )
    actual_df = with_neighbours(fingerprints_df, radius, blocks, bucket_rows).select(
        "doc_id", "n_near", "first_near"
    )
    assert ordered(actual_df.collect()) == ordered(expected)


def test_all_report_columns_match_brute_force(spark):
    documents = [
        *((number * 7, f"téxt {number % 40} " * (number % 9)) for number in range(150)),
        *make_edge_case_documents(3000),
    ]
    docs = make_documents_df(spark, documents)
    ranked_documents = collect_ranked_documents(docs)
    fingerprints = {doc: reference_simhash(doc[1]) for doc in documents}
    expected = []
    for document in documents:
        text, fingerprint, next_document = (
            document[1] or "",
            fingerprints[document],
            ranked_documents[ranked_documents.index(document) - 1],
        )
        edited_fingerprint = reference_simhash(text[3:])
        neighbour_ids = [
            other[0]
            for other in documents
            if hamming_distance(fingerprint, fingerprints[other]) <= 3
        ]
        digests = (
            hashlib.sha256(text[3:].encode()).hexdigest(),
            f"{fingerprint % 2**64:016x}",
            f"{edited_fingerprint % 2**64:016x}",
        )
        similarities = [
            1 - hamming_distance(fingerprint, other) / 64
            for other in (edited_fingerprint, fingerprints[next_document])
        ]
        min_neighbour_id = min(set(neighbour_ids) - {None}, default=None)
        expected.append(
            (
                document[0],
                len(text),
                *digests,
                *similarities,
                len(neighbour_ids) - 1,
                min_neighbour_id,
            )
        )
    report = compare_fingerprints(
        with_next_document(docs).withColumn("edited", substr("text", lit(4)))
    )
    assert ordered(report.collect()) == ordered(expected)


def test_empty_input_returns_no_rows(spark):
    assert with_neighbours(simhash(make_documents_df(spark, []))).collect() == []
