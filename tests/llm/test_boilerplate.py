"""Tests for the cuckoo filter, the frequent-line index and boilerplate removal. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, raise_error, size

from barloom.llm import queries
from barloom.llm.boilerplate import drop_frequent_lines, restore_lines
from barloom.llm.cuckoo import CuckooFilter
from barloom.llm.line_index import LineIndex, LineRule
from barloom.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    random_text,
)


def key_of(line):
    return "".join(
        char.lower() if "A" <= char <= "Z" else char
        for char in line.strip(" \t\n\v\f\r")
    )


def reference_dedup(documents, indexed_docs, rule):
    counts = Counter(
        key
        for _, text in set(indexed_docs)
        for key in set(map(key_of, (text or "").split("\n")))
    )
    frequent_keys = {
        key
        for key, count in counts.items()
        if count >= rule.min_documents and len(key) >= rule.min_length
    }
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if key_of(line) not in frequent_keys]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_reference(spark, index, documents, indexed_docs):
    result_df = drop_frequent_lines(make_documents_df(spark, documents), index).select(
        "doc_id", "text", "n_lines", size("dropped")
    )
    assert ordered(result_df.collect()) == ordered(
        reference_dedup(documents, indexed_docs, index.rule)
    )
    num_entries = sum(
        len(CuckooFilter.from_bytes(row["filter"])) for row in index.filters().collect()
    )
    assert (
        num_entries
        == index.counts().where(col("documents") >= index.rule.min_documents).count()
    )


def make_pages(start_id, count, num_menu_lines):
    """Generate documents that each contain one unique line and a sample of the shared menu lines."""
    rng = random.Random(start_id)
    lines = [f"Menu {i}" for i in range(num_menu_lines)]
    return [
        (n, "\n".join([*rng.sample(lines, num_menu_lines // 3), random_text(rng, 5)]))
        for n in range(start_id, start_id + count)
    ]


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_filter_has_no_false_negatives_and_low_false_positive_rate():
    members = random_keys(49_000, 0)
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(members).to_bytes())
    assert cuckoo.may_contain(members).all() and len(cuckoo.to_bytes()) < 3 * len(
        members
    )
    assert 0 < cuckoo.may_contain(random_keys(500_000, 1)).mean() < 2e-4

    cuckoo.delete(members[:30_000])
    assert len(cuckoo) == 19_000 and cuckoo.may_contain(members[30_000:]).all()
    assert cuckoo.may_contain(members[:30_000]).mean() < 1e-3


def test_keys_with_colliding_fingerprints_are_deleted_independently():
    colliding_keys = np.array([2**60 + 2**30, 2**60 + 2**31])
    cuckoo = CuckooFilter.holding(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.may_contain(colliding_keys[1:]).all()
    cuckoo.delete(colliding_keys[1:])
    with pytest.raises(KeyError):
        cuckoo.delete(colliding_keys[1:])


def test_insert_returns_false_when_filter_is_full():
    assert not CuckooFilter.holding(random_keys(10, 0)).insert(random_keys(10, 1))


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.frequent_line_dedup(spark, corpus_dir).toArrow()
    assert_same_rows(result, run_sql(queries.FREQUENT_LINE_DEDUP_SQL, corpus_dir))
    assert 0 < np.count_nonzero(result["n_dropped"]) < len(result)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_documents_with_and_without_broadcast_filters(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    line_variants = [
        "Home É",
        " home É\r",
        "\tHOME É\v\f",
        "home é",
        "home  É",
        " home É",
    ]
    documents = [
        (doc_id, f"{line}\n\nown {doc_id}\n")
        for doc_id, line in enumerate(line_variants)
    ]
    documents += [
        (20, "twice\ntwice\ntwice"),
        (21, "twice"),
        (21, "twice"),
        (22, "home É"),
        (23, "home É\n" * 30_000),
    ]
    documents += make_edge_case_documents(long_words=400_000) + make_pages(100, 30, 40)
    index = LineIndex(spark, str(tmp_path), LineRule(min_documents=3, shards=5))
    docs_df = make_documents_df(spark, documents)
    index.insert(docs_df)
    assert_matches_reference(spark, index, documents, documents)

    restored_df = restore_lines(drop_frequent_lines(docs_df, index))
    assert ordered(restored_df.collect()) == ordered(
        docs_df.drop("n_lines", "dropped").collect()
    )


def test_index_reflects_inserts_and_deletes(spark, tmp_path):
    initial_docs = make_pages(0, 9, 12)
    new_docs = make_pages(50, 12, 300)
    index = LineIndex(spark, str(tmp_path), LineRule(min_documents=3, shards=2))
    index.insert(make_documents_df(spark, initial_docs))
    counts_before = ordered(index.counts().collect())
    filter_bytes = F.sum(length("filter"))
    bytes_before = index.filters().agg(filter_bytes).first()[0]

    index.insert(make_documents_df(spark, new_docs + initial_docs[:4]))
    assert_matches_reference(
        spark, index, initial_docs + new_docs, initial_docs + new_docs
    )
    assert index.filters().agg(filter_bytes).first()[0] > bytes_before

    index = LineIndex(spark, str(tmp_path))
    index.delete(
        make_documents_df(spark, new_docs * 2 + [(999, None)]).select("doc_id")
    )
    index.compact()
    assert_matches_reference(spark, index, initial_docs + new_docs, initial_docs)
    assert ordered(index.counts().collect()) == counts_before


@pytest.mark.parametrize("broadcast_bytes", [2**20, 20])
def test_filter_false_positives_are_not_dropped(spark, tmp_path, broadcast_bytes):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    indexed_docs = [
        (doc_id, "\n".join(f"shared {i}" for i in range(6))) for doc_id in range(2)
    ]
    documents = [*indexed_docs, (2, "\n".join(f"rare {i}" for i in range(100_000)))]
    index = LineIndex(spark, str(tmp_path), LineRule(min_documents=2, shards=1))
    index.insert(make_documents_df(spark, indexed_docs))
    rare_keys = (
        index.rule.keyed_lines(make_documents_df(spark, documents[2:]))
        .select(inline("lines"))
        .toArrow()["low"]
        .to_numpy()
    )
    assert (
        CuckooFilter.from_bytes(index.filters().first()["filter"])
        .may_contain(rare_keys)
        .any()
    )
    assert_matches_reference(spark, index, documents, indexed_docs)


def test_failed_and_empty_updates_leave_index_unchanged(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), LineRule(min_documents=1))
    documents = make_pages(0, 3, 6)
    with pytest.raises(PySparkException, match="unreadable"):
        index.insert(
            make_documents_df(spark, documents).withColumn(
                "text", raise_error("unreadable").cast("string")
            )
        )
    index.insert(make_documents_df(spark, []))
    assert_matches_reference(spark, LineIndex(spark, str(tmp_path)), documents, [])
    assert drop_frequent_lines(make_documents_df(spark, []), index).isEmpty()
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), LineRule())
