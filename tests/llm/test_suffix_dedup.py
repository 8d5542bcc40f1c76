from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.anchors import MAX_RUN_LENGTH, find_anchor_runs
from barloom.llm.deep_shallow import rank_suffixes
from barloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_documents_df,
    collect_ranked_documents,
    make_edge_case_documents,
    ordered,
    random_text,
    apply_random_edits,
)


def brute_force_dedup(documents, window):
    """Deduplicate in input order and return each document's byte size, removed spans and retained bytes."""
    seen, results = set(), {}
    for document in documents:
        data = (document[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        results[document] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab", b"\x00", b"\xff", b"abcabcabc"]), max_size=60
    ),
    st.integers(1, 45),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    keys = [(start // 90, data[start : start + depth]) for start in starts]
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, starts // 90, depth)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize("window", [1, 7, 30, 100, 300])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(window):
    rng = random.Random(window)
    passage = random_text(rng, 90)
    texts = [
        text.encode()
        for text in (
            "",
            passage,
            "ab",
            random_text(rng, 11_000) + passage,
            "",
            "a" * 400 + passage,
        )
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    covered, anchors = [], {}
    for runs in find_anchor_runs(np.frombuffer(data, np.uint8), offsets, window):
        for row, run_start, run_length, anchor, anchor_start in zip(*runs):
            assert run_length <= MAX_RUN_LENGTH
            for start in range(run_start, run_start + run_length):
                covered.append((row, start - offsets[row]))
                anchor_and_offset = anchor, anchor_start - start
                assert (
                    anchors.setdefault(data[start : start + window], anchor_and_offset)
                    == anchor_and_offset
                )
    assert covered == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "bucket_contexts"), [(100, 50_000), (100, 2), (9, 3)]
)
def test_dedup_matches_brute_force_on_edge_cases_and_frequent_passages(
    spark, window, bucket_contexts
):
    rng = random.Random(1)
    base_text = random_text(rng, 300)
    shared_line = random_text(rng, 15)
    exact_match = random_text(rng, 40, "abcdef")[:100]
    documents = [
        *(
            (doc_id, apply_random_edits(rng, base_text, doc_id % 9))
            for doc_id in range(20)
        ),
        *(
            (
                doc_id,
                f"{random_text(rng, 30, 'ab')} {shared_line} {random_text(rng, 30, 'ab')}",
            )
            for doc_id in range(20, 120)
        ),
        (200, f"<{exact_match}>"),
        (201, f"[{exact_match}]"),
        (202, f"({exact_match[:99]})"),
        (203, exact_match[:50]),
        (204, exact_match[50:]),
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(spark, documents)
    expected = brute_force_dedup(collect_ranked_documents(docs), window)
    actual = remove_repeated_bytes(docs, window, bucket_contexts).collect()
    assert ordered(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in actual
    ) == ordered((document[0], *expected[document]) for document in documents)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, _), (size, spans, retained_bytes) in brute_force_dedup(
            corpus_texts.items(), 100
        ).items()
    ]
    assert ordered(queries.suffix_array_dedup(spark, corpus_dir).collect()) == ordered(
        expected
    )
