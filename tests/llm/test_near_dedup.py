from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from barloom.llm import crowds, near_dedup, queries
from barloom.llm.bag_minhash import (
    ShingleBag,
    build_shingle_bag,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from barloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.corpora import (
    make_documents_df,
    collect_ranked_documents,
    find_connected_components,
    make_edge_case_documents,
    ordered,
    random_text,
    apply_random_edits,
)


def bag_of(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_dedup(documents, threshold=0.8):
    """Map each document to the representative of its near-duplicate class. Input must be sorted earliest first."""
    bags = [bag_of(text) for _, text in documents]
    inverted_index = defaultdict(list)
    for index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(index)
    candidate_pairs = {
        pair
        for indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(indices, 2)
    }
    edges = [
        (left, right)
        for left, right in candidate_pairs
        if jaccard(bags[left], bags[right]) >= threshold
    ]
    return {
        documents[index]: documents[root]
        for index, root in find_connected_components(range(len(bags)), edges).items()
    }


def make_near_duplicate_groups():
    """Build variants of one text, a chain of small edits, shared-prefix texts, and texts differing in repeat count."""
    rng = random.Random(4)
    base = random_text(rng, 200)
    chain = [random_text(rng, 200)]
    prefix = random_text(rng, 100)
    phrase = random_text(rng, 10)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(90)),
        *chain,
        *(f"{prefix} {random_text(rng, rng.randint(8, 40))}" for _ in range(40)),
        *(" ".join([phrase] * repeats) for repeats in (3, 20, 22, 60)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 40, [1] * 30),
        ([3], [7]),
        ([1000, 5, 1], [300, 6, 2]),
        ([2] * 300, [3] * 200),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    rng, match_rates = np.random.default_rng(0), []
    for _ in range(40):
        shingles = rng.integers(2**64, size=len(one), dtype=np.uint64)
        signatures = compute_signatures(
            [
                ShingleBag(shingles[: len(counts)], np.array(counts))
                for counts in (one, other)
            ],
            500,
        )
        match_rates.append(np.mean(signatures[0] == signatures[1]))
    overlap = sum(map(min, one, other))
    assert np.mean(match_rates) == pytest.approx(
        overlap / (sum(one) + sum(other) - overlap), abs=0.015
    )


def test_signatures_are_independent_of_batching():
    bags = [
        build_shingle_bag((text or "").encode(), 5)
        for _, text in make_edge_case_documents()
    ]
    assert (
        compute_signatures(bags, 125)
        == np.concatenate([compute_signatures([bag], 125) for bag in bags])
    ).all()


def test_pairwise_weighted_jaccard_is_exact():
    texts = [
        text or ""
        for _, text in [
            *make_near_duplicate_groups()[:50],
            *make_edge_case_documents(5000),
            *make_edge_case_documents(5000)[6:7],
        ]
    ]
    bags = list(map(bag_of, texts))
    actual = pairwise_weighted_jaccard(
        [build_shingle_bag(text.encode(), 5) for text in texts]
    )
    assert actual.tolist() == [
        [jaccard(left, right) for right in bags] for left in bags
    ]


@pytest.mark.parametrize("threshold", [0.02, 0.3, 0.5, 0.8, 0.95, 1])
def test_lsh_banding_bounds_false_negative_rate_at_every_threshold(threshold):
    bands, rows_per_band = SimilarityConfig(threshold).banding
    assert (1 - threshold**rows_per_band) ** bands <= 5e-5 and (
        bands * rows_per_band <= 128 or rows_per_band == 1
    )


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 2**21), (0.8, 4_000), (0.6, 20_000)]
)
def test_near_duplicate_classes_match_brute_force(spark, threshold, block_bytes):
    documents = [*make_near_duplicate_groups(), *make_edge_case_documents()]
    docs_df = make_documents_df(spark, documents)
    representatives = brute_force_dedup(collect_ranked_documents(docs_df), threshold)
    sizes = Counter(representatives[doc] for doc in documents)
    expected = [
        (
            doc[0],
            representatives[doc][0],
            sizes[representatives[doc]],
            representatives[doc] == doc,
        )
        for doc in documents
    ]
    classes_df = find_near_duplicate_classes(
        docs_df, SimilarityConfig(threshold, block_bytes=block_bytes)
    )
    assert ordered(classes_df.collect()) == ordered(expected)


def test_link_dense_groups_matches_brute_force_classes(spark):
    rng = random.Random(8)
    base = random_text(rng, 60)
    words = random_text(rng, 54).split()
    pair_at_threshold = [" ".join(words), " ".join(words[:44])]
    trimmed_texts = [
        " ".join(apply_random_edits(rng, base, 2).split()[rng.randint(0, 9) :])
        for _ in range(400)
    ]
    texts = [
        *pair_at_threshold,
        *trimmed_texts,
        *(text for _, text in make_near_duplicate_groups()),
    ]
    members = [
        (b"a" if n < 402 else b"b", n.to_bytes(2), n.to_bytes(2), text.encode())
        for n, text in enumerate(texts)
    ]
    members_df = spark.createDataFrame(
        members, "crowd binary, node binary, root binary, text binary"
    )
    edges = [
        tuple(map(int.from_bytes, edge))
        for edge in crowds.link_dense_groups(members_df, 0.8, 5, 30_000).collect()
    ]
    expected = {
        doc[0]: representative[0]
        for doc, representative in brute_force_dedup(list(enumerate(texts))).items()
    }
    assert find_connected_components(range(len(texts)), edges) == expected
    assert expected[1] == 0 and 100 < len(set(expected.values())) < len(texts) - 100


@pytest.fixture
def sent(monkeypatch):
    """Record the number of distinct rows sent to tiles in each comparison."""
    row_counts = []

    def count_and_call(compare, tiles_df, *args):
        row_counts.append(tiles_df.distinct().count())
        return compare(tiles_df, *args)

    monkeypatch.setattr(
        near_dedup, "_verify", partial(count_and_call, near_dedup._verify)
    )
    monkeypatch.setattr(crowds, "_compare", partial(count_and_call, crowds._compare))
    return row_counts


@pytest.mark.parametrize("kind", ["boilerplate", "loose copies"])
def test_avoids_all_pairs_comparison_for_dense_group_below_threshold(spark, sent, kind):
    rng = random.Random(16)
    base = random_text(rng, 150)
    texts = [
        (
            f"{base} {random_text(rng, 50)}"
            if kind == "boilerplate"
            else apply_random_edits(rng, base, 6)
        )
        for _ in range(1_500)
    ]
    texts.append(apply_random_edits(rng, texts[7], 3))
    classes_df = find_near_duplicate_classes(
        make_documents_df(spark, list(enumerate(texts))),
        SimilarityConfig(block_bytes=40_000),
    )
    edges = np.argwhere(
        pairwise_weighted_jaccard(
            [build_shingle_bag(text.encode(), 5) for text in texts]
        )
        >= 0.8
    ).tolist()
    assert dict(row[:2] for row in classes_df.collect()) == find_connected_components(
        range(len(texts)), edges
    )
    assert [7, 1_500] in edges and sum(sent) < 3 * len(texts)


def test_keeps_exactly_one_unmodified_row_per_class(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (*doc, "node")
        for doc in set(brute_force_dedup(collect_ranked_documents(docs_df)).values())
    ]
    assert ordered(
        deduplicated_df.select("doc_id", "text", "node").collect()
    ) == ordered(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (doc[0], representative[0], doc == representative)
        for doc, representative in brute_force_dedup(list(corpus_texts.items())).items()
    ]
    result_df = queries.minhash_near_dedup(spark, corpus_dir).select(
        "doc_id", "class_id", "kept"
    )
    assert ordered(result_df.collect()) == ordered(expected)
