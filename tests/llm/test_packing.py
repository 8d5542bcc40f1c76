from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from barloom.llm import queries
from barloom.llm.fragments import ID_TYPE
from barloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_sequences,
    tokenize_into_pieces,
)
from tests.llm.corpora import make_documents_df, make_edge_case_documents, ordered

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def expected_pieces(documents, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def sequence_lengths(rows, capacity):
    """Yield each sequence's length, asserting that it has no gaps or overlaps and does not exceed the capacity."""
    placements_by_sequence = defaultdict(list)
    for row in rows:
        placements_by_sequence[row.sequence_id].append((row.offset, row.length))
    for placements in placements_by_sequence.values():
        offsets, lengths = zip(*sorted(placements))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        yield sum(lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_maximizes_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, num_sequences in plan_sequences(Counter(lengths), 20):
        for _ in range(num_sequences):
            longest, *others = sorted(remaining.elements(), reverse=True)
            totals = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert pattern <= remaining and pattern[longest]
            assert sum(pattern.elements()) == max(
                total for total in totals if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_plan_outperforms_best_fit_when_greedy_choice_is_suboptimal():
    assert list(plan_sequences({3: 2, 2: 4}, 7)) == [(Counter({3: 1, 2: 2}), 2)]


def test_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    histogram = {
        length: int(3e7 * math.exp(-length / 700)) for length in range(1, 2049)
    }
    plan = list(plan_sequences(histogram, 2048))
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        len(plan) < 10_000
        and sum(num_sequences for _, num_sequences in plan) < 1.0001 * lower_bound
    )


@pytest.mark.parametrize(
    "tokenizer_name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)
def test_packs_all_pieces_with_edge_case_rows_and_skewed_lengths(spark, tokenizer_name):
    boundary_docs = [
        (100 + num_words, "a " * num_words) for num_words in (62, 63, 64, 127)
    ]
    documents = [
        *make_edge_case_documents(3000),
        *boundary_docs,
        *((doc_id, "all the same") for doc_id in range(100)),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, documents),
        queries.resolve_tokenizer_path(tokenizer_name),
        64,
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = packed_df.collect()
    expected = expected_pieces(documents, tokenizer_name, 64)
    assert ordered([row[name] for name in PIECE_COLUMNS] for row in rows) == ordered(
        expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequence_lengths(rows, 64)) == sorted(
        len(token_bytes) // 4 for token_bytes in sequences.values()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_custom_tokenizer_falls_back_to_tokenizers_library(spark, tmp_path):
    tokenizer = Tokenizer(WordLevel({"?": 1, "to": 2, "be": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "words.json"))
    piece = tokenize_into_pieces(
        make_documents_df(spark, [(1, "to be or")]), str(tmp_path / "words.json")
    ).first()
    assert np.frombuffer(piece.ids, ID_TYPE).tolist() == [2, 3, 1, 0]


def test_handles_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []),
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_query_sequence_count_is_within_one_of_lower_bound(
    spark, corpus_dir, corpus_texts
):
    rows = queries.sequence_packing(spark, corpus_dir).collect()
    expected = expected_pieces(corpus_texts.items(), queries.WORD_TOKENIZER, 2048)
    assert ordered([row[name] for name in PIECE_COLUMNS] for row in rows) == ordered(
        expected
    )
    lengths = list(sequence_lengths(rows, 2048))
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
