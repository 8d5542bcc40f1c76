from __future__ import annotations

import hashlib
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import bpe, queries
from barloom.llm.fragments import ID_TYPE
from tests.llm.corpora import make_documents_df, make_edge_case_documents, ordered

# Synthetic fragments that, when concatenated, exercise lookahead and lookbehind in the pre-tokenizer and normalizer.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'!.aelrS9\u2014\u0301\u03a3\u0130\u1100\u1161\u212b",
    *(
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|endoftext",
        "<|ENDOFTEXT|>",
        "a" * 63,
    ),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return bpe.Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def both_readings(request):
    tokenizer_json = Path(queries.resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    assert bpe.is_supported_tokenizer(tokenizer_json)
    return bpe.Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
        ).map("".join),
        max_size=5,
    ),
    st.sampled_from([1, 2**20]),
)
def test_encoding_arbitrary_text_matches_tokenizers_library(
    both_readings, texts, section_bytes
):
    vocabulary, reference_tokenizer = both_readings
    with patch.object(bpe, "_SECTION_BYTES", section_bytes):
        actual = vocabulary.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
    assert actual.to_pylist() == [
        encode_packed_ids(reference_tokenizer, text) for text in texts
    ]


def test_words_are_split_at_boundaries_no_token_spans(vocabulary):
    assert np.flatnonzero(vocabulary.cut(["abQzcd the"]).is_start).tolist() == [
        0,
        2,
        3,
        4,
        6,
    ]


def test_encodes_long_word_without_split_points(vocabulary, library):
    text = "ab" * 50_000
    assert vocabulary.encode(pa.array([text.encode()])).to_pylist() == [
        encode_packed_ids(library, text)
    ]


def test_edge_case_documents_round_trip(spark, tokenizer_file, library):
    documents = make_edge_case_documents()
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, documents), tokenizer_file), tokenizer_file
    )
    expected = [
        (doc_id, encode_packed_ids(library, text), text or "")
        for doc_id, text in documents
    ]
    assert ordered(decoded_df.collect()) == ordered(expected)


def test_decoding_invalid_ids_matches_tokenizers_library(
    spark, tokenizer_file, library
):
    rng = np.random.default_rng(8)
    sequences = [[], [50_256, 99_999, 64], *rng.integers(300, size=(50, 12)).tolist()]
    rows = [
        (doc_id, np.array(ids, ID_TYPE).tobytes())
        for doc_id, ids in enumerate(sequences)
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame([(-1, None), *rows], "doc_id long, ids binary"),
        tokenizer_file,
    )
    expected = [
        "",
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
    ]
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == expected


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []),
            queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        )


def test_query_matches_tokenizers_library(spark, corpus_dir, corpus_texts, library):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = encode_packed_ids(library, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert ordered(queries.bpe_round_trip(spark, corpus_dir).collect()) == ordered(
        expected
    )
