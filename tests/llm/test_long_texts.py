"""Test every operator on a synthetic multi-megabyte text that exceeds the chunk size processed by tasks."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barloom.llm import queries
from barloom.llm.packing import pack_pieces, tokenize_into_pieces
from barloom.llm.simhash import simhash
from tests.llm.corpora import COLLIDING_COLUMNS, random_text
from tests.llm.test_simhash import reference_simhash as plain_fingerprint

_RNG = random.Random(1)
ENDING = random_text(_RNG, 60) + " all rights reserved"
LONG_TEXT = " ".join(
    [*_RNG.choices(random_text(_RNG, 2_000).split(), k=450_000), ENDING]
)
LONG_TEXT_BYTES = LONG_TEXT.encode()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a corpus directory holding the long text's ending (doc 0), the long text (1) and a near duplicate (2)."""
    data_dir = tmp_path_factory.mktemp("long")
    texts = [ENDING, LONG_TEXT, f"x {LONG_TEXT}"]
    columns = {
        "doc_id": [0, 1, 2],
        "text": texts,
        "lang": ["xa", "xb", "xb"],
        "source": ["web"] * 3,
    }
    pq.write_table(
        pa.table(columns | {"n_chars": list(map(len, texts))}),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.fixture
def run(spark, folder):
    return lambda query: sorted(query(spark, folder).collect())


def test_license_scan_reaches_end_of_text(run):
    assert run(queries.license_scan)[1].last_word == 450_060


def test_suffix_array_dedup_removes_duplicate_bytes_at_end_of_text(run):
    assert [row.n_removed for row in run(queries.suffix_array_dedup)] == [
        0,
        len(ENDING.encode()),
        len(LONG_TEXT_BYTES),
    ]


def test_substring_dedup_removes_duplicate_passages_at_end_of_text(run):
    assert [row.text for row in run(queries.substring_dedup)] == [
        ENDING,
        LONG_TEXT.removesuffix(f" {ENDING}"),
        "x",
    ]


def test_minhash_detects_near_duplicate(run):
    assert [row.class_id for row in run(queries.minhash_near_dedup)] == [0, 1, 1]


def test_identifies_language(run):
    assert run(queries.language_id)[1].lang_pred == "xb"


def test_bpe_round_trip_is_lossless(run):
    assert (
        run(queries.bpe_round_trip)[1].decoded_sha256
        == hashlib.sha256(LONG_TEXT_BYTES).hexdigest()
    )


def test_sharding_uses_full_text_size(run):
    assert run(queries.slot_sharding)[1].size == len(LONG_TEXT_BYTES) + 8


def test_simhash_covers_all_words(spark, folder):
    assert dict(simhash(queries.read_documents(spark, folder)).collect())[
        1
    ] == plain_fingerprint(LONG_TEXT)


def test_packs_all_tokens_despite_colliding_column_names(spark, folder):
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    pieces_df = tokenize_into_pieces(
        queries.read_documents(spark, folder).where("doc_id = 1"), tokenizer_path
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {
                name: lit(name)
                for name in COLLIDING_COLUMNS
                if name not in pieces_df.columns
            }
        )
    )
    num_tokens = len(Tokenizer.from_file(tokenizer_path).encode(LONG_TEXT).ids) + 1
    assert packed_df.groupBy("sequences", "row").sum("length").collect() == [
        ("sequences", "row", num_tokens)
    ]
