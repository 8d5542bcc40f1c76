from __future__ import annotations

import random
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barloom.llm import queries
from barloom.llm.batches import BATCH_BYTES_SETTING
from barloom.llm.fragments import ID_TYPE
from barloom.storage import stage
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    apply_random_edits,
)
from tests.llm.test_language import sample_text


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    langs = {doc_id: ("xa", "xb")[doc_id % 2] for doc_id in range(40)}
    clean_docs = {
        doc_id: f"{sample_text(rng, lang, 150)}\n{sample_text(rng, lang, 150)}"
        for doc_id, lang in langs.items()
    }
    passage = " ".join(clean_docs[2].split()[20:100])
    duplicate_docs = {
        100: clean_docs[0],
        101: apply_random_edits(rng, clean_docs[0], 2),
        102: f"{sample_text(rng, 'xa', 100)} {passage} {sample_text(rng, 'xa', 100)}",
        103: clean_docs[4].partition("\n")[0],
    }
    documents = [
        *clean_docs.items(),
        (1, clean_docs[1]),
        *duplicate_docs.items(),
        *make_edge_case_documents(2000),
    ]
    labels = pa.array([langs.get(doc_id) for doc_id, _ in documents])
    docs_df = make_documents_df(
        spark, documents, lang=labels, n_chars=pa.nulls(len(documents), pa.int64())
    )

    stage_outputs = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = stage(stage_fn(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(
            docs_df.where("doc_id BETWEEN 0 AND 9004").orderBy("doc_id").collect()
        )
    identified_ids, near_dedup_ids, substring_dedup_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )
    assert identified_ids == sorted([*clean_docs, 1, *duplicate_docs])
    assert (near_dedup_ids, substring_dedup_ids) == (
        [*clean_docs, 102, 103],
        [*clean_docs, 102],
    )
    texts = {row.doc_id: row.text for row in stage_outputs[-1]}
    assert texts.items() >= clean_docs.items() and len(texts[102].split()) < 215
    assert all(
        row.n_chars == len(row.text) and row.removed == "removed"
        for row in stage_outputs[-1]
    )

    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), ID_TYPE
        )
        assert token_ids.tolist() == [*tokenizer.encode(text).ids, 0]


@pytest.mark.parametrize("counted", [False, True])
def test_every_stage_handles_edge_case_rows_as_documented(spark, tmp_path, counted):
    documents = make_edge_case_documents()
    extra_columns = {"n_chars": pa.nulls(len(documents), pa.int32())} if counted else {}
    input_df = make_documents_df(
        spark, documents, lang=pa.array(["xa"] * len(documents)), **extra_columns
    )
    filter_languages, dedup_documents, dedup_substrings, pack = (
        partial(stage_fn, spark, sf_dir=str(tmp_path))
        for _, stage_fn in corpus_pipeline.STAGES
    )

    def verify_output(df, expected):
        df = stage(df)
        assert df.dtypes == input_df.dtypes and ordered(
            df.select("doc_id", "text").collect()
        ) == ordered(expected)
        return df

    rows_with_letters = [
        row for row in documents if any(map(str.isalpha, row[1] or ""))
    ]
    distinct_rows = set(rows_with_letters) - {(None, dict(documents)[9010])}
    trimmed_rows = [
        (doc_id, "ha " if doc_id == 9008 else text) for doc_id, text in distinct_rows
    ]
    docs_df = verify_output(
        dedup_substrings(
            verify_output(
                dedup_documents(
                    verify_output(filter_languages(input_df), rows_with_letters)
                ),
                distinct_rows,
            )
        ),
        trimmed_rows,
    )

    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text).ids, 0]) for doc_id, text in trimmed_rows
    ]
    expected = [
        (doc_id, *piece)
        for doc_id, token_ids in encoded
        for piece in enumerate(batched(token_ids, 2048))
    ]
    pieces = [
        (row.doc_id, row.piece, tuple(np.frombuffer(row.ids, ID_TYPE).tolist()))
        for row in pack(docs_df).collect()
    ]
    assert ordered(pieces) == ordered(expected)


@pytest.mark.parametrize(("chosen", "limit"), [(None, 2**20), ("3m", 3 * 2**20)])
def test_uses_small_arrow_batches_unless_overridden_by_session_config(
    spark, tmp_path, chosen, limit
):
    session, text_bytes = spark.newSession(), 2**14
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    docs_df = session.range(512, numPartitions=1).selectExpr(
        "id doc_id", f"repeat('a', {text_bytes}) text", "'xa' lang"
    )

    identified_df = corpus_pipeline.keep_identified_languages(
        session, docs_df, str(tmp_path)
    )
    batch_sizes_df = identified_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    batch_sizes = [row.n for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 512
    assert max(batch_sizes) == pytest.approx(limit / text_bytes, abs=1)


def test_handles_empty_input(spark, corpus_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
