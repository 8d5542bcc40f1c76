from __future__ import annotations

import random
import zlib
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard

from barloom.llm import queries
from barloom.llm.language import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    random_text,
)

# Two synthetic languages with the same alphabet but different vocabularies.
VOCABULARIES = {
    lang: random_text(random.Random(lang), 200).split() for lang in ("xa", "xb")
}


def sample_text(rng, lang, num_words):
    return " ".join(rng.choices(VOCABULARIES[lang], k=num_words))


def make_labelled_df(spark, rows):
    langs, texts = zip(*rows) if rows else ((), ())
    return make_documents_df(
        spark, list(enumerate(texts)), lang=pa.array(langs, pa.string())
    )


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(10)
    return [
        (lang, sample_text(rng, lang, 120)) for lang in VOCABULARIES for _ in range(30)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, lessons):
    return train_dictionaries(make_labelled_df(spark, lessons))


def test_training_ignores_row_order_duplicates_and_rows_without_label_or_letters(
    spark, lessons, dictionaries
):
    noisy_rows = [
        *reversed(lessons),
        *lessons[:1] * 50,
        (None, "no label"),
        ("xc", None),
        ("xc", "123"),
    ]
    assert train_dictionaries(make_labelled_df(spark, noisy_rows)) == dictionaries


def test_training_sample_respects_size_limits(spark, lessons):
    trained = train_dictionaries(
        make_labelled_df(spark, lessons),
        rows_per_language=5,
        excerpt_bytes=20,
        max_rows=6,
    )
    assert trained.keys() == VOCABULARIES.keys() and all(
        40 < len(content) < 63 for content in trained.values()
    )


def test_classifies_on_full_text_and_rejects_low_margin_predictions(
    spark, dictionaries
):
    rng = random.Random(11)
    texts = [
        sample_text(rng, "xa", 40).upper(),
        f"{sample_text(rng, 'xa', 5000)} {sample_text(rng, 'xb', 50_000)}",
        f"{sample_text(rng, 'xa', 5000)} {sample_text(rng, 'xb', 5000)}",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    clear_row, long_row, mixed_row = (
        identify_language(docs_df, dictionaries).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.rejected) for row in (clear_row, long_row)] == [
        ("xa", False),
        ("xb", False),
    ]
    assert (
        mixed_row.rejected
        and mixed_row.lang_pred in dictionaries
        and mixed_row.score < long_row.score < 1
    )
    assert ordered(drop_unidentified(docs_df, dictionaries).collect()) == ordered(
        docs_df.where("doc_id < 2").collect()
    )


@pytest.mark.parametrize("langs", [["xa", "xb"], ["xb"], []])
def test_handles_edge_case_rows_with_any_number_of_languages(
    spark, dictionaries, langs
):
    rows = identify_language(
        make_documents_df(spark, make_edge_case_documents()),
        {lang: dictionaries[lang] for lang in langs},
    ).collect()
    assert ordered((row.doc_id, row.text) for row in rows) == ordered(
        make_edge_case_documents()
    )
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        else:
            assert row.lang_pred in (langs or ["und"]) and 0 <= row.score <= 1
            assert len(langs) > 1 or not row.rejected


def test_breaks_ties_alphabetically_by_language(spark):
    row = identify_language(
        make_documents_df(spark, [(1, "some words")]),
        {"b": b"same content", "a": b"same content"},
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0, True)


def test_handles_empty_input(spark):
    assert train_dictionaries(make_labelled_df(spark, [])) == {}
    assert identify_language(make_documents_df(spark, []), {}).collect() == []


def build_reference_compressor(texts):
    """Build a raw-dictionary compressor from the middle of the lowest-signed-hash text in each of 512 buckets."""
    text_by_hash = {
        (xxhash.xxh64_intdigest(raw, 42) + 2**63) % 2**64 - 2**63: raw
        for raw in map(str.encode, texts)
    }
    text_by_bucket = {
        text_hash % 512: raw
        for text_hash, raw in sorted(text_by_hash.items(), reverse=True)
    }
    excerpts = (
        raw[max(len(raw) - 512, 0) // 2 :][:512]
        for _, raw in sorted(text_by_bucket.items())
    )
    content = b" ".join(
        excerpt.decode(errors="ignore").lower().replace("\n", " ").encode()
        for excerpt in excerpts
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=1024,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def test_query_matches_reference_compression_classifier(spark, corpus_dir):
    docs_pdf = pq.read_table(f"{corpus_dir}/documents.parquet").to_pandas()
    docs_pdf["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs_pdf.doc_id
    ]
    docs_pdf["has_letter"] = [any(map(str.isalpha, text)) for text in docs_pdf.text]
    training_texts = (
        docs_pdf[docs_pdf.has_letter & ~docs_pdf.held_out].groupby("lang").text
    )
    compressors = {
        lang: build_reference_compressor(texts) for lang, texts in training_texts
    }
    expected = []
    for doc in docs_pdf.itertuples():
        frames = list(
            map(bytes, batched(doc.text.lower().replace("\n", " ").encode(), 1024))
        )
        sizes = sorted(
            (sum(len(compressor.compress(frame)) for frame in frames), lang)
            for lang, compressor in compressors.items()
        )
        lang, score = (
            (sizes[0][1], 1 - sizes[0][0] / sizes[1][0])
            if doc.has_letter
            else ("und", 0.0)
        )
        expected.append((doc.doc_id, doc.held_out, lang, score, score < 0.02))
    assert ordered(queries.language_id(spark, corpus_dir).collect()) == ordered(
        expected
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    rows = queries.language_id(spark, corpus_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert held_out.keys() == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        true_labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.97 * len(held_out)

    corrupted_labels = pa.array(
        ["xx" if doc_id in held_out else lang for doc_id, lang in true_labels.items()]
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", corrupted_labels),
        tmp_path / "documents.parquet",
    )
    assert ordered(queries.language_id(spark, str(tmp_path)).collect()) == ordered(rows)
