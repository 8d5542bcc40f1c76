"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Tokenizer files are read from the directory in
the ``TOKENIZER_DIR`` environment variable. Where an operator outputs texts or token ids, its query reports
their digests, which is enough to audit a run or compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from barloom.llm import bpe
from barloom.llm.boilerplate import drop_frequent_lines
from barloom.llm.clustering import cluster_vectors
from barloom.llm.corpus import doc_id, text_bytes, text_or_empty
from barloom.llm.embedding_dedup import find_near_duplicate_vectors
from barloom.llm.fragments import ID_BYTES
from barloom.llm.language import identify_language, train_dictionaries
from barloom.llm.licenses import scan_licenses
from barloom.llm.line_dedup import remove_repeated_units
from barloom.llm.line_index import LineIndex
from barloom.llm.manifest import Manifest
from barloom.llm.near_dedup import find_near_duplicate_classes
from barloom.llm.packing import pack_pieces, tokenize_into_pieces
from barloom.llm.sharding import SlotMapStore, record_size, shard_documents
from barloom.llm.suffix_dedup import remove_repeated_bytes
from barloom.storage import make_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few 2,048-token sequences as the planner can find, and return each piece's placement."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.drop("ids"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, key phrase count, and first and last key phrase start positions.

    ``score`` is the document's highest coverage of any license template, or 0 if nothing matches.
    """
    scanned = scan_licenses(read_documents(spark, data_dir).select(doc_id(), "text"))
    phrases = F.filter("licenses", lambda match: match["phrase"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        _concat_distinct(phrases["label"]).alias("base_labels"),
        _concat_distinct(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


# DuckDB equivalent of the key phrase columns of ``license_scan``.
KEY_PHRASE_PLACES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), places AS (
    SELECT row_id, place, CASE
        WHEN [word, lead(word) OVER onward] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM words WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), found AS (
    SELECT row_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (row_id)
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report how much is removed per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, and return each text with the removed spans' original offsets."""
    deduplicated = remove_repeated_units(
        read_documents(spark, data_dir).select(doc_id(), "text")
    )
    n_removed = _total_length(col("removed"))
    return deduplicated.select(
        "doc_id",
        "text",
        (length(text_or_empty()) + n_removed).alias("n_chars_before"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "removed",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings linked by a cosine similarity of at least 0.93, and pick one to keep per group."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents are ``held_out`` to measure accuracy."""
    held_out = (crc32(doc_id().cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).select(
        doc_id(), held_out.alias("held_out"), "text", "lang"
    )
    dictionaries = train_dictionaries(docs.where(~col("held_out")))
    return identify_language(docs.drop("lang"), dictionaries).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its byte-level BPE ids and of the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of near-equal byte size. ``slot`` is its position within the shard.

    ``grown_shard`` is null because a document's assignment after adding a shard depends on all other documents' sizes.
    """
    store = SlotMapStore(spark, make_scratch_path(spark, "slot-maps"))
    docs = read_documents(spark, data_dir)
    sized_docs = docs.select(
        doc_id(),
        "text",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return shard_documents(sized_docs, store, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a weighted Jaccard threshold of 0.8."""
    return find_near_duplicate_classes(read_documents(spark, data_dir))


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster, distance and centroid digest, using 16 clusters and three iterations."""
    centroids, assignments = cluster_vectors(read_embeddings(spark, data_dir))
    digests = lit(centroids.digests()).cast("array<string>")
    return assignments.withColumn("centroid_sha256", digests[col("cluster")])


def frequent_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all lines found in ten or more documents, and return line counts and a digest of each remaining text."""
    docs = read_documents(spark, data_dir).select(doc_id(), "text")
    index = LineIndex(spark, make_scratch_path(spark, "line-index"))
    index.insert(docs)
    return drop_frequent_lines(docs, index).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2(text_bytes(), 256).alias("kept_sha256"),
    )


FREQUENT_LINE_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, dense_rank() OVER (ORDER BY doc_id, text) AS document,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_id, doc_id, document, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)
), line_keys AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT document) >= 10 AS frequent FROM lines GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (frequent) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT frequent), '')) AS kept_sha256
FROM lines JOIN line_keys USING (line_key) GROUP BY row_id, doc_id
"""


def manifest_audit(
    spark: SparkSession, data_dir: str, replica: DataFrame | None = None
) -> DataFrame:
    """Build a Merkle manifest with one tree per language, and verify that each document is unchanged in ``replica``.

    If no replica is given, the documents are read again and verified against their own manifest.
    """
    docs = read_documents(spark, data_dir)
    manifest = Manifest.build(docs, make_scratch_path(spark, "manifest"))
    siblings = concat_ws(
        "", transform("proof", lambda step: concat(step["left"], step["right"]))
    )
    return manifest.verify(docs if replica is None else replica).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def _concat_distinct(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
