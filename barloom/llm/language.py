"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text compresses best with the dictionary of its
own language, and the margin over the second-best language serves as the confidence score.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from barloom.llm.batches import cache_per_worker
from barloom.llm.corpus import expand_struct, text_bytes, text_or_empty

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 6
# Compress the whole text in frames of this size; otherwise a long text would act as its own dictionary.
_FRAME_BYTES = 1024
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)

_Compressors = dict[str, zstandard.ZstdCompressor]


def train_dictionaries(
    labelled_docs: DataFrame,
    rows_per_language: int = 512,
    excerpt_bytes: int = 512,
    max_rows: int = 65_536,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a bounded sample of labelled rows that contain at least one letter.

    Each language's texts are hashed into ``rows_per_language`` buckets, keeping the text with the minimum hash in each.
    Sampling is therefore an aggregation that depends only on the texts and labels and ignores duplicates. An excerpt
    is taken from the middle of each sampled text. With very many labels, every language gets fewer buckets so that the
    model never exceeds ``max_rows * excerpt_bytes`` (32 MB by default).
    """
    text = text_bytes()
    start = (greatest(length(text) - excerpt_bytes, lit(0)) / 2).cast("int") + 1
    sample = (
        labelled_docs.where(col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
        .select(
            col("lang").cast("string"),
            xxhash64(text),
            substring(text, start, excerpt_bytes),
        )
        .toDF("lang", "draw", "excerpt")
        .groupBy("lang", pmod("draw", lit(rows_per_language)).alias("place"))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
    )
    excerpts_by_lang = defaultdict(list)
    for row in sample.orderBy("place", "lang").take(max_rows):
        excerpts_by_lang[row.lang].append(
            _normalize(row.excerpt.decode(errors="ignore"))
        )
    return {lang: b" ".join(excerpts) for lang, excerpts in excerpts_by_lang.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected``, using only each row's full text. Requires no shuffle.

    ``lang_pred`` is the language that compresses best, with ties broken by name. ``score`` is the fraction of bytes
    saved relative to the second-best language, and a row is ``rejected`` if it is below ``min_margin``. Texts that are
    null or have no letters get ``und``, score 0 and are rejected. With fewer than two dictionaries there is no margin:
    all other texts score 0, are not rejected, and get the only available language or ``und``.
    """
    prediction = _prediction_column(docs.sparkSession, dictionaries, min_margin)
    return docs.drop(*_PREDICTION_TYPE.names).select("*", expand_struct(prediction))


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the rest unchanged."""
    return docs.where(
        ~_prediction_column(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _prediction_column(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    get_compressors = cache_per_worker(spark, _build_compressors, dict(dictionaries))

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_predict(text.as_py(), get_compressors(), min_margin) for text in texts],
            _PREDICTION_TYPE,
        )

    return arrow_udf(predict_batch, "lang_pred string, score double, rejected boolean")(
        text_bytes()
    )


def _build_compressors(dictionaries: Mapping[str, bytes]) -> _Compressors:
    compressors = {}
    for lang, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_FRAME_BYTES,
            dict_size=len(content),
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        dictionary.precompute_compress(compression_params=params)
        compressors[lang] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
    return compressors


def _predict(
    raw: bytes, compressors: _Compressors, min_margin: float
) -> tuple[str, float, bool]:
    text = raw.decode(errors="replace")
    if not _has_letter(text):
        return UNDETERMINED, 0.0, True
    if len(compressors) < 2:
        return next(iter(compressors), UNDETERMINED), 0.0, False
    data = _normalize(text)
    frames = [
        data[start : start + _FRAME_BYTES]
        for start in range(0, len(data), _FRAME_BYTES)
    ]
    sizes = (
        (sum(map(len, map(compressor.compress, frames))), lang)
        for lang, compressor in compressors.items()
    )
    (best_size, lang), (second_best_size, _) = heapq.nsmallest(2, sizes)
    margin = 1 - best_size / second_best_size
    return lang, margin, margin < min_margin


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _normalize(text: str) -> bytes:
    return text.lower().replace("\n", " ").encode()
