"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve the
input columns and pass through null IDs, labels and other columns unchanged. Empty input produces empty output.
Every stage sends full texts to Python workers and may run in its own session, so each sets a small Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from barloom.llm.batches import configure_arrow_batch_size
from barloom.llm.corpus import materialize
from barloom.llm.language import drop_unidentified, train_dictionaries
from barloom.llm.line_dedup import remove_repeated_units
from barloom.llm.near_dedup import drop_near_duplicates
from barloom.llm.packing import pack_pieces, tokenize_into_pieces
from barloom.llm.queries import WORD_TOKENIZER, read_documents, resolve_tokenizer_path
from barloom.storage import staging_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a language in the labelled rows."""
    configure_arrow_batch_size(spark)
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping the row with the lowest ID in each cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier lines and passages, drop rows left blank, and recompute ``n_chars`` if present."""
    configure_arrow_batch_size(spark)
    deduplicated_df = remove_repeated_units(docs, spans_column=None).where(
        col("text").rlike(r"\S")
    )
    length_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return deduplicated_df.withColumns(length_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 2,048-token sequence.

    A null text becomes a single EOS token.
    """
    configure_arrow_batch_size(spark)
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_substrings),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each reads its input from a Parquet table in the shared folder.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs, (*filter_stages, packing_stage) = read_documents(spark, sf_dir), (
        stage_fn for _, stage_fn in STAGES
    )
    for stage_fn in filter_stages:
        with staging_scope() as run_outside_scope:
            docs = run_outside_scope(materialize, stage_fn(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
