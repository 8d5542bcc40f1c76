"""Pack tokenized documents into training sequences using minimum bin slack.

Which pieces fit together depends only on their lengths, and the sequence capacity bounds the number of distinct
lengths. Packing is therefore planned from a length histogram whose size is independent of the corpus size. Each
piece then looks up its placement by its length and its index among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from barloom.llm.batches import (
    binary_array,
    concat_ranges,
    flatten_binary_array,
    cache_per_worker,
    split_batches,
)
from barloom.llm.bpe import Vocabulary, is_supported_tokenizer
from barloom.llm.corpus import doc_id, materialize, text_bytes
from barloom.llm.fragments import ID_BYTES, ID_TYPE
from barloom.llm.skew import salt

SEQUENCE_TOKENS = 2048

_PLACEMENT_COLUMNS = (
    "seat_length",
    "first_number",
    "sequences",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split rows over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, the packed ``ids``
    and their checksum ``ids_crc32``. A null or empty text yields one piece containing only the EOS token. Rows with a
    null or duplicate ``doc_id`` are split like any other. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        Vocabulary if is_supported_tokenizer(definition) else _LibraryEncoder,
        definition,
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, offsets = flatten_binary_array(get_encoder().encode(batch["text"]))
            ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_BYTES, eos_token_id)
            token_counts = np.diff(offsets) // ID_BYTES + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        ids, np.append(0, np.cumsum(lengths)) * ID_BYTES
                    ),
                }
            )

    texts = docs.select(doc_id(), text_bytes().alias("text"))
    pieces = texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_into_pieces`` output. Drop ``ids`` first to get only the plan.

    Every row gets a unique placement, including duplicates, and each sequence is filled contiguously from offset 0.
    The result does not depend on the input partitioning. Rows are shuffled once, on a salted length key.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    key_columns = ["row.doc_id", "row.piece", "row.ids_crc32"]
    salted = materialize(rows.withColumn("_salt", salt(rows, *key_columns)))
    salt_counts = materialize(
        salted.groupBy("length", "_salt").agg(F.count("*").alias("_pieces"))
    )
    histogram = dict(salt_counts.groupBy("length").agg(F.sum("_pieces")).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold from 1 to {capacity} ids")

    preceding_count = F.sum("_pieces").over(
        Window.partitionBy("length").orderBy("_salt")
    ) - col("_pieces")
    salt_offsets = salt_counts.select(
        "length", "_salt", preceding_count.alias("_earlier")
    ).hint("shuffle_hash")
    index_in_salt = (
        row_number().over(Window.partitionBy("length", "_salt").orderBy(*key_columns))
        - 1
    )
    numbered = salted.join(salt_offsets, ["length", "_salt"]).withColumn(
        "_number", col("_earlier") + index_in_salt
    )

    placements = broadcast(
        pieces.sparkSession.createDataFrame(_build_placement_table(histogram, capacity))
    )
    relative_index = col("_number") - col("first_number")
    in_range = relative_index.between(0, col("sequences") * col("per_sequence") - 1)
    return numbered.join(
        placements, (col("length") == col("seat_length")) & in_range
    ).select(
        "row.*",
        (col("first_sequence") + relative_index % col("sequences")).alias(
            "sequence_id"
        ),
        (
            col("first_offset")
            + floor(relative_index / col("sequences")) * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("seated"))
        .select(
            "sequence_id",
            aggregate("seated.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("seated.doc_id").alias("doc_ids"),
            col("seated.offset").alias("offsets"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (piece counts by length), each with the number of sequences that use it.

    Each pattern starts with the longest remaining piece, since it is the hardest to place later, and adds the
    best-fitting subset of the others. It stays the best fit until one of its lengths runs out, so it is repeated as
    often as possible. The number of patterns thus scales with the number of distinct lengths, not of pieces.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = _find_best_fit(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // n_pieces for length, n_pieces in pattern.items()
        )
        for length, n_pieces in pattern.items():
            remaining[length] -= n_pieces * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def _find_best_fit(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Find the lengths that best fill ``capacity`` by bitset subset sum, where bit n marks a reachable total of n.

    Lengths are tried longest first and the search stops at an exact fit, which saves short pieces for the last gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
    pattern: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from piece index ranges to sequences and offsets, with one row per pattern and length."""
    rows = []
    placed_counts = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, n_pieces in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    placed_counts[length],
                    n_sequences,
                    n_pieces,
                    first_sequence,
                    offset,
                )
            )
            placed_counts[length] += n_pieces * n_sequences
            offset += n_pieces * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


class _LibraryEncoder:
    """Fallback for tokenizers that ``Vocabulary`` does not support. Runs at the speed of the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids_per_text = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text], pa.binary()
        )
