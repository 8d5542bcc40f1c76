"""Substring deduplication by hashing normalised lines or paragraphs.

Each unit is hashed, the hashes are grouped across the corpus, and only the first occurrence of each is kept. The
grouping is an aggregation, so even a hot key, such as a line shared by a third of all documents, is reduced map-side.

Line hashes alone would miss a passage pasted into the middle of a line. Each passage (a sliding window of words) is
therefore represented by its minimizer: a shorter, content-defined segment, or *stretch*, which goes through the same
aggregation as lines. About fifteen adjacent passages share a segment. A passage can only be a duplicate if its
segment is, so the second pass hashes and groups only the passages of duplicate segments.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.anchors import sliding_argmin
from barloom.llm.batches import merge_spans, split_batches, mix64
from barloom.llm.corpus import (
    RANK_COLUMNS,
    expand_struct,
    materialize,
    rank_columns,
    text_bytes,
)
from barloom.llm.skew import with_group_totals

_UNIT_SEPARATORS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n[^\S\n]*\n"),
}
_SEGMENT_FRACTION = 0.4
# Within a text, a run of passages is numbered start * _RUN + length. Lines are numbered -1, -2, and so on.
_RUN = 2**32
_HASH_BYTES = 8
_OCCURRENCE_SCHEMA = "id_rank long, text_rank long, digest binary, number long"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_TYPE = pa.struct([("shortened", pa.string()), ("removed", _SPANS_TYPE)])


def remove_repeated_units(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    passage_words: int | None = 50,
    spans_column: str | None = "removed",
) -> DataFrame:
    """Remove duplicate lines or paragraphs from ``text``, keeping the first occurrence of each. No rows are dropped.

    There is no minimum length, so a lone ``}`` or ``Yes.`` is deduplicated too. Use paragraphs for code or dialogue.

    Units are compared word by word after NFC normalisation and case folding, ignoring ASCII whitespace. The first
    occurrence is the leftmost one in the lowest-ranked document. Texts without duplicates, including null and empty
    ones, are unchanged; a text made up entirely of duplicates becomes blank. Rows with the same id and text are not
    treated as duplicates of each other. Other columns pass through unchanged.

    Args:
        passage_words: also remove every window of this many consecutive words that has an earlier occurrence in the
            original texts, ignoring line breaks. Nothing else is removed. ``None`` removes whole units only.
        spans_column: output column for the ``start`` and ``end`` of each removed span, as code point offsets into
            the original text. Overwrites an existing column of that name.
    """
    splitter = _UnitSplitter(_UNIT_SEPARATORS[unit], passage_words)
    texts = docs.select(*rank_columns(), text_bytes().alias("text"))
    occurrences = texts.mapInArrow(
        partial(_flat_map_texts, find=splitter.first_occurrences), _OCCURRENCE_SCHEMA
    )
    earliest = (
        occurrences.groupBy("digest")
        .agg(_first_occurrence(), F.count("*").alias("texts"))
        .select("place.*", "texts")
    )
    shared_numbers = collect_list(
        when((col("texts") > 1) & (col("number") > 0), col("number"))
    ).alias("copied")
    retained = materialize(
        earliest.groupBy(*RANK_COLUMNS).agg(
            collect_list("number").alias("staying"), shared_numbers
        )
    )

    input_docs = docs.drop(spans_column) if spans_column else docs
    rows = input_docs.select(struct("*").alias("row"), *rank_columns()).join(
        retained.hint("merge"), list(RANK_COLUMNS), "left"
    )
    retained_numbers = _or_empty("staying")
    if passage_words:
        annotated_texts = texts.join(retained.hint("merge"), list(RANK_COLUMNS), "left")
        rows = rows.join(
            materialize(_find_first_passages(annotated_texts, splitter)).hint("merge"),
            list(RANK_COLUMNS),
            "left",
        )
        retained_numbers = concat(retained_numbers, _or_empty("firsts"))
    original_text = col("row.text").cast("string")
    dedup_udf = arrow_udf(
        lambda raw, numbers: splitter.cut(raw, numbers), from_arrow_type(_RESULT_TYPE)
    )
    result = dedup_udf(
        coalesce(original_text, lit("")).cast("binary"), retained_numbers
    )
    updated_row = (
        col("row").withField("text", coalesce("shortened", original_text)).alias("row")
    )
    spans = [col("removed").alias(spans_column)] if spans_column else []
    return (
        rows.select("row", expand_struct(result))
        .select(updated_row, "removed")
        .select("row.*", *spans)
    )


def _find_first_passages(texts: DataFrame, splitter: _UnitSplitter) -> DataFrame:
    """Find the first occurrence of each passage of a duplicate segment, collected per text as ``firsts``."""
    inputs = texts.select(
        *RANK_COLUMNS,
        "text",
        *(_or_empty(name).alias(name) for name in ("staying", "copied")),
    )
    find = partial(_flat_map_texts, find=splitter.repeated_stretches)
    occurrences = inputs.mapInArrow(find, f"{_OCCURRENCE_SCHEMA}, passages binary")
    # Among occurrences with identical passages only the earliest matters, and only if the segment has other variants.
    variants = materialize(
        occurrences.groupBy("digest", "passages").agg(_first_occurrence())
    )
    candidates = with_group_totals(
        variants,
        ["digest"],
        "passages",
        {"count": F.count("*")},
        having=col("count") > 1,
    )
    number = col("place.number")
    offset = col("step")
    passages = candidates.withColumn(
        "step", explode(sequence(lit(0), number % _RUN - 1))
    ).select(
        "digest",
        substring(
            "passages", (offset * _HASH_BYTES + 1).cast("int"), lit(_HASH_BYTES)
        ).alias("passage"),
        *(f"place.{name}" for name in RANK_COLUMNS),
        (number - number % _RUN + offset * _RUN + 1).alias("number"),
    )
    earliest = (
        passages.groupBy("digest", "passage").agg(_first_occurrence()).select("place.*")
    )
    return earliest.groupBy(*RANK_COLUMNS).agg(collect_list("number").alias("firsts"))


def _first_occurrence() -> Column:
    return F.min(struct(*RANK_COLUMNS, "number")).alias("place")


def _or_empty(column_name: str) -> Column:
    return coalesce(column_name, array())


def _flat_map_texts(
    batches: Iterator[pa.RecordBatch], find: Callable[..., Collection]
) -> Iterator[pa.RecordBatch]:
    """Apply ``find`` to each text and its extra columns, and yield the resulting rows prefixed with the text's rank."""
    for batch in split_batches(batches, "text"):
        texts, *lists = batch.drop_columns(RANK_COLUMNS).columns
        results = list(map(find, texts.to_pylist(), *map(_as_sets, lists)))
        if columns := list(zip(*chain.from_iterable(results))):
            ranks = batch.select(RANK_COLUMNS).take(
                np.repeat(np.arange(len(batch)), list(map(len, results)))
            )
            yield pa.record_batch(
                dict(
                    zip(
                        [*RANK_COLUMNS, "digest", "number", "passages"],
                        [*ranks.columns, *columns],
                    )
                )
            )


def _as_sets(lists: pa.ListArray) -> Iterator[set[int]]:
    return (set(numbers.values.to_numpy().tolist()) for numbers in lists)


@dataclass(frozen=True)
class _UnitSplitter:
    """Splits text into lines and passages. A segment takes the number of the run of passages that share it."""

    breaks: re.Pattern[bytes]
    passage_words: int | None

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and self.passage_words * _SEGMENT_FRACTION < 2
        ):
            raise ValueError(
                f"passage_words must be at least {2 / _SEGMENT_FRACTION:.0f}"
            )

    def first_occurrences(self, raw: bytes) -> Collection[tuple[bytes, int]]:
        """Return each distinct line or segment digest in a text, with the number of its first occurrence."""
        hashes, lines = self._hash_words(raw)
        words = hashes.data
        line_digests = [
            (xxhash.xxh3_128_digest(words[start:end]), number)
            for number, start, end in lines
        ]
        return dict(reversed([*line_digests, *self._stretches(hashes)])).items()

    def repeated_stretches(
        self, raw: bytes, retained: set[int], shared: set[int]
    ) -> list[tuple[bytes, int, bytes]]:
        """Return the digest, number and passage hashes of each segment that occurs more than once."""
        if not shared and not self._repeated_passages(len(raw.split()), retained):
            return []
        hashes, _ = self._hash_words(raw)
        words = hashes.data
        segments = self._stretches(hashes)

        def hash_passages(number: int) -> bytes:
            run_start, count = divmod(number, _RUN)
            windows = (
                words[start : start + self.passage_words]
                for start in range(run_start, run_start + count)
            )
            return b"".join(map(xxhash.xxh3_64_digest, windows))

        # A segment that repeats only within this text is not in `shared`, so match its occurrences by digest.
        duplicate_digests = {
            digest
            for digest, number in segments
            if number in shared or number not in retained
        }
        return [
            (digest, number, hash_passages(number))
            for digest, number in segments
            if digest in duplicate_digests
        ]

    def cut(self, texts: pa.Array, retained: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._cut_one(raw.as_py(), numbers)
                for raw, numbers in zip(texts, _as_sets(retained))
            ],
            _RESULT_TYPE,
        )

    def _cut_one(
        self, raw: bytes, retained: set[int]
    ) -> tuple[str | None, list[tuple[int, int]]]:
        word_counts = [len(line.split()) for line in self.breaks.split(raw)]
        duplicate_ranges = [
            (start, end)
            for number, start, end in _line_word_ranges(word_counts)
            if number not in retained
        ]
        duplicate_ranges += self._repeated_passages(sum(word_counts), retained)
        if not duplicate_ranges:
            return None, []
        text, (starts, ends) = (
            raw.decode(errors="replace"),
            np.array(duplicate_ranges).T,
        )
        word_spans = _word_spans(text)
        merged_ranges = zip(*merge_spans(starts, ends - 1))
        padded_spans = np.array(
            [
                _span_with_whitespace(text, word_spans, first, last + 1)
                for first, last in merged_ranges
            ]
        )
        spans = list(zip(*(bounds.tolist() for bounds in merge_spans(*padded_spans.T))))
        bounds = [0, *chain.from_iterable(spans), len(text)]
        return (
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
            spans,
        )

    def _hash_words(self, raw: bytes) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """Return the hashes of the normalised words and the word range of each line."""
        normalised = (
            unicodedata.normalize("NFC", raw.decode(errors="replace"))
            .casefold()
            .encode()
        )
        lines = [line.split() for line in self.breaks.split(normalised)]
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_64_digest, chain.from_iterable(lines))), "<u8"
        )
        return hashes, _line_word_ranges(map(len, lines))

    def _stretches(self, hashes: np.ndarray) -> list[tuple[bytes, int]]:
        """Return each segment's digest and number, in text order. The seed avoids collisions with identical lines."""
        if not self.passage_words or len(hashes) < self.passage_words:
            return []
        words = hashes.data
        length = int(self.passage_words * _SEGMENT_FRACTION)
        scores = mix64(hashes[: 1 - length] + 3 * hashes[length - 1 :])
        minimizers = sliding_argmin(scores, self.passage_words - length + 1)
        run_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        return [
            (
                xxhash.xxh3_128_digest(words[start : start + length], seed=1),
                run_start * _RUN + run_end - run_start,
            )
            for start, (run_start, run_end) in zip(
                minimizers[run_starts].tolist(),
                pairwise([*run_starts, len(minimizers)]),
            )
        ]

    def _repeated_passages(
        self, word_count: int, retained: set[int]
    ) -> list[tuple[int, int]]:
        """Return the word ranges covered by passages outside the ``retained`` runs."""
        passage_count = word_count - self.passage_words + 1 if self.passage_words else 0
        ranges, previous_end = [], 0
        for number in [
            *sorted(number for number in retained if number > 0),
            passage_count * _RUN,
        ]:
            run_start, count = divmod(number, _RUN)
            if run_start > previous_end:
                ranges.append((previous_end, run_start - 1 + self.passage_words))
            previous_end = max(previous_end, run_start + count)
        return ranges


def _line_word_ranges(word_counts: Iterable[int]) -> list[tuple[int, int, int]]:
    """Return the number and word range of each non-blank line."""
    ranges = enumerate(pairwise(accumulate(word_counts, initial=0)), start=1)
    return [
        (-line_number, start, end)
        for line_number, (start, end) in ranges
        if start < end
    ]


def _word_spans(text: str) -> np.ndarray:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def _span_with_whitespace(
    text: str, word_spans: np.ndarray, first: int, end: int
) -> tuple[int, int]:
    """Return the span of a word range, extended over whitespace so that removing it leaves adjacent lines intact."""
    start = word_spans[first][0]
    stop = word_spans[end - 1][1]
    previous_stop = word_spans[first - 1][1] if first else 0
    next_start = word_spans[end][0] if end < len(word_spans) else len(text)
    break_before = text.rfind("\n", previous_stop, start)
    break_after = text.find("\n", stop, next_start)
    if first and break_before < 0:
        return previous_stop, stop
    if end < len(word_spans) and break_after < 0:
        return start, next_start
    return break_before + 1, break_after + 1 if break_after >= 0 else len(text)
