"""Detect license text, even when it is reflowed, commented out, edited or truncated.

A single suffix automaton indexes the words of all templates. One pass over each text gives the longest matching
template segment that ends at each word. Long segments that appear in the same order in both the text and a template
are chained, and a chain that covers enough of its template is a match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barloom.llm.batches import cache_per_worker
from barloom.llm.corpus import expand_struct, text_bytes
from barloom.llm.license_templates import TEMPLATES, Template
from barloom.llm.suffix_automaton import SuffixAutomaton

_SCAN_SCHEMA = """n_words long, licenses array<struct<label: string, phrase: boolean, start: long, end: long, coverage: double,
    template_spans: array<struct<start: int, end: int>>>>"""

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_segment_words: int = 4,
    max_gap: int = 20,
    min_words: int = 12,
    min_coverage: float = 0.4,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the matches in each row's full text ordered by position. Requires no shuffle.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each match has its template's
    ``label`` and ``phrase`` flag, zero-based ``start`` and ``end`` word offsets, the matched ``template_spans``, and
    the fraction of the template matched as ``coverage``. Null and empty texts have no words and no matches. Rows are
    scanned independently, ignoring other columns. Existing ``n_words`` and ``licenses`` columns are replaced.

    Every occurrence of a complete template is a match. Partial matches must meet these thresholds:

    Args:
        min_segment_words: minimum number of consecutive words for a segment to count towards a chain.
        max_gap: maximum number of words between two segments of a chain, in either the text or the template.
        min_words: minimum number of words a chain must cover, which prevents partial matches of short names.
        min_coverage: minimum fraction of its template that a chain must cover.
    """
    settings = (
        [tuple(template) for template in templates],
        min_segment_words,
        max_gap,
        min_words,
        min_coverage,
    )
    get_scanner = cache_per_worker(
        docs.sparkSession, lambda args: _Scanner(*args), settings
    )
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_scanner().scan(text.as_py()) for text in texts], arrow_type
        )

    return docs.drop(*schema.names).select(
        "*", expand_struct(arrow_udf(scan_batch, schema)(text_bytes()))
    )


class _MatchSegment(NamedTuple):
    """A run of words common to a text and a template, located by its exclusive end offset in each."""

    end: int
    template_end: int
    length: int

    @property
    def start(self) -> int:
        return self.end - self.length

    @property
    def template_start(self) -> int:
        return self.template_end - self.length

    def after(self, earlier: _MatchSegment) -> _MatchSegment:
        """Return this segment trimmed so that it does not overlap ``earlier`` in either the text or the template."""
        return self._replace(
            length=min(
                self.length,
                self.end - earlier.end,
                self.template_end - earlier.template_end,
            )
        )


class _Scanner:
    def __init__(
        self,
        templates: Sequence[tuple],
        min_segment_words: int,
        max_gap: int,
        min_words: int,
        min_coverage: float,
    ) -> None:
        self._templates = [Template(*fields) for fields in templates]
        template_words = [
            _words(template.wording.encode()) for template in self._templates
        ]
        self._automaton = SuffixAutomaton(template_words)
        self._sizes = [len(words) for words in template_words]
        self._needed = [max(min_words, min_coverage * size) for size in self._sizes]
        self._min_stretch = min_segment_words
        self._max_gap = max_gap

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        words = _words(text)
        segments: dict[int, set[_MatchSegment]] = defaultdict(set)
        statistics = self._automaton.matching_statistics(
            words, min([self._min_stretch, *self._sizes])
        )
        for (end, length, state), (next_end, next_length, _) in pairwise(
            chain(statistics, [(0, 0, 0)])
        ):
            for template_id in self._automaton.completes[state]:
                if length >= self._sizes[template_id]:
                    segments[template_id].add(
                        _MatchSegment(
                            end, self._sizes[template_id], self._sizes[template_id]
                        )
                    )
            if length >= self._min_stretch and (next_end, next_length) != (
                end + 1,
                length + 1,
            ):
                for template_id, template_end in self._automaton.ends[state]:
                    segments[template_id].add(_MatchSegment(end, template_end, length))
        matches = [
            match
            for template_id, group in segments.items()
            for match in self._matches(template_id, sorted(group))
        ]
        return len(words), sorted(
            matches, key=lambda match: (match["start"], match["end"], match["label"])
        )

    def _matches(
        self, template_id: int, segments: list[_MatchSegment]
    ) -> Iterator[dict]:
        template = self._templates[template_id]
        size = self._sizes[template_id]
        chains = [[segment] for segment in segments if segment.length == size]
        if not template.phrase:
            chains += _find_best_chains(
                [segment for segment in segments if segment.length < size],
                self._max_gap,
            )
        for chain_segments in chains:
            n_covered = sum(segment.length for segment in chain_segments)
            if (
                n_covered >= self._needed[template_id]
                or chain_segments[0].length == size
            ):
                yield {
                    "label": template.label,
                    "phrase": template.phrase,
                    "start": chain_segments[0].start,
                    "end": chain_segments[-1].end,
                    "coverage": n_covered / size,
                    "template_spans": [
                        (segment.template_start, segment.template_end)
                        for segment in chain_segments
                    ],
                }


def _find_best_chains(
    segments: list[_MatchSegment], max_gap: int
) -> Iterator[list[_MatchSegment]]:
    """Yield chains of segments ordered in both text and template, highest coverage first. No segment is reused."""
    n_covered = [segment.length for segment in segments]
    predecessors = [None] * len(segments)
    for index, segment in enumerate(segments):
        for earlier_index in reversed(range(index)):
            earlier = segments[earlier_index]
            if segment.start - earlier.end > max_gap:
                break
            n_added = segment.after(earlier).length
            can_extend = (
                n_added > 0 and segment.template_start - earlier.template_end <= max_gap
            )
            if can_extend and n_covered[earlier_index] + n_added > n_covered[index]:
                n_covered[index], predecessors[index] = (
                    n_covered[earlier_index] + n_added,
                    earlier_index,
                )
    unused = set(range(len(segments)))
    for index in sorted(unused, key=lambda index: -n_covered[index]):
        chain_segments = []
        while index in unused:
            unused.remove(index)
            chain_segments.insert(0, segments[index])
            index = predecessors[index]
        if chain_segments:
            yield [
                chain_segments[0],
                *(later.after(earlier) for earlier, later in pairwise(chain_segments)),
            ]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
