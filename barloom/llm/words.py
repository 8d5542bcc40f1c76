"""Vectorized pre-tokenization: find the word boundaries of a tokenizer's pattern for a batch of texts.

Both patterns split between letters, digits, whitespace and other characters, and around English contractions.
A character's class and normalisation are looked up in the tokenizers library the first time it is seen, so the
boundaries follow that library's Unicode version rather than Python's.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm.batches import run_start_mask

_LETTER, _DIGIT, _SPACE, _OTHER = range(4)
# Suffixes that follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_HANGUL_JAMO = range(0x1100, 0x1200)


class Words(NamedTuple):
    """Concatenated UTF-8 texts delimited by ``offsets``, with a mask of the bytes that start a word."""

    data: np.ndarray
    offsets: np.ndarray
    is_start: np.ndarray


class WordSplitter:
    """Splits texts into words, preserving every character and attaching a leading space to the word after it."""

    def __init__(self) -> None:
        self._classes = _CharacterTable(_character_class)

    def split(self, texts: Sequence[str]) -> Words:
        code_points, offsets = _code_points(texts)
        classes = self._classes[code_points]
        is_text_start = _indices_to_mask(offsets, len(code_points))
        is_word_start = run_start_mask(classes) | is_text_start
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        _split_contractions(code_points, is_word_start, is_text_start)
        return _to_utf8_words(code_points, offsets, is_word_start)


class BareWordSplitter:
    """Applies NFC and lowercasing, drops whitespace, and treats each digit as a separate word."""

    def __init__(self, normalizer: Normalizer) -> None:
        self._normalize = normalizer.normalize_str
        self._classes, self._plain = _CharacterTable(_character_class), _CharacterTable(
            self._is_plain
        )

    def split(self, texts: Sequence[str]) -> Words:
        code_points, offsets = _code_points(texts)
        non_plain_counts = np.diff(
            np.flatnonzero(self._plain[code_points] == 0).searchsorted(offsets)
        )
        normalized = [
            self._normalize(text) if count else text.lower()
            for text, count in zip(texts, non_plain_counts)
        ]
        code_points, offsets = _code_points(normalized)
        classes = self._classes[code_points]
        is_text_start = _indices_to_mask(offsets, len(code_points))
        is_word_start = run_start_mask(classes) | is_text_start | (classes == _DIGIT)
        _split_contractions(code_points, is_word_start, is_text_start)
        non_space = classes != _SPACE
        return _to_utf8_words(
            code_points[non_space],
            offsets - np.flatnonzero(~non_space).searchsorted(offsets),
            is_word_start[non_space],
        )

    def _is_plain(self, character: str) -> bool:
        """Return whether ``str.lower`` matches the normalizer for this character, regardless of context."""
        category = unicodedata.category(character)
        needs_context = (
            category[0] == "M"
            or category == "Cn"
            or character == "Σ"
            or ord(character) in _HANGUL_JAMO
        )
        return character in "\t\n\r" or (
            not needs_context and self._normalize(character) == character.lower()
        )


class _CharacterTable:
    """A lazily populated lookup table from code point to a small integer."""

    def __init__(self, compute_value: Callable[[str], int]) -> None:
        self._work_out = compute_value
        self._values = np.full(0x110000, -1, np.int8)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]):
            self._values[code_point] = self._work_out(chr(code_point))
        return self._values.take(code_points)


def _character_class(character: str) -> int:
    """Classify a character by finding the sample character that the pre-tokenizer joins it with."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "1", _SPACE: "\n"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        _OTHER,
    )


def _split_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_text_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        ends = matches + len(suffix) + 1
        is_word_start[matches + 1], is_word_start[ends[ends < len(code_points)]] = (
            False,
            True,
        )


def _code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.cumsum(
        [0, *map(len, texts)]
    )


def _indices_to_mask(indices: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length + 1, bool)
    mask[indices] = True
    return mask[:-1]


def _to_utf8_words(
    code_points: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> Words:
    data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return Words(
        data,
        byte_offsets[offsets],
        _indices_to_mask(byte_offsets[np.flatnonzero(is_word_start)], len(data)),
    )
