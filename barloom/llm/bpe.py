"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge can only join two bytes that are adjacent in some token. Any byte pair that appears in no token therefore
forces a token boundary, so the fragments between these boundaries can be encoded independently and their ids
concatenated. Fragments are short and repetitive, so each task deduplicates them and applies the merges in bulk.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from barloom.llm.batches import (
    binary_array,
    flatten_binary_array,
    cache_per_worker,
    split_batches,
)
from barloom.llm.corpus import doc_id, text_bytes
from barloom.llm.fragments import ID_BYTES, ID_TYPE, FragmentEncoder, token_bytes
from barloom.llm.words import BareWordSplitter, Words, WordSplitter

# Expected normalizers and first pre-tokenizer of a tokenizer that drops whitespace and uses an end-of-word suffix.
_BARE_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BARE_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# The end of a match is a safe split point: neither word pattern nor any normalizer looks across it.
_WORD_END = re.compile(rb"[!-~](?=[ \n])")
_SECTION_BYTES = 2**20


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full text without a shuffle. Return ``doc_id`` and ``ids`` matching the tokenizers library.

    No special tokens are added, but any that appear in a text are mapped to their ids. A null or empty text has no ids.
    Null and duplicate ``doc_id`` values pass through, and other columns are dropped.
    """
    get_vocabulary = cache_per_worker(
        docs.sparkSession, Vocabulary, _read_definition(tokenizer_path)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": get_vocabulary().encode(batch["text"]),
                }
            )

    return docs.select(doc_id(), text_bytes().alias("text")).mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens, without a shuffle.

    Null ``ids`` are treated as empty, out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_decode_table = cache_per_worker(
        encoded.sparkSession,
        _build_decode_table,
        _token_bytes_by_id(_read_definition(tokenizer_path)),
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            ids, offsets = flatten_binary_array(batch["ids"])
            data, token_offsets = flatten_binary_array(
                get_decode_table().take(
                    np.minimum(ids.view(ID_TYPE), len(get_decode_table()) - 1)
                )
            )
            raw_texts = binary_array(
                data, token_offsets[offsets // ID_BYTES]
            ).to_pylist()
            yield batch.append_column(
                "text", pa.array([text.decode(errors="replace") for text in raw_texts])
            )

    rows = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return rows.mapInArrow(decode_partition, "doc_id long, ids binary, text string")


def is_supported_tokenizer(definition: str) -> bool:
    """Return whether ``Vocabulary`` supports the tokenizer definition: lossless or end-of-word byte-level BPE."""
    config = json.loads(definition)
    return _is_lossless_bpe(config) or _is_end_of_word_bpe(config)


class Vocabulary:
    """A byte-level BPE tokenizer with a lookup table of the byte pairs that force a token boundary."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._fragments = FragmentEncoder(config["model"], tokenizer.model)
        self._special_ids = {
            token["content"]: token["id"].to_bytes(ID_BYTES, "little")
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if _is_end_of_word_bpe(config):
            # The end-of-word suffix is added to every fragment's last byte, so words must not be split further.
            self._words = BareWordSplitter(tokenizer.normalizer)
            self._is_forced = np.zeros(256 * 256, bool)
        else:
            self._words = WordSplitter()
            byte_pairs = {
                pair
                for token in config["model"]["vocab"]
                for pair in pairwise(token_bytes(token))
            }
            self._is_forced = ~np.isin(
                np.arange(256 * 256),
                [first << 8 | second for first, second in byte_pairs],
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each binary text. Very long texts are encoded in sections to bound memory."""
        data, offsets = flatten_binary_array(texts)
        word_ends = (
            _WORD_END.search(data, start)
            for start in range(_SECTION_BYTES, len(data), _SECTION_BYTES)
        )
        section_offsets = np.unique(
            [*offsets, *(match.end() for match in word_ends if match)]
        )
        section_batches = split_batches(
            [pa.record_batch({"text": binary_array(data, section_offsets)})], "text"
        )
        encoded = [
            ids
            for batch in section_batches
            for ids in self._encode_sections(batch["text"].to_pylist())
        ]
        ids, id_offsets = flatten_binary_array(pa.array(encoded, pa.binary()))
        return binary_array(ids, id_offsets[section_offsets.searchsorted(offsets)])

    def cut(self, texts: list[str]) -> Words:
        """Split texts into fragments at forced boundaries and at the pre-tokenizer's word boundaries."""
        data, offsets, is_start = self._words.split(texts)
        is_start[1:] |= self._is_forced.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return Words(data, offsets, is_start)

    def _encode_sections(self, sections: list[bytes]) -> Iterator[bytes]:
        """Yield the packed ids of each section, encoding the parts around special tokens independently."""
        section_parts = [
            self._specials.split(section.decode(errors="replace"))
            for section in sections
        ]
        encoded_parts = iter(
            self._fragments.encode(
                *self.cut([part for parts in section_parts for part in parts[::2]])
            ).to_pylist()
        )
        for parts in section_parts:
            parts[::2], parts[1::2] = islice(encoded_parts, len(parts[::2])), map(
                self._special_ids.get, parts[1::2]
            )
            yield b"".join(parts)


def _read_definition(tokenizer_path: str) -> str:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _is_lossless_bpe(json.loads(definition)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return definition


def _is_lossless_bpe(config: Mapping) -> bool:
    preserves_text = not config["normalizer"] and not config["model"].get(
        "end_of_word_suffix"
    )
    return preserves_text and _is_byte_level(
        config, config["pre_tokenizer"] or {}, use_regex=True
    )


def _is_end_of_word_bpe(config: Mapping) -> bool:
    *splits, last = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    normalizers_match = (config["normalizer"] or {}).get(
        "normalizers"
    ) == _BARE_WORD_NORMALIZERS
    specials_unnormalized = not any(
        token["normalized"] for token in config["added_tokens"]
    )
    return (
        normalizers_match
        and specials_unnormalized
        and splits == [_BARE_WORD_SPLIT]
        and _is_byte_level(config, last, use_regex=False)
    )


def _is_byte_level(config: Mapping, pre_tokenizer: Mapping, use_regex: bool) -> bool:
    unsupported_options = [
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex", True) != use_regex,
        *(
            config["model"].get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(
            _WORD_END.search(token["content"].encode())
            for token in config["added_tokens"]
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        config["model"]["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _token_bytes_by_id(definition: str) -> dict[int, bytes]:
    config = json.loads(definition)
    vocab_bytes = {
        token_id: token_bytes(token)
        for token, token_id in config["model"]["vocab"].items()
    }
    return vocab_bytes | {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }


def _build_decode_table(spellings: dict[int, bytes]) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing empty entry for out-of-vocabulary ids."""
    return pa.array(
        [spellings.get(token_id, b"") for token_id in range(max(spellings) + 2)],
        pa.binary(),
    )
