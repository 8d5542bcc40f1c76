"""Vectorized BPE encoding of short text fragments.

Token ids are stored as one binary value per row, packed as little-endian unsigned 32-bit integers. This is the layout
that trainers memory-map, and it can be read with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.models import BPE

from barloom.llm.batches import binary_array, flatten_binary_array

ID_TYPE = "<u4"
ID_BYTES = 4

# Bytes that a byte-level vocabulary leaves unescaped. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNESCAPE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100))
_ESCAPE = {byte: code_point for code_point, byte in _UNESCAPE.items()}

# The vectorized merge is quadratic in fragment length, so rare longer fragments fall back to the tokenizers library.
_MAX_WIDTH = 64
_REMOVED = -1


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_UNESCAPE).encode("latin-1")


class FragmentEncoder:
    """BPE encoder for texts pre-tokenized into independent fragments. Each distinct fragment is encoded only once."""

    def __init__(self, settings: Mapping, model: BPE) -> None:
        """``settings`` is the ``model`` section of a tokenizer file, and ``model`` is the BPE model loaded from it."""
        vocab, self._model = settings["vocab"], model
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        alphabet = bytes(range(256)).decode("latin-1").translate(_ESCAPE)
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + (model.end_of_word_suffix or "")] for char in alphabet],
            np.int32,
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
    ) -> pa.Array:
        """Return the token ids of the texts delimited by ``offsets``.

        ``is_start`` marks the first byte of each fragment, and must be set for the first byte of each text.
        """
        bounds = np.append(np.flatnonzero(is_start), len(data))
        fragments = binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._encode_each(fragments.dictionary).take(fragments.indices)
        )
        return binary_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(fragments)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self._byte_ids[data]
        ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        is_short = lengths <= _MAX_WIDTH
        merged = self._merge(ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens = self._model.tokenize(
                data[start : start + length]
                .tobytes()
                .decode("latin-1")
                .translate(_ESCAPE)
            )
            merged[start : start + len(tokens)] = [token.id for token in tokens]
        token_positions = np.flatnonzero(merged != _REMOVED)
        return binary_array(
            merged[token_positions].astype(ID_TYPE),
            token_positions.searchsorted(offsets) * ID_BYTES,
        )

    def _merge(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges and return each fragment's tokens at its start offset, padded with ``_REMOVED``.

        Fragments are rows of a matrix. In each iteration, every row either merges its leftmost lowest-rank pair or is
        written to the output. The matrix then shrinks by one column, and fragments of the new width are appended.
        """
        merged = np.full_like(ids, _REMOVED)
        initial_ranks = self._ranks(ids[:-1], ids[1:])
        max_len = lengths.max(initial=1)
        offsets = starts[:0]
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for width in range(max_len, 1, -1):
            columns = np.arange(width)
            new_positions = starts[lengths == width, None] + columns
            offsets = np.append(offsets, new_positions[:, 0])
            tokens = np.vstack([tokens, ids[new_positions]])
            ranks = np.vstack([ranks, initial_ranks[new_positions[:, :-1]]])
            best_pair = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(best_pair)), best_pair]
            can_merge = best_rank < len(self._results)
            merged[offsets[~can_merge, None] + columns] = tokens[~can_merge]

            keep_mask = (columns != best_pair[:, None]) & can_merge[:, None]
            offsets = offsets[can_merge]
            best_pair = best_pair[can_merge]
            tokens = tokens[keep_mask].reshape(len(offsets), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(offsets), width - 2)
            tokens[np.arange(len(best_pair)), best_pair] = self._results[
                best_rank[can_merge]
            ]
            for pair in (best_pair - 1, best_pair):
                rows = np.flatnonzero((pair >= 0) & (pair < width - 2))
                ranks[rows, pair[rows]] = self._ranks(
                    tokens[rows, pair[rows]], tokens[rows, pair[rows] + 1]
                )
        merged[offsets], merged[starts[lengths == 1]] = (
            tokens[:, 0],
            ids[starts[lengths == 1]],
        )
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or the maximum uint32 if the pair has no merge rule."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )
