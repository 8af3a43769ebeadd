"""Word-level encoding cache for byte-level BPE with the GPT-2 pre-tokenization pattern."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.batches import (
    to_binary_array,
    flatten_binary,
    flatten_lists,
    hash_values,
    to_list_array,
)

# Matches contractions, letters, digits, symbols and whitespace. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_BYTES = 56 * 2**20

_ALPHANUMERIC, _SIGN, _SPACE, _OTHER_BLANK, _MAYBE_BLANK, _NOT_ASCII = range(6)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _MAYBE_BLANK if byte in _WHITESPACE_LEAD_BYTES else _NOT_ASCII
    if chr(byte).isspace():
        return _SPACE if byte == 0x20 else _OTHER_BLANK
    return _ALPHANUMERIC if chr(byte).isalnum() else _SIGN


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a ``SPLIT_PATTERN`` match starts in any context, plus the end offset.

    These are the start of each text, a space before non-whitespace, and an ASCII symbol or whitespace
    after an ASCII alphanumeric. Splitting each segment yields the same matches as splitting the full text.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (prev_class == _SPACE) & (
        (next_class <= _SIGN) | (next_class == _NOT_ASCII)
    )
    is_start[1:-1] |= (
        (prev_class == _ALPHANUMERIC)
        & (next_class >= _SIGN)
        & (next_class <= _OTHER_BLANK)
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class WordCache:
    """Encodes texts word by word and caches the token IDs. The cache is cleared once it exceeds ``max_bytes``.

    ``encode_words`` is called for cache misses. Words and token IDs are stored in flat arrays with a
    sorted hash index, which uses a third of the memory of a dict.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token IDs of each text."""
        if (
            sum(
                array.nbytes
                for array in (self._words, self._ids, self._hashes, self._slots)
            )
            > self._max_bytes
        ):
            self._forget()
        data, offsets = flatten_binary(texts)
        word_starts = find_word_starts(data, offsets)
        words = to_binary_array(data, word_starts).dictionary_encode()
        slots = self._slots_of(words.dictionary)
        token_bytes, byte_offsets = flatten_binary(
            self._ids.take(slots).take(words.indices)
        )
        return to_list_array(
            token_bytes.view(np.int32),
            byte_offsets[np.searchsorted(word_starts, offsets)] // 4,
        )

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel with the maximum hash, which keeps lookups in bounds."""
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes, self._slots = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _slots_of(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's cache slot, encoding and inserting any misses. ``words`` must be distinct."""
        hashes = hash_values(words)
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        slots = np.empty(len(words), np.int32)
        slots[sort_order] = self._slots[positions]
        is_miss = pc.not_equal(self._words.take(slots), words).to_numpy(
            zero_copy_only=False
        )[sort_order]
        if is_miss.any():
            miss_indices = sort_order[is_miss]
            new_words = words.take(miss_indices)
            token_ids, offsets = flatten_lists(
                self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
            )
            slots[miss_indices] = len(self._words) + np.arange(len(miss_indices))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, to_binary_array(token_ids.astype(np.int32), offsets)]
            )
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[miss_indices]
            )
            self._slots = np.insert(
                self._slots, positions[is_miss], slots[miss_indices]
            )
        return slots
