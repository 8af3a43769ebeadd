"""Split a block of texts into dictionary-encoded words, so that each distinct word is processed once."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from flowwarden.llm.batches import (
    to_binary_array,
    flatten_binary,
    hash_values,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Unicode ranges of the major scripts. Letters outside these ranges are classified as "Other".
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": (
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ),
}
# A script's ID is its index in this tuple.
SCRIPTS = ("None", *SCRIPT_RANGES, "Other")
_COMBINING_MARK = len(SCRIPTS)
_LETTER_CODE_POINT_LIMIT = 0x40000
_NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text i contains ``vocabulary[index[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    index: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        return hash_values(self.vocabulary)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word index and count of each distinct (text, word) pair, in text order."""
        keys, counts = np.unique(
            offsets_to_parent_indices(self.offsets) << 32 | self.index,
            return_counts=True,
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class LetterWords(Words):
    """Words with their start offsets and lengths in code points. The vocabulary is UTF-32 encoded."""

    starts: np.ndarray
    lengths: np.ndarray

    def scripts(self) -> np.ndarray:
        """Return the script ID of each vocabulary word."""
        code_points, offsets = self._letters()
        return _build_code_point_tables()[0][code_points[offsets[:-1]]]

    def grams(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashes of the vocabulary's character n-grams, for n = 1 to ``max_length``.

        Words are padded with a space on each side to distinguish n-grams at word boundaries.
        """
        code_points, offsets = self._letters()
        padded = np.insert(code_points, offsets, ord(" ")).astype(np.uint64)
        space_offsets = offsets + np.arange(len(offsets))
        word_indices = offsets_to_parent_indices(space_offsets)
        remaining_lengths = (
            space_offsets[word_indices + 1] - np.arange(len(word_indices)) + 1
        )
        hashes = np.zeros(len(word_indices), np.uint64)
        for length in range(1, max_length + 1):
            last_chars = padded[length - 1 : length - 1 + len(word_indices)]
            hashes = hashes[: len(last_chars)] * _NGRAM_MULTIPLIER + last_chars
            valid_starts = np.flatnonzero(remaining_lengths >= length)
            yield word_indices[valid_starts], mix64(hashes[valid_starts])

    def prefixes(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and n-letter prefix hashes for n = 1 to ``max_length``, skipping shorter words."""
        code_points, offsets = self._letters()
        word_indices = np.arange(len(self.vocabulary))
        hashes = np.zeros(len(word_indices), np.uint64)
        for position in range(max_length):
            in_bounds = offsets[word_indices] + position < offsets[word_indices + 1]
            word_indices = word_indices[in_bounds]
            hashes = (
                hashes[in_bounds] * _NGRAM_MULTIPLIER
                + code_points[offsets[word_indices] + position]
            )
            yield word_indices, mix64(hashes)

    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary(self.vocabulary)
        return data.view(np.uint32), offsets // 4


def split_on_whitespace(texts: pa.LargeBinaryArray) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = flatten_binary(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return Words(*_extract_runs(data, in_word, offsets)[:3])


def split_letter_words(texts: pa.LargeBinaryArray) -> LetterWords:
    """Split texts into lowercased runs of same-script letters, including their combining marks."""
    strings = [
        text.decode(errors="replace") + " "
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    script_table, lowercase_table = _build_code_point_tables()
    scripts = script_table[code_points]
    if (is_mark := scripts == _COMBINING_MARK).any():
        scripts[is_mark] = 0
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(scripts))))
        ]
    return LetterWords(
        *_extract_runs(
            lowercase_table[code_points],
            scripts,
            lengths_to_offsets(list(map(len, strings))),
        )
    )


def _extract_runs(
    code_units: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> tuple:
    """Return the :class:`LetterWords` fields for runs of code units with the same non-zero class."""
    is_boundary = np.zeros(len(code_units) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_run_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[word_run_indices]
    lengths = np.diff(boundaries)[word_run_indices]
    words = to_binary_array(
        code_units[classes.astype(bool, copy=False)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    starts -= np.repeat(text_offsets[:-1], np.diff(offsets))
    return (
        words.dictionary,
        words.indices.to_numpy().astype(np.intp),
        offsets,
        starts,
        lengths,
    )


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its script ID and its lowercase form."""
    script_table = np.full(sys.maxunicode + 1, SCRIPTS.index("Other"), np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            script_table[first : last + 1] = SCRIPTS.index(name)
    categories = np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(_LETTER_CODE_POINT_LIMIT)
        ]
    )
    script_table[_LETTER_CODE_POINT_LIMIT:] = 0
    script_table[np.flatnonzero(~np.strings.startswith(categories, "L"))] = 0
    script_table[np.flatnonzero(np.strings.startswith(categories, "M"))] = (
        _COMBINING_MARK
    )
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_code_points = np.flatnonzero(np.isin(categories, ["Lu", "Lt"]))
    lowercase_table[uppercase_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_code_points
    ]
    return script_table, lowercase_table
