"""Shingling, 16-bit MinHash signatures and near-duplicate clustering within a bounded set of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from flowwarden.errors import InvalidInputError
from flowwarden.llm.batches import (
    matrix_to_binary_array,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from flowwarden.llm.words import split_on_whitespace

_WORD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_CELLS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class MinHasher:
    """MinHash near-duplicate detector with a configurable similarity threshold and false negative rate.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle is ``shingle_words``
    consecutive words; a shorter text has one shingle, and a text without words has none. Two texts are
    near duplicates if their shingle sets have a Jaccard similarity of at least ``min_percent`` percent.
    A pair exactly at the threshold exceeds ``max_distance`` with probability below ``miss_probability``,
    and more similar pairs are far less likely to.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_symbols: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.n_symbols) < 1
        ):
            raise InvalidInputError(
                f"Sizes must be positive and the percentage 1 to 100: {self}"
            )

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        n = self.n_symbols
        p_mismatch = 1 - self.min_percent / 100
        tail_probability = 0.0
        for distance in range(n, 0, -1):
            tail_probability += (
                math.comb(n, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (n - distance)
            )
            if tail_probability > self.miss_probability:
                return distance
        return 0

    def shingle_sets(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_on_whitespace(texts)
        shingle_size = self.shingle_words
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that short texts fill a shingle and no shingle crosses a text boundary.
        padded = np.insert(
            words.hashes()[words.index],
            np.repeat(words.offsets[1:], shingle_size - 1),
            0,
        )
        rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * _WORD_MULTIPLIER
                + padded[shift : shift + len(rolling_hashes)]
            )
        n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
        starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
        shingles = mix64(rolling_hashes[concat_ranges(starts, n_shingles)]).view(
            np.int64
        )
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        return to_list_array(
            shingles[unique_indices], np.searchsorted(unique_indices, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of each set's minimum hash under each of ``n_symbols`` permutations."""
        signatures = np.zeros((len(offsets) - 1, self.n_symbols), "<u2")
        non_empty = np.flatnonzero(np.diff(offsets))
        if len(non_empty):
            multipliers = (
                mix64(np.arange(1, self.n_symbols + 1, dtype=np.uint64)).astype(
                    np.uint32
                )
                | 1
            )
            hashes = shingles.astype(np.uint32)
            chunk_size = max(1, _CELLS_PER_CHUNK // len(shingles))
            for start in range(0, self.n_symbols, chunk_size):
                permuted = multipliers[start : start + chunk_size, None] * hashes
                min_hashes = np.minimum.reduceat(permuted, offsets[non_empty], axis=1)
                signatures[non_empty, start : start + chunk_size] = min_hashes.T
        return signatures

    def sketch(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return each text's ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``signature``."""
        shingles, offsets = flatten_lists(self.shingle_sets(texts))
        digests = [
            xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        fields = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "signature": matrix_to_binary_array(self.signatures(shingles, offsets)),
        }
        return pa.record_batch(fields).to_struct_array()

    def merge_linked(self, texts: pa.ChunkedArray, labels: np.ndarray) -> np.ndarray:
        """Assign each text the minimum label in its connected component of near duplicates.

        Texts that share a label are treated as already connected. Candidate pairs within ``max_distance``
        are verified by the exact Jaccard similarity of their shingle sets.
        """
        shingle_sets = pa.concat_arrays(
            [self.shingle_sets(block) for _, block in iter_text_blocks(texts)]
        )
        shingles, offsets = flatten_lists(shingle_sets)
        signatures = self.signatures(shingles, offsets)
        sizes = np.diff(offsets)
        labels = labels.copy()
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        is_in_text = np.zeros(len(shingle_ids), bool)
        for i in range(1, len(labels)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            candidates = candidates[
                (signatures[candidates] != signatures[i]).sum(axis=1)
                <= self.max_distance
            ]
            candidates = candidates[sizes[candidates] > 0]
            if not len(candidates):
                continue
            current_shingle_ids = shingle_ids[offsets[i] : offsets[i + 1]]
            is_in_text[current_shingle_ids] = True
            is_shared = is_in_text[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            is_in_text[current_shingle_ids] = False
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * intersection_sizes
                >= self.min_percent
                * (sizes[i] + sizes[candidates] - intersection_sizes)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
