"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a weighted bag of words, and each sample selects a word and a quantized weight. The collision
probability of two texts equals their generalised Jaccard similarity: the sum of the per-word
minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.llm.batches import matrix_to_binary_array, map_texts, mix64
from flowwarden.llm.words import split_on_whitespace

BYTES_PER_SAMPLE = 2
WEIGHTINGS = {"count": lambda counts: counts, "log": lambda counts: 1 + np.log(counts)}


@dataclass(frozen=True)
class WeightedSampler:
    """Weighted MinHash sampler. Fingerprints are comparable only between identically configured samplers.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's weight is its count or, by default,
    1 + ln(count), which prevents frequent words from dominating the similarity.
    The similarity estimate has a standard error of at most ``0.5 / sqrt(n_samples)``.
    """

    n_samples: int = 64
    weighting: str = "log"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_samples < 1 or self.weighting not in WEIGHTINGS:
            raise InvalidInputError(
                f"Need a sample at least and a weighting of {list(WEIGHTINGS)}: {self}"
            )

    def fingerprint(self, texts: Column | str) -> Column:
        """Compute a binary fingerprint of each row's full text, with one 16-bit code per sample.

        Null is treated as empty text. Texts without words get an all-zero fingerprint.
        """
        return map_texts(
            lambda block: matrix_to_binary_array(self.sample(block)), texts, "binary"
        )

    def sample(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Compute the matrix of sample codes for a block of texts, with one row per text."""
        codes = np.zeros((len(texts), self.n_samples), "<u2")
        words = split_on_whitespace(texts)
        text_indices, word_indices, counts = words.counts()
        if not len(text_indices):
            return codes
        # A term is a (word, count) pair. Its random draws are computed once and shared across texts.
        terms = pa.array(counts << 32 | word_indices).dictionary_encode()
        term_indices = terms.indices.to_numpy().astype(np.intp)
        unique_terms = terms.dictionary.to_numpy()
        hashes = words.hashes()[unique_terms & 0xFFFFFFFF]
        log_weights = np.log(WEIGHTINGS[self.weighting](unique_terms >> 32)).astype(
            np.float32
        )
        text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        salts = mix64(
            np.arange(1, 2 * self.n_samples + 1, dtype=np.uint64)
            ^ np.uint64(self.seed % 2**32 << 32)
        )
        for sample_index, sample_salts in enumerate(salts.reshape(-1, 2)):
            keys = _compute_sample_keys(hashes, log_weights, sample_salts)
            codes[text_indices[text_starts], sample_index] = np.minimum.reduceat(
                keys[term_indices], text_starts
            )
        return codes


def _compute_sample_keys(
    hashes: np.ndarray, log_weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Compute each term's key for one sample: the value to minimize in the high 32 bits, its code in the low 32."""
    hash_a = mix64(hashes ^ salts[0])
    hash_b = mix64(hashes ^ salts[1])
    # The negative log of the product of two uniform draws follows a Gamma(2, 1) distribution.
    step_width = -np.log(_hash_to_uniform(hash_a, 0) * _hash_to_uniform(hash_a, 1))
    scale = -np.log(_hash_to_uniform(hash_b, 0) * _hash_to_uniform(hash_b, 1))
    shift = _hash_to_uniform(hash_a, 2)
    step = np.floor(log_weights / step_width + shift)
    value = scale * np.exp(step_width * (shift - step - 1))
    code = hash_a.astype(np.uint32) ^ hash_b.astype(np.uint32)
    code += step.astype(np.uint32)
    # Positive floats sort in the same order as their bit patterns.
    return value.view(np.uint32).astype(np.uint64) << 32 | code


def _hash_to_uniform(hashes: np.ndarray, field_index: int) -> np.ndarray:
    """Map one of each hash's three 21-bit fields to a uniform value in the open interval (0, 1)."""
    field = (hashes >> 21 * field_index).astype(np.int32) & (2**21 - 1)
    return (field.astype(np.float32) + 0.5) * 2.0**-21


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null.

    The codes of different samples collide with probability 1/65,536.
    """
    positions = F.sequence(F.lit(1), F.octet_length(left), F.lit(BYTES_PER_SAMPLE))
    width = F.lit(BYTES_PER_SAMPLE)

    def count_matches(acc: Column, position: Column) -> Column:
        return acc + (
            left.substr(position, width) == right.substr(position, width)
        ).cast("int")

    return (
        F.aggregate(positions, F.lit(0), count_matches)
        * BYTES_PER_SAMPLE
        / F.octet_length(left)
    )
