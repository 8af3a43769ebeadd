"""Synthetic corpora and reference implementations for the text operator tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from flowwarden.llm.queries import TOKENIZER_FILE
from flowwarden.llm.tokenizing import resolve_vocabulary_path
from flowwarden.operators.reshape import create_small_dataframe

# Synthetic texts: null, empty, blank, unusual whitespace, multi-script, duplicate and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's 12:30,  isn't it?\r\n\r\n  We'll see   \x1c\x85 'd ''s",
    "naïve café 東京タワー Привет 🙂👍🏽 é \x00 nul",
    "<|endoftext|> # !",
    "same words again",
    "same words again",
    "x" * 20_000,
    " ".join(f"word{number % 5000}" for number in range(300_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id key row kept label group window draw score result lines digest host others vector".split()


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns whose names collide with internal ones."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of 3 to 8 letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    text: str | None, eos_id: int, name: str = TOKENIZER_FILE
) -> list[int]:
    """Tokenize the whole text in one call and append the end-of-sequence id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def crc32(ids: Sequence[int]) -> int:
    """Return the CRC-32 checksum of ``ids`` encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_shingles(text: str | None) -> frozenset[tuple]:
    """Return the set of five-word shingles in a text."""
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_components(
    texts: dict[int, str | None], min_jaccard_percent: int
) -> dict[int, int]:
    """Map each document id to the smallest id in its connected component of near-duplicates.

    Uses exact Jaccard similarity on all pairs of texts that share a shingle.
    """
    shingles_by_doc = {
        doc_id: reference_shingles(text) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(set)
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingles_by_doc.items():
        for candidate_id in (
            set().union(*(inverted_index[shingle] for shingle in shingles))
            - components[doc_id]
        ):
            n_shared = len(shingles & shingles_by_doc[candidate_id])
            if 100 * n_shared >= min_jaccard_percent * (
                len(shingles) + len(shingles_by_doc[candidate_id]) - n_shared
            ):
                merged = components[doc_id] | components[candidate_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    return {doc_id: min(component) for doc_id, component in components.items()}
