"""Tests that fingerprint collision rates approximate the generalised Jaccard similarity."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowwarden.llm.fingerprints import (
    WEIGHTINGS,
    WeightedSampler,
    fingerprint_similarity,
)
from flowwarden.operators.reshape import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import assert_rows, get_physical_plan

_RNG = random.Random(3)
_WORDS = random_words(_RNG, 300)
_TEXT = _RNG.choices(_WORDS, [1 / rank for rank in range(1, 301)], k=1500)
PAIRS = [
    ("a", "a a a"),
    ("a " * 100 + "b", "a " + "b " * 100),
    ("a b c d", "c d e f"),
    ("a b", "c d"),
    (" ".join(_TEXT[:1000]), " ".join(_TEXT[500:])),
    (" ".join(_TEXT), " ".join(_TEXT[:1400])),
]


@pytest.mark.parametrize("weighting", WEIGHTINGS)
def test_collision_rate_approximates_generalised_jaccard_similarity(weighting):
    texts = pa.array(
        [text.encode() for pair in PAIRS for text in pair], pa.large_binary()
    )
    codes = WeightedSampler(4096, weighting).sample(texts)
    for pair, left_codes, right_codes in zip(PAIRS, codes[::2], codes[1::2]):
        left_weights, right_weights = (
            Counter(
                {
                    word: WEIGHTINGS[weighting](count)
                    for word, count in Counter(text.split()).items()
                }
            )
            for text in pair
        )
        jaccard = (left_weights & right_weights).total() / (
            left_weights | right_weights
        ).total()
        std_error = math.sqrt(jaccard * (1 - jaccard) / 4096)
        assert (
            abs((left_codes == right_codes).mean() - jaccard) <= 4 * std_error + 0.001
        )


def test_fingerprint_depends_only_on_document_words(spark):
    sampler = WeightedSampler()
    texts = [*EDGE_CASE_TEXTS, "AGAIN\tsame\n words"]
    fingerprints_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", sampler.fingerprint("text")
    )
    unbatched = [
        sampler.sample(pa.array([(text or "").encode()], pa.large_binary())).tobytes()
        for text in texts
    ]
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    assert_rows(fingerprints_df, enumerate(unbatched))
    assert (
        unbatched[0] == unbatched[1] == unbatched[2] == bytes(128)
        and unbatched[-1] == unbatched[7]
    )
    assert len(set(unbatched)) == len(texts) - 4


def test_similarity_is_fraction_of_matching_codes(spark):
    rows = [
        (1, b"aabbccdd", b"aabxccdd"),
        (2, b"aabb", b"bbaa"),
        (3, b"aa", None),
        (4, None, b"aa"),
    ]
    pairs_df = create_small_dataframe(spark, rows, "id int, a binary, b binary")
    assert_rows(
        pairs_df.select("id", fingerprint_similarity(F.col("a"), F.col("b"))),
        [(1, 0.75), (2, 0.0), (3, None), (4, None)],
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        not make_documents_df(spark, [])
        .select(WeightedSampler().fingerprint("text"))
        .collect()
    )
