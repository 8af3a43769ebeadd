"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.errors import InvalidInputError
from flowwarden.llm import queries
from flowwarden.llm.byte_bpe import BacktrackingCodec, ByteBpe, parse_ranks
from flowwarden.llm.tokenizing import resolve_vocabulary_path
from flowwarden.llm.word_cache import SPLIT_PATTERN, WordCache
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows, get_physical_plan, read_arrow


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(resolve_vocabulary_path(queries.RANKS_FILE)).read_bytes())


@pytest.fixture(scope="module")
def codec(ranks):
    return BacktrackingCodec(ranks)


@pytest.fixture(scope="module")
def merge(ranks):
    return make_tiktoken_encoder(ranks)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.large_binary())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text("aeht sld'9.#\n\t\r\x00\x1c\x85\xa0 　éß×東я🙂́", max_size=40),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, merge, texts):
    ids = codec.encode_texts(to_binary_array(texts))
    assert ids.to_pylist() == [merge(text) for text in texts]
    assert codec.decode_lists(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_whitespace_splitting_matches_tiktoken(codec, merge):
    whitespace_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ] + ["᠎", "﻿"]
    texts = [
        f"a{char}b {char}c  {char} {char}{char}.{char} d {char}"
        for char in whitespace_chars
    ]
    assert codec.encode_texts(to_binary_array(texts)).to_pylist() == [
        merge(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(10))
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = list(
        dict.fromkeys(
            "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
        )
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + multibyte_tokens
        )
    }
    codec = BacktrackingCodec(ranks, r"\S+|\s")
    reference_encode = make_tiktoken_encoder(ranks, r"\S+|\s")
    texts = [
        "".join(rng.choices("abc ", [9, 9, 9, 1], k=rng.randint(1, 60)))
        for _ in range(300)
    ]
    assert codec.encode_texts(to_binary_array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_lookup_count_is_linear_in_word_length(ranks, merge):
    codec = BacktrackingCodec(ranks)
    word = "".join(random.Random(1).choices("aeinrst", k=100_000))
    assert codec.encode(word.encode()) == merge(word)
    cache_info = codec._compatible.cache_info()
    assert cache_info.hits + cache_info.misses < 3 * len(word)


def test_full_word_cache_does_not_change_token_ids():
    cache = WordCache(
        lambda words: pa.array([[len(word)] for word in words]), max_bytes=1
    )
    for _ in range(2):
        assert cache.encode(to_binary_array(["a bb, a", "", "ccc"])).to_pylist() == [
            [1, 3, 1, 2],
            [],
            [3],
        ]


@pytest.mark.parametrize("ids", [[50_256], [-1], [5, None]])
def test_decode_rejects_invalid_token_ids(codec, ids):
    with pytest.raises(InvalidInputError):
        codec.decode_lists(pa.array([ids], pa.list_(pa.int32())))


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_edge_case_texts_round_trip(spark, merge, texts):
    bpe = ByteBpe(spark, resolve_vocabulary_path(queries.RANKS_FILE))
    encoded_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    expected = [
        (doc_id, merge(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(encoded_df.withColumn("decoded", bpe.decode("ids")), expected)


def test_round_trip_report_hashes_each_document_and_encodes_once(
    spark, medium_dir, merge
):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids := merge(row["text"])),
            sha256(",".join(map(str, ids))),
            sha256(row["text"]),
        )
        for row in read_arrow(medium_dir, "documents").to_pylist()
    ]
    report_df = queries.bpe_round_trip(spark, medium_dir)
    assert get_physical_plan(report_df).count("(text#") == 1
    assert_rows(report_df, expected)
