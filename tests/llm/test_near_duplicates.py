"""Tests for near-duplicate detection against a reference, including groups too large for one task."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm import queries
from flowwarden.llm.batches import flatten_lists
from flowwarden.llm.components import connected_components
from flowwarden.llm.hamming_index import MultiIndex, group_by_shared_keys
from flowwarden.llm.minhash import MinHasher
from flowwarden.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.session import temporary_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    reference_components,
    reference_shingles,
)
from tests.support import assert_rows, read_arrow


def expected_rows(texts, min_percent):
    components = reference_components(texts, min_percent)
    return [
        (
            doc_id,
            len(reference_shingles(text)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for word in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_distance_share_a_group(spark, chunk_errors):
    rng = np.random.default_rng(chunk_errors)
    signatures = rng.integers(2**16, size=(20, 24))[
        np.maximum(rng.integers(-10, 20, 300), 0)
    ]
    signatures = np.where(
        rng.random((300, 24)) < 0.2, rng.integers(2**16, size=(300, 24)), signatures
    )
    signatures_df = create_small_dataframe(
        spark,
        enumerate(map(bytes, signatures.astype("<u2"))),
        "id bigint, signature binary",
    )
    groups_by_id = defaultdict(set)
    for member in group_by_shared_keys(
        MultiIndex(24, 8, chunk_errors).keys(signatures_df), 300
    ).collect():
        groups_by_id[member.id].add(member.group)
    distances = {
        (a, b): (signatures[a] != signatures[b]).sum()
        for a, b in combinations(range(300), 2)
    }
    assert list(distances.values()).count(8) > 100
    assert all(
        groups_by_id[a] & groups_by_id[b]
        for (a, b), distance in distances.items()
        if distance <= 8
    )


def test_signature_distances_are_binomial():
    rng = random.Random(5)
    hasher = MinHasher(min_percent=85)
    word_lists = [random_words(rng, 204) for _ in range(1000)]
    texts = pa.array(
        [
            " ".join(part).encode()
            for words in word_lists
            for part in (words, words[:174])
        ],
        pa.large_binary(),
    )
    signatures = hasher.signatures(*flatten_lists(hasher.shingle_sets(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.15, abs=0.5)
    assert distances.var() == pytest.approx(128 * 0.15 * 0.85, rel=0.15)
    assert distances.max() <= hasher.max_distance


def test_connected_components_handles_long_chain_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((5000, node) for node in range(1000, 3000)),
        (7000, 7000),
    ]
    with temporary_tables(spark, "test") as materialize:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "id bigint, other bigint"), materialize
        )
        assert_rows(
            components_df,
            [(node, 0) for node in range(1, 200)]
            + [(node, 1000) for node in [*range(1001, 3000), 5000]],
        )


def test_oversized_groups_do_not_lose_matches(spark):
    rng = random.Random(1)
    base_words = random_words(rng, 150)
    shared_prefix = random_words(rng, 120)
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 6)) for _ in range(200)]
    texts += [shared_prefix + random_words(rng, rng.randint(5, 90)) for _ in range(150)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 3)))
    texts = dict(zip(rng.sample(range(-1000, 1000), 500), map(" ".join, texts)))
    result_df = find_near_duplicates(
        make_documents_df(spark, texts.items()),
        MinHasher(85),
        shingles_per_block=50_000,
    )
    assert_rows(result_df, expected_rows(texts, 85))


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    words_a, words_b = (random_words(random.Random(seed), 104) for seed in (1, 2))
    boundary_texts = [
        " ".join(part) for part in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                "ONE",
                "É",
                "é",
                "one one",
                EDGE_CASE_TEXTS[-1] + " end",
                *boundary_texts,
            ]
        )
    )
    expected = expected_rows(texts, 80)
    assert [is_representative for *_, is_representative in expected[-4:]] == [
        True,
        False,
        True,
        True,
    ]
    assert_rows(find_near_duplicates(make_documents_df(spark, texts.items())), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    expected = [
        (1, "a b c"),
        (3, "d e"),
        (3, "f g"),
        (5, None),
        (6, None),
        (None, "a b c"),
        (None, "h"),
    ]
    documents_df = make_documents_df(
        spark, [*expected, (1, "a b c"), (2, "A  b c"), (4, "f g"), (None, "h")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_implementation(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow(medium_dir, "documents").to_pylist()
    }
    assert_rows(
        queries.near_duplicate_groups(spark, medium_dir), expected_rows(texts, 85)
    )
