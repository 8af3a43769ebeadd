"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.llm import queries
from flowwarden.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from flowwarden.llm.neighbours import NeighbourSearch, select_valid_vectors
from flowwarden.operators.reshape import create_small_dataframe
from tests.support import INF, NAN, assert_rows, read_arrow


def make_embeddings_df(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS bucket", "0 AS score")


def recall(neighbours_df, vectors, query_ids, k=5):
    """Validate the ranks and scores, then return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, n_hits = sorted(neighbours_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = map(list, zip(*rows[i * k :][:k]))
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -INF
        assert scores == pytest.approx(
            similarities[ids], abs=1e-12
        ) and scores == sorted(scores, reverse=True)
        n_hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return n_hits / len(rows)


def test_hadamard_transform_matches_matrix_and_rotation_is_orthogonal():
    hadamard_matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), hadamard_matrix / 4)
    rotation = CrossPolytopeTables(16).rotate(np.eye(16), table=3, level=0)
    assert np.allclose(rotation.T @ rotation, np.eye(16))


def test_probes_are_ordered_by_descending_score():
    tables = CrossPolytopeTables(16, n_tables=1, n_hashes=2)
    vector = np.random.default_rng(0).normal(size=(1, 16))
    first_scores, second_scores = (
        np.ravel([sign * tables.rotate(vector.T, 0, level) for sign in (1, -1)])
        for level in (0, 1)
    )
    assert (
        tables.buckets(vector, 40)[0, 0].tolist()
        == np.argsort(-np.add.outer(first_scores, second_scores).ravel())[:40].tolist()
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).repeat(25, axis=0) + 0.1 * rng.normal(
        size=(10_000, 8)
    )
    corpus_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    search = NeighbourSearch()
    tables = search.tune(
        select_valid_vectors(corpus_df, "vec_id", "embedding"), 8, 10**7, 10**5
    )
    assert (
        tables.n_hashes > 1
        and tables.n_tables * tables.n_probes / tables.n_buckets < 0.01
    )
    assert (
        recall(
            search.search(corpus_df.filter("vec_id % 100 = 0"), corpus_df),
            vectors,
            range(0, 10_000, 100),
        )
        >= 0.9
    )


def test_small_query_set_uses_fewer_hash_tables_and_maintains_recall(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    corpus_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    search = NeighbourSearch()
    valid_df = select_valid_vectors(corpus_df, "vec_id", "embedding")
    small_batch_tables, large_batch_tables = (
        search.tune(valid_df, 32, 3000, n_queries) for n_queries in (30, 10**7)
    )
    assert (
        small_batch_tables.n_tables < large_batch_tables.n_tables
        and small_batch_tables.n_probes > large_batch_tables.n_probes
    )
    assert (
        recall(
            search.search(corpus_df.filter("vec_id % 100 = 0"), corpus_df),
            vectors,
            range(0, 3000, 100),
        )
        >= 0.95
    )


def test_tiling_skewed_buckets_does_not_change_results(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 6))
    vectors[::3] = vectors[0]
    corpus_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    untiled, tiled = (
        sorted(
            NeighbourSearch(block_size=size)
            .search(corpus_df.filter("vec_id % 2 = 0"), corpus_df)
            .collect()
        )
        for size in (4096, 40)
    )
    assert tiled == untiled
    assert [row.vec_id for row in tiled if row.query_id == 6] == [0, 3, 9, 12, 15]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (2, [5.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [-INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    corpus_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [1.0, 0.0])]
    )
    neighbours_df = NeighbourSearch().search(
        corpus_df.filter(~F.col("vec_id").isin(1, 2)), corpus_df
    )
    assert_rows(neighbours_df, [(0, 1, 1, 0.6), (0, 2, 2, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    neighbours_df = NeighbourSearch().search(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert neighbours_df.isEmpty() and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_report_recall_is_at_least_90_percent(spark, large_dir):
    table = read_arrow(large_dir, "embeddings").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(
            queries.nearest_embeddings(spark, large_dir),
            vectors,
            range(0, len(table), 50),
        )
        >= 0.9
    )
