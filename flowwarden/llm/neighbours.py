"""Approximate nearest neighbour search by cosine similarity, using a join on cross-polytope LSH buckets.

Each vector is hashed to one bucket per table, and each query is replicated to the buckets it probes. A task
computes exact scores for a bounded tile of one bucket and returns each query's top k, so candidate pairs are
never materialized as rows. Oversized buckets are split into tiles on both the corpus and query sides.

The number of tables and probes depends on the data, so both are tuned against the exact neighbours of a
sample of the vectors. Each table shuffles a copy of the corpus and each probe a copy of the queries, so
small query sets use few tables with many probes, and large query sets use more tables with fewer probes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from flowwarden.errors import InvalidInputError
from flowwarden.llm.batches import flatten_lists, to_list_array, map_batches
from flowwarden.llm.cross_polytope import CrossPolytopeTables
from flowwarden.operators.lookup import join_lookup
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.session import materialize, ship_package, temporary_tables

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_MAX_PROBES = 1024
_VECTORS_PER_CHUNK = 256
# Shuffling one vector to a bucket costs about as much as scoring this many candidates.
_SHUFFLE_COST_PER_ROW = 500
# A single rotation can split an entire cluster that is not represented in the sample.
_MIN_TABLES = 2


@dataclass(frozen=True)
class NeighbourSearch:
    """Configuration for an approximate nearest neighbour search.

    The number of tables (up to ``max_tables``) and probes is tuned to reach ``target_recall`` when
    ``sample_size`` corpus vectors are searched against the full corpus. Each task holds about
    ``block_size`` vectors and the same number of queries.
    """

    k: int = 5
    max_tables: int = 8
    target_recall: float = 0.98
    sample_size: int = 256
    block_size: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.k, self.max_tables, self.sample_size, self.block_size) < 1
            or not 0 < self.target_recall <= 1
        ):
            raise InvalidInputError(
                f"Sizes must be positive and the recall 1 at most: {self}"
            )

    def search(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        Scores are exact, in double precision, and ties are broken by the smaller id. A query never matches
        its own id. Queries with fewer than ``k`` results fall back to probing every bucket. Rows are skipped
        if their id is null or their vector is null, is all zeros, contains a null or non-finite value, or
        does not have the corpus's most common dimension. For duplicate ids, the lexicographically smallest
        vector is used. Other columns are ignored.
        """
        spark = corpus.sparkSession
        ship_package(spark)
        with temporary_tables(spark, "vectors") as store_table:
            corpus = store_table(select_valid_vectors(corpus, id_column, vector_column))
            length_counts = corpus.groupBy(F.size("vector").alias("length")).count()
            if (
                most_common := length_counts.orderBy(F.desc("count"), "length").first()
            ) is None:
                return create_small_dataframe(spark, [], _RESULT_SCHEMA)
            dimension, n_vectors = most_common
            corpus = corpus.filter(F.size("vector") == dimension)
            queries = select_valid_vectors(queries, id_column, vector_column)
            queries = store_table(queries.filter(F.size("vector") == dimension))

            tables = self.tune(corpus, dimension, n_vectors, queries.count())
            results = store_table(self._probe(queries, corpus, tables))
            complete_ids = results.filter(F.col("rank") == self.k).select("query_id")
            incomplete_queries = store_table(
                queries.join(complete_ids.toDF("id"), "id", "left_anti")
            )
            if not incomplete_queries.isEmpty():
                results = results.join(complete_ids, "query_id").union(
                    self._probe(
                        incomplete_queries, corpus, _build_exhaustive_tables(dimension)
                    )
                )
            return materialize(results, "neighbours")

    def tune(
        self, corpus: DataFrame, dimension: int, n_vectors: int, n_queries: int
    ) -> CrossPolytopeTables:
        """Return the lowest-cost tables that reach the target recall on a sample of ``corpus``.

        ``corpus`` must be the output of :func:`select_valid_vectors`.
        """
        sample = (
            corpus.orderBy(F.xxhash64("id"))
            .limit(self.sample_size)
            .toArrow()
            .sort_by("id")
        )
        ids = sample["id"].to_numpy()
        vectors = _to_scaled_matrix(sample["vector"])
        scored = corpus.mapInArrow(
            partial(_score_against_sample, ids, vectors, self.k),
            "query_id bigint, vec_id bigint, score double, vector array<double>",
        )
        ground_truth = self._best(scored).toArrow()
        if not len(ground_truth):
            return _build_exhaustive_tables(dimension)
        query_indices = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
        neighbours = _to_scaled_matrix(ground_truth["vector"])

        candidate_configs = []
        tables = CrossPolytopeTables(dimension, self.max_tables)
        while True:
            probed_buckets = tables.buckets(
                vectors, tables.n_buckets if tables.n_hashes == 1 else _MAX_PROBES
            )
            neighbour_buckets = tables.buckets(neighbours, 1)
            is_hit = np.array(
                [
                    probed_buckets[i] == buckets
                    for i, buckets in zip(query_indices, neighbour_buckets)
                ]
            )
            feasible_configs = list(self._sufficient(tables, is_hit))
            candidate_configs += feasible_configs
            if (
                not feasible_configs
                or n_vectors / tables.n_buckets <= _SHUFFLE_COST_PER_ROW
            ):
                return min(
                    candidate_configs,
                    key=partial(_estimate_search_cost, n_vectors, n_queries),
                )
            tables = replace(tables, n_hashes=tables.n_hashes + 1)

    def _sufficient(
        self, tables: CrossPolytopeTables, is_hit: np.ndarray
    ) -> Iterator[CrossPolytopeTables]:
        """For each table count that can reach the target recall, yield the configuration with the fewest probes.

        ``is_hit`` is indexed by ``[neighbour, table, probe]``.
        """
        is_found = np.logical_or.accumulate(
            np.logical_or.accumulate(is_hit, axis=1), axis=2
        )
        for n_tables, meets_recall in enumerate(
            is_found.mean(axis=0) >= self.target_recall, start=1
        ):
            if n_tables >= min(_MIN_TABLES, self.max_tables) and meets_recall.any():
                yield replace(
                    tables, n_tables=n_tables, n_probes=int(meets_recall.argmax()) + 1
                )

    def _probe(
        self, queries: DataFrame, corpus: DataFrame, tables: CrossPolytopeTables
    ) -> DataFrame:
        def assign_buckets(vectors: DataFrame, count: int, is_query: bool) -> DataFrame:
            buckets = map_batches(
                partial(_compute_buckets, tables, count), "array<bigint>", "vector"
            )
            return vectors.select(
                "*",
                F.lit(is_query).alias("is_query"),
                F.explode_outer(buckets).alias("bucket"),
            )

        def count_blocks(is_on_side: Column) -> Column:
            return F.greatest(
                F.lit(1), F.ceil(F.count_if(is_on_side) / self.block_size)
            )

        def assign_blocks(count_column: str, is_on_side: Column) -> Column:
            n_blocks = F.coalesce(count_column, F.lit(1))
            assigned_block = F.array(F.pmod(F.xxhash64("id"), n_blocks))
            all_blocks = F.sequence(F.lit(0), n_blocks - 1)
            return F.explode(F.when(is_on_side, assigned_block).otherwise(all_blocks))

        def score_tile(tile: pa.Table) -> pa.Table:
            return self._score_tile(tile)

        is_query = F.col("is_query")
        entries = assign_buckets(corpus, 1, False).union(
            assign_buckets(queries, tables.n_probes, True)
        )
        oversized_buckets = (
            entries.groupBy("bucket")
            .agg(
                count_blocks(~is_query).alias("row_blocks"),
                count_blocks(is_query).alias("query_blocks"),
            )
            .filter("row_blocks > 1 OR query_blocks > 1")
        )
        scored = (
            join_lookup(entries, oversized_buckets, "bucket", "left")
            .withColumn("row_block", assign_blocks("row_blocks", ~is_query))
            .withColumn("query_block", assign_blocks("query_blocks", is_query))
            .drop("row_blocks", "query_blocks")
            .groupBy("bucket", "row_block", "query_block")
            .applyInArrow(score_tile, "query_id bigint, vec_id bigint, score double")
        )
        # A pair appears once per matching table. Dense ranking lets each task prune to its top k before deduplication.
        return (
            self._best(scored).select("query_id", "rank", "vec_id", "score").distinct()
        )

    def _score_tile(self, tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        ids = tile["id"].to_numpy()
        vectors = _to_scaled_matrix(tile["vector"])
        if is_query.all() or not is_query.any():
            return pa.table(
                {"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)}
            )
        neighbours = _nearest(
            ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], self.k
        )
        query_ids, indices, scores = map(np.concatenate, zip(*neighbours))
        return pa.table(
            {"query_id": query_ids, "vec_id": ids[~is_query][indices], "score": scores}
        )

    def _best(self, scored: DataFrame) -> DataFrame:
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scored.withColumn("rank", F.dense_rank().over(score_window)).filter(
            F.col("rank") <= self.k
        )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one ``(id, vector)`` row for each id that has a finite, non-zero vector."""
    vector_type = df.select(vector_column).schema[0].dataType
    is_float32 = (
        isinstance(vector_type, ArrayType) and vector_type.elementType == FloatType()
    )
    vector = F.col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    return (
        df.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull())
        .filter(
            F.forall("vector", lambda value: F.abs(value) < np.inf)
            & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _estimate_search_cost(
    n_vectors: int, n_queries: int, tables: CrossPolytopeTables
) -> float:
    """Estimate the search cost in units of scored candidates, including the corpus and query shuffles."""
    probes_per_table = n_queries * tables.n_probes
    return tables.n_tables * (
        _SHUFFLE_COST_PER_ROW * (n_vectors + probes_per_table)
        + probes_per_table * n_vectors / tables.n_buckets
    )


def _build_exhaustive_tables(dimension: int) -> CrossPolytopeTables:
    tables = CrossPolytopeTables(dimension, n_tables=1)
    return replace(tables, n_probes=tables.n_buckets)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to matrix rows, scaling each losslessly by a power of two so squaring cannot overflow."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_buckets(
    tables: CrossPolytopeTables, count: int, vectors: pa.ListArray
) -> pa.ListArray:
    chunk_starts = range(0, len(vectors), _VECTORS_PER_CHUNK)
    buckets = np.concatenate(
        [
            tables.buckets(
                _to_scaled_matrix(vectors[i : i + _VECTORS_PER_CHUNK]), count
            )
            for i in chunk_starts
        ]
    )
    return to_list_array(buckets.ravel(), np.arange(len(vectors) + 1) * buckets[0].size)


def _nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, yield its repeated id and the indices and cosine scores of its ``k`` nearest vectors.

    A matrix product selects the candidates. Its rounding depends on the matrix shapes, so the scores are
    recomputed row by row to give each pair the same score in every tile.
    """
    norms, query_norms = (
        np.sqrt((matrix * matrix).sum(axis=1)) for matrix in (vectors, queries)
    )
    effective_k = min(k, len(ids))
    for start in range(0, len(queries), _VECTORS_PER_CHUNK):
        chunk = slice(start, start + _VECTORS_PER_CHUNK)
        approx_scores = queries[chunk] @ vectors.T / norms
        approx_scores[query_ids[chunk, None] == ids] = -np.inf
        is_candidate = (
            approx_scores
            > np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k, None]
            - 1e-9
        )
        for query_index, mask in enumerate(is_candidate, start):
            indices = np.flatnonzero(mask)
            scores = (vectors[indices] * queries[query_index]).sum(axis=1) / (
                norms[indices] * query_norms[query_index]
            )
            top_k = np.lexsort((ids[indices], -scores))[:k]
            yield np.full(len(top_k), query_ids[query_index]), indices[top_k], scores[
                top_k
            ]


def _score_against_sample(
    sample_ids: np.ndarray,
    sample: np.ndarray,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = _nearest(
            sample_ids,
            sample,
            batch["id"].to_numpy(),
            _to_scaled_matrix(batch["vector"]),
            k,
        )
        query_ids, indices, scores = map(np.concatenate, zip(*neighbours))
        vectors = batch["vector"].take(indices).cast(pa.list_(pa.float64()))
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": batch["id"].take(indices),
                "score": scores,
                "vector": vectors,
            }
        )
