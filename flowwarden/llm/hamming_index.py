"""Multi-index hashing to find all signatures within a given Hamming distance (Norouzi et al., 2012).

Signatures are split into chunks. With enough chunks, the pigeonhole principle guarantees that two signatures
within the distance differ by at most ``chunk_errors`` symbols in some chunk. Each chunk is indexed once
for every way of masking that many symbols, so such a pair always shares a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.session import checkpoint_dataframe

BYTES_PER_SYMBOL = 2

_ID_SAMPLE_SIZE = 5_000
_HOT_KEY_SAMPLE_THRESHOLD = 16
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class MultiIndex:
    """Blocking key generator for signatures of ``n_symbols`` 16-bit symbols with up to ``max_distance`` mismatches."""

    n_symbols: int
    max_distance: int
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.chunk_errors < 0
            or self.n_symbols // self.n_chunks <= self.chunk_errors
        ):
            raise InvalidInputError(
                f"The chunks are too short to be told apart: {self}"
            )

    @property
    def n_chunks(self) -> int:
        """Minimum number of chunks that guarantees one has at most ``chunk_errors`` mismatches."""
        return self.max_distance // (self.chunk_errors + 1) + 1

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``(id, signature)`` row into one ``(id, key)`` row per chunk and error pattern."""
        chunk_bounds = [
            self.n_symbols * chunk // self.n_chunks
            for chunk in range(self.n_chunks + 1)
        ]
        # A pattern delimits the segments that must match, using the chunk boundaries and the masked positions.
        patterns_sql = ", ".join(
            f"struct({', '.join(map(str, (start - 1, *masked_positions, stop)))})"
            for start, stop in pairwise(chunk_bounds)
            for masked_positions in combinations(range(start, stop), self.chunk_errors)
        )
        segment_bounds = [
            F.col(f"pattern.col{i}") for i in range(1, self.chunk_errors + 3)
        ]
        segments = [
            F.col("signature").substr(
                BYTES_PER_SYMBOL * (left + 1) + 1, BYTES_PER_SYMBOL * (right - left - 1)
            )
            for left, right in pairwise(segment_bounds)
        ]
        exploded_df = signatures.selectExpr(
            "id", "signature", f"explode(array({patterns_sql})) AS pattern"
        )
        return exploded_df.select(
            "id", F.xxhash64(*segment_bounds, *segments).alias("key")
        )


def group_by_shared_keys(keys: DataFrame, n_ids: int) -> DataFrame:
    """Assign ids that share a key to a common group, without generating candidate pairs.

    Each shared key uses a representative id as its ``group``, so the many keys shared by near-duplicates
    collapse into a few groups. Returns ``(group, id, n_keys)``. Hot keys are detected in a sample of the
    ``n_ids`` ids, take their group from that sample, and are salted by id to avoid partition skew.
    """
    sampled_keys = keys.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(1, n_ids // _ID_SAMPLE_SIZE))) == 0
    )
    hot_keys = checkpoint_dataframe(
        sampled_keys.groupBy("key")
        .agg(F.min("id").alias("group"), F.count("*").alias("n_ids"))
        .filter(F.col("n_ids") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("n_ids"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    is_hot_key = F.col("group").isNotNull()
    key_window = Window.partitionBy("salted_key")
    return (
        keys.join(F.broadcast(hot_keys), "key", "left")
        .select(
            "id",
            "group",
            F.when(is_hot_key, F.xxhash64("key", "id"))
            .otherwise(F.col("key"))
            .alias("salted_key"),
        )
        .withColumns(
            {
                "first": F.min("id").over(key_window),
                "last": F.max("id").over(key_window),
            }
        )
        .filter(is_hot_key | (F.col("first") != F.col("last")))
        .groupBy(F.coalesce("group", "first").alias("group"), "id")
        .agg(F.count("*").alias("n_keys"))
    )
