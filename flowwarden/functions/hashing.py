"""Seeded row hashes, the source of all randomness in the library.

``rand()`` depends on partitioning and can change when a task is retried. Hashing the row's key
gives the same value on any cluster, in any row order and on every rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.literals import sql_name
from flowwarden.schema import FEATURES

DEFAULT_SEED = 42


def content_hash(features: Sequence[str] = FEATURES) -> Column:
    """Return a 64-bit hash of the feature values in the given order, treating null as NaN and -0 as 0."""
    # xxhash64 skips nulls, which would make (null, 1) and (1, null) collide.
    values_sql = ", ".join(
        f"coalesce({sql_name(name)}, double('nan'))" for name in features
    )
    return F.expr(f"xxhash64({values_sql})")


def flow_key(flows: DataFrame, features: Sequence[str] = FEATURES) -> Column:
    """Return the row key: ``flow_id`` if present, else a label and feature hash that assumes deduplicated rows."""
    if "flow_id" in flows.columns:
        return F.col("flow_id")
    return F.xxhash64("label", content_hash(features))


def deterministic_random_long(key: Column, salt: str, seed: int) -> Column:
    """Return a uniform pseudorandom long per key. Distinct keys of type long never collide.

    Different salts give independent values, so an earlier sample does not bias a later one.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def deterministic_random_uniform(key: Column, salt: str, seed: int) -> Column:
    """Return :func:`deterministic_random_long` scaled to a double in [0, 1)."""
    return F.shiftrightunsigned(deterministic_random_long(key, salt, seed), 11) / float(
        2**53
    )
