"""Skew-aware joins to a lookup table with one row per key, such as per label or per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.session import checkpoint_dataframe

MAX_BROADCAST_BYTES = 128 * 2**20
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, avoiding data skew from hot keys.

    The lookup table is checkpointed and its size estimated. It is usually small enough to broadcast,
    which avoids shuffling ``df``. Dirty raw labels can have unbounded cardinality, however, so a table
    over ``max_broadcast_bytes`` uses a salted shuffle join that splits each hot key by its row count.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    n_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if n_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), on, how)
    return _salted_join(df, lookup_df, on, how, hot_key_rows)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str, hot_key_rows: int
) -> DataFrame:
    # Keys outside the top MAX_HOT_KEYS each hold too small a fraction of the rows to need salting.
    hot_keys = checkpoint_dataframe(
        df.groupBy(F.xxhash64(on).alias("_key"))
        .agg(F.ceil(F.count("*") / hot_key_rows).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        keyed_df = input_df.withColumn("_key", F.xxhash64(on))
        return keyed_df.join(F.broadcast(hot_keys), "_key", "left").fillna(
            {"_salts": 1}
        )

    # Hashing the partition ID spreads duplicate rows. Unlike a random salt, it is stable across task retries.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_salts"))
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    salted_lookup_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, exploded_salts.alias("_salt")
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [on, "_salt"], how).drop(
        "_salt"
    )
