"""Holdout split and sampling of labelled training examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import DEFAULT_SEED, deterministic_random_uniform

MAX_LABELS = 256
N_FOLDS = 5


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Check whether a document is in the 20% holdout set excluded from all training. A null id yields null."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % N_FOLDS == 0


def sample_per_label(examples: DataFrame, max_texts: int) -> DataFrame:
    """Sample about ``max_texts`` distinct ``(label, text)`` rows per label, keeping smaller classes in full.

    Rows with a null label or text are dropped. Sampling uses a hash of the text, so it is independent
    of ids and row order, and duplicate texts count only once.
    """
    examples = examples.select("label", "text").dropna()
    label_counts = (
        examples.groupBy("label")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise InvalidInputError(
            f"A text classifier can learn {MAX_LABELS} labels at most"
        )
    fraction = F.coalesce(
        *(F.when(F.col("label") == label, max_texts / n) for label, n in label_counts),
        F.lit(1),
    )
    return (
        examples.filter(
            deterministic_random_uniform(F.col("text"), "examples", DEFAULT_SEED)
            < fraction
        )
        .withColumn("text_hash", F.xxhash64("text"))
        .dropDuplicates(["label", "text_hash"])
        .drop("text_hash")
    )
