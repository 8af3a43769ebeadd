"""Class-aware sampling and splitting.

Rows are selected by a seeded hash of the row key (``identity``), so results are reproducible and
independent of row order. The key defaults to :func:`~flowwarden.functions.hashing.flow_key`.
The exact operators scan their input up to three times; checkpoint expensive inputs first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import (
    DEFAULT_SEED,
    flow_key,
    deterministic_random_long,
    deterministic_random_uniform,
)
from flowwarden.functions.literals import string_array
from flowwarden.operators.labels import class_counts, collect_class_counts
from flowwarden.operators.lookup import join_lookup
from flowwarden.operators.quotas import allocate_quotas, with_part_number
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.schema import BENIGN, SPLITS

COPIES_PER_TASK = 1_000_000
# Exact quotas are computed on the driver, which must hold one count per class.
MAX_QUOTA_CLASSES = 1_000_000


@dataclass(frozen=True)
class SplitFractions:
    """Fractions of all rows assigned to validation and test. The remainder is used for training."""

    val: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        if min(self.val, self.test) < 0 or not self.val + self.test < 1:
            raise InvalidInputError(
                "Val and test shares must be non-negative and sum to below 1"
            )


def compute_class_targets(counts_df: DataFrame, cap: int | None = None) -> DataFrame:
    """Compute each class's target row count from ``(label, n_rows)``.

    If ``cap`` is None or 0, it defaults to the median class size, rounded down. Returns
    ``(label, raw_rows, cap, target_rows, keep_fraction)``.
    """
    if cap is not None and cap < 0:
        raise InvalidInputError("The class cap cannot be negative")
    # The median buffers one entry per distinct class size, and N rows yield fewer than sqrt(2N) of them.
    effective_cap = (
        F.lit(cap).cast("bigint")
        if cap
        else counts_df.agg(F.floor(F.median("n_rows"))).scalar()
    )
    return (
        counts_df.select(
            "label", F.col("n_rows").alias("raw_rows"), effective_cap.alias("cap")
        )
        .withColumn("target_rows", F.least("raw_rows", "cap"))
        .withColumn("keep_fraction", F.col("target_rows") / F.col("raw_rows"))
    )


def sample_to_targets(
    flows: DataFrame, targets_df: DataFrame, random_key: Column
) -> DataFrame:
    """Sample exactly ``target_rows`` per class (see :func:`compute_class_targets`); drop unlabelled rows."""
    boundaries_df = targets_df.filter(F.col("target_rows") < F.col("raw_rows")).select(
        "label", F.col("raw_rows").alias("n_rows"), "target_rows"
    )
    assigned_df = with_part_number(
        flows.filter(F.col("label").isNotNull()), boundaries_df, random_key
    )
    return assigned_df.filter(F.col("part_no") == 0).drop("part_no")


def downsample(
    flows: DataFrame,
    cap: int | None = None,
    *,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
) -> DataFrame:
    """Randomly downsample classes larger than ``cap`` to exactly ``cap`` rows, leaving the rest unchanged."""
    random_key = deterministic_random_long(
        _resolve_identity(flows, identity), "downsample", seed
    )
    return sample_to_targets(
        flows, compute_class_targets(class_counts(flows), cap), random_key
    )


def downsample_approx(
    flows: DataFrame,
    cap: int | None = None,
    *,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
) -> DataFrame:
    """Like :func:`downsample`, but uses Bernoulli sampling to save a scan, so the cap is approximate."""
    fractions_df = compute_class_targets(class_counts(flows), cap).select(
        "label", "keep_fraction"
    )
    random_value = deterministic_random_uniform(
        _resolve_identity(flows, identity), "thin", seed
    )
    sampled_df = join_lookup(flows, fractions_df, "label").filter(
        random_value < F.col("keep_fraction")
    )
    return sampled_df.select(*flows.columns)


def split_stratified(
    flows: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    *,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
    max_classes: int = MAX_QUOTA_CLASSES,
) -> DataFrame:
    """Add ``split`` to the labelled flows, preserving the overall class distribution in each split."""
    return split_to_quotas(
        flows,
        compute_split_quotas(collect_class_counts(flows, max_classes), fractions),
        seed=seed,
        identity=identity,
    )


def compute_split_quotas(
    class_sizes: Mapping[str, int], fractions: SplitFractions
) -> list[Mapping[str, int]]:
    """Return cumulative per-class row counts for train, train + val, and all splits.

    The test set is allocated first, then validation from the remainder. Both sizes are rounded up.
    """
    singleton_classes = [label for label, size in class_sizes.items() if size == 1]
    if singleton_classes:
        raise InvalidInputError(
            f"Classes with a single row cannot be split: {singleton_classes}"
        )

    def subtract_holdout(
        sizes: Mapping[str, int], holdout_fraction: float
    ) -> dict[str, int]:
        total_rows = sum(sizes.values())
        return allocate_quotas(
            sizes, total_rows - math.ceil(holdout_fraction * total_rows)
        )

    train_val_sizes = subtract_holdout(class_sizes, fractions.test)
    return [
        subtract_holdout(train_val_sizes, fractions.val / (1 - fractions.test)),
        train_val_sizes,
        class_sizes,
    ]


def split_to_quotas(
    flows: DataFrame,
    quotas: Sequence[Mapping[str, int]],
    *,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
) -> DataFrame:
    """Add ``split`` to the labelled flows, using the exact sizes from :func:`compute_split_quotas`."""
    *boundaries, class_sizes = quotas
    assigned_df = _assign_class_parts(
        flows,
        class_sizes,
        boundaries,
        deterministic_random_long(_resolve_identity(flows, identity), "split", seed),
    )
    return assigned_df.withColumn(
        "split", F.get(string_array(SPLITS), F.col("part_no"))
    ).drop("part_no")


def split_by_hash(
    flows: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    *,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
) -> DataFrame:
    """Add ``split`` based only on a hash of each row's key.

    Split sizes are approximate, but no scan is needed and adding data never reassigns existing rows.
    """
    random_value = deterministic_random_uniform(
        _resolve_identity(flows, identity), "split", seed
    )
    split = (
        F.when(random_value < fractions.test, "test")
        .when(random_value < fractions.test + fractions.val, "val")
        .otherwise("train")
    )
    return flows.withColumn("split", split)


def summarize_splits(flows: DataFrame, by: Sequence[str] = ("label",)) -> DataFrame:
    """Return ``(*by, train_rows, val_rows, test_rows)``, with 0 where a group has no rows in a split."""
    split_counts = (
        F.count_if(F.col("split") == name).alias(f"{name}_rows") for name in SPLITS
    )
    return flows.groupBy(*by).agg(*split_counts)


def subsample(
    flows: DataFrame,
    fraction: float,
    *,
    max_rows: int | None = None,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
    max_classes: int = MAX_QUOTA_CLASSES,
) -> DataFrame:
    """Take a stratified sample of ``fraction`` of the labelled flows, rounded down and capped at ``max_rows``."""
    if not fraction > 0 or (max_rows is not None and max_rows < 1):
        raise InvalidInputError("The subsample fraction and row bound must be above 0")
    if fraction >= 1 and (max_rows is None or flows.count() <= max_rows):
        return flows
    class_sizes = collect_class_counts(flows, max_classes)
    n_rows = math.floor(min(fraction, 1) * sum(class_sizes.values()))
    quotas = allocate_quotas(class_sizes, min(n_rows, max_rows or n_rows))
    random_key = deterministic_random_long(
        _resolve_identity(flows, identity), "subsample", seed
    )
    return (
        _assign_class_parts(flows, class_sizes, [quotas], random_key)
        .filter(F.col("part_no") == 0)
        .drop("part_no")
    )


def sample_by_attack_ratio(
    flows: DataFrame,
    size: int = 60,
    attack_share: float = 0.35,
    *,
    seed: int = DEFAULT_SEED,
    identity: Column | None = None,
) -> DataFrame:
    """Take a small, randomly ordered sample with the given fraction of attacks, e.g. as input to a drill.

    Adds ``is_attack`` and ``draw_no``. A shortfall of attack or benign rows is not filled from the other group.
    """
    if size < 0 or not 0 <= attack_share <= 1:
        raise InvalidInputError(
            "The size cannot be negative and the attack share must be 0 to 1"
        )
    identity = _resolve_identity(flows, identity)
    flagged_df = flows.withColumn("is_attack", F.col("label") != BENIGN)
    n_attacks = round(size * attack_share)
    random_key = deterministic_random_long(identity, "mix", seed)
    attacks_df = (
        flagged_df.filter(F.col("is_attack")).orderBy(random_key).limit(n_attacks)
    )
    benign_df = (
        flagged_df.filter(~F.col("is_attack"))
        .orderBy(random_key)
        .limit(size - n_attacks)
    )
    random_order_window = Window.orderBy(
        deterministic_random_long(identity, "mix order", seed)
    )
    return attacks_df.unionByName(benign_df).withColumn(
        "draw_no", F.row_number().over(random_order_window)
    )


def expand_copies(
    counts_df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies in ``copy_no``.

    This gives duplicate rows without an ID a unique key that is independent of file layout. Rows with
    more than ``copies_per_task`` copies are first split into chunks that are expanded in parallel.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    chunk_starts = F.explode(F.sequence(F.lit(1), copies, F.lit(copies_per_task)))
    chunks_df = counts_df.withColumn("first_copy", chunk_starts)
    n_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    skewed_chunks_df = chunks_df.filter(copies > copies_per_task).repartition(
        n_partitions
    )
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + (copies_per_task - 1), copies)
    )
    return (
        chunks_df.filter(copies <= copies_per_task)
        .unionByName(skewed_chunks_df)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("copies", "first_copy")
    )


def _resolve_identity(flows: DataFrame, identity: Column | None) -> Column:
    return flow_key(flows) if identity is None else identity


def _assign_class_parts(
    flows: DataFrame,
    class_sizes: Mapping[str, int],
    boundaries: Sequence[Mapping[str, int]],
    random_key: Column,
) -> DataFrame:
    boundaries_df = create_small_dataframe(
        flows.sparkSession,
        (
            (label, size, *(boundary[label] for boundary in boundaries))
            for label, size in class_sizes.items()
        ),
        "label string, n_rows bigint"
        + "".join(f", cut_{i} bigint" for i in range(len(boundaries))),
    )
    return with_part_number(
        flows.filter(F.col("label").isNotNull()), boundaries_df, random_key
    )
