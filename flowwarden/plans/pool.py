"""A persisted pool of raw held-out flows for drills and for validating a deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.operators.sampling import SplitFractions, downsample, split_stratified
from flowwarden.plans.preprocess import prepare_training_flows
from flowwarden.sources.samples import check_sample
from flowwarden.storage import VersionedOutput
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy

POOL_TABLE = "flows"
POOL_ROWS_PER_CLASS = 200


def load_or_build_pool(
    sample_df: DataFrame,
    output: VersionedOutput,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    *,
    rows_per_class: int = POOL_ROWS_PER_CLASS,
    fractions: SplitFractions = SplitFractions(),
    seed: int = DEFAULT_SEED,
    rebuild: bool = False,
) -> DataFrame:
    """Return up to ``rows_per_class`` randomly sampled test flows per class, with their raw features.

    If ``fractions`` and ``seed`` match those used in preprocessing, the pool does not overlap the training
    data. An existing pool is reused without reading the sample, unless the pool is unreadable or has no labels.
    """
    latest_version = None if rebuild else output.latest()
    if latest_version is not None:
        check_result = check_sample(
            output.spark, f"{latest_version.path}/{POOL_TABLE}", required=["label"]
        )
        if check_result.status == "ok":
            return check_result.flows

    flows = split_stratified(
        prepare_training_flows(sample_df, taxonomy), fractions, seed=seed
    )
    test_flows = flows.filter(F.col("split") == "test").drop("split")
    draft = output.draft()
    pool_df = draft.write_table(
        POOL_TABLE, downsample(test_flows, rows_per_class, seed=seed)
    )
    draft.publish({"per_class": rows_per_class, "seed": seed})
    return pool_df
