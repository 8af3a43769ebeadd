"""Queries that sample and split the flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.functions.hashing import content_hash
from flowwarden.operators import sampling
from flowwarden.operators.labels import class_counts
from flowwarden.plans.pool import load_or_build_pool
from flowwarden.plans.workspace import Workspace
from flowwarden.queries.quality import clean_known_flows
from flowwarden.session import checkpoint_dataframe, materialize
from flowwarden.sources.tables import read_sample, read_taxonomy

QUICK_FIT_FRACTION = 0.15


def class_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cap and each class's target row count, as a dry run of downsampling."""
    return sampling.compute_class_targets(
        checkpoint_dataframe(class_counts(read_sample(spark, data_dir)))
    )


def downsample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample large classes to exactly the median class size."""
    return sampling.downsample(read_sample(spark, data_dir).select("flow_id", "label"))


def approx_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample large classes to approximately the median class size."""
    return sampling.downsample_approx(
        read_sample(spark, data_dir).select("flow_id", "label")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned flows 70/15/15 with exact stratification by class."""
    return sampling.split_stratified(_materialize_cleaned_ids(spark, data_dir))


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned flows approximately 70/15/15, keeping assignments stable as new data arrives.

    The split is based on a hash of the flow's features, so a duplicate with a smaller id does not change it.
    """
    flows = sampling.split_by_hash(
        clean_known_flows(spark, data_dir), identity=content_hash()
    )
    return flows.select("flow_id", "label", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each class's rows in the three exact splits, to identify classes too rare to evaluate."""
    return sampling.summarize_splits(stratified_split(spark, data_dir))


def stratified_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 15% stratified sample of the cleaned flows, for faster training."""
    return sampling.subsample(
        _materialize_cleaned_ids(spark, data_dir), QUICK_FIT_FRACTION
    )


def attack_ratio_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 60 flows in random order, 35% of which are attacks."""
    sampled_flows = sampling.sample_by_attack_ratio(
        _materialize_cleaned_ids(spark, data_dir)
    )
    return sampled_flows.select("draw_no", "flow_id", "label", "is_attack")


def build_test_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a pool of at most 200 raw test flows per class."""
    output = Workspace.scratch(spark).pool
    return load_or_build_pool(
        read_sample(spark, data_dir), output, read_taxonomy(spark, data_dir)
    )


def _materialize_cleaned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        clean_known_flows(spark, data_dir).select("flow_id", "label"), "cleaned"
    )
