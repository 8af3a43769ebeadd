"""Queries that clean the sample and report on its data quality and labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.operators import cleaning, labels, profiling
from flowwarden.schema import BENIGN
from flowwarden.session import scratch_folder
from flowwarden.sources.tables import read_sample, read_table, read_taxonomy

_FLOW_TABLES = ("sample_flows", "holdout_flows", "live_flows")


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled flows after label normalisation and deduplication."""
    return cleaning.clean(read_sample(spark, data_dir))


def clean_known_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned flows of known classes, which are used for training."""
    return cleaning.clean(
        read_sample(spark, data_dir), read_taxonomy(spark, data_dir).labels
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning, by reason."""
    raw_flows = read_sample(spark, data_dir)
    known_labels = read_taxonomy(spark, data_dir).labels
    return cleaning.audit_cleaning(
        raw_flows, cleaning.clean(raw_flows, known_labels), known_labels
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sample's data quality issues and class imbalance before cleaning."""
    return profiling.summarize_quality(
        read_sample(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def null_inf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values for each feature that has any."""
    counts = profiling.count_missing_and_infinite(read_sample(spark, data_dir)).drop(
        "n_rows"
    )
    return counts.filter(F.col("missing_cells") + F.col("infinite_cells") > 0)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw labels by descending row count."""
    return labels.rank_classes(read_sample(spark, data_dir))


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flow table, report labels missing from the taxonomy and classes missing from the table."""
    taxonomy = read_taxonomy(spark, data_dir)

    def compute_table_drift(source: str) -> DataFrame:
        drift = labels.label_drift(read_table(spark, data_dir, source), taxonomy)
        return drift.select(F.lit(source).alias("source"), "*")

    return reduce(DataFrame.union, map(compute_table_drift, _FLOW_TABLES))


def family_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the family map covers exactly the attack labels in the sample."""
    return labels.family_map_coverage(
        read_sample(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def stage_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled flow's target at every stage of the hierarchy."""
    label = F.col("label")
    return cleaning.clean_labels(read_sample(spark, data_dir)).select(
        "flow_id",
        label,
        labels.gate_label(label).alias("gate_label"),
        read_taxonomy(spark, data_dir).attack_family(label).alias("family"),
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a label encoder, then use it to encode the flow labels as integers."""
    flows = cleaning.clean_labels(read_sample(spark, data_dir)).select(
        "flow_id", "label"
    )
    path = scratch_folder(spark, "label-codes")
    labels.LabelEncoder.fit(flows).save(path)
    return labels.LabelEncoder.load(spark, path).encode(flows)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced class weights that training uses instead of oversampling, ranked largest first."""
    weights = labels.with_balanced_weight(
        labels.class_counts(clean_known_flows(spark, data_dir))
    )
    rank_window = Window.orderBy(F.desc("class_weight"), "label")
    return weights.withColumn("weight_rank", F.row_number().over(rank_window))


def stage_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts and balanced weights for every model in the hierarchy."""
    taxonomy = read_taxonomy(spark, data_dir)
    flows = cleaning.clean(read_sample(spark, data_dir), taxonomy.labels)
    counts = labels.target_counts(flows, labels.stage_targets(taxonomy))
    return labels.with_balanced_weight(counts, within=["stage_model"])


def hierarchy_class_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known label's index in the hierarchical model's probability vector and its encoded value."""
    class_order_window = Window.orderBy(
        F.col("label") != BENIGN, "family_order", "label"
    )
    return read_table(spark, data_dir, "label_taxonomy").select(
        "label",
        "family",
        (F.row_number().over(class_order_window) - 1).alias("class_position"),
        (F.row_number().over(Window.orderBy("label")) - 1).alias("label_encoded"),
    )


def approx_distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's row count after deduplication."""
    return profiling.estimate_distinct_flows(read_sample(spark, data_dir))
