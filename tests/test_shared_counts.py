"""Tests that the preprocessor and the forest share feature value counts, using synthetic data."""

import pytest

from flowwarden.models import forest_training
from flowwarden.models.classifiers import FlatClassifier
from flowwarden.models.forest_training import RandomForest
from flowwarden.operators.labels import collect_class_counts
from flowwarden.operators.sampling import split_stratified
from flowwarden.plans.training import ModelConfig, prepare_training
from flowwarden.queries.training import most_missed_classes
from flowwarden.schema import BENIGN, FEATURES
from tests.support import collect_sorted_rows

FEATURE_NAMES = ["tail", "gaps", "flag"]


@pytest.fixture(scope="module")
def cleaned(spark):
    return spark.range(2000, numPartitions=2).selectExpr(
        "id AS flow_id",
        "exp(id / 100) - 3 AS tail",
        "double(array(NULL, 'NaN', 'inf', string(id % 31), string(-id))[int(id % 5)]) AS gaps",
        "double(id % 3 = 0) AS flag",
        "string(sin(id / 50) > 0) AS label",
    )


def test_bins_from_shared_raw_counts_match_recomputed_bins(monkeypatch, cleaned):
    forest = RandomForest(n_trees=2, max_bins=32)
    preprocessor, train_df, learner = prepare_training(
        cleaned, ModelConfig(forest), FEATURE_NAMES
    )
    assert (
        preprocessor.parameters[0].is_skewed and learner.settings() == forest.settings()
    )
    baseline_model = FlatClassifier.fit(train_df, forest, FEATURE_NAMES)
    monkeypatch.delattr(forest_training, "feature_distributions")
    shared_model = FlatClassifier.fit(train_df, learner, FEATURE_NAMES)
    assert shared_model.stages.models.layout == baseline_model.stages.models.layout
    assert collect_sorted_rows(shared_model.predict(train_df)) == collect_sorted_rows(
        baseline_model.predict(train_df)
    )


def test_forest_on_subsample_does_not_reuse_shared_counts(cleaned):
    config = ModelConfig(RandomForest(), train_fraction=0.5)
    _, train_df, learner = prepare_training(cleaned, config, ["flag"])
    assert (train_df.count(), learner) == (1000, config.learner)


def test_most_missed_classes_reuses_counts_and_skips_full_prediction(
    monkeypatch, spark, tmp_path
):
    feature_exprs = (f"double(id % 2 * 1000 + id) AS {name}" for name in FEATURES)
    flows_df = spark.range(200).selectExpr(
        "id flow_id", *feature_exprs, f"IF(id % 2 = 0, '{BENIGN}', 'a') label"
    )
    flows_df.write.parquet(str(tmp_path / "sample_flows.parquet"))
    taxonomy_df = spark.createDataFrame(
        [(BENIGN, "Benign", 0), ("a", "A", 1)], ["label", "family", "family_order"]
    )
    taxonomy_df.write.parquet(str(tmp_path / "label_taxonomy.parquet"))
    monkeypatch.delattr(forest_training, "feature_distributions")
    monkeypatch.setattr(FlatClassifier, "predict", None)
    ranked_df = most_missed_classes(spark, str(tmp_path)).select(
        "label", "support", "hits", "worst_rank"
    )
    counts = collect_class_counts(split_stratified(flows_df).filter("split = 'val'"))
    assert collect_sorted_rows(ranked_df) == [
        (label, counts[label], counts[label], rank)
        for rank, label in enumerate([BENIGN, "a"], 1)
    ]
