"""End-to-end tests for the batch jobs and their CLI."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowwarden.errors import InvalidInputError
from flowwarden.models.forest_training import RandomForest
from flowwarden.plans.retrain import retrain
from flowwarden.plans.training import CONFUSION_TABLE, PREDICTIONS_TABLE, ModelConfig
from flowwarden.plans.workspace import Workspace
from flowwarden.schema import BENIGN
from flowwarden.sources.tables import read_table
from tests import plain
from tests.support import assert_rows, collect_sorted_rows, write_files


def test_saved_staged_model_reproduces_predictions_and_metrics(
    spark, medium_dir, project, hierarchy
):
    stored_df = hierarchy.version.table(PREDICTIONS_TABLE)
    rescored_df = hierarchy.predict(read_table(spark, medium_dir, "holdout_flows"))
    columns = ["flow_id", "p_attack", "family", "prediction"]
    assert collect_sorted_rows(rescored_df.select(*columns)) == collect_sorted_rows(
        stored_df.select(*columns)
    )

    entries = json.loads(
        Path(project.root, "metrics", "three_stage_metrics.json").read_text()
    )
    assert [entry["split"] for entry in entries] == ["val", "test"]
    for entry in entries:
        predictions_df = (
            stored_df.filter(F.col("split") == entry["split"])
            .select("label", "prediction")
            .dropna()
        )
        expected_metrics = plain.accuracy_and_macro_f1(
            collect_sorted_rows(predictions_df)
        )
        assert (entry["accuracy"], entry["macro_f1"]) == pytest.approx(expected_metrics)
        assert entry["accuracy"] > 0.82 and len(entry["per_class"]) == 34
    assert hierarchy.version.table(CONFUSION_TABLE).count() == 2 * 34 * 34
    assert [
        hierarchy.version.table(f"{stage}_report").count()
        for stage in ("gate", "family")
    ] == [4, 9]


def test_retrain_resumes_from_last_completed_stage(spark, tmp_path):
    lines = [
        "Rate,Label",
        *(f"{n % 2 * 100 + n / 9},{('XSS', BENIGN)[n % 2]}" for n in range(80)),
    ]
    raw_dir = write_files(tmp_path / "raw", {"a.csv": lines})
    workspace = Workspace(spark, f"{tmp_path}/project")
    learner = RandomForest(n_trees=3)
    model_configs = {
        "flat": ModelConfig(learner),
        "staged": ModelConfig(learner, "three_stage"),
    }
    with pytest.raises(
        InvalidInputError, match="Without training rows.*DDoS-SYN_Flood"
    ):
        retrain(raw_dir, workspace, recipes=model_configs)

    outputs = (workspace.sample, workspace.splits, workspace.models.output("flat"))
    completed_versions = [output.latest().name for output in outputs]
    metrics_df = retrain(
        raw_dir,
        workspace,
        recipes={**model_configs, "staged": ModelConfig(learner, "two_stage")},
    )
    assert [output.latest().name for output in outputs] == completed_versions
    expected = [
        (name, split, 1.0) for name in model_configs for split in ("val", "test")
    ]
    assert_rows(metrics_df.select("model_name", "split", "macro_f1"), expected)
