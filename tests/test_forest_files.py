"""Tests for file-based scoring of forests too large to broadcast, using synthetic data."""

from dataclasses import asdict

import pytest

from flowwarden.models import forests
from flowwarden.models.classifiers import FlatClassifier
from flowwarden.models.forest_training import RandomForest
from flowwarden.storage import VersionedOutput
from tests.support import collect_sorted_rows, setting


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS flow_id",
        "sin(id) AS x",
        "cos(3 * id) AS y",
        "string(sin(id) + cos(3 * id) > 0) AS label",
    )


@pytest.fixture(scope="module")
def fitted(train):
    return FlatClassifier.fit(
        train, RandomForest(n_trees=3, branch_rows=200), ["x", "y"]
    ).stages.models


@pytest.fixture
def copies(monkeypatch):
    calls, scratch_folder = [], forests.scratch_folder
    monkeypatch.setattr(
        forests,
        "scratch_folder",
        lambda *args: calls.append(args) or scratch_folder(*args),
    )
    return calls


def score_from_files(models, flows_df):
    with setting(flows_df.sparkSession, forests.BROADCAST_LIMIT_SETTING, "100"):
        return collect_sorted_rows(models.with_probabilities(flows_df))


def test_fitted_forest_scores_without_copying_files(fitted, train, copies):
    assert score_from_files(fitted, train) == collect_sorted_rows(
        fitted.with_probabilities(train)
    )
    assert not copies


def test_loaded_forest_scores_without_copying_files(
    spark, tmp_path, fitted, train, copies
):
    draft = VersionedOutput(spark, str(tmp_path / "my models [1]")).draft()
    version = draft.publish({"saved": fitted.save(draft)})
    loaded = forests.Forests.load(version, version.manifest["saved"])
    assert score_from_files(loaded, train) == collect_sorted_rows(
        fitted.with_probabilities(train)
    )
    assert not copies


def test_forest_saved_as_plain_table_is_copied_before_scoring(
    spark, tmp_path, fitted, train, copies
):
    draft = VersionedOutput(spark, str(tmp_path)).draft()
    draft.write_table("trees", fitted.parts.coalesce(1))
    loaded = forests.Forests.load(draft.publish({}), asdict(fitted.layout))
    assert score_from_files(loaded, train) == collect_sorted_rows(
        fitted.with_probabilities(train)
    )
    assert len(copies) == 1


def test_skips_size_scan_when_files_far_exceed_broadcast_limit(
    monkeypatch, fitted, train
):
    broadcast_scores = collect_sorted_rows(fitted.with_probabilities(train))
    monkeypatch.setattr(forests.Forests, "_n_bytes", property(lambda _: 1 / 0))
    assert score_from_files(fitted, train) == broadcast_scores
