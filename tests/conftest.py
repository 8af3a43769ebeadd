"""Shared fixtures: the Spark session, test data folders, a workspace and a small trained model."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from flowwarden.models.forest_training import RandomForest
from flowwarden.plans.preprocess import preprocess_with_holdout
from flowwarden.plans.training import MODEL_CONFIGS, train_model
from flowwarden.plans.workspace import Workspace
from flowwarden.session import session_builder
from flowwarden.sources.tables import read_sample, read_table


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("flowwarden-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def project(spark, medium_dir, tmp_path_factory):
    """A workspace containing the preprocessed sample and holdout flows."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("project")))
    holdout = read_table(spark, medium_dir, "holdout_flows")
    preprocess_with_holdout(read_sample(spark, medium_dir), holdout, workspace)
    return workspace


@pytest.fixture(scope="session")
def hierarchy(project):
    """A three-stage model with small random forests, trained and reloaded from the workspace."""
    model_config = replace(
        MODEL_CONFIGS["three_stage"], learner=RandomForest(n_trees=20)
    )
    train_model(project, "three_stage", model_config)
    return project.models.load("three_stage")
