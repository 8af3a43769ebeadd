"""Resumable end-to-end training pipeline: sample the captures, build splits, then train and compare models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.plans.preprocess import preprocess
from flowwarden.plans.sample import FLOWS_TABLE, build_sample, sample_inputs
from flowwarden.plans.training import (
    MODEL_CONFIGS,
    ModelConfig,
    model_inputs,
    train_model,
)
from flowwarden.plans.workspace import Workspace
from flowwarden.session import run_concurrently
from flowwarden.sources.captures import find_capture_files
from flowwarden.sources.metric_files import read_metric_folder, parse_saved_metrics
from flowwarden.storage import VersionedOutput, Version
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy

logger = logging.getLogger(__name__)

BASELINES = {
    name: MODEL_CONFIGS[name]
    for name in ("logistic_regression", "random_forest", "three_stage")
}


def retrain(
    captures_folder: str,
    workspace: Workspace,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    recipes: Mapping[str, ModelConfig] = BASELINES,
    *,
    cap: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run every stage whose output is missing or stale, and return the models' saved metrics.

    Each stage reads the previous stage's output and records its inputs in its manifest. An interrupted
    run resumes from the last completed stage; new capture files trigger a full rerun.
    """
    spark = workspace.spark
    sample = _run_stage_if_stale(
        workspace.sample,
        sample_inputs(find_capture_files(spark, captures_folder), cap, seed),
        lambda: build_sample(captures_folder, workspace.sample, taxonomy, cap, seed),
    )
    inputs = {"sample": sample.name, "labels": taxonomy.labels, "seed": seed}
    splits = _run_stage_if_stale(
        workspace.splits,
        inputs,
        lambda: preprocess(
            sample.table(FLOWS_TABLE), workspace, taxonomy, seed=seed, inputs=inputs
        ),
    )

    def refresh_model(name: str) -> None:
        version = _run_stage_if_stale(
            workspace.models.output(name),
            model_inputs(splits.name, recipes[name], taxonomy),
            lambda: train_model(workspace, name, recipes[name], taxonomy),
        )
        workspace.models.export_metrics(version)

    run_concurrently(spark, (partial(refresh_model, name) for name in recipes))
    return parse_saved_metrics(
        read_metric_folder(spark, workspace.models.metrics_folder), recipes
    )


def _run_stage_if_stale(
    output: VersionedOutput, inputs: dict, run_stage: Callable[[], object]
) -> Version:
    version = output.latest()
    if version is not None and version.manifest.get("inputs") == inputs:
        logger.info("%s is up to date", output.folder)
        return version
    run_stage()
    return output.require("finished stage")
