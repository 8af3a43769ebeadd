"""Train, evaluate and save a model from the stored splits of a workspace."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.models.classifiers import (
    FLAT_STAGE,
    Classifier,
    FlatClassifier,
    StagedClassifier,
)
from flowwarden.models.forest_training import BinnedForest, RandomForest
from flowwarden.models.forests import Forests
from flowwarden.models.inspection import out_of_bag_report
from flowwarden.models.learners import Learner
from flowwarden.models.mllib import SoftmaxRegression
from flowwarden.models.store import SavedModel
from flowwarden.operators import evaluation
from flowwarden.operators.decisions import DEFAULT_GATE_THRESHOLD
from flowwarden.operators.distributions import feature_distributions
from flowwarden.operators.labels import collect_class_counts, stage_targets
from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.operators.sampling import subsample
from flowwarden.plans.preprocess import TrainingData
from flowwarden.plans.workspace import Workspace
from flowwarden.schema import ATTACK, FEATURES
from flowwarden.session import checkpoint_dataframe, run_concurrently, spread
from flowwarden.sources.metric_files import iter_metric_entries
from flowwarden.storage import DraftVersion
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy

logger = logging.getLogger(__name__)

PREDICTIONS_TABLE = "predictions"
CONFUSION_TABLE = "confusion_matrices"


@dataclass(frozen=True)
class ModelConfig:
    """Training configuration for a model.

    A 'flat' model is a single multiclass classifier. A 'two_stage' model has a binary benign/attack gate
    followed by one classifier for all attacks. A 'three_stage' model adds a family classifier between them.

    Training uses a stratified sample of ``train_fraction`` of the rows, capped at ``max_train_rows``
    (None for no limit). The size of a fully grown forest increases with the number of training rows.
    """

    learner: Learner
    structure: Literal["flat", "two_stage", "three_stage"] = "flat"
    gate_threshold: float = DEFAULT_GATE_THRESHOLD
    train_fraction: float = 1.0
    max_train_rows: int | None = 20_000_000
    subsample_seed: int = DEFAULT_SEED

    def with_settings(
        self, seed: int | None = None, **overrides: object
    ) -> ModelConfig:
        """Return a copy with config or learner settings overridden. ``seed`` sets all random seeds."""
        if seed is not None:
            overrides = {
                "subsample_seed": seed,
                **({"seed": seed} if hasattr(self.learner, "seed") else {}),
                **overrides,
            }
        config_overrides = {
            name: overrides.pop(name) for name in vars(self).keys() & overrides.keys()
        }
        if unknown_keys := overrides.keys() - vars(self.learner).keys():
            raise InvalidInputError(
                f"{type(self.learner).__name__} has no setting {', '.join(sorted(unknown_keys))}"
            )
        return replace(
            self, **{"learner": replace(self.learner, **overrides), **config_overrides}
        )

    def training_sample(self, train: DataFrame) -> DataFrame:
        """Return the stratified subsample used for training."""
        return subsample(
            train,
            self.train_fraction,
            max_rows=self.max_train_rows,
            seed=self.subsample_seed,
        )

    def settings(self) -> dict:
        """Return all hyperparameters, including the learner's."""
        config_settings = {
            name: value for name, value in vars(self).items() if name != "learner"
        }
        return {**self.learner.settings(), **config_settings}

    def fit(self, train: DataFrame, taxonomy: Taxonomy) -> Classifier:
        """Fit the model on all of the given preprocessed flows."""
        if self.structure == "flat":
            return FlatClassifier.fit(train, self.learner)
        if self.structure == "three_stage":
            taxonomy.require_coverage(collect_class_counts(train))
        return StagedClassifier.fit(
            train, self.learner, self._families(taxonomy), self.gate_threshold
        )

    def out_of_bag_accuracies(
        self, classifier: Classifier, train: DataFrame, taxonomy: Taxonomy
    ) -> dict:
        """Return the out-of-bag accuracy of each stage's forest. ``train`` must be the data passed to :meth:`fit`."""
        forests = classifier.stages.models
        if not isinstance(forests, Forests):
            return {}
        targets = {
            FLAT_STAGE: F.col("label"),
            **stage_targets(self._families(taxonomy)),
        }
        return dict(
            sorted(
                out_of_bag_report(forests, targets, spread(train))[
                    "forest", "oob_accuracy"
                ].collect()
            )
        )

    def _families(self, taxonomy: Taxonomy) -> Taxonomy:
        return (
            Taxonomy.from_families({ATTACK: taxonomy.attack_labels})
            if self.structure == "two_stage"
            else taxonomy
        )


MODEL_CONFIGS = {
    "logistic_regression": ModelConfig(SoftmaxRegression()),
    "random_forest": ModelConfig(RandomForest()),
    "two_stage": ModelConfig(RandomForest(), "two_stage"),
    "three_stage": ModelConfig(RandomForest(), "three_stage"),
}
SERVED_MODEL = "three_stage"


def model_inputs(splits_version: str, config: ModelConfig, taxonomy: Taxonomy) -> dict:
    """Return all inputs a model depends on. Retraining is only needed when they change."""
    families = [list(entry) for entry in taxonomy.family_by_label.items()]
    return {
        "splits": splits_version,
        "settings": config.settings(),
        "taxonomy": families,
    }


def prepare_training(
    cleaned: DataFrame, config: ModelConfig, features: Sequence[str] = FEATURES
) -> tuple[Preprocessor, DataFrame, Learner]:
    """Fit a preprocessor on cleaned flows and return it with the preprocessed training sample and its learner.

    A forest trained on all rows reuses the preprocessor's feature distributions to compute its bins.
    """
    sample = config.training_sample(cleaned)
    learner = config.learner
    with feature_distributions(cleaned, features) as raw_distributions:
        preprocessor = Preprocessor.from_distributions(raw_distributions)
        if sample is cleaned and isinstance(learner, RandomForest):
            with preprocessor.transform_distributions(raw_distributions) as transformed:
                learner = BinnedForest(
                    learner, dict(zip(features, transformed.bins(learner.max_bins)))
                )
    return preprocessor, preprocessor.transform(sample), learner


def train_model(
    workspace: Workspace,
    name: str,
    config: ModelConfig,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> SavedModel:
    """Fit a model on the stored train split, evaluate it on the held-out splits and save it as ``name``.

    The saved version also contains the held-out ``predictions``, the ``confusion_matrices``, and the
    report tables of the classifier and its learner. Held-out rows are scored once and the results reused.
    The manifest records the training accuracy and each forest's ``out_of_bag_accuracy``.
    """
    draft = workspace.models.output(name).draft()
    data = TrainingData.open(workspace)
    train = config.training_sample(data.train)
    classifier = config.fit(train, taxonomy)

    metrics, train_metrics = _evaluate(classifier, train, data, name, draft)
    oob_accuracies = config.out_of_bag_accuracies(classifier, train, taxonomy)
    summary = {
        **train_metrics,
        "out_of_bag_accuracy": oob_accuracies,
        "macro_f1_change": _macro_f1_gap(metrics),
    }
    logger.info("%s: %s", name, summary)
    for entry in metrics:
        logger.info(
            "%s: %s", name, {key: entry[key] for key in entry if key != "per_class"}
        )

    return workspace.models.save(
        name,
        data.preprocessor,
        classifier,
        settings=config.settings(),
        metrics=metrics,
        notes={
            **summary,
            "inputs": model_inputs(data.splits.version.name, config, taxonomy),
        },
        draft=draft,
    )


def _evaluate(
    classifier: Classifier,
    train: DataFrame,
    data: TrainingData,
    name: str,
    draft: DraftVersion,
) -> tuple[list[dict], dict]:
    """Write predictions and reports to ``draft``; return the held-out and training metrics."""
    scored = classifier.predict(spread(data.held_out)).drop(*data.preprocessor.features)
    predictions = draft.write_table(PREDICTIONS_TABLE, scored)
    counts = checkpoint_dataframe(evaluation.confusion_counts(predictions, ["split"]))
    stage_models = classifier.stages.models
    reports = {
        CONFUSION_TABLE: evaluation.dense_confusion_matrix(
            counts, data.splits.classes, ["split"]
        ),
        **classifier.validation_reports(predictions.filter(F.col("split") == "val")),
        **(stage_models.explanations() if stage_models else {}),
    }
    model_counts = counts.withColumn("model_name", F.lit(name))
    metrics_by_model, train_metrics, *_ = run_concurrently(
        train.sparkSession,
        [
            lambda: dict(iter_metric_entries(model_counts, data.splits.classes)),
            lambda: _compute_training_metrics(classifier, train),
            *(
                partial(draft.write_table, table, report)
                for table, report in reports.items()
            ),
        ],
    )
    logger.info("%s: wrote %s to %s", name, ", ".join(reports), draft.path)
    return metrics_by_model.get(name, []), train_metrics


def _compute_training_metrics(classifier: Classifier, train: DataFrame) -> dict:
    metrics = classifier.decide(spread(train)).selectExpr(
        "count(*) AS train_rows", "avg(double(prediction <=> label)) AS train_accuracy"
    )
    return metrics.first().asDict()


def _macro_f1_gap(metrics: list[dict]) -> float | None:
    """Return test minus validation macro F1. A large drop indicates overfitting to the validation set."""
    f1_by_split = {entry["split"]: entry["macro_f1"] for entry in metrics}
    return f1_by_split["test"] - f1_by_split["val"] if len(f1_by_split) == 2 else None
