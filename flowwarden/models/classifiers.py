"""Flat and hierarchical classifiers over preprocessed flows, built from any learner."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.literals import double_array, string_array
from flowwarden.functions.scores import array_argmax
from flowwarden.models.learners import (
    STAGE_PROBABILITIES,
    Learner,
    Route,
    StageModels,
    compute_target_stats,
)
from flowwarden.operators import decisions, diagnostics
from flowwarden.operators.decisions import DEFAULT_GATE_THRESHOLD
from flowwarden.operators.labels import FAMILY_STAGE, GATE_STAGE, stage_targets
from flowwarden.schema import ATTACK, BENIGN, FEATURES
from flowwarden.session import checkpoint_dataframe
from flowwarden.taxonomy import Taxonomy

FLAT_STAGE = "flat"
_ENTRIES_SCHEMA = "array<struct<label: string, p: double>>"


@dataclass(frozen=True)
class Stages:
    """Named classifier stages and column expressions for their predictions.

    The expressions apply to the output of :meth:`score`. A single-class stage needs no model and
    always predicts that class; a stage without training rows predicts null.
    """

    classes: dict[str, list[str]]
    models: StageModels | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_columns: Mapping[str, Column],
        learner: Learner,
        features: Sequence[str] = FEATURES,
    ) -> Stages:
        """Fit a stage for each target column, on the rows where that column is not null."""
        targets = compute_target_stats(train_df, target_columns)
        trainable_targets = {
            stage: target for stage, target in targets.items() if len(target.sizes) > 1
        }
        models = (
            learner.fit(train_df, trainable_targets, features)
            if trainable_targets
            else None
        )
        return cls({stage: target.classes for stage, target in targets.items()}, models)

    def score(self, flows_df: DataFrame, route: Route | None = None) -> DataFrame:
        """Score every row with every stage, except the stages that ``route`` skips for that row."""
        return (
            flows_df
            if self.models is None
            else self.models.with_probabilities(flows_df, route)
        )

    def probabilities(self, stage: str) -> Column:
        """Return the stage's class probabilities, with labels in code-point order."""
        n_classes = len(self.classes[stage])
        if n_classes <= 1:
            return double_array([1.0] * n_classes)
        return F.slice(STAGE_PROBABILITIES, self._start(stage) + 1, n_classes)

    def probability(self, stage: str, label: str) -> Column:
        """Return the probability of one class, or 0 if it was absent from the stage's training data."""
        if label not in self.classes[stage]:
            return F.lit(0.0)
        if len(self.classes[stage]) == 1:
            return F.lit(1.0)
        return F.col(STAGE_PROBABILITIES)[
            self._start(stage) + self.classes[stage].index(label)
        ]

    def entries(self, stage: str) -> Column:
        """Return the stage's classes and their probabilities as ``array<struct<label, p>>``."""
        return F.arrays_zip(
            string_array(self.classes[stage]), self.probabilities(stage)
        ).cast(_ENTRIES_SCHEMA)

    def answer(self, stage: str) -> Column:
        """Return ``struct<prediction, confidence>`` for the most probable class."""
        return _get_top_prediction(self.classes[stage], self.probabilities(stage))

    def _start(self, stage: str) -> int:
        """Return a fitted stage's offset in the combined probability array."""
        fitted_stages = list(self.models.classes)
        return sum(
            len(self.classes[prior_stage])
            for prior_stage in fitted_stages[: fitted_stages.index(stage)]
        )


@dataclass(frozen=True)
class Classifier(ABC):
    """Base class for models that output one probability per class."""

    kind: ClassVar[str]

    stages: Stages

    @property
    @abstractmethod
    def classes(self) -> list[str]:
        """The class labels, aligned with the probability array. Ties resolve to the earlier label."""

    @abstractmethod
    def predict(self, flows_df: DataFrame) -> DataFrame:
        """Add the score columns and the ``prediction`` used for model evaluation."""

    @abstractmethod
    def decide(self, flows_df: DataFrame) -> DataFrame:
        """Add only the ``prediction`` column of :meth:`predict`, which can be cheaper than full scoring."""

    @abstractmethod
    def validation_reports(self, predictions_df: DataFrame) -> dict[str, DataFrame]:
        """Return named reports that evaluate the decision rule on labelled output of :meth:`predict`."""

    @abstractmethod
    def _class_probabilities(self) -> Column:
        """Return an array with one probability per label in ``classes``."""

    def serve(self, flows_df: DataFrame) -> DataFrame:
        """Add the most probable class as ``prediction``, with its ``confidence``.

        Also adds ``p_benign`` and the map ``probabilities`` from every label to its probability.
        """
        probabilities = F.col("_shares")
        top_prediction = _get_top_prediction(self.classes, probabilities)
        output_columns = {
            "prediction": top_prediction["prediction"],
            "confidence": top_prediction["confidence"],
            "p_benign": (
                probabilities[self.classes.index(BENIGN)]
                if BENIGN in self.classes
                else F.lit(0.0)
            ),
            "probabilities": F.map_from_arrays(
                string_array(self.classes), probabilities
            ),
        }
        scored_df = self.stages.score(flows_df).withColumn(
            "_shares", self._class_probabilities()
        )
        return scored_df.withColumns(output_columns).drop(
            "_shares", STAGE_PROBABILITIES
        )


@dataclass(frozen=True)
class FlatClassifier(Classifier):
    """A single model over all classes."""

    kind: ClassVar[str] = "flat"

    @classmethod
    def fit(
        cls, train_df: DataFrame, learner: Learner, features: Sequence[str] = FEATURES
    ) -> FlatClassifier:
        """Fit a model that predicts ``label`` from preprocessed flows."""
        stages = Stages.fit(train_df, {FLAT_STAGE: F.col("label")}, learner, features)
        _require_rows(stages, FLAT_STAGE)
        return cls(stages)

    @property
    def classes(self) -> list[str]:
        return self.stages.classes[FLAT_STAGE]

    def predict(self, flows_df: DataFrame) -> DataFrame:
        """Add ``probs``, the most probable class as ``prediction``, and its ``confidence``."""
        top_prediction = self.stages.answer(FLAT_STAGE)
        output_columns = {
            "probs": self.stages.entries(FLAT_STAGE),
            "prediction": top_prediction["prediction"],
            "confidence": top_prediction["confidence"],
        }
        return (
            self.stages.score(flows_df)
            .withColumns(output_columns)
            .drop(STAGE_PROBABILITIES)
        )

    def decide(self, flows_df: DataFrame) -> DataFrame:
        scored_df = self.stages.score(flows_df, Route(winners_only=True))
        return scored_df.withColumn(
            "prediction", self.stages.answer(FLAT_STAGE)["prediction"]
        ).drop(STAGE_PROBABILITIES)

    def validation_reports(self, predictions_df: DataFrame) -> dict[str, DataFrame]:
        """Evaluate a sweep of benign margins. The margins are only reported, never applied."""
        sweep_df = checkpoint_dataframe(diagnostics.sweep_margins(predictions_df))
        return {
            "margin_sweep": sweep_df,
            "best_margin": diagnostics.best_margins(sweep_df).dropna(),
        }

    def _class_probabilities(self) -> Column:
        return self.stages.probabilities(FLAT_STAGE)


@dataclass(frozen=True)
class StagedClassifier(Classifier):
    """A hierarchical classifier with an attack/benign gate, an attack family model, and one model per family.

    Rare attacks are then classified within their own family instead of against high-volume flood attacks.
    """

    kind: ClassVar[str] = "staged"

    threshold: float = DEFAULT_GATE_THRESHOLD

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        learner: Learner,
        taxonomy: Taxonomy,
        threshold: float = DEFAULT_GATE_THRESHOLD,
        features: Sequence[str] = FEATURES,
    ) -> StagedClassifier:
        """Fit all stages on preprocessed flows. Stages after the gate train on ground-truth attacks."""
        stages = Stages.fit(train_df, stage_targets(taxonomy), learner, features)
        _require_rows(stages, GATE_STAGE)
        return cls(stages, threshold)

    @property
    def families(self) -> dict[str, list[str]]:
        """The labels of each family that has training rows, in family order."""
        known_families = self.stages.classes[FAMILY_STAGE]
        return {
            stage: labels
            for stage, labels in self.stages.classes.items()
            if stage in known_families
        }

    @property
    def classes(self) -> list[str]:
        return [
            BENIGN,
            *(label for labels in self.families.values() for label in labels),
        ]

    def with_stage_scores(
        self, flows_df: DataFrame, route: Route | None = None
    ) -> DataFrame:
        """Add ``p_attack`` and ``families``, the inputs to the hierarchical decision rules."""
        stages = self.stages
        family_names = stages.classes[FAMILY_STAGE]
        class_scores = F.array(*map(stages.entries, family_names)).cast(
            f"array<{_ENTRIES_SCHEMA}>"
        )
        family_scores = F.arrays_zip(
            string_array(family_names), stages.probabilities(FAMILY_STAGE), class_scores
        )
        score_columns = {
            "p_attack": stages.probability(GATE_STAGE, ATTACK),
            "families": family_scores.cast(
                f"array<struct<family: string, p: double, classes: {_ENTRIES_SCHEMA}>>"
            ),
        }
        return (
            stages.score(flows_df, route)
            .withColumns(score_columns)
            .drop(STAGE_PROBABILITIES)
        )

    def predict(self, flows_df: DataFrame) -> DataFrame:
        """Add the stage scores and the routed ``is_attack``, ``family`` and ``prediction``.

        Each per-family model scores only the rows routed to it. The family stage scores every row,
        because its report also covers the gate's false negatives.
        """
        return self._routed(flows_df, winners_only=False)

    def decide(self, flows_df: DataFrame) -> DataFrame:
        return self._routed(flows_df, winners_only=True).drop(
            "p_attack", "families", "is_attack", "family"
        )

    def validation_reports(self, predictions_df: DataFrame) -> dict[str, DataFrame]:
        """Evaluate the gate and family stages independently."""
        taxonomy = Taxonomy.from_families(self.families)
        return {
            "gate_report": diagnostics.evaluate_gate_stage(predictions_df, ["split"]),
            "family_report": diagnostics.evaluate_family_stage(
                predictions_df, taxonomy, ["split"]
            ),
        }

    def _routed(self, flows_df: DataFrame, winners_only: bool) -> DataFrame:
        gate = GATE_STAGE, ATTACK, self.threshold
        route = Route(
            self.stages.classes[FAMILY_STAGE], FAMILY_STAGE, gate, winners_only
        )
        return decisions.with_routed_prediction(
            self.with_stage_scores(flows_df, route), self.threshold
        )

    def _class_probabilities(self) -> Column:
        stages = self.stages

        def compute_joint_probabilities(family: str) -> Column:
            p_family = stages.probability(GATE_STAGE, ATTACK) * stages.probability(
                FAMILY_STAGE, family
            )
            return F.transform(stages.probabilities(family), lambda p: p_family * p)

        return F.concat(
            F.array(stages.probability(GATE_STAGE, BENIGN)),
            *map(compute_joint_probabilities, self.families),
        )


def _get_top_prediction(classes: Sequence[str], probabilities: Column) -> Column:
    return F.struct(
        F.get(string_array(classes), array_argmax(probabilities)).alias("prediction"),
        F.array_max(probabilities).alias("confidence"),
    )


def _require_rows(stages: Stages, stage: str) -> None:
    if not stages.classes[stage]:
        raise InvalidInputError("There are no labelled rows to train on")
