"""Learner interfaces and training targets.

A learner fits one model per *stage*: a flat classifier has a single stage, a hierarchical one has many.
Passing all stages at once lets the learner share scans of the training data between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame

from flowwarden.errors import InvalidInputError
from flowwarden.operators.labels import balanced_weights, encode_label, target_counts
from flowwarden.storage import DraftVersion, Version
from flowwarden.taxonomy import MAX_CLASSES

STAGE_PROBABILITIES = "stage_probabilities"


@dataclass(frozen=True)
class Target:
    """A stage's target column and class counts. ``column`` is null for rows excluded from the stage's training."""

    column: Column
    sizes: Mapping[str, int]

    @property
    def classes(self) -> list[str]:
        """The classes present in the training data, in code-point order."""
        return sorted(self.sizes)

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.sizes.values())

    @property
    def code(self) -> Column:
        """Each row's label, encoded as an index into ``classes``."""
        return encode_label(self.column, self.classes)

    @property
    def class_weights(self) -> list[float]:
        """The balanced class weights, in the order of ``classes``."""
        weights = balanced_weights(self.sizes)
        return [weights[name] for name in self.classes]


@dataclass(frozen=True)
class Route:
    """Routing rules that select which one of the stages in ``alternatives`` scores each row.

    ``chooser`` is a column that names that stage, or an earlier stage whose classes are the alternatives.
    ``gate`` is ``(stage, class, threshold)``: rows with a probability below the threshold need no alternative.

    With ``winners_only``, only each stage's most probable class and the gate's threshold decision are
    guaranteed to be exact. The probabilities themselves may be approximate.
    """

    alternatives: Sequence[str] = ()
    chooser: Column | str | None = None
    gate: tuple[str, str, float] | None = None
    winners_only: bool = False


def compute_target_stats(
    train: DataFrame, columns: Mapping[str, Column]
) -> dict[str, Target]:
    """Count the training rows per class for each target derived from ``label``, in one scan."""
    max_rows = 3 * MAX_CLASSES
    rows = target_counts(train, columns).orderBy("target").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InvalidInputError(
            "Too many classes to learn; clean with a taxonomy first"
        )
    class_counts: dict[str, dict[str, int]] = {stage: {} for stage in columns}
    for stage, label, n_rows in rows:
        class_counts[stage][label] = n_rows
    return {
        stage: Target(column, class_counts[stage]) for stage, column in columns.items()
    }


def require_training_rows(targets: Mapping[str, Target]) -> None:
    """Raise ``InvalidInputError`` if there are no targets or any target has no training rows."""
    if not targets or not all(target.n_rows for target in targets.values()):
        raise InvalidInputError("There are no labelled rows to train on")


class StageModels(Protocol):
    """Fitted models, one per key of ``classes``."""

    kind: ClassVar[str]
    classes: Mapping[str, Sequence[str]]

    def with_probabilities(
        self, flows: DataFrame, route: Route | None = None
    ) -> DataFrame:
        """Add ``stage_probabilities``: the class probabilities of all stages, concatenated in stage order.

        Stages that ``route`` does not select for a row may be skipped, in which case their probabilities are 0.
        """

    def explanations(self) -> dict[str, DataFrame]:
        """Return model explanation tables, such as feature importances, keyed by name."""

    def save(self, draft: DraftVersion) -> dict:
        """Write the models to ``draft`` and return the metadata that :meth:`load` needs."""

    @classmethod
    def load(cls, version: Version, saved: dict) -> StageModels:
        """Load saved models."""


class Learner(Protocol):
    """Interface for fitting class-weighted probabilistic classifiers."""

    def settings(self) -> dict:
        """Return the hyperparameters as a JSON-serialisable dict."""

    def fit(
        self, train: DataFrame, targets: Mapping[str, Target], features: Sequence[str]
    ) -> StageModels:
        """Fit one model per target on preprocessed flows."""
