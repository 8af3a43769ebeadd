"""Saving and loading models by name.

Each model is saved with the preprocessor used to train it, so the two stay in sync when the
data is preprocessed again. The directory layout is::

    <models>/<name>/manifest.json       the current version: settings, stages, metrics
    <models>/<name>/<version>/...       the fitted models and the report tables
    <metrics>/<name>_metrics.json       for comparisons between runs
    <metrics>/<name>_params.json
"""

from __future__ import annotations

import re
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from flowwarden.errors import InvalidInputError
from flowwarden.models.classifiers import (
    Classifier,
    FlatClassifier,
    StagedClassifier,
    Stages,
)
from flowwarden.models.forests import Forests
from flowwarden.models.mllib import MllibModels
from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.sources.metric_files import write_metric_files
from flowwarden.storage import DraftVersion, VersionedOutput, Version, write_json

_CLASSIFIERS = {cls.kind: cls for cls in (FlatClassifier, StagedClassifier)}
_STAGE_MODELS = {cls.kind: cls for cls in (Forests, MllibModels)}


def require_model_name(name: str) -> str:
    """Return ``name`` if it is a directory name that Spark can read; otherwise raise ``InvalidInputError``."""
    if not re.fullmatch(r"[^._/\\:][^/\\:]*", name):
        raise InvalidInputError(
            f"A model name must not start with '.' or '_' or hold '/', '\\' or ':', got {name!r}"
        )
    return name


@dataclass(frozen=True)
class SavedModel:
    """A classifier with its preprocessor, as stored in ``version``."""

    preprocessor: Preprocessor
    classifier: Classifier
    version: Version

    @property
    def name(self) -> str:
        """The name the model was saved under."""
        return self.version.manifest["name"]

    def serve(self, raw_df: DataFrame) -> DataFrame:
        """Preprocess a batch or streaming DataFrame of raw flows and add each flow's most probable class."""
        return self.classifier.serve(self.preprocessor.transform(raw_df))

    def predict(self, raw_df: DataFrame) -> DataFrame:
        """Preprocess raw flows and add the prediction used for model evaluation."""
        return self.classifier.predict(self.preprocessor.transform(raw_df))


@dataclass(frozen=True)
class ModelStore:
    """File-based store for named models and their metrics files."""

    spark: SparkSession
    models_folder: str
    metrics_folder: str

    def output(self, name: str) -> VersionedOutput:
        """Return the versioned output location of the named model."""
        return VersionedOutput(
            self.spark, f"{self.models_folder}/{require_model_name(name)}"
        )

    def save(
        self,
        name: str,
        preprocessor: Preprocessor,
        classifier: Classifier,
        *,
        settings: dict,
        metrics: list[dict] | None = None,
        notes: dict | None = None,
        draft: DraftVersion | None = None,
    ) -> SavedModel:
        """Save a model, replacing any existing model with the same name.

        ``notes`` are merged into the manifest. ``draft`` is an unpublished version from :meth:`output`
        that already contains tables to publish with the model.
        """
        draft = draft or self.output(name).draft()
        stages = classifier.stages
        options = {
            f.name: getattr(classifier, f.name)
            for f in fields(classifier)
            if f.name != "stages"
        }
        manifest = {
            "name": name,
            "settings": settings,
            **(notes or {}),
            "classes": classifier.classes,
            "classifier": {
                "kind": classifier.kind,
                "options": options,
                "stages": stages.classes,
            },
            "metrics": metrics or [],
            "preprocessor": preprocessor.to_dict(),
            "models": stages.models
            and {"kind": stages.models.kind, "saved": stages.models.save(draft)},
        }
        version = draft.publish(manifest)
        self.export_metrics(version)
        return SavedModel(preprocessor, classifier, version)

    def export_metrics(self, version: Version) -> None:
        """Export a published model's settings and metrics, so the metrics folder never reflects a draft."""
        name = version.manifest["name"]
        write_json(
            self.spark,
            f"{self.metrics_folder}/{name}_params.json",
            version.manifest["settings"],
        )
        write_metric_files(
            self.spark, self.metrics_folder, {name: version.manifest["metrics"]}
        )

    def load(self, name: str) -> SavedModel:
        """Load the latest model saved under ``name``, or raise an error naming the missing model."""
        version = self.output(name).require(f"saved model {name!r}")
        classifier_spec = version.manifest["classifier"]
        models_spec = version.manifest["models"]
        models = models_spec and _STAGE_MODELS[models_spec["kind"]].load(
            version, models_spec["saved"]
        )
        stages = Stages(classifier_spec["stages"], models)
        classifier = _CLASSIFIERS[classifier_spec["kind"]](
            stages, **classifier_spec["options"]
        )
        return SavedModel(
            Preprocessor.from_dict(version.manifest["preprocessor"]),
            classifier,
            version,
        )
