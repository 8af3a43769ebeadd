"""Directory layout for the outputs shared between pipeline jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from flowwarden.models.store import ModelStore
from flowwarden.session import scratch_folder
from flowwarden.storage import VersionedOutput


@dataclass(frozen=True)
class Workspace:
    """The outputs of one training project, stored under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "workspace"))

    @property
    def sample(self) -> VersionedOutput:
        """The sample of the raw captures, downsampled to a per-class cap."""
        return VersionedOutput(self.spark, f"{self.root}/sample")

    @property
    def preprocessor(self) -> VersionedOutput:
        """The fitted preprocessor, with the classes and their weights."""
        return VersionedOutput(self.spark, f"{self.root}/preprocessor")

    @property
    def splits(self) -> VersionedOutput:
        """The preprocessed splits of the sample."""
        return VersionedOutput(self.spark, f"{self.root}/splits")

    @property
    def holdout(self) -> VersionedOutput:
        """The preprocessed holdout flows, captured separately from the sample."""
        return VersionedOutput(self.spark, f"{self.root}/holdout")

    @property
    def pool(self) -> VersionedOutput:
        """A small pool of raw test flows from each class."""
        return VersionedOutput(self.spark, f"{self.root}/pool")

    @property
    def selection(self) -> VersionedOutput:
        """The candidate settings and metrics from the latest model selection run."""
        return VersionedOutput(self.spark, f"{self.root}/selection")

    @property
    def models(self) -> ModelStore:
        """The saved models and their metrics."""
        return ModelStore(self.spark, f"{self.root}/models", f"{self.root}/metrics")
