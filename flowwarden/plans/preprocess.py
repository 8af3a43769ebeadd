"""Preprocessing pipeline: profile, clean, split and transform a raw sample into training-ready splits."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.functions.text import strip
from flowwarden.operators.cleaning import audit_cleaning, clean, require_columns
from flowwarden.operators.labels import (
    balanced_weights,
    collect_class_counts,
    with_balanced_weight,
)
from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.operators.profiling import SkewThresholds, summarize_quality
from flowwarden.operators.sampling import (
    SplitFractions,
    compute_split_quotas,
    split_to_quotas,
    summarize_splits,
)
from flowwarden.plans.workspace import Workspace
from flowwarden.schema import SAMPLE_COLUMNS, SPLITS
from flowwarden.session import materialize, run_concurrently
from flowwarden.sources.splits import StoredSplits
from flowwarden.storage import VersionedOutput, Version
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """Stored preprocessed flows and their fitted preprocessor.

    ``held_out`` has a ``split`` column; its rows with a null label are scored but excluded from evaluation.
    """

    preprocessor: Preprocessor
    splits: StoredSplits
    held_out: DataFrame

    @classmethod
    def open(cls, workspace: Workspace) -> TrainingData:
        """Load the output of the latest preprocessing job from the workspace."""
        splits = StoredSplits.open(workspace.splits)
        provenance = splits.version.manifest
        if provenance["separate_holdout"]:
            holdout = StoredSplits.open(workspace.holdout)
            if holdout.version.name != provenance["separate_holdout"]:
                raise InvalidInputError(
                    f"Preprocessing into {workspace.root} did not finish"
                )
            held_out = holdout.all_rows()
        else:
            held_out = splits.all_rows().filter(F.col("split") != "train")
        return cls(Preprocessor.from_dict(provenance["preprocessor"]), splits, held_out)

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.splits.load("train")

    def class_summary(self) -> DataFrame:
        """Return each class's encoded label, row count per stored split and training weight."""
        split_counts = summarize_splits(
            self.splits.all_rows(), by=["label", "label_encoded"]
        )
        return with_balanced_weight(
            split_counts.withColumn("n_rows", F.col("train_rows"))
        ).drop("n_rows")


def save_preprocessor(
    preprocessor: Preprocessor, output: VersionedOutput, metadata: dict | None = None
) -> Version:
    """Save a preprocessor as a JSON manifest, superseding any previous version."""
    return output.draft().publish({**(metadata or {}), **preprocessor.to_dict()})


def load_preprocessor(output: VersionedOutput) -> Preprocessor:
    """Load the latest preprocessor from ``output``, restoring its parameters exactly."""
    return Preprocessor.from_dict(output.require("saved preprocessor").manifest)


def prepare_training_flows(sample: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the cleaned flows of known classes, materialized because later steps scan them repeatedly."""
    require_columns(sample, SAMPLE_COLUMNS)
    selected_columns = [
        name for name in ("flow_id", *SAMPLE_COLUMNS) if name in sample.columns
    ]
    return materialize(
        clean(sample.select(*selected_columns), taxonomy.labels), "cleaned"
    )


def nullify_unknown_labels(flows: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Trim labels and set unknown ones to null, keeping every row."""
    label = strip(F.col("label"))
    return flows.withColumn("label", F.when(taxonomy.contains(label), label))


def preprocess(
    sample: DataFrame,
    workspace: Workspace,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    *,
    split_fractions: SplitFractions = SplitFractions(),
    skew_thresholds: SkewThresholds = SkewThresholds(),
    fill: str = "median",
    seed: int = DEFAULT_SEED,
    inputs: dict | None = None,
) -> TrainingData:
    """Preprocess a sample and save its train, val and test splits. The preprocessor is fit on train only.

    ``inputs`` describes the sample's lineage and is recorded in the splits' manifest. Only cleaning
    shuffles full rows; the reports shuffle labels and hashes, and run concurrently with the other steps.
    """
    require_columns(sample, SAMPLE_COLUMNS)
    spark = sample.sparkSession

    def split_and_fit(
        cleaned: DataFrame,
    ) -> tuple[DataFrame, list[Mapping[str, int]], Preprocessor]:
        quotas = compute_split_quotas(collect_class_counts(cleaned), split_fractions)
        if missing_classes := [label for label, size in quotas[0].items() if not size]:
            raise InvalidInputError(
                f"These classes have no training rows: {missing_classes}"
            )
        flows = split_to_quotas(cleaned, quotas, seed=seed)
        return (
            flows,
            quotas,
            _fit_preprocessor(
                flows.filter(F.col("split") == "train"),
                quotas[0],
                skew_thresholds,
                fill,
            ),
        )

    cleaned, quality = run_concurrently(
        spark,
        [
            lambda: prepare_training_flows(sample, taxonomy),
            lambda: _report(
                "Data quality before cleaning", summarize_quality(sample, taxonomy)
            ),
        ],
    )
    (flows, quotas, preprocessor), audit = run_concurrently(
        spark,
        [
            lambda: split_and_fit(cleaned),
            lambda: _report(
                "Rows removed by cleaning",
                audit_cleaning(sample, cleaned, taxonomy.labels),
            ),
        ],
    )
    provenance = {
        "inputs": inputs,
        "separate_holdout": None,
        "quality": quality,
        "cleaning": audit,
        "settings": {"fill": fill, "gates": asdict(skew_thresholds)},
        "preprocessor": preprocessor.to_dict(),
    }
    cumulative_sizes = [sum(quota.values()) for quota in quotas]
    split_sizes = {
        split: end - start
        for split, (start, end) in zip(SPLITS, pairwise([0, *cumulative_sizes]))
    }
    classes = list(quotas[0])
    StoredSplits.save(
        preprocessor.transform(flows),
        workspace.splits,
        classes,
        provenance,
        sizes=split_sizes,
    )
    _publish_preprocessor(preprocessor, classes, quotas[0], workspace)
    return TrainingData.open(workspace)


def preprocess_with_holdout(
    sample: DataFrame,
    holdout: DataFrame,
    workspace: Workspace,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    *,
    skew_thresholds: SkewThresholds = SkewThresholds(),
    fill: str = "median",
) -> TrainingData:
    """Preprocess and save the full cleaned sample for training and a separate holdout set for evaluation.

    ``holdout`` must have a ``split`` column. All of its rows are kept, regardless of label.
    """
    require_columns(holdout, ["split", *SAMPLE_COLUMNS])
    train = prepare_training_flows(sample, taxonomy).withColumn("split", F.lit("train"))
    class_counts = collect_class_counts(train)
    preprocessor = _fit_preprocessor(train, class_counts, skew_thresholds, fill)
    held_out = preprocessor.transform(nullify_unknown_labels(holdout, taxonomy))
    stored_holdout = StoredSplits.save(held_out, workspace.holdout, taxonomy.labels)
    provenance = {
        "inputs": None,
        "separate_holdout": stored_holdout.version.name,
        "preprocessor": preprocessor.to_dict(),
    }
    StoredSplits.save(
        preprocessor.transform(train), workspace.splits, taxonomy.labels, provenance
    )
    _publish_preprocessor(preprocessor, taxonomy.labels, class_counts, workspace)
    return TrainingData.open(workspace)


def _fit_preprocessor(
    train: DataFrame,
    class_counts: Mapping[str, int],
    skew_thresholds: SkewThresholds,
    fill: str,
) -> Preprocessor:
    if not class_counts:
        raise InvalidInputError("No flow of a known class is left after cleaning")
    return Preprocessor.fit(train, gates=skew_thresholds, fill=fill)


def _publish_preprocessor(
    preprocessor: Preprocessor,
    classes: list[str],
    class_counts: Mapping[str, int],
    workspace: Workspace,
) -> None:
    """Save the preprocessor. Call this last, so a failed run leaves the version that matches the splits."""
    metadata = {"classes": classes, "class_weights": balanced_weights(class_counts)}
    save_preprocessor(preprocessor, workspace.preprocessor, metadata)


def _report(title: str, summary_df: DataFrame) -> dict:
    metrics = summary_df.first().asDict()
    logger.info("%s: %s", title, metrics)
    return metrics
