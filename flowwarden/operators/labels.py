"""Class counts, class weights, label encoding and label validation against a taxonomy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.literals import string_array
from flowwarden.operators.cleaning import clean_labels
from flowwarden.operators.lookup import join_lookup
from flowwarden.operators.ranking import with_row_number
from flowwarden.schema import ATTACK, BENIGN
from flowwarden.taxonomy import MAX_CLASSES, Taxonomy

# Stage names of the hierarchy. Each remaining stage is named after the family it covers.
GATE_STAGE = "gate"
FAMILY_STAGE = "family"

# Placeholder for null labels in drift reports.
NULL_LABEL_TEXT = "None"


def class_counts(flows: DataFrame) -> DataFrame:
    """Return ``(label, n_rows)`` for every non-null label, without normalising the labels."""
    labelled = flows.filter(F.col("label").isNotNull())
    return labelled.groupBy("label").agg(F.count("*").alias("n_rows"))


def collect_class_counts(
    flows: DataFrame, max_classes: int = MAX_CLASSES
) -> dict[str, int]:
    """Collect :func:`class_counts` into a dict sorted by label. Raise if ``max_classes`` is exceeded."""
    rows = class_counts(flows).orderBy("label").limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise InvalidInputError(
            f"More than {max_classes} classes; clean with a taxonomy or raise max_classes"
        )
    return {row.label: row.n_rows for row in rows}


def rank_classes(flows: DataFrame) -> DataFrame:
    """Return each label's ``n_rows``, ``share`` of the labelled rows and ``size_rank`` (largest first)."""
    ranked = with_row_number(
        class_counts(flows), "size_rank", [F.desc("n_rows"), "label"]
    )
    share = F.col("n_rows") / ranked.agg(F.sum("n_rows")).scalar()
    return ranked.select(
        "label", "n_rows", share.alias("share"), F.col("size_rank").cast("int")
    )


def balanced_weights(class_sizes: Mapping[str, int]) -> dict[str, float]:
    """Compute weights that give every class the same total weight, with a mean of 1 over all rows."""
    total = sum(class_sizes.values())
    return {
        label: total / (len(class_sizes) * size) for label, size in class_sizes.items()
    }


def with_balanced_weight(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add :func:`balanced_weights` as ``class_weight`` to a table with one row per known class."""
    window = Window.partitionBy(*within)
    weight = F.sum("n_rows").over(window) / (
        F.count("*").over(window) * F.col("n_rows")
    )
    return counts.withColumn("class_weight", weight)


def gate_label(label: Column) -> Column:
    """Map a label to the binary gate target: benign for the benign label, otherwise attack."""
    return F.when(label == BENIGN, BENIGN).otherwise(ATTACK)


def filter_attack_flows(
    flows: DataFrame, taxonomy: Taxonomy, family: str | None = None
) -> DataFrame:
    """Filter flows to known attacks, optionally of a single family, and add a ``family`` column."""
    mapped = flows.withColumn("family", taxonomy.attack_family(F.col("label")))
    return mapped.filter(
        F.col("family").isNotNull() if family is None else F.col("family") == family
    )


def stage_targets(taxonomy: Taxonomy) -> dict[str, Column]:
    """Return the target column for each stage of the hierarchy, null for rows outside its scope."""
    name_conflicts = {GATE_STAGE, FAMILY_STAGE}.intersection(taxonomy.attack_families)
    if name_conflicts:
        raise InvalidInputError(
            f"These family names are reserved for stages: {sorted(name_conflicts)}"
        )
    label = F.col("label")
    family = taxonomy.attack_family(label)
    family_targets = {
        name: F.when(family == name, label) for name in taxonomy.attack_families
    }
    return {GATE_STAGE: gate_label(label), FAMILY_STAGE: family, **family_targets}


def target_counts(flows: DataFrame, targets: Mapping[str, Column]) -> DataFrame:
    """Compute ``(stage_model, target, n_rows)`` in a single scan for targets derived from ``label``."""
    targets_by_stage = F.map_from_arrays(
        string_array(targets), F.array(*targets.values())
    )
    return (
        class_counts(flows)
        .select(F.explode(targets_by_stage).alias("stage_model", "target"), "n_rows")
        .filter(F.col("target").isNotNull())
        .groupBy("stage_model", "target")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def label_drift(flows: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return ``(label, drift, n_rows)`` for labels found only in the data or only in the taxonomy."""
    label_text = F.coalesce("label", F.lit(NULL_LABEL_TEXT)).alias("label")
    label_counts = _join_expected_labels(
        class_counts(flows.select(label_text)), taxonomy.labels
    )
    drift = F.when(F.col("is_expected"), "missing_from_data").otherwise(
        "outside_taxonomy"
    )
    is_unmatched = ~F.col("is_expected") | (F.col("n_rows") == 0)
    return label_counts.filter(is_unmatched).select(
        "label", drift.alias("drift"), "n_rows"
    )


def family_map_coverage(flows: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Report each attack label as ``mapped``, ``missing`` from the family map, or ``extra`` (only in the map)."""
    attack_counts = clean_labels(class_counts(flows)).filter(F.col("label") != BENIGN)
    status = (
        F.when(~F.col("is_expected"), "missing")
        .when(F.col("n_rows") == 0, "extra")
        .otherwise("mapped")
    )
    return _join_expected_labels(attack_counts, taxonomy.attack_labels).select(
        "label",
        taxonomy.family(F.col("label")).alias("family"),
        status.alias("status"),
        "n_rows",
    )


def _join_expected_labels(counts: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return ``(label, n_rows, is_expected)`` for every observed or expected label."""
    expected_labels = string_array(expected)
    zero_counts = counts.sparkSession.tvf.explode(expected_labels).select(
        "col", F.lit(0)
    )
    return (
        counts.select("label", "n_rows")
        .union(zero_counts)
        .groupBy("label")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("is_expected", F.array_contains(expected_labels, F.col("label")))
    )


def encode_label(label: Column, classes: Sequence[str]) -> Column:
    """Encode ``label`` as its 0-based index in ``classes``. Nulls are preserved; unseen labels fail the job."""
    position = F.array_position(string_array(classes), label)
    return (
        F.when(position == 0, _unseen_label_error(label))
        .otherwise(position - 1)
        .cast("int")
    )


def _unseen_label_error(label: Column) -> Column:
    return F.raise_error(
        F.concat_ws(" ", F.lit("Cannot encode the unseen label"), label)
    )


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes labels of any cardinality as integers in code-point order, using a lookup table."""

    table: DataFrame

    @classmethod
    def fit(cls, flows: DataFrame) -> LabelEncoder:
        """Assign a 0-based code to each distinct label in ``flows``."""
        indexed_labels = with_row_number(
            class_counts(flows).select("label"), "number", ["label"]
        )
        code = (F.col("number") - 1).cast("int")
        return cls(indexed_labels.select("label", code.alias("label_encoded")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncoder:
        """Load an encoder written by :meth:`save`."""
        return cls(spark.read.schema("label string, label_encoded int").parquet(path))

    def save(self, path: str) -> None:
        """Write the lookup table as Parquet. The path must not already exist."""
        self.table.write.parquet(path)

    def encode(self, flows: DataFrame) -> DataFrame:
        """Add ``label_encoded``. The job fails on a label that has no code."""
        code = F.coalesce("label_encoded", _unseen_label_error(F.col("label")))
        encoded = join_lookup(flows, self.table, "label", "left")
        return encoded.select(*flows.columns, code.alias("label_encoded"))

    def decode(self, flows: DataFrame) -> DataFrame:
        """Add the ``label`` for each ``label_encoded``, or null for an unknown code."""
        decoded = join_lookup(flows, self.table, "label_encoded", "left")
        return decoded.select(*flows.columns, "label")
