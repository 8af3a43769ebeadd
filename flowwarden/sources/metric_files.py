"""Read and write training metrics files: one ``<model>_metrics.json`` per model.

A file contains one entry or a list of entries, each with ``split``, ``n_rows``, ``accuracy``,
``macro_f1``, ``weighted_f1`` and ``per_class``. ``per_class`` maps labels to ``precision``,
``recall``, ``f1-score`` and ``support``.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.text import parse_json_objects, build_variant_schema
from flowwarden.operators import evaluation
from flowwarden.operators.evaluation import SUMMARY_METRICS
from flowwarden.schema import HELD_OUT_SPLITS
from flowwarden.session import checkpoint_dataframe
from flowwarden.sources.files import FileSet, Folder

METRICS_SUFFIX = "_metrics.json"
_MAX_FILE_NAME_BYTES = 255


def read_metric_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics files in ``folder`` as ``(file_name, content)``; empty if it does not exist."""
    return (
        FileSet.find(spark, folder, METRICS_SUFFIX, recursive=False)
        .contents()
        .toDF("file_name", "content")
    )


def parse_saved_metrics(
    files: DataFrame, model_names: Collection[str] | None = None
) -> DataFrame:
    """Parse summary metrics per ``model_name`` and ``split``; missing or non-numeric values are null.

    Unreadable files and names in ``model_names`` without a file produce no rows. If a file has
    duplicate entries for a split, the last one is kept.
    """
    entries = _parse_entries(files)
    if model_names is not None:
        entries = entries.filter(F.col("model_name").isin(list(model_names)))
    return entries.select(
        "model_name",
        "split",
        _cast_json_number(F.col("n_rows"), "bigint").alias("n_rows"),
        *(
            _cast_json_number(F.col(name)).alias(name)
            for name in ("accuracy", "macro_f1", "weighted_f1")
        ),
    )


def parse_saved_class_metrics(files: DataFrame) -> DataFrame:
    """Parse per-class metrics from the entries that :func:`parse_saved_metrics` keeps."""
    per_class = F.col("per_class").try_cast("map<string, variant>")

    def extract_metric(key: str, data_type: str = "double") -> Column:
        return _cast_json_number(
            F.try_variant_get("figures", f'$["{key}"]', "variant"), data_type
        )

    return (
        _parse_entries(files)
        .select("model_name", "split", F.explode(per_class).alias("label", "figures"))
        .select(
            "model_name",
            "split",
            "label",
            extract_metric("precision").alias("precision"),
            extract_metric("recall").alias("recall"),
            extract_metric("f1-score").alias("f1"),
            extract_metric("support", "bigint").alias("support"),
        )
    )


def generalization_gaps(metrics: DataFrame) -> DataFrame:
    """Compute test minus validation macro F1 for models in :func:`parse_saved_metrics` that have both."""
    f1_aggregates = (
        F.max(F.when(F.col("split") == split, F.col("macro_f1"))).alias(
            f"{split}_macro_f1"
        )
        for split in HELD_OUT_SPLITS
    )
    return (
        metrics.groupBy("model_name")
        .agg(*f1_aggregates)
        .withColumn("gap", F.col("test_macro_f1") - F.col("val_macro_f1"))
        .filter(F.col("gap").isNotNull())
    )


def iter_metric_entries(
    counts: DataFrame, classes: Sequence[str]
) -> Iterator[tuple[str, list[dict]]]:
    """Yield ``(model_name, entries)`` pairs from confusion counts by ``model_name`` and ``split``.

    Each model has at most two entries, val and then test, each with one item per class.
    """
    group_cols = ["model_name", "split"]
    counts = checkpoint_dataframe(counts.filter(F.col("split").isin(*HELD_OUT_SPLITS)))
    per_class = (
        evaluation.known_class_metrics(counts, classes, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.collect_list(
                F.struct("label", "precision", "recall", "f1", "support")
            ).alias("classes")
        )
    )
    split_metrics = evaluation.overall_metrics(counts, group_cols).join(
        per_class, group_cols, "left"
    )
    per_model = split_metrics.groupBy("model_name").agg(
        F.collect_list(F.struct("split", *SUMMARY_METRICS, "classes"))
    )
    for name, rows in per_model.toLocalIterator():
        yield name, [
            _row_to_entry(row)
            for split in HELD_OUT_SPLITS
            for row in rows
            if row.split == split
        ]


def write_metric_files(
    spark: SparkSession, folder: str, entries_by_model: Mapping[str, list[dict]]
) -> None:
    """Write or overwrite each model's metrics file, leaving other files untouched.

    Nothing is written if any model name produces an invalid file name.
    """
    entries_by_file = {
        name + METRICS_SUFFIX: entries for name, entries in entries_by_model.items()
    }
    for name in entries_by_file:
        if "/" in name or "\0" in name or len(name.encode()) > _MAX_FILE_NAME_BYTES:
            raise InvalidInputError(
                f"No metrics were written, because {name!r} cannot be a file name"
            )
    output_folder = Folder.at(spark, folder)
    for name, entries in entries_by_file.items():
        output_folder.write(name, [json.dumps(entries, indent=2).encode(), b"\n"])


def _row_to_entry(row: Row) -> dict:
    per_class = {
        item.label: {
            "precision": item.precision,
            "recall": item.recall,
            "f1-score": item.f1,
            "support": float(item.support),
        }
        for item in sorted(row.classes or [])
    }
    return {
        **{name: row[name] for name in ("split", *SUMMARY_METRICS)},
        "per_class": per_class,
    }


def _parse_entries(files: DataFrame) -> DataFrame:
    file_name = F.col("file_name")
    entries = parse_json_objects(
        F.col("content"), build_variant_schema(["split", *SUMMARY_METRICS, "per_class"])
    )
    dedup_window = Window.partitionBy("model_name", "split").orderBy(F.desc("entry_no"))
    return (
        files.filter(file_name.endswith(METRICS_SUFFIX))
        .select(
            F.left(file_name, F.length(file_name) - len(METRICS_SUFFIX)).alias(
                "model_name"
            ),
            F.posexplode(entries).alias("entry_no", "entry"),
        )
        .select("model_name", "entry_no", "entry.*")
        .filter(F.schema_of_variant("split") == "STRING")
        .withColumn("split", F.col("split").cast("string"))
        .withColumn("recency", F.row_number().over(dedup_window))
        .filter(F.col("recency") == 1)
    )


def _cast_json_number(value: Column, data_type: str = "double") -> Column:
    """Cast a JSON number; return null for other JSON types, which a plain cast would coerce."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, value.try_cast(data_type))
