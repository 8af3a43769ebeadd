"""Pipeline that converts raw documents into packed training sequences.

Filters out toxic documents and documents in unknown languages, removes near-duplicates, then tokenises
and packs the rest. Each stage is checkpointed to Parquet, so executor loss never recomputes an earlier
stage and an interrupted job resumes after the last completed stage.

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.language import LanguageModel, filter_by_language
from flowwarden.llm.near_duplicates import drop_near_duplicates
from flowwarden.llm.packing import pack_documents
from flowwarden.llm.queries import TOKENIZER_FILE
from flowwarden.llm.tokenizing import resolve_vocabulary_path
from flowwarden.llm.toxicity import ToxicityLearner
from flowwarden.session import (
    cleanup_scratch_folders,
    scratch_folder,
    session_builder,
    spread,
)
from flowwarden.sources.tables import read_table
from flowwarden.storage import VersionedOutput, Version

ROWS_TABLE = "rows"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and keep documents that score below 0.5."""
    model = ToxicityLearner().fit_by_id(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_harmless(spread(docs))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and keep documents written mostly in one known language.

    Documents whose text is null or contains no letters are dropped.
    """
    return filter_by_language(spread(docs), LanguageModel.fit(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by 80% shingle overlap and keep the one with the lowest id in each cluster."""
    return drop_near_duplicates(spread(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 token ids, each with a list of its document segments."""
    return pack_documents(docs, resolve_vocabulary_path(TOKENIZER_FILE), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing to the cluster's shared scratch folder."""
    *_, packed_version = run_pipeline(
        spark, sf_dir, scratch_folder(spark, "corpus")
    ).values()
    return packed_version.table(ROWS_TABLE)


def run_pipeline(spark: SparkSession, data_dir: str, folder: str) -> dict[str, Version]:
    """Run the stages whose output in ``folder`` is missing or stale, and return all outputs by stage name.

    Each output's manifest records its ``n_rows`` and the ``input`` it was built from. A stage runs only
    if it has no published output for the current input files or the current upstream version.
    Code and tokenizer changes are not detected; use a new folder after changing either.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    input_key = f"documents {_compute_table_fingerprint(docs)}, labels {_compute_table_fingerprint(labels)}"
    outputs = {}
    for name, stage in STAGES:
        output = VersionedOutput(spark, f"{folder}/{name}")
        version = output.latest()
        if version is None or version.manifest["input"] != input_key:
            draft = output.draft()
            stage_df = draft.write_table(ROWS_TABLE, stage(spark, docs, data_dir))
            version = draft.publish({"input": input_key, "n_rows": stage_df.count()})
        docs, input_key, outputs[name] = (
            version.table(ROWS_TABLE),
            version.name,
            version,
        )
    return outputs


def _compute_table_fingerprint(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading any data columns."""
    metadata = table.metadataColumn("_metadata")
    hashes = table.select(
        F.xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        ).alias("hash")
    )
    return hashes.distinct().agg(F.bit_xor("hash")).first()[0]


def main() -> None:
    """Run or resume the pipeline from the command line, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    try:
        for name, version in run_pipeline(spark, args.data_dir, args.output).items():
            print(
                f"{name}: {version.manifest['n_rows']:,} rows in {version.path}/{ROWS_TABLE}"
            )
    finally:
        cleanup_scratch_folders()


if __name__ == "__main__":
    main()
