"""Incremental updates of class counts and sampling targets as capture files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwarden.operators.labels import class_counts
from flowwarden.operators.sampling import compute_class_targets
from flowwarden.session import checkpoint_dataframe
from flowwarden.sources.captures import CAPTURE_SUFFIX, Captures
from flowwarden.sources.files import FileSet
from flowwarden.storage import Version
from flowwarden.streaming.runtime import SNAPSHOT_TABLE, StreamJob

TARGETS_TABLE = "targets"
COUNTED_FILES_TABLE = "files"
_TARGETS_SCHEMA = "label string, raw_rows bigint, cap bigint, target_rows bigint, keep_fraction double"


def track_capture_targets(
    folder: str, job: StreamJob, cap: int | None = None
) -> StreamingQuery:
    """Maintain each label's row count and sampling target in ``targets``, processing each file once.

    Files must arrive atomically, for example by being renamed into place. Spark's file source would
    skip some file names, so each batch lists the folder itself. The list of processed files is
    published atomically with the targets, which makes batch replays idempotent.
    """

    def process_new_files(previous_version: Version | None) -> dict[str, DataFrame]:
        files = FileSet.find(job.spark, folder, CAPTURE_SUFFIX)
        counted_files = (
            previous_version.table(COUNTED_FILES_TABLE)
            if previous_version
            else files.listing.limit(0)
        )
        new_files = files.listing.join(counted_files, "file_path", "left_anti")
        if new_files.isEmpty():
            return {}
        captures = Captures.from_files(
            replace(files, listing=checkpoint_dataframe(new_files))
        )
        previous_counts = job.current(TARGETS_TABLE).select("label", "raw_rows")
        counts = class_counts(captures.flows(features=())).union(previous_counts)
        totals = checkpoint_dataframe(
            counts.groupBy("label").agg(F.sum("n_rows").alias("n_rows"))
        )
        return {
            SNAPSHOT_TABLE: compute_class_targets(totals, cap),
            COUNTED_FILES_TABLE: counted_files.union(new_files),
        }

    return job.poll(TARGETS_TABLE, _TARGETS_SCHEMA, process_new_files)
