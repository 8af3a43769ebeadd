"""Sources, sinks and triggers shared by all streaming jobs.

A job owns one folder. Each of its tables is a subfolder, with a checkpoint in ``checkpoints/``.
A stream's ``spark.sql.shuffle.partitions`` is fixed on its first run, and every batch commits a state
store per partition, so size that setting for one micro-batch rather than for the full history.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flowwarden.errors import MissingInputError
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.storage import (
    DraftVersion,
    StoragePath,
    VersionedOutput,
    Version,
    escape_glob_path,
    read_json,
    write_json,
)

SNAPSHOT_TABLE = "rows"
# By default Spark ignores files over a week older than the newest one, which can skip backfills.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Retain superseded snapshots for a few batches so that in-flight reads can finish.
_MAX_RETAINED_SNAPSHOTS = 5
_POLL_SECONDS = 1


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a folder."""
    location = StoragePath(spark, path)
    if not location.exists():
        raise MissingInputError(f"No feed at {path}")
    pattern = escape_glob_path(path)
    if not location.is_folder():
        # Spark can stream a single file only if its path is a glob pattern.
        parent, slash, name = pattern.rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's output folder and trigger interval.

    Without an ``interval``, the job processes all available input and stops, which suits scheduled
    runs. With one, such as "30 seconds", it keeps running on a processing-time trigger.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def append(self, table: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table. The sink's metadata log gives exactly-once semantics."""
        self._declare(table, df.schema)
        writer = df.writeStream.format("parquet").option("path", self.path(table))
        return self._start(table, writer)

    def relay(self, table: str, df: DataFrame) -> tuple[StreamingQuery, DataFrame]:
        """Materialize an expensive stream to a table; return the query and a stream over that table."""
        query = self.append(table, df)
        if self.interval is None:
            # Downstream availableNow queries only read data present at startup, so this must finish first.
            await_queries(query)
        reader = self.spark.readStream.schema(self._schema(table)).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return query, reader.parquet(self.path(table))

    def keep_current(
        self,
        table: str,
        aggregates: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda state: state,
    ) -> StreamingQuery:
        """After each batch, apply ``transform`` to the complete aggregation state and publish a snapshot."""
        self._declare(table, transform(self._empty(aggregates.schema)).schema)
        snapshot_writer = _SnapshotWriter(self.output(table))
        writer = aggregates.writeStream.outputMode("complete").foreachBatch(
            lambda state, batch_id: snapshot_writer.publish(
                {SNAPSHOT_TABLE: transform(state)}, batch_id
            )
        )
        return self._start(table, writer)

    def poll(
        self,
        table: str,
        schema: str,
        update: Callable[[Version | None], Mapping[str, DataFrame]],
    ) -> StreamingQuery:
        """On each trigger, call ``update`` with the latest snapshot or ``None`` and publish any tables returned.

        ``update`` must discover new input itself and record what it has processed in the snapshot.
        """
        self._declare(table, StructType.fromDDL(schema))
        output = self.output(table)
        snapshot_writer = _SnapshotWriter(output)

        def refresh_snapshot(_: DataFrame, batch_id: int) -> None:
            if tables := update(output.latest()):
                snapshot_writer.publish(tables, batch_id)

        trigger_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self._start(
            table, trigger_stream.writeStream.foreachBatch(refresh_snapshot)
        )

    def path(self, table: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table}"

    def output(self, table: str) -> VersionedOutput:
        """Return the versioned output that stores a table's snapshots."""
        return VersionedOutput(self.spark, self.path(table))

    def appended(self, table: str) -> DataFrame:
        """Read the committed batches of an append-only table."""
        return self.spark.read.schema(self._schema(table)).parquet(self.path(table))

    def current(self, table: str) -> DataFrame:
        """Read a table's latest snapshot, or return an empty DataFrame if there is none yet."""
        version = self.output(table).latest()
        return (
            version.table(SNAPSHOT_TABLE)
            if version
            else self._empty(self._schema(table))
        )

    def _declare(self, table: str, schema: StructType) -> None:
        """Save a table's schema so that the table can be read before its first row arrives."""
        write_json(
            self.spark,
            f"{self.folder}/schemas/{table}.json",
            schema.toNullable().jsonValue(),
        )

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(
            read_json(self.spark, f"{self.folder}/schemas/{table}.json")
        )

    def _empty(self, schema: StructType) -> DataFrame:
        return create_small_dataframe(self.spark, [], schema.toDDL())

    def _start(self, table: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/checkpoints/{table}"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


class _SnapshotWriter:
    """Publishes a full snapshot of a small table for each batch."""

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._written: deque[DraftVersion] = deque()

    def publish(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        draft = self._output.draft()
        for name, df in tables.items():
            draft.write_table(name, df)
        draft.publish({"batch_id": batch_id})
        self._written.append(draft)
        if len(self._written) > _MAX_RETAINED_SNAPSHOTS:
            self._written.popleft().discard()
