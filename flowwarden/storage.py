"""Small-file I/O and versioned outputs on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flowwarden.errors import MissingInputError


class StoragePath:
    """A path whose URI scheme determines its file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        temp_path = self._hadoop.Path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists() and self._files.rename(temp_path, self._path):
            return
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_path, self._path, options)


class UniqueFolder(StoragePath):
    """A folder whose name is unique across runs. These are the only folders that are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)


def escape_glob_path(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Parse a small JSON file."""
    return json.loads(StoragePath(spark, path).read_text())


def write_json(spark: SparkSession, path: str, content: dict | list) -> None:
    """Write a small, indented JSON file."""
    StoragePath(spark, path).write_text(json.dumps(content, indent=2) + "\n")


@dataclass(frozen=True)
class Version:
    """A complete, immutable snapshot of a :class:`VersionedOutput`."""

    spark: SparkSession
    path: str
    manifest: dict

    @property
    def name(self) -> str:
        """The unique name of the version's folder."""
        return self.manifest["version"]

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table from this version."""
        return self.spark.read.parquet(escape_glob_path(f"{self.path}/{name}"))


class DraftVersion(UniqueFolder):
    """The staging folder for an output's next version. Readers ignore it until it is published."""

    def __init__(self, output: VersionedOutput) -> None:
        super().__init__(
            output.spark, output.folder, f"v{datetime.now(UTC):%Y%m%dT%H%M%S}"
        )
        self._output = output

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table to the draft and read it back."""
        return write_and_read(df, f"{self.path}/{name}")

    def publish(self, manifest: dict) -> Version:
        """Write the manifest to make this draft the current version."""
        manifest = {"version": self.name, **manifest}
        write_json(self._spark, self._output.manifest_path, manifest)
        return Version(self._spark, self.path, manifest)


@dataclass(frozen=True)
class VersionedOutput:
    """A job's output folder, whose ``manifest.json`` points to the current version.

    A rerun writes a new version alongside the old one and updates the manifest last, so failed runs
    leave the current version intact and concurrent readers are unaffected. Files from earlier runs
    are never deleted.
    """

    spark: SparkSession
    folder: str

    @property
    def manifest_path(self) -> str:
        """The path of the manifest file."""
        return f"{self.folder}/manifest.json"

    def latest(self) -> Version | None:
        """Return the current version, or ``None`` if nothing has been published."""
        if not StoragePath(self.spark, self.manifest_path).exists():
            return None
        manifest = read_json(self.spark, self.manifest_path)
        return Version(self.spark, f"{self.folder}/{manifest['version']}", manifest)

    def require(self, description: str) -> Version:
        """Return the current version, or raise ``MissingInputError`` with ``description`` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"No {description} in {self.folder}")
        return version

    def draft(self) -> DraftVersion:
        """Create a draft of the next version."""
        return DraftVersion(self)
