"""List and read plain files with arbitrary names.

Spark's file sources skip names that start with ``_`` or ``.`` and fail on names containing a colon.
Raw exports can have any name, so this module uses Arrow file systems instead: local or mounted
folders, HDFS, S3, GCS and Azure. Reads run on the executors, with large files split into byte ranges.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.session import ship_package
from flowwarden.storage import StoragePath

RANGE_BYTES = 32 * 2**20

_BYTES_PER_TASK = 256 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**20
_PEEK_BYTES = 2**14
_LINE_END = re.compile(rb"[\r\n]")
_NOT_BLANK = re.compile(rb"[^\x00-\x20]")


@dataclass(frozen=True)
class Folder:
    """A folder identified by a URI that both the driver and the executors can resolve."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve ``path`` to a folder the same way Spark does."""
        return cls(StoragePath(spark, path).uri())

    def locate(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        filesystem, path = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        return filesystem, path.rstrip("/")

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Atomically write a file at the relative path ``name``, so readers never see a partial file."""
        filesystem, root = self.locate()
        parent = f"{root}/{name}".rpartition("/")[0]
        filesystem.create_dir(parent)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.writelines(chunks)
        filesystem.move(temp_path, f"{root}/{name}")


@dataclass(frozen=True)
class FileSet:
    """Files under a folder. ``listing`` has columns ``(file_path, n_bytes, modified)``, with relative paths."""

    folder: Folder
    listing: DataFrame

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, suffix: str, *, recursive: bool = True
    ) -> FileSet:
        """List the files whose names end in ``suffix``. The result is empty if ``path`` is not a folder."""
        folder = Folder.at(spark, path)
        filesystem, root = folder.locate()
        is_folder = filesystem.get_file_info(root).type == fs.FileType.Directory
        file_infos = (
            filesystem.get_file_info(fs.FileSelector(root, recursive=recursive))
            if is_folder
            else []
        )
        rows = (
            (file.path[len(root) + 1 :], file.size, file.mtime_ns)
            for file in file_infos
            if file.is_file and file.path.endswith(suffix)
        )
        return cls(
            folder,
            create_small_dataframe(
                spark, rows, "file_path string, n_bytes bigint, modified bigint"
            ),
        )

    def contents(self) -> DataFrame:
        """Read small UTF-8 files in full as ``(file_path, content)`` rows."""
        return self._read(self.listing, _read_whole_text, "content string", whole=True)

    def first_lines(self) -> DataFrame:
        """Return each file's first non-blank ``line_text`` and its ``offset`` without a full scan."""
        return self._read(
            self.listing,
            _read_first_line,
            "offset bigint, line_text string",
            whole=False,
        )

    def lines(self, range_bytes: int = RANGE_BYTES) -> DataFrame:
        """Return ``(file_path, offset, line_text)`` for every line. Offsets are in bytes."""
        last_offset = F.greatest(F.col("n_bytes") - 1, F.lit(0))
        ranges_df = self.listing.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_offset, F.lit(range_bytes)))
        )
        return self._read(
            ranges_df,
            partial(_read_lines_in_range, range_bytes),
            "offset bigint, line_text string",
            whole=True,
        )

    def _read(
        self,
        jobs_df: DataFrame,
        read_fn: Callable[[pa.NativeFile, dict], dict],
        schema: str,
        *,
        whole: bool,
    ) -> DataFrame:
        spark, folder = jobs_df.sparkSession, self.folder
        ship_package(spark)
        n_files, n_bytes = self.listing.agg(
            F.count("*"), F.sum("n_bytes" if whole else F.lit(0))
        ).first()
        n_partitions = ((n_bytes or 0) + n_files * _OPEN_COST_BYTES) // _BYTES_PER_TASK

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = folder.locate()
            for job in (job for batch in batches for job in batch.to_pylist()):
                with filesystem.open_input_file(f"{root}/{job['file_path']}") as file:
                    output_batch = pa.record_batch(read_fn(file, job))
                yield output_batch.add_column(
                    0, "file_path", pa.repeat(job["file_path"], len(output_batch))
                )

        repartitioned_df = jobs_df.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism)
        )
        return repartitioned_df.mapInArrow(
            read_partition, f"file_path string, {schema}"
        )


def _read_whole_text(file: pa.NativeFile, _: dict) -> dict:
    return {"content": [file.read().decode("utf-8-sig", errors="replace")]}


def _read_first_line(file: pa.NativeFile, _: dict) -> dict:
    offset = 0
    while offset < file.size():
        line = _read_rest_of_line(file, offset)
        if _NOT_BLANK.search(line):
            return _to_line_columns([offset], [line])
        offset += len(line) + 1
    return {"offset": pa.nulls(1, pa.int64()), "line_text": pa.nulls(1, pa.string())}


def _read_lines_in_range(range_bytes: int, file: pa.NativeFile, job: dict) -> dict:
    """Read the lines that start within a byte range. The last line may extend past the range."""
    start = job["start"]
    stop = min(start + range_bytes, file.size())
    data = file.read_at(stop - start, start) if stop > start else b""
    if data and not _LINE_END.match(data[-1:]):
        data += _read_rest_of_line(file, stop)
    lines = data.splitlines(keepends=True)
    offsets = list(accumulate(map(len, lines), initial=start))[:-1]
    first_line_index = int(
        start > 0 and not _LINE_END.match(file.read_at(1, start - 1))
    )
    return _to_line_columns(offsets[first_line_index:], lines[first_line_index:])


def _read_rest_of_line(file: pa.NativeFile, offset: int) -> bytes:
    chunks = []
    for start in range(offset, file.size(), _PEEK_BYTES):
        chunk, *remainder = _LINE_END.split(
            file.read_at(_PEEK_BYTES, start), maxsplit=1
        )
        chunks.append(chunk)
        if remainder:
            break
    return b"".join(chunks)


def _to_line_columns(offsets: list[int], lines: list[bytes]) -> dict:
    decoded_lines = [line.rstrip(b"\r\n").decode(errors="replace") for line in lines]
    return {
        "offset": pa.array(offsets, pa.int64()),
        "line_text": pa.array(decoded_lines, pa.string()),
    }
