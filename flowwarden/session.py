"""Spark session settings and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import io
import itertools
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import unquote
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.storage import StoragePath, UniqueFolder, write_and_read

T = TypeVar("T")

_MAX_CONCURRENT_STEPS = 6
_SMALL_FILE_BYTES = 64 * 2**20
_MIN_BYTES_PER_TASK = 32 * 2**10

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Settings that prevent severe slowdowns in query plans with one expression per feature.
WIDE_PLAN_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, making wide projections eight times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Constraint propagation is O(2^n) for a filter over n computed columns.
    "spark.sql.constraintPropagation.enabled": "false",
}

_scratch_folders: list[UniqueFolder] = []
_cache_tags = itertools.count()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_setup_lock = threading.RLock()


def session_builder(app_name: str = "flowwarden") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The library also runs without them."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def apply_wide_plan_settings(spark: SparkSession) -> None:
    """Apply ``WIDE_PLAN_SETTINGS`` without overriding values the user has already set."""
    for key, value in WIDE_PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool so that short Spark jobs do not block each other.

    All steps finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, accessible to all executors.

    If the setting is missing, only local mode falls back to a temporary folder, which is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _get_local_temp_folder(sc)
            )
    return sc.getCheckpointDir()


def _get_local_temp_folder(sc: SparkContext) -> str:
    if sc.master.partition("[")[0] != "local":
        raise InvalidInputError(
            "Set spark.checkpoint.dir to a folder the cluster shares"
        )
    folder = tempfile.TemporaryDirectory(
        prefix="flowwarden-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            modules = {
                path.relative_to(package_dir.parent).as_posix(): path.read_bytes()
                for path in package_dir.rglob("*.py")
            }
            sc.addPyFile(
                write_shared_archive(spark, f"{package_dir.name}.zip", modules)
            )
        _contexts_with_package.add(sc)


def write_shared_archive(
    spark: SparkSession, name: str, files: Mapping[str, bytes]
) -> str:
    """Write ``files`` as a zip archive into the shared folder, and return its path."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file_name, data in sorted(files.items()):
            archive.writestr(file_name, data)
    path = f"{get_shared_folder(spark)}/{name}"
    StoragePath(spark, path).write_bytes(buffer.getvalue())
    return path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, retained until :func:`cleanup_scratch_folders` is called."""
    folder = UniqueFolder(spark, get_shared_folder(spark), purpose)
    _scratch_folders.append(folder)
    return folder.path


def cleanup_scratch_folders() -> None:
    """Delete the scratch folders created by this process. DataFrames that read them become unusable."""
    while _scratch_folders:
        _scratch_folders.pop().discard()


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as Parquet. Unlike :func:`checkpoint_dataframe`, this allows column pruning."""
    return write_and_read(frame, scratch_folder(frame.sparkSession, purpose))


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    folder = UniqueFolder(spark, get_shared_folder(spark), purpose)
    table_ids = itertools.count()
    try:
        yield lambda frame: write_and_read(frame, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    # Identical plans share a cache entry. A unique tag stops a concurrent step from unpersisting this one.
    tagged_df = frame.withColumn("_cache_tag", F.lit(next(_cache_tags))).persist()
    try:
        yield tagged_df.drop("_cache_tag")
    finally:
        tagged_df.unpersist()


def input_file_count(frame: DataFrame) -> int:
    """Count the input files of ``frame``. ``inputFiles()`` would make one Py4J call per file name."""
    return len(frame._jdf.inputFiles())


def estimate_input_bytes(frame: DataFrame) -> int:
    """Return Spark's estimate of the bytes ``frame`` reads. Sources of unknown size count as very large."""
    leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to increase parallelism before CPU-heavy work.

    Spark already reads many files or large ones in parallel, so large tables are never shuffled.
    Streams are always repartitioned because a micro-batch is often a single file.
    """
    spark = frame.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if frame.isStreaming:
        return frame.repartition(
            min(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
    if not 0 < input_file_count(frame) < parallelism:
        return frame
    file_sizes = [StoragePath(spark, unquote(uri)).size() for uri in frame.inputFiles()]
    n_partitions = min(parallelism, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    if n_partitions <= len(file_sizes) or max(file_sizes) > _SMALL_FILE_BYTES:
        return frame
    return frame.repartition(n_partitions)
