"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.memory import release_driver_memory
from payrisk.sources.files import FilePath

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording every expression's Python call site costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
Materializer = Callable[[DataFrame], DataFrame]

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when their action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size: batches of long strings are copied several times during transfer to a Python task.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6000000",
}
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_ship_library_lock = threading.Lock()
_wrapper_lock = threading.RLock()
_contexts_with_library = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName("payrisk").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="payrisk-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = (
        FilePath(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    return str(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store_rows(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet.

    This has more setup overhead than ``materialize``, but the output is smaller and faster to scan.
    """
    return _materialize_to(create_scratch_dir(df.sparkSession, "rows"), df)


def _materialize_to(folder: object, df: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    release_driver_memory(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def frugal_actions(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce disk and memory usage for a block whose actions persist their results."""
    with _override_conf(spark, _LOW_RESOURCE_SETTINGS):
        yield


@contextmanager
def wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Let integers wrap on overflow in columns added inside the block, even if they are evaluated later.

    This disables ANSI mode for the whole session, including other threads, so do not run actions in the block.
    """
    with _wrapper_lock, _override_conf(spark, {"spark.sql.ansi.enabled": "false"}):
        yield


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``store_rows`` whose intermediate tables and shuffle files are cleaned up on exit."""
    with frugal_actions(spark), FilePath(
        spark, get_shared_dir(spark)
    ).scratch_folder() as folder:
        yield partial(_materialize_to, folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for a block that scans it repeatedly. Lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input is too small for Spark to split."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # Keep the file list in the JVM, since fetching it can take minutes for a large table.
    files = [] if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    total_bytes = sum(FilePath(spark, unquote(uri)).size() for uri in files)
    return (
        df.repartition(parallelism)
        if total_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small fitted state to the driver, raising ``ValueError`` rather than truncating above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 16
) -> list[Any]:
    """Run independent Spark actions on up to ``at_once`` threads and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python tasks can import it without installing it."""
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_python_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = (
            FilePath(spark, create_scratch_dir(spark, "library"))
            / f"{__package__}-{uuid.uuid4().hex}.zip"
        )
        path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(path.uri)
        _contexts_with_library.add(spark.sparkContext)


def _iter_python_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object that depends on this package to Python tasks. The caller must limit its size."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)
