"""Spark session setup and shared job utilities: reliable checkpoints, bounded collects and concurrent execution."""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any, Self, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources import files

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")
# Evaluates a DataFrame once and persists the result.
Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SMALL_SCAN_BYTES = 64 << 20
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
# Per-session count of in-flight writes that rely on this library's shuffle cleanup setting.
_active_cleanup_writes: weakref.WeakKeyDictionary[SparkSession, int] = (
    weakref.WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, whose executor lives on this machine, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tablewright-")
            )
        return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a table or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def output_path(spark: SparkSession, path: str | None, output_name: str) -> str:
    """Return ``path`` if given; otherwise fall back to a scratch path and log a warning."""
    if path is None:
        path = scratch_path(spark, output_name)
        logger.warning(
            "No place was named for the %s; using %s",
            output_name.replace("_", " "),
            path,
        )
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately.
    """
    get_shared_dir(rows.sparkSession)
    with _eager_shuffle_cleanup(rows.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one with select("*").
        return rows.select("*").checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Use this instead of ``materialize`` for iterative joins.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates, so in a loop they grow until
    query planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Upstream shuffle files are cleaned up immediately."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files without waiting for garbage collection. An explicit session setting takes precedence."""
    with _setup_lock:
        active_writes = _active_cleanup_writes.get(spark, 0)
        is_user_configured = (
            active_writes == 0
            and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None
        )
        if not is_user_configured:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _active_cleanup_writes[spark] = active_writes + 1
    try:
        yield
    finally:
        if not is_user_configured:
            with _setup_lock:
                _active_cleanup_writes[spark] -= 1
                if _active_cleanup_writes[spark] == 0:
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    Any result the job returns must therefore be stored outside the workspace.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, files.ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary Parquet table scoped to this workspace."""
        folder = files.ScratchFolder(self._spark, get_shared_dir(self._spark))
        table = write_table(rows, folder.path)
        self._folders[table] = folder
        return table

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Store ``rows`` in this workspace and return the table and its row count."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, count("*").alias("rows"))),
            observation.get["rows"],
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed. Tables not owned by this workspace are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


def materialize_with_count(
    rows: DataFrame, *agg_exprs: Column
) -> tuple[DataFrame, int, *tuple[Any, ...]]:
    """Materialize ``rows`` and return the result, its row count and any extra aggregates, all from the same job."""
    observation = Observation()
    metrics = (
        expr.alias(f"figure{index}")
        for index, expr in enumerate([count("*"), *agg_exprs])
    )
    return materialize(rows.observe(observation, *metrics)), *(
        value for _, value in sorted(observation.get.items())
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small model state to the driver, raising if it exceeds ``limit`` rows to avoid running out of memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as search scores, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(1)


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism: the number of tasks a stage needs to fully use the cluster."""
    return spark.sparkContext.defaultParallelism


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small for Spark to split. Larger scans are not shuffled."""
    spark = rows.sparkSession
    input_files = rows.inputFiles()
    num_cores = parallelism(spark)
    is_small = (
        0 < len(input_files) < num_cores
        and sum(files.size(spark, unquote(uri)) for uri in input_files)
        < SMALL_SCAN_BYTES
    )
    return rows.repartition(num_cores) if is_small else rows


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run independent Spark jobs in a thread pool and return their results in the order of ``items``."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> tuple:
    """Run zero-argument jobs with ``map_concurrently`` and return their results in order."""
    return tuple(map_concurrently(spark, lambda job: job(), jobs, len(jobs)))


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    cached_func, lock = cache(func), threading.Lock()

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = scratch_path(spark, __package__) + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _contexts_with_package.add(sc)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
