"""Spark session utilities: shared scratch storage, checkpointing and package distribution."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from math import ceil

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from doorstep import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.doorstep.taskRows"
_DEFAULT_TASK_ROWS = 250_000
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, accessible to all executors for the duration of this run."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the fully qualified ``output_dir``, or a new temporary path if none is given."""
    return (
        files.qualify_path(spark, output_dir)
        if output_dir
        else fresh_folder(spark, "output")
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage with a checkpoint safe from executor loss."""
    _get_run_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Use instead of :func:`stage` for iterative self-joins.

    A checkpoint keeps the optimiser's size estimate, which grows exponentially with repeated
    self-joins until planning takes longer than execution. A Parquet table reports its actual size.
    """
    path = fresh_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-intensive work on small inputs."""
    context = spark.sparkContext
    if context.master.startswith("local"):
        return context.defaultParallelism
    # Some executors may not have registered yet, so use the shuffle partition count as a minimum.
    return max(
        context.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table for expensive per-row work, only if it has too few input splits."""
    id_column = df.columns[0]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.select(id_column).rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, id_column)


def size_tasks_by_rows(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which scans and shuffles use a task per ``TASK_ROWS_SETTING`` rows of ``df``.

    Spark sizes tasks by compressed bytes, which can leave a single task with millions of addresses
    to sort or group. Only actions that run inside the context are affected.
    """
    spark = df.sparkSession
    num_tasks = ceil(
        df.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    if num_tasks <= 1:
        return nullcontext()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    overrides = {
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": max(num_tasks, shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return changed_settings(spark, overrides)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    _ship_package(spark.sparkContext, _get_run_folder(spark))


def _get_run_folder(spark: SparkSession) -> str:
    return _prepare_run_folder(
        spark.sparkContext, spark.conf.get(CHECKPOINT_SETTING, None)
    )


@cache
def _prepare_run_folder(context: SparkContext, configured: str | None) -> str:
    shared_dir = configured or context.getCheckpointDir() or _get_local_folder(context)
    shared_dir = files.qualify_path(SparkSession.active(), shared_dir)
    if not (context.getCheckpointDir() or "").startswith(shared_dir):
        context.setCheckpointDir(shared_dir)
    return files.create_temp_dir(shared_dir, prefix="doorstep-")


def _get_local_folder(context: SparkContext) -> str:
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="doorstep-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


@cache
def _ship_package(context: SparkContext, folder: str) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    path = f"{folder}/doorstep-{uuid.uuid4().hex[:12]}.zip"
    with files.creating(path) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(path)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
