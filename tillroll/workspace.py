"""Scratch storage, caching and repartitioning for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from tillroll.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Track each application's scratch root and each materialized table's backing folder.
_SCRATCH_ROOTS: dict[tuple[str, str | None], str] = {}
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``, which goes away when it ends.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    cache_key = (context.applicationId, checkpoint_dir)
    if cache_key not in _SCRATCH_ROOTS:
        root = f"{(checkpoint_dir or tempfile.gettempdir()).rstrip('/')}/tillroll-{uuid.uuid4().hex}"
        fs, path = filesystem.resolve_hadoop_path(spark, root)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _SCRATCH_ROOTS.setdefault(cache_key, root)
    return _SCRATCH_ROOTS[cache_key]


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is accessible to all executors and is deleted when the application exits."""
    folder = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch folders created in the ``with`` block on exit. Save any results before leaving it."""
    created_folders = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            _delete_scratch_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so later joins broadcast the table only if it is small enough.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _TABLE_FOLDERS[table] = folder
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`. The tables must not be read again."""
    for table in tables:
        _delete_scratch_folder(table.sparkSession, _TABLE_FOLDERS.pop(table))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


@contextmanager
def cached_with_parts(
    batch_df: DataFrame, partition_key: Column
) -> Iterator[list[int]]:
    """Cache a batch for the duration of the ``with`` block and yield its distinct ``partition_key`` values.

    These identify the table partitions it affects. Lineage is preserved, so lost cache blocks are recomputed.
    """
    batch_df.persist()
    try:
        yield batch_df.agg(collect_set(partition_key)).first()[0]
    finally:
        batch_df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a compute-intensive step.

    Spark sizes tasks by input bytes and would otherwise run the step with too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, path = filesystem.resolve_hadoop_path(spark, scratch_folder)
    fs.delete(path, True)
