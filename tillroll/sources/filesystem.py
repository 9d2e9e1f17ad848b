"""Path utilities backed by the same file system that Spark uses for each path."""

import sys

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors can call resolve_executor_path without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a local path or URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def matches_any(spark: SparkSession, glob: str) -> bool:
    fs, pattern = resolve_hadoop_path(spark, glob)
    return bool(fs.globStatus(pattern))


def list_matching_names(spark: SparkSession, glob: str) -> list[str]:
    fs, pattern = resolve_hadoop_path(spark, glob)
    return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]


def touch(spark: SparkSession, location: str) -> None:
    fs, path = resolve_hadoop_path(spark, location)
    fs.create(path).close()


def bytes_to_scan(scan: DataFrame) -> int:
    """Return the total input size of a freshly loaded DataFrame, using Spark's existing file listing."""
    return int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())


def resolve_executor_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified URI, for use on executors."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Qualify a location with its scheme and host so that it resolves identically on every node."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def require_no_path_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if overwriting ``target`` would delete ``source``."""
    source_uri, target_uri = (
        qualify_uri(spark, location).rstrip("/") + "/" for location in (source, target)
    )
    if source_uri.startswith(target_uri):
        raise ValueError(f"Replacing {target} would destroy {source}.")
