"""File operations that PySpark doesn't expose, for any Hadoop-compatible filesystem."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _locate(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the filesystem scheme."""
    filesystem, path = _locate(spark, location)
    return filesystem.makeQualified(path).toString()


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    filesystem, path = _locate(spark, location)
    if not filesystem.exists(path):
        return []
    return [
        child.rpartition("/")[2]
        for child in _get_status_paths(spark, filesystem.listStatus(path))
    ]


def list_subfolders_containing(
    spark: SparkSession, location: str, name: str
) -> set[str]:
    """Return the names of the subdirectories of `location` that contain a file or directory called `name`."""
    filesystem, pattern = _locate(
        spark, f"{escape_glob(location)}/*/{escape_glob(name)}"
    )
    return {
        match.split("/")[-2]
        for match in _get_status_paths(spark, filesystem.globStatus(pattern))
    }


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def _get_status_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the paths of `statuses`, fetched from the JVM as a single string to avoid per-path Py4J calls."""
    hadoop = spark._jvm.org.apache.hadoop
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    joined = paths.mkString("\0")
    return joined.split("\0") if joined else []


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = _locate(spark, location)
    filesystem.create(path, False).close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete only that directory on exit."""
    location = f"{parent}/temporary-{uuid.uuid4().hex}"
    filesystem, path = _locate(spark, location)
    filesystem.mkdirs(path)
    try:
        yield location
    finally:
        filesystem.delete(path, True)
