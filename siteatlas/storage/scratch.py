"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siteatlas.storage.filesystem import temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_outputs: ContextVar[str | None] = ContextVar("query_outputs", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="siteatlas-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_scope.get() or _application_folder(spark)}/{name}-{uuid.uuid4().hex}"


def output_location(spark: SparkSession, name: str) -> str:
    """Return a named query's output path: a new scratch path, unless overridden by `outputs_under`."""
    return f"{_outputs.get()}/{name}" if _outputs.get() else new_location(spark, name)


@contextmanager
def outputs_under(folder: str) -> Iterator[None]:
    """Redirect named query outputs to `folder` in this context. Streams and upserts resume from any state there."""
    token = _outputs.set(folder)
    try:
        yield
    finally:
        _outputs.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written in this context on exit. DataFrames created in it must not be used afterwards.

    Tables written outside any scope are retained, since a caller may read a returned DataFrame at any later time.
    """
    with temporary_folder(spark, _application_folder(spark)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/siteatlas-{spark.sparkContext.applicationId}"


def write_table(
    rows: DataFrame, location: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(location)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(location)
    return materialized.select(*rows.columns) if partition_by else materialized


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage by writing it to a scratch table.

    Unlike a cache, the table survives executor loss. Unlike an RDD checkpoint, it supports column pruning
    and gives the planner accurate size statistics.
    """
    return write_table(rows, new_location(rows.sparkSession, "table"))


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and also return the aggregate `measure`, observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count."""
    return materialize_measured(rows, F.count("*"))
