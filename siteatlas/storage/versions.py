"""Versioned outputs that are replaced atomically on each run.

Each run writes to a new numbered folder under the output location and adds a publish marker once all files
are written. Readers use the latest published folder. An interrupted run leaves an unmarked folder that is
ignored, so readers see either the old or the new output, never a partial write. Nothing is renamed or deleted,
which also makes this safe on object stores; cleanup of old versions is left to the storage retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from siteatlas.storage import filesystem

_FOLDER_NAME = re.compile(r"v(\d{6,})(?:-(.+))?")
_STARTED = "_STARTED"
_PUBLISHED = "_PUBLISHED"


class Version(NamedTuple):
    number: int
    label: str
    folder: str


def _list_all_versions(spark: SparkSession, output: str) -> list[Version]:
    matches = filter(
        None, map(_FOLDER_NAME.fullmatch, filesystem.list_child_names(spark, output))
    )
    versions = (
        Version(int(match[1]), match[2] or "", f"{output}/{match[0]}")
        for match in matches
    )
    return sorted(versions, reverse=True)


def iter_published_versions(spark: SparkSession, output: str) -> Iterator[Version]:
    """Yield the published versions of an output, newest first."""
    for version in _list_all_versions(spark, output):
        if filesystem.exists(spark, f"{version.folder}/{_PUBLISHED}"):
            yield version


def get_latest_version(spark: SparkSession, output: str) -> Version | None:
    """Return the latest published version, or None if nothing has been published."""
    return next(iter_published_versions(spark, output), None)


def current_folder(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest published version."""
    version = get_latest_version(spark, output)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published at {output}")
    return version.folder


def read_accumulated(
    spark: SparkSession, output: str, table_name: str
) -> DataFrame | None:
    """Read an append-only Parquet table across all published versions, or return None if no version contains it."""
    folder_names = filesystem.list_subfolders_containing(
        spark, output, _PUBLISHED
    ) & filesystem.list_subfolders_containing(spark, output, table_name)
    return (
        spark.read.parquet(
            *(f"{output}/{name}/{table_name}" for name in sorted(folder_names))
        )
        if folder_names
        else None
    )


@contextmanager
def publish(spark: SparkSession, output: str, label: str = "") -> Iterator[str]:
    """Yield a new version folder to write to, and publish it if the block exits without an error."""
    next_number = (
        max(
            (version.number for version in _list_all_versions(spark, output)), default=0
        )
        + 1
    )
    folder = f"{output}/v{next_number:06d}" + (f"-{label}" if label else "")
    # The start marker acts as a lock: if two concurrent runs pick the same folder, the second one fails.
    filesystem.create_marker(spark, f"{folder}/{_STARTED}")
    yield folder
    filesystem.create_marker(spark, f"{folder}/{_PUBLISHED}")
