"""Load raw input files into a DataFrame of `file_path` and `file_bytes`, and track validation per file."""

import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.errors import InputError
from siteatlas.sources.listing import list_files, with_content
from siteatlas.storage.scratch import materialize


class Loaded(NamedTuple):
    """Parsed records and per-file validation status returned by a reader."""

    rows: DataFrame
    """Records from the accepted files, each with its `file_path`."""

    files: DataFrame
    """One row per `file_path`, with its rejection `reason` (null if accepted)."""

    @property
    def accepted(self) -> DataFrame:
        """Paths of the files that were read successfully, including those with no records."""
        return self.files.filter("reason IS NULL").select("file_path")

    @property
    def rejected(self) -> DataFrame:
        """Files that failed validation, with the rejection reason."""
        return self.files.filter("reason IS NOT NULL")

    def stored(self) -> "Loaded":
        """Return a copy with `rows` materialized, for callers that read them more than once."""
        return self._replace(rows=materialize(self.rows))

    def common_header(self, source_name: str) -> list[str]:
        """Return the `header` shared by all files. Raise `InputError` if there are no files or the headers differ."""
        headers = (
            self.files.groupBy("header")
            .agg(F.min("file_path").alias("file_path"))
            .orderBy("file_path")
            .take(2)
        )
        if not headers:
            raise InputError(f"{source_name} has no header")
        if len(headers) > 1:
            raise InputError(
                f"The header of {headers[1].file_path} isn't {','.join(headers[0].header)}"
            )
        return headers[0].header

    def require_all_accepted(self) -> "Loaded":
        """Raise `InputError` if any file was rejected; otherwise return `self`."""
        rejected_file = self.rejected.first()
        if rejected_file is not None:
            raise InputError(
                f"Can't read {rejected_file.file_path}: {rejected_file.reason}"
            )
        return self


def read_binary_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a file, directory or glob as binary content with full file paths."""
    df = spark.read.load(path, format="binaryFile", **options)
    return df.selectExpr("path AS file_path", "content AS file_bytes")


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root` recursively, with paths relative to it.

    Listing is eager, but reading is lazy: a file is opened only if it passes any path filters and its bytes are needed.
    """
    return with_content(materialize(list_files(spark, root)), root)


def find_skipped_files(files: DataFrame) -> DataFrame:
    """Filter `read_files` output to the files Spark's native scans silently skip: empty or underscore-prefixed."""
    return files.filter((F.col("n_bytes") == 0) | file_name().startswith("_"))


def filter_by_glob(files: DataFrame, *patterns: str, prefix: str = "") -> DataFrame:
    """Keep files matching the regex `prefix` followed by any of the globs. `*` never matches a slash or leading dot."""

    def matches_glob(pattern: str) -> Column:
        segments = (
            (r"(?!\.)" if segment.startswith("*") else "")
            + "[^/]*".join(map(re.escape, segment.split("*")))
            for segment in pattern.split("/")
        )
        # Unlike the full regex, the literal suffix filter can be pushed down to a Parquet scan.
        path = F.col("file_path")
        suffix = pattern.rpartition("*")[2]
        return path.endswith(suffix) & path.rlike(
            rf"\A{prefix}" + "/".join(segments) + r"\z"
        )

    return files.filter(reduce(or_, map(matches_glob, patterns)))


def filter_by_folder_glob(files: DataFrame, *patterns: str) -> DataFrame:
    """Apply `filter_by_glob` with patterns relative to any top-level folder."""
    return filter_by_glob(files, *patterns, prefix="[^/]+/")


def folder_name() -> Column:
    """Return the first segment of `file_path`, aliased as `folder`."""
    return F.substring_index("file_path", "/", 1).alias("folder")


def file_name() -> Column:
    """Return the last segment of `file_path`, aliased as `file_name`."""
    return F.substring_index("file_path", "/", -1).alias("file_name")
