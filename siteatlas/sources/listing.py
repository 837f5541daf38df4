"""List and read the files under a directory on the executors.

Spark's built-in listing skips empty files and names that start with an underscore, and holds every path in a single
process. This module uses Arrow filesystems instead: local and mounted disks, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.errors import InputError
from siteatlas.session import register_pickle_by_value, shuffle_partitions
from siteatlas.storage import filesystem

register_pickle_by_value(__name__)

_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return each file's `file_path` (relative to `root`) and `n_bytes`, listing subdirectories in parallel."""
    if not filesystem.exists(spark, root):
        raise InputError(f"There is no folder {root}")
    uri = _to_arrow_uri(spark, root)

    def expand_directories(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = fs.FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.drop_null().cast(_LISTING_SCHEMA)
                for directory in (
                    batch["file_path"].filter(batch["n_bytes"].is_null()).to_pylist()
                ):
                    file_infos = arrow_fs.get_file_info(
                        fs.FileSelector(f"{base_path}/{directory}", recursive=recursive)
                    )
                    paths = [info.path[len(base_path) + 1 :] for info in file_infos]
                    yield pa.record_batch(
                        [paths, [info.size for info in file_infos]],
                        schema=_LISTING_SCHEMA,
                    )

        return entries.mapInArrow(expand_batches, "file_path string, n_bytes long")

    # A null size marks a directory.
    top_level = expand_directories(
        spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "bigint(NULL) AS n_bytes"
        ),
        False,
    )
    files = expand_directories(
        top_level.repartition(shuffle_partitions(spark), "file_path"), True
    ).filter("n_bytes IS NOT NULL")
    # Downstream tasks read the listed files, so partition for that workload rather than by the listing's own size.
    return files.repartition(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        "file_path",
    )


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a `file_bytes` column to the output of `list_files`."""
    uri = _to_arrow_uri(files.sparkSession, root)

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        for path in (path for paths in batches for path in paths.to_pylist()):
            with arrow_fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                yield pa.array([stream.read()], pa.binary())

    return files.withColumn(
        "file_bytes", F.arrow_udf(read_contents, "binary")("file_path")
    )


def _to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert `root` to an Arrow-compatible URI."""
    location = re.sub(r"\As3[an]:", "s3:", filesystem.qualify_path(spark, root))
    return quote(re.sub(r"\Afile:/+", "file:///", location), safe="/:@")
