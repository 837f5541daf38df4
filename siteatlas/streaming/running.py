"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siteatlas.operators.frames import count_files
from siteatlas.storage.scratch import scratch_scope

REPLAY_BATCHES = 3


def result_location(location: str) -> str:
    """Return the path of a streaming query's result table."""
    return f"{location}/table"


def start(
    stream_df: DataFrame,
    location: str,
    mode: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query. Without a trigger `interval` (e.g. "5 minutes"), process available data and stop.

    Spark can replay the last batch after a restart, so `on_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            on_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{location}/checkpoint").start()


def backfill(
    spark: SparkSession,
    table_path: str,
    location: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Replay the Parquet table at `table_path` through the query at `location`, blocking until it has caught up.

    Later calls with the same location resume from the checkpoint, even from another process.
    """
    start_query(replay(spark, table_path, location), location).awaitTermination()


def replay(
    spark: SparkSession, table_path: str, location: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return a Parquet table as a stream of roughly `n_batches` micro-batches for the query at `location`.

    Micro-batches consist of whole files, so the table is staged under `location` in small enough files. Staging is
    also a streaming query: it copies each source file exactly once across restarts, including files added later.
    """
    source_df = spark.read.parquet(table_path)
    staging_path = f"{location}/source"
    # The streaming file source rejects a path to a single file but accepts a glob that matches one.
    parent, separator, name = table_path.rstrip("/").rpartition("/")
    stream_df = spark.readStream.schema(source_df.schema).parquet(
        f"{parent}{separator}{{{name}}}"
    )
    options = {
        "checkpointLocation": f"{location}/staging",
        "maxRecordsPerFile": math.ceil(source_df.count() / n_batches),
    }
    stream_df.writeStream.trigger(availableNow=True).start(
        staging_path, "parquet", **options
    ).awaitTermination()
    files_per_batch = max(
        math.ceil(
            count_files(spark.read.schema(source_df.schema).parquet(staging_path))
            / n_batches
        ),
        1,
    )
    return (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_path)
    )
