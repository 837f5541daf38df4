"""Streaming queries filtered by the ID list.

Each micro-batch is published under its batch ID and skipped on replay. Cost scales with batch size, not history:
the report reads only the totals for IDs in the batch, and previously seen readings are tracked in the state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteatlas.analysis.terms import (
    filter_dated_readings,
    get_first_locations,
    get_listed_ids,
    means_from_totals,
    aggregate_measure_totals,
    filter_undated_readings,
)
from siteatlas.operators.joins import lookup
from siteatlas.schema import MEASURES
from siteatlas.session import run_concurrently
from siteatlas.storage import versions
from siteatlas.storage.scratch import materialize
from siteatlas.storage.upserts import UpsertTable
from siteatlas.streaming.running import result_location, start

_READING_COLUMNS = ("site_id", "obs_day", *MEASURES, "lat", "lon")


def maintain_report(
    rows: DataFrame,
    ids: DataFrame,
    sites: DataFrame,
    measurements: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the report for the listed IDs as dated rows arrive. Stores only sums and counts, not raw readings."""
    table = _report_table(rows.sparkSession, location)
    if not table.exists():
        listed_sites_df = get_listed_ids(ids).join(
            get_first_locations(sites), "site_id", "left"
        )
        table.upsert(
            listed_sites_df.join(
                aggregate_measure_totals(measurements, "site_id"), "site_id", "left"
            ).fillna(0)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_tag() == str(batch_id):
            return
        totals_df = materialize(aggregate_measure_totals(batch_df, "site_id").fillna(0))
        joined_df = lookup(
            table.read(keys=totals_df), totals_df, "site_id", "inner", suffix="_added"
        )
        sum_columns = (
            (F.col(name) + F.col(f"{name}_added")).alias(name)
            for name in totals_df.columns[1:]
        )
        table.upsert(
            joined_df.select("site_id", "lat", "lon", *sum_columns), tag=str(batch_id)
        )

    return start(rows, location, "append", upsert_batch, interval)


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the current report."""
    return (
        _report_table(spark, location)
        .read()
        .select("site_id", "lat", "lon", "n_rows", *means_from_totals())
    )


def _report_table(spark: SparkSession, location: str) -> UpsertTable:
    return UpsertTable(spark, result_location(location), ("site_id",))


def maintain_readings(
    rows: DataFrame, ids: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store readings for the listed IDs, regardless of how late they arrive.

    Rows with a missing ID or date are quarantined.
    """
    spark = rows.sparkSession
    output = result_location(location)
    listed_df = lookup(
        filter_dated_readings(rows).select(*_READING_COLUMNS),
        materialize(get_listed_ids(ids)),
        "site_id",
        "semi",
    )
    deduplicated_df = listed_df.dropDuplicates().select(F.struct("*").alias("readings"))
    quarantine_df = filter_undated_readings(rows).select(
        F.struct("*").alias("quarantine")
    )
    combined_df = deduplicated_df.unionByName(quarantine_df, allowMissingColumns=True)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too: the state store is only updated when the batch is computed.
        batch_df, latest_version = materialize(batch_df), versions.get_latest_version(
            spark, output
        )
        if latest_version and latest_version.label == str(batch_id):
            return
        with versions.publish(spark, output, str(batch_id)) as folder:
            tables = {
                name: batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
                for name in batch_df.columns
            }
            run_concurrently(
                spark,
                *(
                    partial(df.write.parquet, f"{folder}/{name}")
                    for name, df in tables.items()
                ),
            )

    return start(combined_df, location, "append", publish_batch, interval)


def read_readings(spark: SparkSession, location: str) -> DataFrame | None:
    """Return all stored readings, or None before the first batch."""
    return versions.read_accumulated(spark, result_location(location), "readings")


def read_quarantine(spark: SparkSession, location: str) -> DataFrame | None:
    """Return all quarantined rows, or None before the first batch."""
    return versions.read_accumulated(spark, result_location(location), "quarantine")
