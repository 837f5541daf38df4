"""Coverage reports and diffs for dated snapshot files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.terms import (
    filter_dated_readings,
    get_first_locations,
    get_listed_ids,
)
from siteatlas.functions.text import day
from siteatlas.operators.frames import require_columns
from siteatlas.operators.joins import lookup, cross_join_items
from siteatlas.operators.keyed import group_mean
from siteatlas.schema import MEASURES, READING_HEADERS


def build_reading_history(
    measurements: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Union the base measurements with all snapshot rows. `file_name` is null for base measurements."""
    base = require_columns(measurements, READING_HEADERS, "measurements")
    snapshots = require_columns(
        snapshot_rows, ["file_name", *READING_HEADERS], "snapshot_rows"
    )
    aligned_base = base.select(
        F.lit(None).cast("string").alias("file_name"), *READING_HEADERS
    )
    return aligned_base.unionByName(snapshots.select("file_name", *READING_HEADERS))


def build_snapshot_reports(
    ids: DataFrame, sites: DataFrame, files: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Build one report row per listed id and snapshot file, using only that file's readings."""
    keys = ["file_name", "site_id"]
    file_names = files.select("file_name")
    spine = cross_join_items(
        get_listed_ids(ids).join(get_first_locations(sites), "site_id", "left"),
        file_names,
    )
    means = group_mean(
        lookup(snapshot_rows, file_names, "file_name", "semi"),
        keys,
        MEASURES,
        n_rows=F.count("*"),
    )
    return spine.join(means, keys, "left").fillna(0, ["n_rows"])


def compute_snapshot_coverage(
    ids: DataFrame, files: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Compute each snapshot file's row counts, date range and counts of present, missing and unlisted ids."""
    listed_ids = get_listed_ids(ids)
    per_id = (
        snapshot_rows.withColumn("obs_day", day("obs_date"))
        .groupBy("file_name", "site_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
        )
    )
    per_file = (
        lookup(per_id, listed_ids.withColumn("is_listed", F.lit(True)), "site_id")
        .groupBy("file_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(n_rows) FILTER (WHERE site_id IS NULL) AS null_id_rows"),
            F.count("is_listed").alias("listed_present"),
            (F.count("site_id") - F.count("is_listed")).alias("unlisted_ids"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    all_files = files.select("file_name").join(per_file, "file_name", "left").fillna(0)
    listed_missing = (
        listed_ids.agg(F.count("*")).scalar() - F.col("listed_present")
    ).alias("listed_missing")
    return all_files.select(
        "file_name",
        "n_rows",
        "null_id_rows",
        "listed_present",
        listed_missing,
        "unlisted_ids",
        "first_day",
        "last_day",
    )


def diff_snapshots(snapshot_rows: DataFrame) -> DataFrame:
    """Diff each file's readings for a site and day against the most recent earlier file with that site and day.

    Each version is a potentially huge multiset of (value1, value2) pairs, so versions are compared by counts.
    """
    keys = ["site_id", "obs_day"]
    counts = (
        filter_dated_readings(snapshot_rows)
        .groupBy(*keys, *MEASURES, "file_name")
        .agg(F.count("*").alias("n_rows"))
    )

    pair_window = Window.partitionBy(*keys, *MEASURES).orderBy("file_name")
    lagged = counts.withColumns(
        {
            "last_seen": F.lag("file_name").over(pair_window),
            "n_shared": F.least("n_rows", F.lag("n_rows", default=0).over(pair_window)),
        }
    )
    overlaps = lagged.groupBy(*keys, "file_name", "last_seen").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_shared").alias("n_shared")
    )
    # Only the latest `last_seen` file across all pairs can be the immediately preceding version.
    versions = (
        overlaps.repartition(*keys)
        .groupBy(*keys, "file_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(F.struct("last_seen", "n_shared")).alias("overlap"),
        )
    )

    version_window = Window.partitionBy(*keys).orderBy("file_name")
    previous_file = F.lag("file_name").over(version_window)
    n_unchanged = F.when(
        F.col("overlap.last_seen") == previous_file, F.col("overlap.n_shared")
    ).otherwise(0)
    return versions.select(
        *keys,
        "file_name",
        previous_file.alias("previous_file"),
        (F.col("n_rows") - n_unchanged).alias("rows_added"),
        (F.lag("n_rows").over(version_window) - n_unchanged).alias("rows_removed"),
    ).filter("rows_added + rows_removed > 0")
