"""Jobs for dated snapshot files. Jobs that maintain state run incrementally."""

import datetime
import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteatlas.analysis.snapshots import build_snapshot_reports
from siteatlas.analysis.terms import (
    filter_dated_readings,
    get_first_locations,
    filter_undated_readings,
    with_obs_day,
)
from siteatlas.functions.constants import map_values
from siteatlas.functions.globe import is_valid_position
from siteatlas.functions.names import Names
from siteatlas.functions.text import number
from siteatlas.operators.alignment import align_snapshots
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import hot_keys, lookup, salted_hash
from siteatlas.operators.keyed import dedupe_by_key
from siteatlas.schema import CSV_ENCODING, MEASURES, READING_HEADERS, SNAPSHOT_NAMES
from siteatlas.session import run_concurrently, scoped_settings
from siteatlas.sinks.csv import write_csv_bom
from siteatlas.sources.csv_scan import scan_csv
from siteatlas.sources.files import (
    file_name,
    filter_by_glob,
    read_files,
    find_skipped_files,
)
from siteatlas.storage import versions
from siteatlas.storage.daily import DailyTable
from siteatlas.storage.scratch import materialize, materialize_with_count, write_table
from siteatlas.storage.upserts import UpsertTable

MAX_FILES_PER_MERGE = 1_000
READINGS_PER_TASK = 1_000_000
MAX_BROADCAST_KEYS = 250_000
SMALL_FILE_BYTES = 128_000

_READING_KEY = ("site_id", "obs_day")
_CURRENT_READING = (*_READING_KEY, *MEASURES, "lat", "lon", "file_name")
# Use small input splits: each task sorts the rows it copies by day, and readings take 10x their on-disk size in memory.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def align_snapshot_folder(
    keys: DataFrame,
    folder: str,
    left_on: Names = "site_id",
    right_on: Names = "ID",
    *,
    pattern: str = SNAPSHOT_NAMES,
    encoding: str = CSV_ENCODING,
) -> DataFrame:
    """Align the snapshot CSV files in `folder` to `keys`. Fails if a file is invalid or the schemas differ."""
    spark = keys.sparkSession
    files = filter_by_glob(read_files(spark, folder), pattern)
    path = f"{folder}/{pattern}"
    skipped_files = find_skipped_files(files)
    rows = scan_csv(
        spark, path, encoding=encoding, file_column="file_name", also=skipped_files
    )
    return align_snapshots(
        keys, materialize(files.select(file_name())), rows, left_on, right_on
    )


def report_new_snapshots(
    ids: DataFrame, sites: DataFrame, files: DataFrame, rows: DataFrame, output: str
) -> int:
    """Write a CSV report for each unprocessed snapshot file, and return the number of files processed.

    The reports and the list of processed files are published atomically, so an interrupted run publishes nothing.
    """
    spark = files.sparkSession
    file_names = files.select("file_name")
    processed = versions.read_accumulated(spark, output, "files")
    pending, n_pending = materialize_with_count(
        file_names
        if processed is None
        else file_names.join(processed, "file_name", "anti")
    )
    if n_pending or processed is None:
        with versions.publish(spark, output) as folder:
            reports = write_table(
                build_snapshot_reports(ids, sites, pending, rows), f"{folder}/rows"
            )
            export_df = reports.withColumnsRenamed(
                {**READING_HEADERS, "n_rows": "ROWS"}
            )
            run_concurrently(
                spark,
                lambda: write_csv_bom(export_df, f"{folder}/csv", groups=pending),
                lambda: pending.write.parquet(f"{folder}/files"),
            )
    return n_pending


def read_snapshot_reports(spark: SparkSession, output: str) -> DataFrame | None:
    """Read the Parquet copy of all reports written by `report_new_snapshots`, or return None before its first run."""
    return versions.read_accumulated(spark, output, "rows")


def get_current_readings_table(spark: SparkSession, location: str) -> DailyTable:
    """Return the table maintained by `merge_snapshots`. Its logs are `applied` and `quarantine`."""
    return DailyTable(spark, location, "obs_day")


def init_readings_table(measurements: DataFrame, location: str) -> None:
    """Initialize the current readings table from the base measurements if it doesn't exist."""
    table = get_current_readings_table(measurements.sparkSession, location)
    if not table.exists():
        base_rows = measurements.select(
            F.lit(None).cast("string").alias("file_name"), *READING_HEADERS
        )
        table.replace_days(
            filter_dated_readings(base_rows).select(*_CURRENT_READING),
            {"quarantine": filter_undated_readings(base_rows)},
        )


def merge_snapshots(
    files: DataFrame,
    rows: DataFrame,
    location: str,
    max_files: int = MAX_FILES_PER_MERGE,
) -> int:
    """Merge the next batch of files, in arrival order, into the current readings and return the number still pending.

    For each site and day, rows from the file whose name sorts last replace all others, so a late-arriving file
    never overwrites a newer one. The changes, the applied file names and the quarantined rows (missing a site
    or day) are published atomically. Only the days present in the batch are read and rewritten.
    """
    table = get_current_readings_table(files.sparkSession, location)
    applied = table.log("applied")
    pending = files if applied is None else files.join(applied, "file_name", "anti")
    n_pending = pending.count()
    if n_pending == 0:
        return 0
    batch_files = (
        pending.orderBy("arrived_at", "file_name")
        .limit(max_files)
        .select("file_name", "arrived_at")
    )
    # Collect the small batch of names so that the filter uses literals and the scan can skip other files' rows.
    batch_arrow = batch_files.toArrow()
    file_names = batch_arrow["file_name"].drop_null().to_pylist()
    incoming = rows.filter(F.col("file_name").isin(file_names)).select(
        "file_name", *READING_HEADERS
    )
    may_be_newer = F.col("file_name") >= min(file_names, default="")
    has_late_files = applied is not None and not applied.filter(may_be_newer).isEmpty()

    parsed = materialize(with_obs_day(incoming))
    has_key = F.expr("site_id IS NOT NULL AND obs_day IS NOT NULL")
    valid_rows = parsed.filter(has_key).select(*_CURRENT_READING)
    logs = {
        "applied": table.spark.createDataFrame(
            batch_arrow, batch_files.schema
        ).coalesce(1),
        "quarantine": parsed.filter(~has_key).drop("obs_day"),
    }
    with scoped_settings(table.spark, _SMALL_SPLITS):
        counts_by_day = _count_rows_by_day(valid_rows)
        candidates, unchanged = _split_stored_readings(
            table, valid_rows, counts_by_day, may_be_newer if has_late_files else None
        )
        merged = _keep_latest_file_rows(
            candidates.union(valid_rows), counts_by_day + _count_rows_by_day(candidates)
        )
        table.replace_days(merged.union(unchanged), logs, gathered=True)
    return max(n_pending - max_files, 0)


def _count_rows_by_day(rows: DataFrame) -> Counter[int]:
    """Count rows per day, keyed by `unix_date`."""
    return Counter(dict(rows.groupBy(F.unix_date("obs_day")).count().collect()))


def _split_stored_readings(
    table: DailyTable,
    incoming: DataFrame,
    counts_by_day: Counter[int],
    may_be_newer: Column | None,
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows of the affected days into merge candidates and unchanged rows to copy without a shuffle.

    Late corrections affect a few sites across many days, so the keys of the days with the fewest incoming rows
    are broadcast, up to `MAX_BROADCAST_KEYS`, and an anti join drops their stored rows during the copy. Of those
    rows, only the ones that `may_be_newer` than a late file become candidates. On other days, all rows are candidates.
    """
    days_by_count = sorted(counts_by_day, key=lambda day: (counts_by_day[day], day))
    dates = [
        datetime.date(1970, 1, 1) + datetime.timedelta(day) for day in days_by_count
    ]
    n_broadcast_days = sum(
        total <= MAX_BROADCAST_KEYS
        for total in accumulate(counts_by_day[day] for day in days_by_count)
    )
    corrections = incoming.filter(
        F.unix_date("obs_day").isin(days_by_count[:n_broadcast_days])
    )
    keys = corrections.select(*_READING_KEY).distinct()
    # Compact small files by shuffling their rows too; otherwise each merge would add a file per day.
    stored_rows = table.read(dates[:n_broadcast_days])
    is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
    # Spark applies these filters to the file listing, so each file is scanned by only one branch.
    candidates = stored_rows.filter(is_small_file)
    large_file_rows = stored_rows.filter(~is_small_file)
    if may_be_newer is not None:
        keys = materialize(keys)
        # Parquet statistics let this scan skip the base measurements and rows from older files.
        candidates = candidates.union(
            lookup(
                large_file_rows.filter(may_be_newer),
                F.broadcast(keys),
                _READING_KEY,
                "semi",
            )
        )
    unchanged = lookup(large_file_rows, F.broadcast(keys), _READING_KEY, "anti")
    return (
        table.read(dates[n_broadcast_days:]).union(materialize(candidates)),
        unchanged,
    )


def _keep_latest_file_rows(
    candidates: DataFrame, counts_by_day: Counter[int]
) -> DataFrame:
    """Keep the rows with the max `file_name` per site and day (nulls sort lowest), clustered by day in one shuffle."""
    latest_file = F.max("file_name")
    is_latest = F.expr("file_name <=> newest")
    if skewed_keys := hot_keys(candidates, _READING_KEY):
        # Resolve the few skewed keys too large for one task first, so that their rows needn't share a partition.
        skewed_rows = candidates.filter(
            salted_hash(_READING_KEY, None).isin(list(skewed_keys))
        )
        latest_by_key = skewed_rows.groupBy(*_READING_KEY).agg(
            latest_file.alias("newest")
        )
        candidates = lookup(
            candidates, F.broadcast(latest_by_key), _READING_KEY
        ).filter(F.isnull("newest") | is_latest)
    key_window = Window.partitionBy("task", "obs_day", "site_id")
    repartitioned = _repartition_by_day(
        candidates, salted_hash(_READING_KEY, skewed_keys), counts_by_day
    )
    return (
        repartitioned.withColumn("newest", latest_file.over(key_window))
        .filter(is_latest)
        .drop("task", "newest")
    )


def _repartition_by_day(
    rows: DataFrame, key: Column, counts_by_day: Counter[int]
) -> DataFrame:
    """Repartition into equal-sized ranges clustered by day, one per `task`. Rows sharing a day and `key` are co-located."""
    if not counts_by_day:
        return rows.withColumn("task", F.lit(0))
    n_rows = sum(counts_by_day.values())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_rows / READINGS_PER_TASK), parallelism)
    offsets_by_day = dict(
        zip(counts_by_day, accumulate(counts_by_day.values(), initial=0))
    )
    day_offset, day_size = (
        map_values(F.unix_date("obs_day"), mapping)
        for mapping in (offsets_by_day, counts_by_day)
    )
    partition_id = (day_offset + F.pmod(F.xxhash64(key), day_size)) / math.ceil(
        n_rows / n_tasks
    )
    return rows.withColumn("task", partition_id.cast("int")).repartitionById(
        n_tasks, "task"
    )


def get_current_locations_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table maintained by `merge_locations`."""
    return UpsertTable(spark, location, ("site_id",))


def init_locations_table(sites: DataFrame, location: str) -> None:
    """Initialize the current locations table from each site's first row if the table doesn't exist."""
    table = get_current_locations_table(sites.sparkSession, location)
    if not table.exists():
        null_last_report = "CAST(NULL AS STRUCT<obs_day DATE, file_name STRING, row_no BIGINT>) AS last_report"
        table.upsert(
            get_first_locations(sites).selectExpr(
                "*", "'kept' AS outcome", "date(NULL) AS as_of", null_last_report
            )
        )


def merge_locations(rows: DataFrame, location: str) -> None:
    """Upsert each site's latest valid position from the snapshot rows.

    `outcome` and `as_of` describe the site's last change. `last_report` is a per-site high-water mark, so
    merging the same or older rows again is a no-op.
    """
    table = get_current_locations_table(rows.sparkSession, location)
    valid_positions = with_columns_no_pushdown(
        filter_dated_readings(rows), y=number("lat"), x=number("lon")
    ).filter(is_valid_position("y", "x"))
    reports = valid_positions.selectExpr(
        "site_id",
        "struct(obs_day, file_name, row_no) AS report",
        "lat AS new_lat",
        "lon AS new_lon",
        "y",
        "x",
    )
    merged = dedupe_by_key(reports, "site_id", "report", keep="last").join(
        table.read(), "site_id", "left"
    )
    is_same_position = (number("lat") == F.col("y")) & (number("lon") == F.col("x"))
    changes = merged.filter("last_report IS NULL OR report > last_report").withColumn(
        "unmoved", is_same_position
    )
    table.upsert(
        changes.selectExpr(
            "site_id",
            "IF(unmoved, lat, new_lat) AS lat",
            "IF(unmoved, lon, new_lon) AS lon",
            "CASE WHEN unmoved THEN outcome WHEN outcome IS NULL THEN 'inserted' ELSE 'updated' END AS outcome",
            "IF(unmoved, as_of, report.obs_day) AS as_of",
            "report AS last_report",
        )
    )
