"""Queries on the snapshot files."""

import math

from pyspark.sql import DataFrame, SparkSession

from siteatlas.analysis import snapshots
from siteatlas.jobs import snapshots as jobs
from siteatlas.jobs.exports import export_tables
from siteatlas.operators import alignment
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.scratch import output_location


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots aligned to the ID list, so that every listed ID appears in every snapshot."""
    ids, files, snapshot_rows = read_tables(
        spark, data_dir, "id_list", "snapshot_files", "snapshot_rows"
    )
    return alignment.align_snapshots(
        ids, files.select("file_name"), snapshot_rows, "site_id"
    )


ALIGN_SNAPSHOTS_SQL = """
SELECT file_name, site_id, row_no, obs_date, value1, value2, lat, lon
FROM (SELECT file_name, site_id FROM snapshot_files, (SELECT DISTINCT site_id FROM id_list))
LEFT JOIN snapshot_rows USING (file_name, site_id)
"""


def align_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align snapshots to relation sources on ID and coordinates, so a source that has moved is unmatched."""
    relations, files, snapshot_rows = read_tables(
        spark, data_dir, "relations", "snapshot_files", "snapshot_rows"
    )
    left_on = ["source_id", "source_lat", "source_lon"]
    right_on = ["site_id", "lat", "lon"]
    return alignment.align_snapshots(
        relations, files.select("file_name"), snapshot_rows, left_on, right_on
    )


ALIGN_COMPOSITE_KEYS_SQL = """
SELECT k.*, row_no, obs_date, value1, value2
FROM (SELECT file_name, s.* FROM snapshot_files, (SELECT DISTINCT source_id, source_lat, source_lon FROM relations) s) k
LEFT JOIN snapshot_rows r ON r.file_name = k.file_name AND site_id = source_id AND lat = source_lat AND lon = source_lon
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the base measurements with all snapshot rows and write the result as a history table."""
    history = snapshots.build_reading_history(
        *read_tables(spark, data_dir, "measurements", "snapshot_rows")
    )
    return export_tables(output_location(spark, "union_all"), history=history)[0]


UNION_ALL_SQL = """
SELECT file_name, obs_date, site_id, value1, value2, lat, lon FROM snapshot_rows
UNION ALL SELECT NULL, obs_date, site_id, value1, value2, lat, lon FROM measurements
"""


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's ID list coverage and date range."""
    return snapshots.compute_snapshot_coverage(
        *read_tables(spark, data_dir, "id_list", "snapshot_files", "snapshot_rows")
    )


SNAPSHOT_COVERAGE_SQL = f"""
SELECT f.file_name, count(row_no) AS n_rows, count(row_no) - count(r.site_id) AS null_id_rows,
    count(DISTINCT l.site_id) AS listed_present,
    (SELECT count(*) FROM {sql.LISTED_IDS}) - count(DISTINCT l.site_id) AS listed_missing,
    count(DISTINCT r.site_id) - count(DISTINCT l.site_id) AS unlisted_ids,
    min(obs_day) AS first_day, max(obs_day) AS last_day
FROM snapshot_files f LEFT JOIN {sql.SNAPSHOT_ROWS} r USING (file_name) LEFT JOIN {sql.LISTED_IDS} l ON l.site_id = r.site_id
GROUP BY f.file_name
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected readings by diffing each snapshot against the previous one with the same site and day."""
    return snapshots.diff_snapshots(read_table(spark, data_dir, "snapshot_rows"))


SNAPSHOT_CHANGES_SQL = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, obs_day, file_name, value1, value2) AS copy_no
    FROM {sql.SNAPSHOT_ROWS} WHERE site_id IS NOT NULL AND obs_day IS NOT NULL),
versions AS (
    SELECT site_id, obs_day, file_name, lag(file_name) OVER w AS previous_file,
        count(*) AS n, lag(count(*)) OVER w AS previous_n
    FROM copies GROUP BY site_id, obs_day, file_name WINDOW w AS (PARTITION BY site_id, obs_day ORDER BY file_name)),
shared AS (
    SELECT a.site_id, a.obs_day, a.file_name, b.file_name AS previous_file, count(*) AS n_shared
    FROM copies a JOIN copies b ON a.site_id = b.site_id AND a.obs_day = b.obs_day AND a.copy_no = b.copy_no
        AND a.value1 IS NOT DISTINCT FROM b.value1 AND a.value2 IS NOT DISTINCT FROM b.value2
    GROUP BY ALL)
SELECT site_id, obs_day, file_name, previous_file,
    n - coalesce(n_shared, 0) AS rows_added, previous_n - coalesce(n_shared, 0) AS rows_removed
FROM versions LEFT JOIN shared USING (site_id, obs_day, file_name, previous_file) WHERE rows_added + rows_removed > 0
"""


def entity_report_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one entity report per snapshot and export each separately as CSV."""
    inputs = read_tables(
        spark, data_dir, "id_list", "site_info", "snapshot_files", "snapshot_rows"
    )
    output_path = output_location(spark, "entity_report_per_snapshot")
    jobs.report_new_snapshots(*inputs, output_path)
    return jobs.read_snapshot_reports(spark, output_path)


ENTITY_REPORT_PER_SNAPSHOT_SQL = f"""
SELECT file_name, site_id, s.lat, s.lon, count(r.row_no) AS n_rows, avg(v1) AS value1, avg(v2) AS value2
FROM (SELECT file_name, site_id FROM snapshot_files, {sql.LISTED_IDS})
LEFT JOIN {sql.DEDUPED_SITES} s USING (site_id) LEFT JOIN {sql.SNAPSHOT_ROWS} r USING (file_name, site_id)
GROUP BY ALL
"""


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots into the base measurements, keeping the latest file's readings for each site and day.

    Pending files are merged in arrival order and in at least two batches, so an interruption loses at most half.
    """
    measurements, files, snapshot_rows = read_tables(
        spark, data_dir, "measurements", "snapshot_files", "snapshot_rows"
    )
    output_path = output_location(spark, "upsert_snapshots")
    jobs.init_readings_table(measurements, output_path)
    n_pending = files.count()
    batch_size = min(math.ceil(n_pending / 2), jobs.MAX_FILES_PER_MERGE)
    while n_pending:
        n_pending = jobs.merge_snapshots(files, snapshot_rows, output_path, batch_size)
    return jobs.get_current_readings_table(spark, output_path).read()


UPSERT_SNAPSHOTS_SQL = f"""
SELECT site_id, obs_day, value1, value2, lat, lon, file_name
FROM (SELECT * FROM {sql.SNAPSHOT_ROWS} WHERE file_name IN (SELECT file_name FROM snapshot_files)
    UNION ALL BY NAME SELECT * FROM {sql.READINGS})
WHERE site_id IS NOT NULL AND obs_day IS NOT NULL
QUALIFY file_name IS NOT DISTINCT FROM max(file_name) OVER (PARTITION BY site_id, obs_day)
"""


def upsert_site_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each site's latest valid coordinates from the snapshots into the location table."""
    sites, snapshot_rows = read_tables(spark, data_dir, "site_info", "snapshot_rows")
    output_path = output_location(spark, "upsert_site_locations")
    jobs.init_locations_table(sites, output_path)
    jobs.merge_locations(snapshot_rows, output_path)
    return (
        jobs.get_current_locations_table(spark, output_path).read().drop("last_report")
    )


UPSERT_SITE_LOCATIONS_SQL = f"""
WITH updates AS (
    SELECT * FROM {sql.SNAPSHOT_ROWS} WHERE site_id IS NOT NULL AND obs_day IS NOT NULL AND {sql.is_valid_position("y", "x")}
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY obs_day DESC, file_name DESC, row_no DESC) = 1),
merged AS (
    SELECT site_id, s.lat, s.lon, u.lat AS new_lat, u.lon AS new_lon, obs_day, CASE
        WHEN s.row_no IS NULL THEN 'inserted'
        WHEN u.row_no IS NULL OR (s.x = u.x AND s.y = u.y) THEN 'kept' ELSE 'updated' END AS outcome
    FROM {sql.DEDUPED_SITES} s FULL JOIN updates u USING (site_id))
SELECT site_id, if(outcome = 'kept', lat, new_lat) AS lat, if(outcome = 'kept', lon, new_lon) AS lon, outcome,
    if(outcome = 'kept', NULL, obs_day) AS as_of
FROM merged
"""
