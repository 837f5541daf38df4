"""Queries for the entity report, its variants and its intermediate steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.analysis import reports
from siteatlas.functions.geojson import json_object
from siteatlas.jobs.entity_report import (
    POPUP_FIELDS,
    REPORT_COLUMNS,
    export_report_layer,
    build_numbered_report,
    run_entity_report,
)
from siteatlas.operators import keyed
from siteatlas.operators.extents import compute_extents
from siteatlas.operators.joins import attach_totals
from siteatlas.plans import sql_terms as sql
from siteatlas.schema import MEASURES
from siteatlas.sources.tables import read_table, read_tables, table_location
from siteatlas.storage.scratch import output_location

_INPUTS = ("id_list", "site_info", "measurements")


def _point_columns() -> list[Column]:
    return [F.col("geometry.x1").alias("x"), F.col("geometry.y1").alias("y")]


def _popup_column() -> Column:
    return json_object(
        *(F.col(REPORT_COLUMNS[field]).alias(field) for field in POPUP_FIELDS)
    ).alias("popup")


def entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each listed ID with its first location and mean measures as CSV, GeoJSON and a map layer."""
    input_paths = (table_location(data_dir, name) for name in _INPUTS)
    report = run_entity_report(
        spark, *input_paths, output_location(spark, "entity_report")
    )
    return report.select("row_no", *REPORT_COLUMNS.values(), *_point_columns())


ENTITY_REPORT_SQL = f"SELECT * FROM {sql.REPORT}"


def entity_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as a map layer and return its points with feature IDs, popups and the map centre."""
    report = build_numbered_report(*read_tables(spark, data_dir, *_INPUTS))
    manifest = export_report_layer(report, output_location(spark, "entity_map_layer"))
    points = report.select(
        "feature_id", "site_id", "value1", *_point_columns(), _popup_column()
    )
    return attach_totals(points, manifest.select("centre_lat", "centre_lon"))


def popup_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popup fields for each report point as a JSON object."""
    return reports.entity_report(*read_tables(spark, data_dir, *_INPUTS)).select(
        "row_no", _popup_column()
    )


def layer_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial map centre (latitude, longitude) as the mean of the report's points."""
    report = reports.entity_report(*read_tables(spark, data_dir, *_INPUTS))
    return compute_extents(report).select("drawn", "centre_lat", "centre_lon")


LAYER_CENTRE_SQL = f"SELECT count(x) AS drawn, avg(y) AS centre_lat, avg(x) AS centre_lon FROM {sql.REPORT}"


def monthly_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means for each listed ID, with the month-over-month ratio of value1."""
    return reports.build_monthly_report(
        *read_tables(spark, data_dir, "id_list", "measurements")
    )


MONTHLY_ENTITY_REPORT_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', obs_day)::DATE AS month_start FROM {sql.READINGS} WHERE obs_day IS NOT NULL),
monthly AS (
    SELECT site_id, month_start, count(obs_day) AS n_rows, avg(v1) AS value1, avg(v2) AS value2
    FROM (SELECT * FROM {sql.LISTED_IDS}, (SELECT DISTINCT month_start FROM dated))
    LEFT JOIN dated USING (site_id, month_start) GROUP BY site_id, month_start)
SELECT m.*, m.value1 / nullif(p.value1, 0) AS value1_ratio
FROM monthly m LEFT JOIN monthly p ON p.site_id = m.site_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measure per site, ranked by site ID."""
    return reports.rank_site_means(read_table(spark, data_dir, "measurements"))


GROUP_MEAN_SQL = f"SELECT row_number() OVER (ORDER BY site_id NULLS FIRST) AS sort_rank, * FROM {sql.MEANS}"


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to its site's first recorded location, keeping both sets of coordinates."""
    return keyed.lookup_join(
        *read_tables(spark, data_dir, "measurements", "site_info"), "site_id", "row_no"
    )


LOOKUP_JOIN_SQL = f"""
SELECT m.*, s.lat AS lat_right, s.lon AS lon_right FROM measurements m LEFT JOIN {sql.DEDUPED_SITES} s USING (site_id)
"""


def aggregate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the ID list to the per-site mean of each measure."""
    return keyed.aggregate_join(
        *read_tables(spark, data_dir, "id_list", "measurements"), "site_id", MEASURES
    )


AGGREGATE_JOIN_SQL = (
    f"SELECT i.*, value1, value2 FROM id_list i LEFT JOIN {sql.MEANS} USING (site_id)"
)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the location table, returning each ID's first row and original row count."""
    deduped = keyed.dedupe_by_key(
        read_table(spark, data_dir, "site_info"),
        "site_id",
        "row_no",
        n_rows=F.count("*"),
    )
    return deduped.select("site_id", "row_no", "lat", "lon", "n_rows")


DEDUPE_BY_KEY_SQL = """
SELECT site_id, row_no, lat, lon, count(*) OVER (PARTITION BY site_id) AS n_rows FROM site_info
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY row_no) = 1
"""
