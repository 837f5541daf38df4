"""Queries that style, tile, clip, bundle and sample data for maps with millions of features."""

from pyspark.sql import DataFrame, SparkSession

from siteatlas.analysis import maps
from siteatlas.jobs.exports import export_partitioned
from siteatlas.operators.spatial.segments import BoundingBox
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.scratch import output_location

CENTRAL_HONSHU = BoundingBox(min_x=137.0, min_y=35.5, max_x=139.0, max_y=37.0)


def styled_site_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site points with a marker size and quintile class based on mean value1."""
    return maps.style_site_points(
        *read_tables(spark, data_dir, "site_info", "measurements")
    )


STYLED_SITE_POINTS_SQL = f"""
SELECT site_id, lon AS x, lat AS y, value1, {sql.scaled_weight("value1")} AS weight,
    (5 * (rank() OVER (ORDER BY value1) - 1) // count(*) OVER () + 1)::INT AS value_class
FROM {sql.LOCATED_SITES} JOIN {sql.MEANS} USING (site_id) WHERE value1 IS NOT NULL
"""


def tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export site counts and means per map tile at zoom levels 0 to 12, partitioned by zoom."""
    tiles = maps.build_tile_pyramid(
        *read_tables(spark, data_dir, "site_info", "measurements")
    )
    return export_partitioned(
        tiles, output_location(spark, "tile_pyramid"), "tiles", "zoom"
    )


TILE_PYRAMID_SQL = f"""
SELECT z::INT AS zoom, {sql.tile_x("lon", "z")} AS tile_x, {sql.tile_y("lat", "z")} AS tile_y,
    count(*) AS n_sites, avg(lat) AS centre_lat, avg(lon) AS centre_lon, avg(value1) AS value1
FROM {sql.LOCATED_SITES} LEFT JOIN {sql.MEANS} USING (site_id), range(13) zooms(z) GROUP BY ALL
"""


def tile_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relations into one weighted line per pair of zoom-10 tiles."""
    return maps.aggregate_tile_flows(read_table(spark, data_dir, "relations"))


TILE_FLOWS_SQL = f"""
SELECT *, {sql.scaled_weight("strength")} AS weight FROM (
    SELECT {sql.tile_x("x1", "10")} AS from_x, {sql.tile_y("y1", "10")} AS from_y,
        {sql.tile_x("x2", "10")} AS to_x, {sql.tile_y("y2", "10")} AS to_y, count(*) AS n_lines, sum(s) AS strength
    FROM {sql.LINES} WHERE drawable GROUP BY ALL)
"""


def viewport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip relation lines to a central Honshu viewport, keeping their weights from the full map."""
    return maps.clip_lines_to_viewport(
        read_table(spark, data_dir, "relations"), CENTRAL_HONSHU
    )


VIEWPORT_LINES_SQL = f"""
WITH lines AS (
    SELECT *, {sql.scaled_weight("s")} AS weight, nullif(x2 - x1, 0) AS dx, nullif(y2 - y1, 0) AS dy FROM {sql.LINES}),
spans AS (
    SELECT *, greatest(0, (if(dx > 0, 137, 139) - x1) / dx, (if(dy > 0, 35.5, 37) - y1) / dy) AS t1,
        least(1, (if(dx > 0, 139, 137) - x1) / dx, (if(dy > 0, 37, 35.5) - y1) / dy) AS t2
    FROM lines
    WHERE drawable AND (dx IS NOT NULL OR x1 BETWEEN 137 AND 139) AND (dy IS NOT NULL OR y1 BETWEEN 35.5 AND 37))
SELECT row_no, rel_type, weight, l.x1 + t1 * (l.x2 - l.x1) AS x1, l.y1 + t1 * (l.y2 - l.y1) AS y1,
    l.x1 + t2 * (l.x2 - l.x1) AS x2, l.y1 + t2 * (l.y2 - l.y1) AS y2
FROM spans l WHERE t1 <= t2
"""


def line_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index relation lines by every zoom-10 tile they cross."""
    return maps.explode_line_tiles(read_table(spark, data_dir, "relations"))


def bundle_relation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edge bundling to relation lines with similar lengths and endpoints."""
    return maps.bundle_lines(read_table(spark, data_dir, "relations"))


def sample_layer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 200 lines per layer, so previews keep rare types."""
    return maps.sample_lines(read_table(spark, data_dir, "relations"))


def approx_strength_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate strength deciles per layer, since a long tail leaves nearly all min-max weights close to 1."""
    return maps.compute_strength_breaks(read_table(spark, data_dir, "relations"))
