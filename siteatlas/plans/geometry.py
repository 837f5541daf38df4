"""Queries that build, label, reproject and export site points and relation lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.analysis.maps import with_line_geometry
from siteatlas.analysis.reports import with_site_point
from siteatlas.functions import geometry
from siteatlas.functions.geojson import feature
from siteatlas.jobs.cleaning import project_sites
from siteatlas.jobs.exports import export_geojson
from siteatlas.operators.extents import compute_extents
from siteatlas.operators.ranking import with_feature_ids
from siteatlas.plans import sql_terms as sql
from siteatlas.schema import RELATION_HEADERS
from siteatlas.sinks.geojson import read_geojson
from siteatlas.sources.tables import read_table
from siteatlas.storage.scratch import output_location

_POINT_COLUMNS = (
    "row_no",
    "site_id",
    "geometry.x1 AS x",
    "geometry.y1 AS y",
    "geometry.srid",
)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_site_point(read_table(spark, data_dir, "site_info"))


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_line_geometry(read_table(spark, data_dir, "relations"))


def points_from_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point in degrees for each site row; null unless both coordinates are numeric."""
    return _read_points(spark, data_dir).selectExpr(*_POINT_COLUMNS)


POINTS_FROM_XY_SQL = f"""
SELECT row_no, site_id, x, y, srid FROM site_info
LEFT JOIN (SELECT row_no, x, y, 4326 AS srid FROM {sql.SITES} WHERE has_point) USING (row_no)
"""


def set_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each site point's CRS to JGD2011, the Japanese datum, without transforming its coordinates."""
    relabelled = _read_points(spark, data_dir).withColumn(
        "geometry", geometry.set_crs(F.col("geometry"), geometry.JGD2011)
    )
    return relabelled.selectExpr(*_POINT_COLUMNS)


SET_CRS_SQL = f"""
SELECT row_no, site_id, x, y, srid FROM site_info
LEFT JOIN (SELECT row_no, x, y, 6668 AS srid FROM {sql.SITES} WHERE has_point) USING (row_no)
"""


def to_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each site from degrees to Web Mercator metres."""
    projected = project_sites(
        read_table(spark, data_dir, "site_info"), output_location(spark, "to_crs")
    )
    return projected.selectExpr(*_POINT_COLUMNS)


TO_CRS_SQL = f"""
SELECT row_no, site_id, east AS x, north AS y, srid FROM site_info LEFT JOIN (
    SELECT row_no, {sql.easting("x")} AS east, {sql.northing("y")} AS north, 3857 AS srid
    FROM {sql.SITES} WHERE abs(y) < 90 AND abs(x) <= 180) USING (row_no)
"""


def write_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the site table as GeoJSON feature collections and read the output back."""
    sites = read_table(spark, data_dir, "site_info")
    output_dir = export_geojson(
        with_site_point(sites), output_location(spark, "write_geojson"), "sites"
    )
    features = read_geojson(spark, output_dir, sites.schema).withColumn(
        "xy", F.col("coordinates").cast("array<double>")
    )
    geometry_cols = ("geometry_type", "xy[0] AS x", "xy[1] AS y")
    return features.selectExpr(
        *sites.columns, *geometry_cols, "collection_name", "crs_name"
    )


WRITE_GEOJSON_SQL = f"""
SELECT *, 'sites' AS collection_name, 'urn:ogc:def:crs:EPSG::4326' AS crs_name FROM site_info
LEFT JOIN (SELECT row_no, 'Point' AS geometry_type, x, y FROM {sql.SITES} WHERE has_point) USING (row_no)
"""


def lines_from_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line from source to target for each relation; null unless all four coordinates are numeric."""
    return _read_lines(spark, data_dir).select("row_no", "geometry.*").drop("type")


LINES_FROM_ENDPOINTS_SQL = f"""
SELECT row_no, x1, y1, x2, y2, srid FROM relations
LEFT JOIN (SELECT row_no, x1, y1, x2, y2, 4326 AS srid FROM {sql.LINES} WHERE has_line) USING (row_no)
"""


def centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint of each relation line, in degrees."""
    return _read_lines(spark, data_dir).select(
        "row_no", *geometry.centroid(F.col("geometry"))
    )


CENTROID_SQL = f"""
SELECT row_no, if(has_line, (x1 + x2) / 2, NULL) AS x, if(has_line, (y1 + y2) / 2, NULL) AS y FROM {sql.LINES}
"""


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each relation line, in degrees."""
    return _read_lines(spark, data_dir).select(
        "row_no", *geometry.bounds(F.col("geometry"))
    )


FEATURE_BOUNDS_SQL = f"""
SELECT row_no, min_x, min_y, max_x, max_y FROM relations LEFT JOIN (
    SELECT row_no, least(x1, x2) AS min_x, least(y1, y2) AS min_y, greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y
    FROM {sql.LINES} WHERE has_line) USING (row_no)
"""


def layer_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each relation type's lines, in degrees."""
    layers = (
        _read_lines(spark, data_dir)
        .filter("rel_type IS NOT NULL")
        .withColumnRenamed("rel_type", "layer")
    )
    return compute_extents(layers, "layer").select(
        "layer", "min_x", "min_y", "max_x", "max_y"
    )


LAYER_BOUNDS_SQL = f"""
SELECT rel_type AS layer, min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM ({FEATURE_BOUNDS_SQL}) JOIN relations USING (row_no) WHERE rel_type IS NOT NULL GROUP BY rel_type
"""


def line_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation line's midpoint and bounding box in Web Mercator, for label placement and indexing."""
    line = F.col("geometry")
    projected = _read_lines(spark, data_dir).withColumn(
        "geometry", geometry.to_web_mercator(line)
    )
    x, y = geometry.centroid(line)
    return projected.select(
        "row_no", x.alias("centre_x"), y.alias("centre_y"), *geometry.bounds(line)
    )


LINE_CENTROIDS_SQL = f"""
SELECT row_no, (e1 + e2) / 2 AS centre_x, (n1 + n2) / 2 AS centre_y,
    least(e1, e2) AS min_x, least(n1, n2) AS min_y, greatest(e1, e2) AS max_x, greatest(n1, n2) AS max_y
FROM relations LEFT JOIN (
    SELECT row_no, {sql.easting("x1")} AS e1, {sql.northing("y1")} AS n1,
        {sql.easting("x2")} AS e2, {sql.northing("y2")} AS n2
    FROM {sql.LINES} WHERE abs(y1) < 90 AND abs(y2) < 90 AND abs(x1) <= 180 AND abs(x2) <= 180) USING (row_no)
"""


def to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each relation to a GeoJSON Feature with an id, bounding box and typed properties."""
    lines = with_line_geometry(
        with_feature_ids(read_table(spark, data_dir, "relations"), "row_no")
    )
    feature_json = feature(
        F.col("geometry"),
        F.struct(*RELATION_HEADERS),
        bbox=True,
        id=F.col("feature_id"),
    )
    return lines.select(
        "row_no",
        "feature_id",
        *geometry.bounds(F.col("geometry")),
        feature_json.alias("feature"),
    )
