"""Queries that build, order and style the relation map's layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.analysis.maps import with_fixed_style
from siteatlas.analysis.network import get_listed_relations
from siteatlas.analysis.terms import parse_numeric_columns
from siteatlas.functions import style
from siteatlas.jobs.relation_map import export_relation_map, export_source_points
from siteatlas.operators import ranking, styling
from siteatlas.operators.joins import lookup
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.scratch import materialize, output_location


def _read_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relations").withColumns(
        parse_numeric_columns("strength")
    )


def relation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export relations as lines, coloured by type and weighted by strength, with one layer per type."""
    relations = read_table(spark, data_dir, "relations")
    output = output_location(spark, "relation_lines")
    lines = export_relation_map(relations, output, with_sources=False).lines
    endpoint_cols = ("geometry.x1", "geometry.y1", "geometry.x2", "geometry.y2")
    return lines.selectExpr(
        "row_no",
        "feature_id",
        "rel_type AS layer",
        "layer_order",
        "color",
        "weight",
        *endpoint_cols,
    )


RELATION_LINES_SQL = f"""
SELECT row_no, {sql.FEATURE_ID} AS feature_id, rel_type AS layer, layer_order, color, {sql.scaled_weight("s")} AS weight,
    if(has_line, x1, NULL) AS x1, if(has_line, y1, NULL) AS y1,
    if(has_line, x2, NULL) AS x2, if(has_line, y2, NULL) AS y2
FROM {sql.LINES} LEFT JOIN {sql.LEGEND} USING (rel_type)
"""


def source_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a layer with one point at the source of each relation."""
    points = export_source_points(
        read_table(spark, data_dir, "relations"),
        output_location(spark, "source_points"),
    )
    geometry_cols = ("geometry.x1 AS x", "geometry.y1 AS y", "geometry.srid")
    return points.selectExpr(
        "row_no", "feature_id", "layer", "source_id", "source_type", *geometry_cols
    )


SOURCE_POINTS_SQL = f"""
SELECT row_no, {sql.FEATURE_ID} AS feature_id, 'loc' AS layer, source_id, source_type, x, y, srid FROM relations
LEFT JOIN (SELECT row_no, x1 AS x, y1 AS y, 4326 AS srid FROM {sql.LINES} WHERE x1 + y1 IS NOT NULL) USING (row_no)
"""


def write_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full relation map and return its layer manifest with feature counts, bounds and centres."""
    exported = export_relation_map(
        read_table(spark, data_dir, "relations"), output_location(spark, "write_layers")
    )
    return exported.manifest.drop("crs", "popup_fields", "view_centre", "zoom")


WRITE_LAYERS_SQL = f"""
WITH layers AS (
    SELECT layer_order, rel_type AS layer, 'LineString' AS geometry_type FROM {sql.LEGEND}
    UNION ALL SELECT count(DISTINCT rel_type), 'loc', 'Point' FROM relations),
shapes AS (
    SELECT rel_type AS layer, 'LineString' AS geometry_type, has_line AS ok, x1, y1, x2, y2 FROM {sql.LINES}
    UNION ALL SELECT 'loc', 'Point', x1 + y1 IS NOT NULL, x1, y1, x1, y1 FROM {sql.LINES})
SELECT layer_order, layer, geometry_type, count(ok) AS features, count(*) FILTER (ok) AS drawn,
    min(least(x1, x2)) FILTER (ok) AS min_x, min(least(y1, y2)) FILTER (ok) AS min_y,
    max(greatest(x1, x2)) FILTER (ok) AS max_x, max(greatest(y1, y2)) FILTER (ok) AS max_y,
    avg((y1 + y2) / 2) FILTER (ok) AS centre_lat, avg((x1 + x2) / 2) FILTER (ok) AS centre_lon
FROM layers LEFT JOIN shapes USING (layer, geometry_type) GROUP BY ALL
"""


def listed_relation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose source is in the id list, with the mean value1 at both endpoints and one layer per type."""
    listed_relations = materialize(
        get_listed_relations(
            *read_tables(spark, data_dir, "id_list", "measurements", "relations")
        )
    )
    lines = export_relation_map(
        listed_relations,
        output_location(spark, "listed_relation_lines"),
        with_sources=False,
    ).lines
    return lines.select(
        "row_no",
        "source_id",
        "target_id",
        "rel_type",
        "target_listed",
        "source_value1",
        "target_value1",
        "weight",
    )


LISTED_RELATION_LINES_SQL = f"""
SELECT row_no, source_id, target_id, rel_type, coalesce(target_id IN {sql.LISTED_IDS}, false) AS target_listed,
    a.value1 AS source_value1, b.value1 AS target_value1, {sql.scaled_weight("s")} AS weight
FROM {sql.LINES} LEFT JOIN {sql.MEANS} a ON a.site_id = source_id LEFT JOIN {sql.MEANS} b ON b.site_id = target_id
WHERE source_id IN {sql.LISTED_IDS}
"""


def feature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each relation a feature id: its zero-based row index as a string."""
    return ranking.with_feature_ids(
        read_table(spark, data_dir, "relations").select("row_no", "rel_type"), "row_no"
    )


FEATURE_IDS_SQL = (
    f"SELECT row_no, rel_type, {sql.FEATURE_ID} AS feature_id FROM relations"
)


def categories_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct relation types, numbered by first appearance."""
    return ranking.categories_in_order(
        read_table(spark, data_dir, "relations"), "rel_type", "row_no", "layer_order"
    )


CATEGORIES_IN_ORDER_SQL = f"SELECT rel_type, layer_order FROM {sql.LEGEND}"


def assign_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign palette colours to the relation types in order of first appearance."""
    return styling.assign_palette(
        read_table(spark, data_dir, "relations"), "rel_type", "row_no"
    )


ASSIGN_PALETTE_SQL = f"SELECT * FROM {sql.LEGEND}"


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum strength."""
    return styling.column_range(_read_strengths(spark, data_dir), "strength")


COLUMN_RANGE_SQL = f"SELECT min(s) AS min_value, max(s) AS max_value FROM {sql.LINES}"


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each relation's strength to a line weight from 1 to 11."""
    return styling.scale_min_max(
        _read_strengths(spark, data_dir).select("row_no", "strength"), "strength"
    )


SCALE_MIN_MAX_SQL = (
    f"SELECT row_no, s AS strength, {sql.scaled_weight('s')} AS weight FROM {sql.LINES}"
)


def feature_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation's style fields: its type's colour and its scaled weight."""
    relations = _read_strengths(spark, data_dir)
    legend = styling.assign_palette(relations, "rel_type", "row_no")
    styled = lookup(styling.scale_min_max(relations, "strength"), legend, "rel_type")
    return styled.withColumn(
        "style", style.feature_style(F.col("color"), F.col("weight"))
    ).select("row_no", "style.*")


FEATURE_STYLE_SQL = f"""
SELECT row_no, color, {sql.scaled_weight("s")} AS weight FROM {sql.LINES} LEFT JOIN {sql.LEGEND} USING (rel_type)
"""


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style each relation using a fixed colour mapping and a fixed weight scale."""
    return with_fixed_style(read_table(spark, data_dir, "relations")).select(
        "row_no", "rel_type", "color", "weight"
    )


MAP_VALUES_SQL = f"""
SELECT row_no, rel_type, CASE rel_type WHEN 'A->A' THEN 'blue' WHEN 'A->B' THEN 'green' END AS color, s / 10 AS weight
FROM {sql.LINES}
"""
