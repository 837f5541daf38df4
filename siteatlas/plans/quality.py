"""Data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from siteatlas.analysis import quality
from siteatlas.jobs.cleaning import validate_relations
from siteatlas.plans import sql_terms as sql
from siteatlas.schema import RELATION_HEADERS, TABLE_COLUMNS
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.scratch import output_location

_ORDERED_TABLES = ("id_list", "site_info", "snapshot_rows", "relations")
_TEXT_TABLES = (*_ORDERED_TABLES, "measurements")
_TEXT_COLUMNS = {
    table: [name for name in TABLE_COLUMNS[table] if name != "row_no"]
    for table in _TEXT_TABLES
}


def preview_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each ordered input table."""
    return quality.preview_tables(
        dict(zip(_ORDERED_TABLES, read_tables(spark, data_dir, *_ORDERED_TABLES)))
    )


PREVIEW_INPUTS_SQL = " UNION ALL ".join(
    f"""(SELECT '{table}' AS table_name, (row_number() OVER (ORDER BY row_no))::INT AS row_rank, row_no,
        array_to_string([coalesce(cell, 'null') FOR cell IN [{", ".join(_TEXT_COLUMNS[table])}]], '|') AS cells
    FROM {table} ORDER BY row_no LIMIT 5)"""
    for table in _ORDERED_TABLES
)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the inputs to identify likely cast and join failures."""
    return quality.profile_tables(
        dict(zip(_TEXT_TABLES, read_tables(spark, data_dir, *_TEXT_TABLES)))
    )


INPUT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
        count(*) FILTER (v = '') AS n_empty, count(x) AS n_numbers, min(x) AS min_number, max(x) AS max_number,
        count(DISTINCT v) AS n_distinct, max(length(v))::INT AS max_length
    FROM (SELECT {name} AS v, {sql.number(name)} AS x FROM {table})"""
    for table, names in _TEXT_COLUMNS.items()
    for name in names
)


def id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile IDs across the ID list, locations, measurements and relations to explain missing report data."""
    return quality.reconcile_ids(
        *read_tables(
            spark, data_dir, "id_list", "site_info", "measurements", "relations"
        )
    )


ID_RECONCILIATION_SQL = """
SELECT site_id, count(*) FILTER (place = 1) AS list_rows, count(*) FILTER (place = 2) AS info_rows,
    count(*) FILTER (place = 3) AS measurement_rows, count(*) FILTER (place = 4) AS source_rows,
    count(*) FILTER (place = 5) AS target_rows,
    CASE WHEN list_rows = 0 THEN 'unlisted' WHEN info_rows + measurement_rows = 0 THEN 'unknown'
        WHEN info_rows = 0 THEN 'no_location' WHEN measurement_rows = 0 THEN 'no_measurements'
        ELSE 'complete' END AS status
FROM (SELECT site_id, 1 AS place FROM id_list UNION ALL SELECT site_id, 2 FROM site_info
    UNION ALL SELECT site_id, 3 FROM measurements
    UNION ALL SELECT source_id, 4 FROM relations UNION ALL SELECT target_id, 5 FROM relations)
WHERE site_id IS NOT NULL GROUP BY site_id
"""


def unmatched_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For listed IDs without a location, suggest known IDs that differ only by typos or spreadsheet formatting."""
    return quality.suggest_ids(*read_tables(spark, data_dir, "id_list", "site_info"))


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting location rows, which deduplication would otherwise hide."""
    return quality.find_location_conflicts(read_table(spark, data_dir, "site_info"))


LOCATION_CONFLICTS_SQL = f"""
SELECT site_id, count(*) AS n_rows, count(DISTINCT (s.lat, s.lon)) AS n_variants, min(s.row_no) AS kept_row_no,
    count(*) FILTER ({sql.is_valid_position("y", "x")}) AS n_valid,
    max({sql.distance("p.lat", "p.lon", "y", "x")}) FILTER ({sql.is_valid_position("y", "x")} AND p.lat IS NOT NULL) AS max_shift_m
FROM {sql.SITES} s LEFT JOIN {sql.LOCATED_SITES} p USING (site_id)
WHERE site_id IS NOT NULL GROUP BY site_id HAVING n_variants > 1
"""


def unplaced_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose first location cannot be mapped, with the reason and any fallback coordinates."""
    return quality.unplaced_sites(read_table(spark, data_dir, "site_info"))


UNPLACED_SITES_SQL = f"""
WITH usable AS (
    SELECT * FROM {sql.SITES} WHERE {sql.is_valid_position("y", "x")}
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY row_no) = 1)
SELECT site_id, f.row_no, f.lat, f.lon,
    CASE WHEN f.lat IS NULL OR f.lon IS NULL THEN 'missing' WHEN NOT f.has_point THEN 'malformed'
        WHEN f.x = 0 AND f.y = 0 THEN 'zero' WHEN {sql.is_valid_position("f.x", "f.y")} THEN 'swapped'
        ELSE 'out_of_range' END AS problem,
    if(problem = 'swapped', f.lon, u.lat) AS usable_lat, if(problem = 'swapped', f.lat, u.lon) AS usable_lon
FROM {sql.DEDUPED_SITES} f ANTI JOIN {sql.LOCATED_SITES} USING (site_id) LEFT JOIN usable u USING (site_id)
"""


def relation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split relations into valid and quarantined rows, and return one row per rule violation."""
    inputs = read_tables(spark, data_dir, "relations", "site_info")
    _, quarantine = validate_relations(
        *inputs, output_location(spark, "relation_validation")
    )
    return quarantine.selectExpr("row_no", "explode(rules) AS rule_name")


RELATION_VALIDATION_SQL = f"""
WITH lines AS {sql.LINES},
ends AS (
    SELECT row_no, source_id AS site_id, x1 AS x, y1 AS y FROM lines
    UNION ALL SELECT row_no, target_id, x2, y2 FROM lines)
SELECT row_no, 'missing_id' AS rule_name FROM ends WHERE site_id IS NULL
UNION SELECT row_no, 'unknown_site' FROM ends ANTI JOIN site_info USING (site_id) WHERE site_id IS NOT NULL
UNION SELECT row_no, 'bad_position' FROM lines WHERE NOT drawable
UNION SELECT row_no, 'position_mismatch' FROM ends SEMI JOIN site_info USING (site_id)
    ANTI JOIN {sql.SITES} USING (site_id, x, y) WHERE {sql.is_valid_position("y", "x")}
UNION SELECT row_no, 'bad_type' FROM lines WHERE NOT coalesce(rel_type = source_type || '->' || target_type, false)
UNION SELECT row_no, 'bad_strength' FROM lines WHERE s IS NULL OR s < 0
UNION (SELECT row_no, 'repeated' FROM relations
    QUALIFY row_number() OVER (PARTITION BY {", ".join(RELATION_HEADERS)} ORDER BY row_no) > 1)
"""
