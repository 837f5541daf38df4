"""Basic single-table operations: projection, filtering, sorting, casting and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.jobs.cleaning import cast_readings
from siteatlas.jobs.exports import export_csv
from siteatlas.operators import casting
from siteatlas.operators.ranking import get_first_rows, with_row_index
from siteatlas.plans import sql_terms as sql
from siteatlas.schema import MEASURES
from siteatlas.sinks.csv import read_csv_bom
from siteatlas.sources.tables import read_table
from siteatlas.storage.scratch import output_location

# Name and value of the literal column that tags converted files.
TAG_HEADER = "テスト"
TAG_VALUE = "ああああ"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source columns of each relation, preserving duplicates."""
    return read_table(spark, data_dir, "relations").select(
        "source_id", "source_type", "source_lat", "source_lon"
    )


SELECT_COLUMNS_SQL = (
    "SELECT source_id, source_type, source_lat, source_lon FROM relations"
)


def with_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a literal column with a Japanese name and value to the readings."""
    return read_table(spark, data_dir, "measurements").withColumn(
        TAG_HEADER, F.lit(TAG_VALUE)
    )


WITH_LITERAL_SQL = f"""SELECT *, '{TAG_VALUE}' AS "{TAG_HEADER}" FROM measurements"""


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter relations to the first non-null type in row order, which is the map's first layer."""
    relations = read_table(spark, data_dir, "relations")
    first_type = relations.filter("rel_type IS NOT NULL").agg(
        F.min_by("rel_type", "row_no")
    )
    return relations.filter(F.col("rel_type") == first_type.scalar())


FILTER_CATEGORY_SQL = f"SELECT r.* FROM relations r JOIN {sql.LEGEND} USING (rel_type) WHERE layer_order = 0"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs in the ID list, including null if present."""
    return read_table(spark, data_dir, "id_list").select("site_id").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT site_id FROM id_list"


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `sort_rank` to the location rows, ordering lexicographically by ID (`10` before `2`), then by `row_no`."""
    ranked = with_row_index(
        read_table(spark, data_dir, "site_info"), ["site_id", "row_no"], "position"
    )
    return ranked.selectExpr(
        "position + 1 AS sort_rank", "row_no", "site_id", "lat", "lon"
    )


SORT_BY_KEY_SQL = "SELECT row_number() OVER (ORDER BY site_id NULLS FIRST, row_no) AS sort_rank, * FROM site_info"


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five relations."""
    return get_first_rows(read_table(spark, data_dir, "relations"), "row_no", 5)


HEAD_SQL = "SELECT * FROM relations ORDER BY row_no LIMIT 5"


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into typed and quarantine tables, and return their union with measures cast to numbers."""
    readings = read_table(spark, data_dir, "measurements")
    typed, quarantine = cast_readings(readings, output_location(spark, "cast_measures"))
    all_readings = casting.cast_measures(quarantine, MEASURES).unionByName(
        typed.withColumn("quarantined", F.lit(False)), allowMissingColumns=True
    )
    return all_readings.select(
        "obs_date", "site_id", *MEASURES, "bad_value1", "bad_value2", "quarantined"
    )


CAST_MEASURES_SQL = f"""
SELECT obs_date, site_id, v1 AS value1, v2 AS value2, bad_value1, bad_value2,
    coalesce(bad_value1, bad_value2) IS NOT NULL AS quarantined
FROM (SELECT *, CASE WHEN v1 IS NULL THEN value1 END AS bad_value1, CASE WHEN v2 IS NULL THEN value2 END AS bad_value2
    FROM {sql.READINGS})
"""


def write_csv_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ID list as CSV with a BOM for spreadsheet compatibility, then read it back."""
    ids = read_table(spark, data_dir, "id_list")
    return read_csv_bom(
        spark, export_csv(ids, output_location(spark, "write_csv_bom")), ids.schema
    )


WRITE_CSV_BOM_SQL = "SELECT row_no, site_id, memo FROM id_list"
