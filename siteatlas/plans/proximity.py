"""Spatial proximity queries on sites."""

from pyspark.sql import DataFrame, SparkSession

from siteatlas.analysis import proximity
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables

_DISTANCE = sql.distance("a.lat", "a.lon", "b.lat", "b.lon")


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each listed site."""
    return proximity.find_nearest_sites(
        *read_tables(spark, data_dir, "id_list", "site_info")
    )


NEAREST_SITES_SQL = f"""
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY distance_m, neighbour_id))::INT AS neighbour_rank,
    neighbour_id, distance_m
FROM (SELECT a.site_id, b.site_id AS neighbour_id, {_DISTANCE} AS distance_m
    FROM {sql.LOCATED_SITES} a JOIN {sql.LISTED_IDS} USING (site_id) JOIN {sql.LOCATED_SITES} b ON a.site_id != b.site_id)
QUALIFY neighbour_rank <= 3
"""


def unrelated_close_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrelated site pairs within 1 km, as candidates for missing relations."""
    return proximity.find_unrelated_nearby_pairs(
        *read_tables(spark, data_dir, "site_info", "relations")
    )


UNRELATED_CLOSE_SITES_SQL = f"""
SELECT * FROM (
    SELECT a.site_id AS site_a, b.site_id AS site_b, {_DISTANCE} AS distance_m
    FROM {sql.LOCATED_SITES} a JOIN {sql.LOCATED_SITES} b ON a.site_id < b.site_id WHERE distance_m <= 1000)
ANTI JOIN (SELECT source_id AS site_a, target_id AS site_b FROM relations
    UNION SELECT target_id, source_id FROM relations) USING (site_a, site_b)
"""


def interpolate_missing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean value1 for unmeasured sites by inverse distance weighting of measured sites within 2 km."""
    return proximity.interpolate_means(
        *read_tables(spark, data_dir, "site_info", "measurements")
    )


INTERPOLATE_MISSING_MEANS_SQL = f"""
WITH sites AS (SELECT * FROM {sql.LOCATED_SITES} LEFT JOIN {sql.MEANS} USING (site_id)),
near AS (
    SELECT a.site_id, b.value1 AS v, 1 / pow(greatest({_DISTANCE}, 1), 2) AS w FROM sites a, sites b
    WHERE a.value1 IS NULL AND b.value1 IS NOT NULL AND {_DISTANCE} <= 2000)
SELECT site_id, count(v) AS n_neighbours, sum(w * v) / sum(w) AS value1_estimate
FROM sites LEFT JOIN near USING (site_id) WHERE value1 IS NULL GROUP BY site_id
"""


def site_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites with DBSCAN, marking isolated sites as noise."""
    return proximity.cluster_sites_dbscan(read_table(spark, data_dir, "site_info"))
