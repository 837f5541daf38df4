"""Proximity analysis of sites. Only geolocated sites are included, and distances are haversine metres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.analysis.terms import (
    get_listed_ids,
    get_geolocated_sites,
    compute_site_means,
)
from siteatlas.operators.joins import lookup
from siteatlas.operators.spatial.density import density_clusters
from siteatlas.operators.spatial.grid import distance_self_join, distance_join
from siteatlas.operators.spatial.nearest import nearest_neighbours
from siteatlas.storage.scratch import materialize


def find_nearest_sites(ids: DataFrame, sites: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` nearest neighbours of each listed site, excluding itself, with no distance limit."""
    points = get_geolocated_sites(sites).withColumnRenamed("site_id", "id")
    return nearest_neighbours(
        points, get_listed_ids(ids).toDF("id"), k
    ).withColumnRenamed("id", "site_id")


def find_unrelated_nearby_pairs(
    sites: DataFrame, relations: DataFrame, radius_m: float = 1_000
) -> DataFrame:
    """Return the pairs of sites within `radius_m` of each other that have no relation in either direction."""
    points = materialize(get_geolocated_sites(sites).withColumnRenamed("site_id", "id"))
    nearby_pairs = distance_self_join(points, radius_m).toDF(
        "site_a", "site_b", "distance_m"
    )
    related_pairs = relations.filter("source_id != target_id").selectExpr(
        "least(source_id, target_id) AS site_a",
        "greatest(source_id, target_id) AS site_b",
    )
    return nearby_pairs.join(related_pairs.distinct(), ["site_a", "site_b"], "anti")


def interpolate_means(
    sites: DataFrame, readings: DataFrame, radius_m: float = 2_000
) -> DataFrame:
    """Estimate each unmeasured site's mean value1 from nearby measured sites by inverse square distance weighting.

    Co-located sites are merged on both sides before the join, so a shared location costs no more than a single site.
    """
    geolocated = materialize(
        get_geolocated_sites(sites).join(
            compute_site_means(readings, ["value1"]), "site_id", "left"
        )
    )
    unmeasured = geolocated.filter("value1 IS NULL")
    measured = (
        geolocated.filter("value1 IS NOT NULL")
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("n_sites"), F.sum("value1").alias("total"))
    )
    pairs = distance_join(
        unmeasured.select("lat", "lon").distinct(), measured, radius_m
    )
    estimates = (
        pairs.withColumn("weight", F.expr("1 / pow(greatest(distance_m, 1), 2)"))
        .groupBy("lat", "lon")
        .agg(
            F.sum("n_sites").alias("n_neighbours"),
            F.expr("sum(weight * total) / sum(weight * n_sites) AS value1_estimate"),
        )
    )
    interpolated = lookup(unmeasured, estimates, ["lat", "lon"]).fillna(
        0, ["n_neighbours"]
    )
    return interpolated.select("site_id", "n_neighbours", "value1_estimate")


def cluster_sites_dbscan(
    sites: DataFrame, radius_m: float = 500, min_neighbours: int = 3
) -> DataFrame:
    """Cluster sites with DBSCAN, returning each site's role (`core`, `border` or `noise`) and cluster id."""
    points = get_geolocated_sites(sites).withColumnRenamed("site_id", "id")
    return density_clusters(points, radius_m, min_neighbours).toDF(
        "site_id", "site_role", "cluster_id"
    )
