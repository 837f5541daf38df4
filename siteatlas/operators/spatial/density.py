"""Exact density-based clustering (DBSCAN) without enumerating all neighbour pairs.

Grid cells are small enough that any two points in a cell are within the radius, as in Gan and Tao, "DBSCAN
Revisited" (2015). All points in a dense cell are therefore core points of the same cluster and need no pairwise
comparison. Neighbours are counted only for the few points in each sparse cell, and clusters are linked by cell.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.globe import EARTH_RADIUS_M, distance_m
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.graph.components import connected_components
from siteatlas.operators.joins import join_in_blocks, lookup
from siteatlas.operators.spatial.grid import (
    point_cell_id,
    explode_nearby_cells,
    grid_column_count,
)
from siteatlas.storage.scratch import materialize

_LOCATION_COLUMNS = ["lat", "lon"]
_EDGE_COLUMNS = ["src", "dst"]


def density_clusters(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Return each point's unique `id` with its `role` (`core`, `border` or `noise`) and `cluster_id`.

    A core point has at least `min_neighbours` other points within the radius. Clusters are the connected components
    of neighbouring core points, identified by their smallest core id. A border point takes the smallest
    `cluster_id` among the core points within the radius.
    """
    n_columns = grid_column_count(radius_m / math.sqrt(2) * 0.999)
    points = materialize(points.withColumn("home", point_cell_id(n_columns)))
    locations = points.groupBy("home", *_LOCATION_COLUMNS).agg(
        F.count("*").alias("n_points"), F.min("id").alias("first_id")
    )
    locations = materialize(
        _mark_core_points(
            materialize(locations), radius_m, n_columns, min_neighbours + 1
        )
    )

    cores = locations.filter("is_core")
    cells = materialize(_summarise_cells(cores))
    edges = materialize(_link_cells(cores, cells, radius_m, n_columns))
    cell_components = cells.join(
        connected_components(edges).toDF("cell", "component"), "cell"
    )
    cluster_ids = cell_components.groupBy("component").agg(
        F.min("first_id").alias("cluster_id")
    )
    clusters = materialize(
        lookup(cell_components, cluster_ids, "component").selectExpr(
            "cell AS home", "cluster_id"
        )
    )

    clustered_cores = lookup(cores, clusters, "home")
    core_neighbours = _join_neighbours(
        locations.filter("NOT is_core"),
        clustered_cores,
        "cluster_id",
        radius_m,
        n_columns,
    )
    borders = core_neighbours.groupBy(*_LOCATION_COLUMNS).agg(
        F.lit("border").alias("role"), F.min("cluster_id").alias("cluster_id")
    )
    roles = clustered_cores.selectExpr(
        *_LOCATION_COLUMNS, "'core' AS role", "cluster_id"
    ).unionByName(borders)
    return lookup(points, roles, _LOCATION_COLUMNS).selectExpr(
        "id", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _join_neighbours(
    sparse_locations: DataFrame,
    locations: DataFrame,
    value_col: str,
    radius_m: float,
    n_columns: int,
) -> DataFrame:
    """Join each sparse-cell location to `value_col` of every location within the radius. Probes per cell are few."""
    # Spark's size estimates ignore `explode`, so force a sort-merge join to avoid broadcasting the probes.
    probes = explode_nearby_cells(
        sparse_locations.select(*_LOCATION_COLUMNS), radius_m, n_columns
    ).hint("merge")
    candidates = locations.selectExpr(
        "home AS cell", "lat AS other_lat", "lon AS other_lon", value_col
    )
    pairs = lookup(candidates, probes, "cell", "inner")
    return pairs.filter(
        distance_m("lat", "lon", "other_lat", "other_lon") <= radius_m
    ).select(*_LOCATION_COLUMNS, value_col)


def _mark_core_points(
    locations: DataFrame, radius_m: float, n_columns: int, min_points: int
) -> DataFrame:
    is_core = (F.sum("n_points") >= min_points).alias("is_core")
    flagged = lookup(locations, locations.groupBy("home").agg(is_core), "home")
    sparse_locations = flagged.filter("NOT is_core").drop("is_core")
    sparse_flags = (
        _join_neighbours(sparse_locations, locations, "n_points", radius_m, n_columns)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(is_core)
    )
    return flagged.filter("is_core").unionByName(
        sparse_locations.join(sparse_flags, _LOCATION_COLUMNS)
    )


def _summarise_cells(cores: DataFrame) -> DataFrame:
    """Return each cell's smallest core id and the bounding box of its core points."""
    return cores.groupBy(F.col("home").alias("cell")).agg(
        F.min("first_id").alias("first_id"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
    )


def _link_cells(
    cores: DataFrame, cells: DataFrame, radius_m: float, n_columns: int
) -> DataFrame:
    """Return edges between cells that have a pair of core points within the radius, plus a self-loop per cell.

    Nearly every edge is confirmed by comparing the two points closest to the other cell's bounding box. Only the
    remaining cell pairs need a pairwise comparison, limited to points within the radius of the other cell's box.
    """
    probes = explode_nearby_cells(
        cores.select("home", *_LOCATION_COLUMNS), radius_m, n_columns
    ).filter("cell != home")
    candidates = materialize(
        with_columns_no_pushdown(
            lookup(probes, cells, "cell", "inner"), gap_m=_min_distance_to_box_m()
        )
        .filter(F.col("gap_m") <= radius_m)
        .selectExpr(
            "least(home, cell) AS src",
            "greatest(home, cell) AS dst",
            "home",
            "gap_m",
            *_LOCATION_COLUMNS,
        )
    )
    closest_exprs = (
        F.expr(
            f"min(struct(gap_m, lat, lon)) FILTER (WHERE home = {endpoint}) AS at_{endpoint}"
        )
        for endpoint in _EDGE_COLUMNS
    )
    closest_pairs = candidates.groupBy(*_EDGE_COLUMNS).agg(*closest_exprs)
    closest_pairs = closest_pairs.selectExpr(
        *_EDGE_COLUMNS, "at_src.*", "at_dst.lat AS lat_right", "at_dst.lon AS lon_right"
    )
    within_radius = distance_m("lat", "lon", "lat_right", "lon_right") <= radius_m
    checked_edges = materialize(
        closest_pairs.select(*_EDGE_COLUMNS, within_radius.alias("is_proven"))
    )

    unresolved = lookup(
        candidates, checked_edges.filter("NOT is_proven"), _EDGE_COLUMNS, "semi"
    )
    fallback_pairs = join_in_blocks(
        unresolved.filter("home = src"), unresolved.filter("home = dst"), _EDGE_COLUMNS
    )
    fallback_edges = (
        fallback_pairs.filter(within_radius).select(*_EDGE_COLUMNS).distinct()
    )
    return (
        checked_edges.filter("is_proven")
        .select(*_EDGE_COLUMNS)
        .union(fallback_edges)
        .union(cells.select("cell", "cell"))
    )


def _min_distance_to_box_m() -> Column:
    """Return a lower bound on the distance from a point to any position in the bounding box."""
    lat_gap = "greatest(south - lat, lat - north, 0)"
    lon_gap = "IF(lon BETWEEN west AND east, 0, least(pmod(west - lon, 360), pmod(lon - east, 360)))"
    min_cos_product = (
        "cos(radians(lat)) * cos(radians(greatest(abs(south), abs(north))))"
    )
    haversine = f"pow(sin(radians({lat_gap}) / 2), 2) + {min_cos_product} * pow(sin(radians({lon_gap}) / 2), 2)"
    return F.expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt({haversine}) * 0.999999D)")
