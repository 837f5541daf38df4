"""Exact k-nearest-neighbour search with no distance limit, for points with highly skewed density.

First, each point gets an upper bound on its search radius: the k-th smallest distance to the adjacent points
along a Z-order curve. That radius is then searched in a grid with cells of a similar size. Only points with
few close neighbours probe large cells, so any one dense cell receives few probes and the number of candidates
grows linearly with the number of points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.functions.globe import distance_m
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import join_in_blocks
from siteatlas.operators.ranking import with_sort_range
from siteatlas.operators.spatial.grid import (
    EQUATOR_M,
    point_cell_id,
    explode_nearby_cells,
)
from siteatlas.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# The finest grid has 4**15 columns, which makes its cells under 4 cm wide.
FINEST_LEVEL = 15
# (shift, mask) steps that move the low 32 bits of a number to the even bit positions.
_SPREAD_BITS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def nearest_neighbours(points: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Find the `k` nearest neighbours of each point whose unique `id` is in `wanted`, breaking ties by smallest id.

    Returns `id`, `neighbour_rank`, `neighbour_id` and `distance_m`. Self-matches are excluded.
    """
    points, n_points = materialize_with_count(_with_z_order(points))
    query_points = _with_search_radius(points, k, n_points).join(wanted, "id", "semi")
    # Each level divides the cell width by 4. Choose the level whose cells are 0.5 to 2 times the radius.
    level = F.least(
        F.floor(F.log(4.0, F.try_divide(F.lit(2 * EQUATOR_M), "radius_m"))),
        F.lit(FINEST_LEVEL),
    )
    query_points = query_points.withColumn("n_columns", F.pow(4, level).cast("bigint"))
    query_points, grid_sizes = materialize_measured(
        query_points, F.collect_set("n_columns")
    )

    # Among points with identical coordinates, only the k + 1 smallest ids can be in any point's k nearest.
    location_rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    candidates = (
        points.select(
            F.col("id").alias("neighbour_id"),
            "lat",
            "lon",
            location_rank.alias("place"),
        )
        .filter(F.col("place") <= k + 1)
        .select(
            "neighbour_id",
            "lat",
            "lon",
            F.explode(F.lit(sorted(grid_sizes)).cast("array<bigint>")).alias(
                "n_columns"
            ),
        )
        .withColumn("cell", point_cell_id("n_columns"))
    )
    # The join can be skewed: any number of query points may share a location, each matching every candidate in its cells.
    probes = materialize(explode_nearby_cells(query_points, "radius_m", "n_columns"))
    pairs = join_in_blocks(materialize(candidates), probes, ["n_columns", "cell"])
    pairs = with_columns_no_pushdown(
        pairs.filter("id != neighbour_id"),
        distance_m=distance_m("lat_right", "lon_right", "lat", "lon"),
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance_m", "neighbour_id")
    )
    return (
        pairs.filter("distance_m <= radius_m * 1.0000001D")
        .select("id", rank.alias("neighbour_rank"), "neighbour_id", "distance_m")
        .filter(F.col("neighbour_rank") <= k)
    )


def _with_z_order(points: DataFrame) -> DataFrame:
    n_columns = 4**FINEST_LEVEL
    encoded = points.selectExpr(
        "id",
        "lat",
        "lon",
        f"floor((lon + 180) / 360 * {n_columns}) AS x",
        f"floor((lat + 90) / 360 * {n_columns}) AS y",
    )
    for shift, mask in _SPREAD_BITS:
        encoded = encoded.withColumns(
            {
                axis: F.expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}L")
                for axis in "xy"
            }
        )
    return encoded.selectExpr("id", "lat", "lon", "x | shiftleft(y, 1) AS z_order")


def _with_search_radius(points: DataFrame, k: int, n_points: int) -> DataFrame:
    sort_cols = ["z_order", "id"]
    z_order_window = Window.partitionBy("stretch").orderBy(*sort_cols)
    offsets = [offset for offset in range(-k, k + 1) if offset]
    with_neighbours = with_sort_range(
        points, sort_cols, "stretch", n_points
    ).withColumns(
        {
            f"{axis}{offset:+}": F.lead(axis, offset).over(z_order_window)
            for offset in offsets
            for axis in ("lat", "lon")
        }
    )
    distances = F.array(
        *(
            distance_m("lat", "lon", f"lat{offset:+}", f"lon{offset:+}")
            for offset in offsets
        )
    )
    return with_neighbours.select(
        "id", "lat", "lon", _kth_smallest(distances, k, EQUATOR_M / 2).alias("radius_m")
    )


def _kth_smallest(values: Column, k: int, default: float) -> Column:
    return F.coalesce(
        F.get(F.sort_array(F.array_compact(values)), k - 1), F.lit(default)
    )
