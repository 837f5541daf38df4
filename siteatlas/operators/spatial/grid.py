"""A spatial grid of square cells in degrees, used to express distance joins as equi-joins.

A grid is defined by `n_columns`, its number of cells around the globe, so it wraps exactly at the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.globe import EARTH_RADIUS_M, distance_m
from siteatlas.functions.names import quoted
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import join_in_blocks

EQUATOR_M = 2 * math.pi * EARTH_RADIUS_M


def grid_column_count(cell_size_m: float) -> int:
    """Return the column count of the coarsest grid whose cells are at most `cell_size_m` wide and high."""
    return math.ceil(EQUATOR_M / cell_size_m)


def point_cell_id(n_columns: int | str) -> Column:
    """Return the id of the cell containing the point. `n_columns` is a constant or a column name."""
    return F.expr(
        _cell_id_sql(
            _grid_column_sql("lon", n_columns),
            _grid_row_sql("lat", n_columns),
            n_columns,
        )
    )


def explode_nearby_cells(
    points: DataFrame, radius_m: float | str, n_columns: int | str
) -> DataFrame:
    """Explode each point into one row per `cell` that may be within `radius_m`, a constant or a column name."""
    # The margin prevents floating-point error from dropping a neighbour at exactly the radius.
    angle = f"(double({radius_m}) / {EARTH_RADIUS_M} * 1.000001D + 1e-13)"
    covers_pole = f"{angle} + radians(abs(lat)) >= pi() / 2"
    with_deltas = points.selectExpr(
        "*",
        f"degrees({angle}) AS _dy",
        f"IF({covers_pole}, 180, degrees(asin(least(1, sin({angle}) / cos(radians(lat)))))) AS _dx",
    )
    west = _grid_column_sql("lon - _dx", n_columns)
    east = _grid_column_sql("lon + _dx", n_columns)
    south = _grid_row_sql("greatest(lat - _dy, -90)", n_columns)
    north = _grid_row_sql("least(lat + _dy, 90)", n_columns)
    return (
        with_deltas.selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + {n_columns} - 1))) AS _x",
        )
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _y")
        .selectExpr(
            *map(quoted, points.columns),
            f"{_cell_id_sql('_x', '_y', n_columns)} AS cell",
        )
    )


def distance_join(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Join each point in `left` to every point in `right` within `radius_m`, adding `distance_m`.

    The right-side coordinates are returned as `lat_right` and `lon_right`. Both inputs are read twice.
    """
    n_columns = grid_column_count(radius_m)
    probes = explode_nearby_cells(left, radius_m, n_columns)
    return _filter_by_distance(
        join_in_blocks(
            probes, right.withColumn("cell", point_cell_id(n_columns)), "cell"
        ).drop("cell"),
        radius_m,
    )


def distance_self_join(points: DataFrame, radius_m: float) -> DataFrame:
    """Return each pair of points within `radius_m` once, as `id` (the smaller id), `id_right` and `distance_m`.

    Ids must be unique. Each point probes only its own cell and cells with higher ids, since pairs with lower
    cells are found from the other side.
    """
    n_columns = grid_column_count(radius_m)
    indexed = points.select("id", "lat", "lon", point_cell_id(n_columns).alias("cell"))
    probes = explode_nearby_cells(
        indexed.withColumnRenamed("cell", "home"), radius_m, n_columns
    ).filter("cell >= home")
    pairs = _filter_by_distance(
        join_in_blocks(probes, indexed, "cell").filter("cell > home OR id < id_right"),
        radius_m,
    )
    return pairs.selectExpr(
        "least(id, id_right) AS id", "greatest(id, id_right) AS id_right", "distance_m"
    )


def _filter_by_distance(candidates: DataFrame, radius_m: float) -> DataFrame:
    with_distance = with_columns_no_pushdown(
        candidates, distance_m=distance_m("lat", "lon", "lat_right", "lon_right")
    )
    return with_distance.filter(F.col("distance_m") <= radius_m)


def _grid_column_sql(lon: str, n_columns: int | str) -> str:
    return f"floor(({lon} + 180) / 360 * {n_columns})"


def _grid_row_sql(lat: str, n_columns: int | str) -> str:
    return f"floor(({lat} + 90) / 360 * {n_columns})"


def _cell_id_sql(x: str, y: str, n_columns: int | str) -> str:
    return f"{y} * {n_columns} + pmod({x}, {n_columns})"
