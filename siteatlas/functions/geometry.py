"""Points and line segments represented as `STRUCT<type, x1, y1, x2, y2, srid>` columns.

x is the longitude. A point has two identical endpoints, so centroids and bounds don't need to branch on the type.
The SRID is a struct field rather than column metadata, because metadata is lost in `when` and in unions.
A geometry with a missing coordinate is null, and the null propagates to all derived values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "Point"
LINE = "LineString"

# EPSG codes. JGD2011 is treated as WGS 84 because the difference is negligible at map scale.
WGS84 = 4326
JGD2011 = 6668
WEB_MERCATOR = 3857
SUPPORTED_SRIDS = (WGS84, JGD2011, WEB_MERCATOR)

MERCATOR_RADIUS_M = 6_378_137.0


def validate_srid(srid: int) -> int:
    """Return `srid` if it is supported; otherwise raise `ValueError`."""
    if srid not in SUPPORTED_SRIDS:
        raise ValueError(f"EPSG:{srid} is not supported; use one of {SUPPORTED_SRIDS}")
    return srid


def crs_name(srid: int) -> str:
    """Return the OGC URN that identifies the CRS in GeoJSON."""
    return f"urn:ogc:def:crs:EPSG::{validate_srid(srid)}"


def _make_geometry(
    geometry_type: Column, x1: Column, y1: Column, x2: Column, y2: Column, srid: int
) -> Column:
    coords = (x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))
    return F.struct(
        geometry_type.alias("type"), *coords, F.lit(validate_srid(srid)).alias("srid")
    )


def point(x: Column, y: Column, srid: int = WGS84) -> Column:
    """Build a point from two doubles."""
    return F.when(
        x.isNotNull() & y.isNotNull(), _make_geometry(F.lit(POINT), x, y, x, y, srid)
    )


def line(x1: Column, y1: Column, x2: Column, y2: Column, srid: int = WGS84) -> Column:
    """Build a directed line from four doubles. Zero-length lines are allowed."""
    has_all_coords = x1.isNotNull() & y1.isNotNull() & x2.isNotNull() & y2.isNotNull()
    return F.when(has_all_coords, _make_geometry(F.lit(LINE), x1, y1, x2, y2, srid))


def set_crs(geometry: Column, srid: int) -> Column:
    """Set a geometry's SRID without reprojecting its coordinates."""
    return geometry.withField("srid", F.lit(validate_srid(srid)))


def to_web_mercator(geometry: Column) -> Column:
    """Reproject degrees to EPSG:3857 metres.

    Geometries already in EPSG:3857 are unchanged. Those at a pole or with out-of-range coordinates become null.
    An unsupported SRID fails the job.
    """
    x1, y1, x2, y2, srid = (
        geometry[field] for field in ("x1", "y1", "x2", "y2", "srid")
    )
    in_range = (F.greatest(F.abs(y1), F.abs(y2)) < 90) & (
        F.greatest(F.abs(x1), F.abs(x2)) <= 180
    )
    coords = (_easting(x1), _northing(y1), _easting(x2), _northing(y2))
    return (
        F.when(srid == WEB_MERCATOR, geometry)
        .when(
            srid.isin(WGS84, JGD2011),
            F.when(in_range, _make_geometry(geometry["type"], *coords, WEB_MERCATOR)),
        )
        .when(
            srid.isNotNull(),
            F.raise_error(F.format_string("EPSG:%d is not supported", srid)),
        )
    )


def _easting(lon: Column) -> Column:
    return MERCATOR_RADIUS_M * F.radians(lon)


def _northing(lat: Column) -> Column:
    return MERCATOR_RADIUS_M * F.ln(F.tan(math.pi / 4 + F.radians(lat) / 2))


def centroid(geometry: Column) -> list[Column]:
    """Return the planar centroid as `x` and `y` columns, in the geometry's own CRS."""
    return [
        (geometry[f"{axis}1"] / 2 + geometry[f"{axis}2"] / 2).alias(axis)
        for axis in "xy"
    ]


def bounds(geometry: Column) -> list[Column]:
    """Return the bounding box as four columns: `min_x`, `min_y`, `max_x` and `max_y`."""
    coords = {axis: (geometry[f"{axis}1"], geometry[f"{axis}2"]) for axis in "xy"}
    bound_fns = {"min": F.least, "max": F.greatest}
    return [
        fn(*coords[axis]).alias(f"{bound}_{axis}")
        for bound, fn in bound_fns.items()
        for axis in coords
    ]
