"""Geographic coordinate functions. Coordinate arguments are the names of double columns, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteatlas.functions.names import quoted

EARTH_RADIUS_M = 6_371_000
MAX_MAP_LATITUDE = 85


def is_valid_position(lat: str, lon: str) -> Column:
    """Check that a position is within web map bounds and isn't `0, 0`, a common "unknown" placeholder. Never null."""
    lat, lon = quoted(lat), quoted(lon)
    in_range = f"abs({lat}) <= {MAX_MAP_LATITUDE} AND abs({lon}) <= 180"
    return F.expr(f"coalesce({in_range} AND NOT ({lat} = 0 AND {lon} = 0), false)")


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance between two positions in metres, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(quoted, (lat1, lon1, lat2, lon2))
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # For antipodal points, rounding can push the haversine just above 1, where asin returns NaN.
    return F.expr(f"2 * {EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def fractional_tile_x(lon: str, zoom: int) -> Column:
    """Convert a longitude to a fractional tile x coordinate, measured from the web map's western edge."""
    return F.expr(f"({quoted(lon)} + 180) / 360 * {2**zoom}")


def fractional_tile_y(lat: str, zoom: int) -> Column:
    """Convert a latitude to a fractional tile y coordinate, measured from the web map's northern edge."""
    return F.expr(f"(1 - asinh(tan(radians({quoted(lat)}))) / pi()) / 2 * {2**zoom}")


def tile_x(lon: str, zoom: int) -> Column:
    """Return the Web Mercator tile x index. Longitude 180 is clamped to the last tile."""
    return F.least(F.floor(fractional_tile_x(lon, zoom)), F.lit(2**zoom - 1)).cast(
        "int"
    )


def tile_y(lat: str, zoom: int) -> Column:
    """Return the Web Mercator tile y index."""
    return F.floor(fractional_tile_y(lat, zoom)).cast("int")
