"""Column expressions for serialising rows to GeoJSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from siteatlas.functions.geometry import POINT, bounds
from siteatlas.functions.names import column


def json_object(*members: Column) -> Column:
    """Serialise named columns to a JSON object, preserving field order and nulls."""
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def properties_struct(schema: StructType, names: Sequence[str]) -> Column:
    """Build a struct of the named columns. NaN and infinity become null because JSON can't represent them."""

    def to_json_safe(name: str) -> Column:
        value = column(name)
        if isinstance(schema[name].dataType, (DoubleType, FloatType)):
            return F.when(F.abs(value) < float("inf"), value).alias(name)
        return value

    return F.struct(*map(to_json_safe, names))


def feature(
    geometry: Column, members: Column, *, bbox: bool = False, **extra_members: Column
) -> Column:
    """Serialise a GeoJSON Feature with `members`, a struct or a map, as its properties.

    `extra_members`, such as `id` and `style`, are written at the top level. A null geometry is written as null
    and has no bounding box.
    """
    start, end = (
        _json_array(geometry[f"x{index}"], geometry[f"y{index}"]) for index in "12"
    )
    coordinates = F.when(geometry["type"] == POINT, start).otherwise(
        _json_array(start, end)
    )
    geometry_json = F.concat(
        F.lit('{"type":"'),
        geometry["type"],
        F.lit('","coordinates":'),
        coordinates,
        F.lit("}"),
    )
    parts = [
        F.lit('{"type":"Feature"'),
        F.concat(F.lit('"geometry":'), F.coalesce(geometry_json, F.lit("null"))),
    ]
    if bbox:
        parts.append(
            F.when(
                geometry.isNotNull(),
                F.concat(F.lit('"bbox":'), _json_array(*bounds(geometry))),
            )
        )
    # A single `to_json` can't vary the coordinate nesting by geometry type, so it only writes the other members.
    members_json = json_object(
        *(value.alias(name) for name, value in extra_members.items()),
        members.alias("properties"),
    )
    return F.concat_ws(
        ",", *parts, F.substr(members_json.cast("binary"), F.lit(2)).cast("string")
    )


def _json_array(*items: Column) -> Column:
    return F.concat(F.lit("["), F.concat_ws(",", *items), F.lit("]"))
