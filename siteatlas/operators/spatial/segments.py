"""Operators on planar line segments, stored as DataFrames with `x1`, `y1`, `x2` and `y2` columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import quoted
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import hot_keys, lookup
from siteatlas.storage.scratch import materialize

ENDS = ("x1", "y1", "x2", "y2")


class BoundingBox(NamedTuple):
    min_x: float
    min_y: float
    max_x: float
    max_y: float


def clip_to_box(segments: DataFrame, box: BoundingBox) -> DataFrame:
    """Clip segments to a bounding box, edges included, and drop those outside it (Liang and Barsky, 1984)."""
    bounds = {"x": (box.min_x, box.max_x), "y": (box.min_y, box.max_y)}
    entries, exits = [F.lit(0.0)], [F.lit(1.0)]
    for axis, (low, high) in bounds.items():
        start, end = F.col(f"{axis}1"), F.col(f"{axis}2")
        segments = segments.filter(
            (F.greatest(start, end) >= low) & (F.least(start, end) <= high)
        )
        # Both crossings are null for a segment parallel to these edges, and `greatest` and `least` skip nulls.
        crossings = [F.try_divide(bound - start, end - start) for bound in (low, high)]
        entries.append(F.least(*crossings))
        exits.append(F.greatest(*crossings))
    intersecting = with_columns_no_pushdown(
        segments, _t1=F.greatest(*entries), _t2=F.least(*exits)
    ).filter("_t1 <= _t2")

    def interpolate(axis: str, fraction: Column) -> Column:
        start, end, (low, high) = F.col(f"{axis}1"), F.col(f"{axis}2"), bounds[axis]
        clamped = F.greatest(
            F.lit(low), F.least(F.lit(high), start + fraction * (end - start))
        )
        return F.when(fraction == 1, end).otherwise(clamped)

    clipped = {
        f"{axis}{endpoint}": interpolate(axis, F.col(f"_t{endpoint}"))
        for endpoint in "12"
        for axis in "xy"
    }
    return intersecting.withColumns(clipped).drop("_t1", "_t2")


def explode_crossed_cells(segments: DataFrame, n_columns: int) -> DataFrame:
    """Explode each segment into one row per intersected unit cell, replacing its endpoints with `tile_x` and `tile_y`.

    Cells include their lower bounds and exclude their upper bounds, except that the last column includes both.
    The cost is proportional to the number of cells crossed, not to the bounding box area.
    """
    passthrough_cols = [quoted(name) for name in segments.columns if name not in ENDS]
    oriented = segments.selectExpr(
        *passthrough_cols,
        "least(x1, x2) AS west",
        "greatest(x1, x2) AS east",
        "IF(x1 <= x2, y1, y2) AS west_y",
        "IF(x1 <= x2, y2, y1) AS east_y",
        f"least(floor(least(x1, x2)), {n_columns - 1}) AS first_x",
        f"least(floor(greatest(x1, x2)), {n_columns - 1}) AS last_x",
    )

    def interpolate_y(x: str) -> str:
        return f"west_y + ({x} - west) * (east_y - west_y) / (east - west)"

    column_spans = oriented.selectExpr(
        "*", "explode(sequence(first_x, last_x)) AS x"
    ).selectExpr(
        *passthrough_cols,
        "x",
        "x = last_x AS is_last",
        f"IF(x = first_x, west_y, {interpolate_y('x')}) AS entry_y",
        f"IF(x = last_x, east_y, {interpolate_y('x + 1')}) AS exit_y",
    )
    # The point where a segment exits a grid column belongs to the next column.
    exit_row = "IF(NOT is_last AND exit_y > entry_y, ceil(exit_y) - 1, floor(exit_y))"
    tile_y_expr = f"explode(sequence(int(floor(entry_y)), int({exit_row}))) AS tile_y"
    return column_spans.selectExpr(*passthrough_cols, "int(x) AS tile_x", tile_y_expr)


def bundle_segments(
    segments: DataFrame, key: str, cell_scale: float = 1.0, trunk_fraction: float = 0.6
) -> DataFrame:
    """Bundle similar segments along a shared trunk (edge bundling), without pairwise comparisons.

    Segments are similar if they have about the same length and their endpoints fall in the same two grid cells,
    in either direction. The cell size is 0.5 to 1 times that length, multiplied by `cell_scale`. The trunk is the
    middle `trunk_fraction` of the bundle's mean segment. Each path runs from its start to `join_x, join_y`, along
    the trunk to `leave_x, leave_y`, and on to its end; a single-segment bundle stays straight. `bundle_id` is the
    bundle's smallest `key`.
    """
    oriented = materialize(_with_bundle_key(segments, key, cell_scale))
    mean_endpoints = (
        F.expr(
            f"avg(IF(_forward, {axis}{endpoint}, {axis}{opposite})) AS _{axis}{endpoint}"
        )
        for endpoint, opposite in ("12", "21")
        for axis in "xy"
    )
    trunks = oriented.groupBy("_bundle").agg(
        F.min(quoted(key)).alias("bundle_id"),
        F.count("*").alias("bundle_size"),
        *mean_endpoints,
    )
    waypoints = (
        f"(_{axis}1 + _{axis}2) / 2 {sign} IF(_forward, 1, -1) * (_{axis}2 - _{axis}1) * {trunk_fraction / 2}D AS {name}_{axis}"
        for name, sign in (("join", "-"), ("leave", "+"))
        for axis in "xy"
    )
    bundled = lookup(oriented, trunks, "_bundle", hot=hot_keys(oriented, "_bundle"))
    return bundled.selectExpr(
        *map(quoted, segments.columns), "bundle_id", "bundle_size", *waypoints
    )


def _with_bundle_key(segments: DataFrame, key: str, cell_scale: float) -> DataFrame:
    """Add the `_bundle` grouping key (cell size and unordered endpoint cells) and the `_forward` direction flag."""
    cell_size = f"pow(2, floor(log2(hypot(x2 - x1, y2 - y1)))) * {cell_scale}D"
    cells = (
        f"struct(floor(x{endpoint} / _side) AS x, floor(y{endpoint} / _side) AS y) AS _cell{endpoint}"
        for endpoint in "12"
    )
    indexed = segments.selectExpr("*", f"{cell_size} AS _side").selectExpr("*", *cells)
    # A zero-length segment has a null cell size, so it is grouped by its own key.
    fallback_key = f"IF(_side IS NULL, {quoted(key)}, NULL)"
    return indexed.selectExpr(
        *map(quoted, segments.columns),
        "_cell1 <= _cell2 AS _forward",
        f"struct(_side, least(_cell1, _cell2), greatest(_cell1, _cell2), {fallback_key}) AS _bundle",
    )
