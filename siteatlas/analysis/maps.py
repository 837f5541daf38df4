"""Prepare relations and sites for map rendering: styling, tiling, clipping, sampling and edge bundling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.terms import (
    ENDPOINT_COLUMNS,
    filter_drawable_relations,
    parse_numeric_columns,
    get_geolocated_sites,
    compute_site_means,
)
from siteatlas.functions.constants import map_values
from siteatlas.functions.geometry import line, point
from siteatlas.functions.globe import (
    fractional_tile_x,
    fractional_tile_y,
    tile_x,
    tile_y,
)
from siteatlas.functions.text import number
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import lookup
from siteatlas.operators.ranking import with_row_index
from siteatlas.operators.spatial.segments import (
    ENDS,
    BoundingBox,
    bundle_segments,
    clip_to_box,
    explode_crossed_cells,
)
from siteatlas.operators.styling import scale_min_max
from siteatlas.storage.scratch import materialize, materialize_with_count

# A style that doesn't depend on the data: colours by relation type, and strength per pixel of line weight.
FIXED_COLORS = {"A->A": "blue", "A->B": "green"}
FIXED_WEIGHT_DIVISOR = 10

_ENDPOINT_FIELD_MAP = dict(
    zip(("source_lon", "source_lat", "target_lon", "target_lat"), ENDS)
)


def with_line_geometry(relations: DataFrame) -> DataFrame:
    """Parse coordinates and strength as numbers, and add a source-to-target line as `geometry`."""
    parsed = with_columns_no_pushdown(
        relations, **parse_numeric_columns(*ENDPOINT_COLUMNS)
    ).withColumns(parse_numeric_columns("strength"))
    return parsed.withColumn("geometry", relation_line())


def relation_line() -> Column:
    """Return a relation's source-to-target line geometry. The coordinate columns must be numeric."""
    return line(*map(F.col, _ENDPOINT_FIELD_MAP))


def source_point() -> Column:
    """Return the source point geometry for a row produced by `with_line_geometry`."""
    return point(F.col("source_lon"), F.col("source_lat"))


def with_strength_weight(df: DataFrame, relations: DataFrame) -> DataFrame:
    """Add `weight` by min-max scaling the numeric `strength` of `df` over the strength range of all `relations`."""
    return scale_min_max(
        df, "strength", range_of=relations.select(number("strength").alias("strength"))
    )


def with_fixed_style(
    relations: DataFrame,
    colors: Mapping[str, str] = FIXED_COLORS,
    divisor: float = FIXED_WEIGHT_DIVISOR,
) -> DataFrame:
    """Add a `color` and `weight` that depend only on the row, so that maps are comparable across runs."""
    return relations.withColumns(
        {
            "color": map_values(F.col("rel_type"), colors),
            "weight": number("strength") / divisor,
        }
    )


def clip_lines_to_viewport(relations: DataFrame, viewport: BoundingBox) -> DataFrame:
    """Clip each line to the viewport, keeping the weight it has on the full map."""
    clipped = clip_to_box(
        filter_drawable_relations(relations).withColumnsRenamed(_ENDPOINT_FIELD_MAP),
        viewport,
    )
    weighted = with_strength_weight(
        clipped.withColumns(parse_numeric_columns("strength")), relations
    )
    return weighted.select("row_no", "rel_type", "weight", *ENDS)


def bundle_lines(relations: DataFrame) -> DataFrame:
    """Return each drawable relation as a four-point path whose middle segment is shared with similar lines."""
    lines = (
        filter_drawable_relations(relations)
        .withColumnsRenamed(_ENDPOINT_FIELD_MAP)
        .select("row_no", "rel_type", *ENDS)
    )
    path_cols = ("x1", "y1", "join_x", "join_y", "leave_x", "leave_y", "x2", "y2")
    return bundle_segments(lines, "row_no").select(
        "row_no", "rel_type", "bundle_id", "bundle_size", *path_cols
    )


def explode_line_tiles(relations: DataFrame, zoom: int = 10) -> DataFrame:
    """Return one row per drawable relation (`row_no`) and map tile that its line crosses."""
    lines = filter_drawable_relations(relations).select(
        "row_no",
        fractional_tile_x("source_lon", zoom).alias("x1"),
        fractional_tile_y("source_lat", zoom).alias("y1"),
        fractional_tile_x("target_lon", zoom).alias("x2"),
        fractional_tile_y("target_lat", zoom).alias("y2"),
    )
    return explode_crossed_cells(lines, 2**zoom)


def aggregate_tile_flows(relations: DataFrame, zoom: int = 10) -> DataFrame:
    """Aggregate relations into one weighted line per ordered pair of map tiles."""
    flows = (
        filter_drawable_relations(relations)
        .withColumns(parse_numeric_columns("strength"))
        .groupBy(
            tile_x("source_lon", zoom).alias("from_x"),
            tile_y("source_lat", zoom).alias("from_y"),
            tile_x("target_lon", zoom).alias("to_x"),
            tile_y("target_lat", zoom).alias("to_y"),
        )
    )
    totals = flows.agg(
        F.count("*").alias("n_lines"), F.sum("strength").alias("strength")
    )
    return scale_min_max(materialize(totals), "strength")


def sample_lines(
    relations: DataFrame, per_layer: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each relation type, determined only by the row numbers and the seed."""
    lines = relations.filter("rel_type IS NOT NULL").withColumnRenamed(
        "rel_type", "layer"
    )
    layer_window = Window.partitionBy("layer")
    # Spark applies the rank limit in each task before the shuffle, so no single task receives a whole layer.
    hash_rank = F.row_number().over(
        layer_window.orderBy(F.xxhash64("row_no", F.lit(seed)), "row_no")
    )
    sampled = lines.withColumn("draw", hash_rank).filter(F.col("draw") <= per_layer)
    with_counts = sampled.join(
        lines.groupBy("layer").agg(F.count("*").alias("layer_rows")), "layer"
    )
    sample_no = F.row_number().over(layer_window.orderBy("row_no")).alias("sample_no")
    return with_counts.select(
        "layer", sample_no, "layer_rows", "row_no", "source_id", "target_id", "strength"
    )


def compute_strength_breaks(
    relations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return strength deciles per relation type as legend breaks, with relative rank error at most `rank_error`."""
    strengths = with_columns_no_pushdown(
        relations.filter("rel_type IS NOT NULL"), **parse_numeric_columns("strength")
    ).filter("strength IS NOT NULL")
    deciles = F.percentile_approx(
        "strength", [step / 10 for step in range(1, 10)], int(1 / rank_error)
    )
    summary = strengths.groupBy("rel_type").agg(
        F.count("*").alias("n_values"), deciles.alias("breaks")
    )
    return summary.selectExpr("*", "posexplode(breaks)").selectExpr(
        "rel_type", "pos + 1 AS decile", "n_values", "col AS break_value"
    )


def style_site_points(
    sites: DataFrame, readings: DataFrame, n_classes: int = 5
) -> DataFrame:
    """Assign a marker `weight` and a quantile class by mean value1 to each geolocated site that has such a mean."""
    measured = get_geolocated_sites(sites).join(
        compute_site_means(readings, ["value1"]).filter("value1 IS NOT NULL"), "site_id"
    )
    points, n_points = materialize_with_count(
        measured.selectExpr("site_id", "lon AS x", "lat AS y", "value1")
    )
    value_counts, n_means = materialize_with_count(
        points.groupBy("value1").agg(F.count("*").alias("n_sites"))
    )
    ranked = with_row_index(
        value_counts, "value1", "n_lower", weight="n_sites", n_rows=n_means
    )
    classes = ranked.selectExpr(
        "value1", f"int({n_classes} * n_lower DIV {n_points}) + 1 AS value_class"
    )
    return lookup(scale_min_max(points, "value1"), classes, "value1")


def build_tile_pyramid(
    sites: DataFrame, readings: DataFrame, max_zoom: int = 12
) -> DataFrame:
    """Return the geolocated site count, centroid and mean of per-site value1 means for each zoom level and tile.

    Sites are aggregated once at the maximum zoom, and those sums are rolled up into the coarser tiles.
    """
    geolocated = get_geolocated_sites(sites).join(
        compute_site_means(readings, ["value1"]), "site_id", "left"
    )
    base_tiles = geolocated.groupBy(
        tile_x("lon", max_zoom).alias("x"), tile_y("lat", max_zoom).alias("y")
    ).agg(
        F.count("*").alias("n_sites"),
        F.count("value1").alias("n_measured"),
        *(F.sum(name).alias(name) for name in ("lat", "lon", "value1")),
    )
    levels = base_tiles.withColumn("zoom", F.explode(F.lit(list(range(max_zoom + 1)))))
    tile_cols = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    )
    return levels.groupBy("zoom", *tile_cols).agg(
        F.sum("n_sites").alias("n_sites"),
        (F.sum("lat") / F.sum("n_sites")).alias("centre_lat"),
        (F.sum("lon") / F.sum("n_sites")).alias("centre_lon"),
        F.try_divide(F.sum("value1"), F.sum("n_measured")).alias("value1"),
    )
