"""Relation map job: export one layer of styled lines per relation type, followed by a layer of source points."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.analysis.maps import relation_line, source_point
from siteatlas.analysis.terms import parse_numeric_columns
from siteatlas.functions.geojson import properties_struct
from siteatlas.functions.geometry import LINE, POINT
from siteatlas.functions.style import feature_style, palette_color, scaled_weight
from siteatlas.operators.joins import salted_lookup
from siteatlas.operators.ranking import store_with_feature_ids, with_row_index
from siteatlas.schema import RELATION_NUMBERS
from siteatlas.session import run_concurrently
from siteatlas.sinks.layers import describe_layers, layer_features, write_layers
from siteatlas.storage.scratch import materialize, materialize_measured
from siteatlas.storage.versions import publish

# Relation map settings: the name and properties of the source point layer, and the initial zoom.
SOURCE_LAYER = "loc"
SOURCE_PROPERTIES = ("source_id", "source_type", "source_lat", "source_lon")
ZOOM = 12


class RelationMap(NamedTuple):
    lines: DataFrame
    """All relations, with typed columns plus `feature_id`, `geometry`, `weight`, `layer_order` and `color`."""

    manifest: DataFrame
    """One row per layer."""


def export_relation_map(
    relations: DataFrame,
    output: str,
    *,
    with_sources: bool = True,
    collections: bool = False,
) -> RelationMap:
    """Publish the `map` and an `incomplete` table of relations missing a type, geometry or weight.

    Layers and colours are assigned in order of each type's first appearance, and weights are scaled to the global
    strength range. Feature IDs are global row indexes, so a line and its source point share an ID. Line properties
    come from the `properties` map column if present, otherwise from all columns except `row_no`.
    """
    spark = relations.sparkSession
    typed = relations.withColumns(parse_numeric_columns(*RELATION_NUMBERS))
    type_stats = relations.groupBy("rel_type").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("n_rows")
    )
    type_stats, (n_types, n_rows) = materialize_measured(
        type_stats, F.struct(F.count("rel_type"), F.sum("n_rows"))
    )
    (numbered_relations, strength_range), legend = run_concurrently(
        spark,
        partial(
            store_with_feature_ids,
            typed,
            "row_no",
            F.min("strength"),
            F.max("strength"),
            n_rows=n_rows,
        ),
        partial(_materialize_legend, type_stats, n_types),
    )
    lines = salted_lookup(numbered_relations, legend, "rel_type").withColumns(
        {
            "geometry": relation_line(),
            "weight": scaled_weight(
                F.col("strength"),
                *(F.lit(bound).cast("double") for bound in strength_range),
            ),
            "color": palette_color(F.col("layer_order")),
        }
    )

    layers = describe_layers(legend.withColumnRenamed("rel_type", "layer"), LINE)
    features = render_line_features(
        lines, [name for name in relations.columns if name != "row_no"]
    )
    if with_sources:
        source_layer, source_points = _build_source_layer(numbered_relations, n_types)
        layers = layers.unionByName(source_layer)
        features = features.unionByName(source_points)

    incomplete = lines.selectExpr(
        "row_no",
        "rel_type IS NULL AS no_type",
        "geometry IS NULL AS no_line",
        "weight IS NULL AS no_weight",
    ).filter("no_type OR no_line OR no_weight")
    with publish(spark, output) as folder:
        manifest, _ = run_concurrently(
            spark,
            partial(
                write_layers,
                layers,
                features,
                f"{folder}/map",
                ZOOM,
                collections=collections,
            ),
            partial(incomplete.write.parquet, f"{folder}/incomplete"),
        )
    return RelationMap(lines, manifest)


def export_source_points(relations: DataFrame, output: str) -> DataFrame:
    """Publish a `map` with only the source points, one per relation, and return them."""
    sources = relations.select("row_no", *SOURCE_PROPERTIES).withColumns(
        parse_numeric_columns("source_lat", "source_lon")
    )
    points, _ = store_with_feature_ids(sources, "row_no")
    with publish(relations.sparkSession, output) as folder:
        write_layers(*_build_source_layer(points, 0), f"{folder}/map", ZOOM)
    return points.withColumns(
        {"layer": F.lit(SOURCE_LAYER), "geometry": source_point()}
    )


def render_line_features(
    lines: DataFrame, property_names: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Render the styled lines assigned to a layer. Colour and weight appear in both the properties and `style`."""
    if _has_property_map(lines):
        style_properties = F.expr(
            "map('color', CAST(color AS VARIANT), 'weight', CAST(weight AS VARIANT))"
        )
        missing_properties = F.map_filter(
            style_properties, lambda name, _: ~F.map_contains_key("properties", name)
        )
        properties = F.map_concat("properties", missing_properties)
    else:
        properties = properties_struct(
            lines.schema, [*property_names, "color", "weight"]
        )
    style = feature_style(F.col("color"), F.col("weight"))
    return layer_features(
        lines.filter("layer_order IS NOT NULL"), properties, by, style=style
    )


def render_source_features(
    relations: DataFrame, layer_order: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Render each relation's source point with its first four properties."""
    if _has_property_map(relations):
        properties = F.map_from_entries(
            F.slice(F.map_entries("properties"), 1, len(SOURCE_PROPERTIES))
        )
    else:
        properties = properties_struct(relations.schema, SOURCE_PROPERTIES)
    return layer_features(
        relations.withColumns({"layer_order": layer_order, "geometry": source_point()}),
        properties,
        by,
    )


def _materialize_legend(types: DataFrame, n_types: int) -> DataFrame:
    ordered_types = with_row_index(
        types.filter("rel_type IS NOT NULL"), "first_row", "layer_order", n_rows=n_types
    )
    return materialize(ordered_types.select("rel_type", "layer_order"))


def _has_property_map(relations: DataFrame) -> bool:
    return ("properties", "map<string,variant>") in relations.dtypes


def _build_source_layer(
    relations: DataFrame, layer_order: int
) -> tuple[DataFrame, DataFrame]:
    layer_cols = {
        "layer_order": F.lit(layer_order).cast("bigint"),
        "layer": F.lit(SOURCE_LAYER),
    }
    layer_metadata = describe_layers(
        relations.sparkSession.range(1, numPartitions=1).withColumns(layer_cols), POINT
    )
    return layer_metadata, render_source_features(relations, layer_cols["layer_order"])
