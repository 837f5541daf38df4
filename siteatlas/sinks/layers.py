"""Web map output: ordered feature layers in EPSG:4326, and a manifest that describes them.

    features/layer_order=N/   one GeoJSON Feature per line
    manifest/                 one JSON line per layer

Output is partitioned by layer number rather than name, so names may contain slashes or differ only in case.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.functions.geojson import feature
from siteatlas.functions.geometry import WGS84, crs_name
from siteatlas.functions.names import Names, to_name_list
from siteatlas.operators.extents import compute_extents
from siteatlas.operators.joins import lookup
from siteatlas.session import run_concurrently
from siteatlas.sinks.geojson import write_collections
from siteatlas.sinks.grouping import repartition_for_write, write_label_index
from siteatlas.sinks.lines import write_lines
from siteatlas.sinks.small_files import is_mounted


def layer_features(
    rows: DataFrame, members: Column, by: Names = (), **extras: Column
) -> DataFrame:
    """Serialize rows with `layer_order`, `feature_id` and `geometry` to GeoJSON features for `write_layers`."""
    metadata = {"id": F.col("feature_id"), "layer_order": F.col("layer_order")}
    feature_json = feature(F.col("geometry"), members, bbox=True, **metadata, **extras)
    return rows.select(
        *to_name_list(by), "layer_order", "geometry", feature_json.alias("feature")
    )


def describe_layers(
    layers: DataFrame,
    geometry_type: str,
    popup_fields: Sequence[str] = (),
    by: Names = (),
) -> DataFrame:
    """Build layer metadata for `write_layers` from rows with a `layer_order` and a `layer` name."""
    return layers.select(
        *to_name_list(by),
        F.col("layer_order").cast("bigint"),
        "layer",
        F.lit(geometry_type).alias("geometry_type"),
        F.lit(crs_name(WGS84)).alias("crs"),
        F.lit(list(popup_fields)).cast("array<string>").alias("popup_fields"),
    )


def write_layers(
    layers: DataFrame,
    features: DataFrame,
    folder: str,
    zoom: int,
    by: Names = (),
    *,
    collections: bool = False,
) -> DataFrame:
    """Write a map and return its manifest.

    The manifest adds counts, bounds and centre to each layer's metadata. The first layer's row also holds the
    map's initial view: `view_centre` as (latitude, longitude), and `zoom`.

    With `by`, one map is written per group. Each map gets a single directory with its layers in order, since
    partitioning by both map and layer would create too many small files. A single map isn't shuffled.

    With `collections`, each layer is written as `.geojson` FeatureCollections named after it instead of JSON Lines.
    """
    spark = features.sparkSession
    map_keys = to_name_list(by)
    layer_keys = [*map_keys, "layer_order"]

    def write_features() -> None:
        json_df = features.select(*layer_keys, "feature")
        features_path = f"{folder}/features"
        if collections:
            layer_names_df = layers.select(*layer_keys, F.col("layer").alias("name"))
            named_features_df = lookup(json_df, layer_names_df, layer_keys).unionByName(
                layer_names_df, allowMissingColumns=True
            )
            write_collections(
                repartition_for_write(
                    named_features_df, map_keys or layer_keys, ["layer_order"]
                ),
                features_path,
                map_keys or layer_keys,
            )
        elif map_keys:
            lines_df = repartition_for_write(json_df, map_keys, ["layer_order"]).drop(
                "layer_order"
            )
            if is_mounted(spark, features_path):
                write_lines(lines_df, features_path, map_keys, "txt")
            else:
                lines_df.write.partitionBy(*map_keys).text(features_path)
        else:
            json_df.write.partitionBy("layer_order").text(features_path)
        if map_keys:
            write_label_index(layers.select(*map_keys), features_path)

    # Union and aggregate: with a single layer the join key is constant, so Spark would plan a nested loop join.
    combined_df = layers.unionByName(
        compute_extents(features, layer_keys), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined_df.columns
        if name not in layer_keys
    )
    layer_stats_df = (
        combined_df.groupBy(*layer_keys)
        .agg(*agg_exprs)
        .fillna(0, ["features", "drawn"])
    )
    manifest_df = layer_stats_df.selectExpr(
        "*",
        "IF(layer_order = 0, array(centre_lat, centre_lon), NULL) AS view_centre",
        f"IF(layer_order = 0, {zoom}, NULL) AS zoom",
    )
    run_concurrently(
        spark,
        write_features,
        lambda: manifest_df.write.json(f"{folder}/manifest", ignoreNullFields=False),
    )
    return spark.read.json(f"{folder}/manifest", manifest_df.schema)


def read_layer(spark: SparkSession, folder: str, layer_order: int) -> DataFrame:
    """Read one layer's features as JSON strings, without scanning the other layers."""
    return spark.read.text(f"{folder}/features/layer_order={layer_order}").toDF(
        "feature"
    )
