"""Build relation maps for many working folders at once from their raw files.

Each file produces an independent map: colours, weights and property types are derived from that file alone.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.maps import relation_line
from siteatlas.functions.geometry import LINE, POINT
from siteatlas.functions.names import dedupe_names_in_array
from siteatlas.functions.style import palette_color, scaled_weight
from siteatlas.jobs.relation_map import (
    SOURCE_LAYER,
    ZOOM,
    render_line_features,
    render_source_features,
)
from siteatlas.operators.casting import cast_measures, infer_cell_types, typed_cells
from siteatlas.operators.joins import lookup
from siteatlas.schema import RELATION_HEADERS, RELATION_NUMBERS
from siteatlas.session import run_concurrently, scoped_settings
from siteatlas.sinks.grouping import SMALL_FILE_SETTINGS
from siteatlas.sinks.layers import describe_layers, write_layers
from siteatlas.sources.files import Loaded, folder_name
from siteatlas.sources.folders import read_folder_relations
from siteatlas.storage.scratch import materialize
from siteatlas.storage.versions import publish


class FolderMaps(NamedTuple):
    lines: DataFrame
    """All relations, with typed columns plus `feature_id`, `layer_order`, style, `geometry` and `properties`."""

    layers: DataFrame
    features: DataFrame


def map_folders(
    csv_files: DataFrame,
    output: str,
    *,
    all_columns: bool = False,
    collections: bool = False,
) -> DataFrame:
    """Publish each folder's relation `map`, list the `failed` files, and return the styled lines.

    `all_columns` is passed to `read_relation_files`, and `collections` to `write_layers`.
    """
    spark = csv_files.sparkSession
    relations = read_relation_files(csv_files, all_columns)
    lines, layers, features = styled_maps(relations)
    with publish(spark, output) as folder, scoped_settings(spark, SMALL_FILE_SETTINGS):
        run_concurrently(
            spark,
            partial(
                write_layers,
                layers,
                features,
                f"{folder}/map",
                ZOOM,
                "folder",
                collections=collections,
            ),
            partial(
                relations.rejected.select("file_path", "reason").write.parquet,
                f"{folder}/failed",
            ),
        )
    return lines


def read_relation_files(csv_files: DataFrame, all_columns: bool = False) -> Loaded:
    """Read each folder's relations as typed rows with their raw `cells`, plus per-file column `names` and `types`.

    Files with a malformed coordinate or strength are also rejected. With `all_columns`, extra columns are
    allowed after the standard ones.
    """
    rows, files = read_folder_relations(csv_files, all_columns)
    if not all_columns:
        rows = rows.withColumn("cells", F.array(*RELATION_HEADERS))
        files = files.withColumn("header", F.lit(list(RELATION_HEADERS.values())))
    output_cols = ("folder", "record_no", "rel_type", *RELATION_NUMBERS, "cells")
    records = materialize(
        cast_measures(rows, RELATION_NUMBERS).select(*output_cols, "quarantined")
    )
    cast_errors = (
        records.filter("quarantined")
        .selectExpr("folder", "'malformed_number' AS flaw")
        .distinct()
    )
    file_metadata = files.select("*", folder_name()).join(cast_errors, "folder", "left")
    file_metadata = file_metadata.join(
        infer_cell_types(records, "folder"), "folder", "left"
    )
    derived_cols = {
        "reason": F.coalesce("reason", "flaw"),
        "names": dedupe_names_in_array(F.col("header")),
    }
    return Loaded(
        records.select(*output_cols),
        materialize(file_metadata.withColumns(derived_cols).drop("flaw", "header")),
    )


def styled_maps(relations: Loaded, first_layer: int = 0) -> FolderMaps:
    """Build a map for each file accepted by `read_relation_files`.

    Line layers are numbered from `first_layer` and followed by the source point layer.
    """
    type_stats = materialize(
        _summarise_relation_types(relations.rows).withColumn(
            "layer_order", F.col("layer_order") + first_layer
        )
    )
    folder_stats = type_stats.groupBy("folder").agg(
        F.count("rel_type").alias("n_types"),
        F.min("weakest").alias("weakest"),
        F.max("strongest").alias("strongest"),
    )
    valid_files = relations.files.filter("reason IS NULL").select(
        "folder", "names", "types"
    )
    maps = materialize(
        valid_files.join(folder_stats, "folder", "left").fillna(0, ["n_types"])
    )
    legend = lookup(
        type_stats.filter("rel_type IS NOT NULL").drop("weakest", "strongest"),
        maps,
        "folder",
        "semi",
    )
    styled = lookup(
        lookup(relations.rows, maps, "folder", "inner"), legend, ["folder", "rel_type"]
    ).withColumns(
        {
            "feature_id": F.expr("string(record_no - 1)"),
            "color": palette_color(F.col("layer_order") - first_layer),
            "weight": scaled_weight(
                F.col("strength"), F.col("weakest"), F.col("strongest")
            ),
            "geometry": relation_line(),
            "properties": typed_cells(F.col("names"), F.col("cells"), F.col("types")),
        }
    )
    lines = materialize(
        styled.drop("record_no", "cells", "names", "weakest", "strongest")
    )

    source_layer_cols = {
        "layer_order": F.col("n_types") + first_layer,
        "layer": F.lit(SOURCE_LAYER),
    }
    line_layers = describe_layers(
        legend.withColumnRenamed("rel_type", "layer"), LINE, by="folder"
    )
    point_layers = describe_layers(
        maps.withColumns(source_layer_cols), POINT, by="folder"
    )
    points = render_source_features(lines, source_layer_cols["layer_order"], ["folder"])
    features = render_line_features(lines, by=["folder"]).unionByName(points)
    return FolderMaps(lines, line_layers.unionByName(point_layers), features)


def _summarise_relation_types(records: DataFrame) -> DataFrame:
    """Compute `layer_order` and the strength range per folder and relation type. Null types are ordered last."""
    grouped = records.groupBy("folder", "rel_type")
    type_stats = grouped.agg(
        F.min("record_no").alias("first"),
        F.min("strength").alias("weakest"),
        F.max("strength").alias("strongest"),
    )
    # Each window partition is bounded by the record count of one file, which has already fit in a single task.
    layer_window = Window.partitionBy("folder").orderBy(F.isnull("rel_type"), "first")
    return type_stats.withColumn(
        "layer_order", F.row_number().over(layer_window).cast("bigint") - 1
    ).drop("first")
