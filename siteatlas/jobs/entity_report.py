"""Entity report job: export each listed ID with its location and mean measures as CSV, GeoJSON and a map layer."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.analysis.reports import (
    assemble_report,
    entity_report,
    report_header,
    with_all_columns,
    drop_id_cell,
)
from siteatlas.analysis.terms import get_listed_ids, means_from_totals, total_agg_exprs
from siteatlas.functions.geojson import properties_struct
from siteatlas.functions.geometry import POINT, WGS84
from siteatlas.functions.text import number
from siteatlas.operators.casting import validate_numeric_measures
from siteatlas.operators.frames import with_columns_no_pushdown, select_as
from siteatlas.operators.joins import is_broadcastable
from siteatlas.operators.keyed import dedupe_by_key
from siteatlas.operators.ranking import with_feature_ids
from siteatlas.schema import CSV_ENCODING, MEASURES
from siteatlas.session import run_concurrently
from siteatlas.sinks.csv import write_csv_bom, write_sheets
from siteatlas.sinks.geojson import write_geojson
from siteatlas.sinks.layers import describe_layers, layer_features, write_layers
from siteatlas.sources.inputs import read_ids, read_readings, read_sites
from siteatlas.storage.scratch import materialize
from siteatlas.storage.versions import publish

# Export header -> report column.
REPORT_COLUMNS = {
    "ID": "site_id",
    "MEMO": "memo",
    "LAT": "lat",
    "LONG": "lon",
    "VALUE1": "value1",
    "VALUE2": "value2",
}
COLLECTION_NAME = "report"

# Report map settings: the name of its single layer, the fields shown in a point's popup, and the initial zoom.
LAYER_NAME = "id"
POPUP_FIELDS = ("ID", "VALUE1")
ZOOM = 10


def run_entity_report(
    spark: SparkSession,
    ids: str,
    sites: str,
    readings: str,
    output: str,
    *,
    all_columns: bool = False,
    strict: bool = False,
    srid: int = WGS84,
    encoding: str = CSV_ENCODING,
) -> DataFrame:
    """Build the report from three input paths, publish it and return it.

    Each input may be a Parquet table, `.xlsx` workbooks or `.csv` files. The output contains `csv`, `geojson`,
    `map` and `malformed`. Non-numeric measures are excluded from the means, and their readings are written to
    `malformed`. With `strict`, they fail the run instead. `srid` sets the CRS declared in the GeoJSON.

    The exports contain `REPORT_COLUMNS`, or every ID list and location column if `all_columns` is set.
    Reading the CSV files in file name order gives the order of the ID list.
    """
    (ids_df, id_header), (sites_df, site_header), readings_df = run_concurrently(
        spark,
        partial(read_ids, spark, ids, encoding, all_columns),
        partial(read_sites, spark, sites, encoding, all_columns),
        partial(read_readings, spark, readings, encoding),
    )
    (means, malformed), numbered_ids = run_concurrently(
        spark,
        partial(_compute_means_and_malformed, readings_df, ids_df),
        partial(with_feature_ids, ids_df, "row_no"),
    )
    if strict:
        validate_numeric_measures(malformed, MEASURES)

    locations = dedupe_by_key(sites_df, "site_id", "row_no").drop("row_no")
    headers = None
    if all_columns:
        locations = locations.withColumn(
            "cells", drop_id_cell(F.col("cells"), F.lit(site_header))
        )
    report = materialize(assemble_report(numbered_ids, locations, means, ["site_id"]))
    if all_columns:
        header = report_header(F.lit(id_header), F.lit(site_header))
        headers = spark.range(1, numPartitions=1).select(header.alias("header"))
        report = with_all_columns(report, F.lit(headers.first().header))
    with publish(spark, output) as folder:
        write_malformed = partial(malformed.write.parquet, f"{folder}/malformed")
        write_map = partial(write_report_map, report, f"{folder}/map")
        run_concurrently(
            spark,
            write_malformed,
            write_map,
            *build_report_writers(report, folder, srid, headers=headers),
        )
    return report


def _compute_means_and_malformed(
    readings: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the per-site means and the readings with a malformed measure, computed in a single pass.

    Malformed readings are grouped by their raw values, so they can be reconstructed from the aggregates.
    """
    parsed = with_columns_no_pushdown(
        readings, **{f"{name}_number": number(name) for name in MEASURES}
    )
    is_malformed = F.expr(
        " OR ".join(
            f"{name} IS NOT NULL AND {name}_number IS NULL" for name in MEASURES
        )
    )
    if is_broadcastable(ids):
        listed_ids = F.broadcast(
            get_listed_ids(ids).withColumn("is_listed", F.lit(True))
        )
        parsed = parsed.join(listed_ids, "site_id", "left").filter(
            F.col("is_listed") | is_malformed
        )
    malformed_struct = F.when(is_malformed, F.struct(*readings.columns)).alias(
        "malformed"
    )
    typed = parsed.select(
        "site_id",
        malformed_struct,
        *(F.col(f"{name}_number").alias(name) for name in MEASURES),
    )
    totals = materialize(typed.groupBy("site_id", "malformed").agg(*total_agg_exprs()))
    malformed = totals.filter("malformed IS NOT NULL").selectExpr(
        "malformed", "explode(sequence(1, n_rows))"
    )
    return totals.groupBy("site_id").agg(*means_from_totals(F.sum)), malformed.select(
        "malformed.*"
    )


def build_numbered_report(
    ids: DataFrame, sites: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build the report with a `feature_id` per row, materialized for reuse across exports."""
    return materialize(entity_report(with_feature_ids(ids, "row_no"), sites, readings))


def export_report_layer(report: DataFrame, output: str) -> DataFrame:
    """Publish only the map layer of a numbered report, and return its manifest."""
    with publish(report.sparkSession, output) as folder:
        return write_report_map(report, f"{folder}/map")


def build_report_writers(
    report: DataFrame,
    folder: str,
    srid: int = WGS84,
    groups: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> list[Callable[[], object]]:
    """Return callables that write a numbered report as `csv` and `geojson`, per group if `groups` is given.

    For a report built by `with_all_columns`, pass the per-group `headers`.
    """
    group_cols = [] if groups is None else groups.columns
    points, properties = _get_point_features(
        report.sortWithinPartitions(*group_cols, "row_no"), group_cols
    )
    records = report.withColumn("position", F.col("feature_id").cast("bigint"))
    if headers is not None:
        write_csv = partial(write_sheets, records, headers, f"{folder}/csv")
    else:
        export_df = select_as(records, REPORT_COLUMNS, keep=[*group_cols, "position"])
        write_csv = partial(
            write_csv_bom, export_df, f"{folder}/csv", groups, position="position"
        )
    write_points = partial(
        write_geojson,
        points,
        f"{folder}/geojson",
        COLLECTION_NAME,
        srid,
        groups,
        members=properties,
    )
    return [write_csv, write_points]


def write_report_map(
    report: DataFrame, folder: str, groups: DataFrame | None = None
) -> DataFrame:
    """Write a numbered report as a single-layer map, or one map per group, and return the manifest."""
    return write_layers(
        *build_report_layer(report, groups),
        folder,
        ZOOM,
        [] if groups is None else groups.columns,
    )


def build_report_layer(
    report: DataFrame, groups: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the layer metadata and features for a numbered report as the first layer of a map."""
    group_cols = [] if groups is None else groups.columns
    maps = report.sparkSession.range(1, numPartitions=1) if groups is None else groups
    layer_cols = {"layer_order": F.lit(0).cast("bigint"), "layer": F.lit(LAYER_NAME)}
    points, properties = _get_point_features(report, group_cols)
    layer_metadata = describe_layers(
        maps.withColumns(layer_cols), POINT, POPUP_FIELDS, group_cols
    )
    return layer_metadata, layer_features(
        points.withColumns(layer_cols), properties, group_cols
    )


def _get_point_features(
    report: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the report's points and a column expression for their GeoJSON properties."""
    base_cols = [*group_cols, "feature_id", "geometry"]
    if "properties" in report.columns:
        return report.select(*base_cols, "properties"), F.col("properties")
    points = select_as(report, REPORT_COLUMNS, base_cols)
    return points, properties_struct(points.schema, list(REPORT_COLUMNS))
