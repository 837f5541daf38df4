"""Queries over the raw workbooks and CSV files in the working folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.functions.geometry import LINE, POINT, point
from siteatlas.jobs import loading, working_folders
from siteatlas.jobs.folder_maps import map_folders
from siteatlas.jobs.folder_reports import align_folders, report_folders
from siteatlas.jobs.relation_map import SOURCE_PROPERTIES
from siteatlas.operators.casting import INFERRED_TYPES
from siteatlas.plans.tables import TAG_HEADER, TAG_VALUE
from siteatlas.schema import (
    MEASURES,
    READING_FILE,
    READING_HEADERS,
    RELATION_FILE,
    SITE_FILE,
    SNAPSHOT_FILES,
)
from siteatlas.sources.csv_files import audit_csv_files, infer_file_schemas
from siteatlas.sources.files import filter_by_folder_glob
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.scratch import output_location


def _load_csv_files(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    return filter_by_folder_glob(read_table(spark, data_dir, "csv_files"), pattern)


def read_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids and memos from all workbooks as strings."""
    files = read_table(spark, data_dir, "workbook_files")
    return loading.load_id_workbooks(files, output_location(spark, "read_excel"))


def read_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all site files, with every field as a string."""
    return loading.load_site_files(
        _load_csv_files(spark, data_dir, SITE_FILE),
        output_location(spark, "read_csv_strings"),
    )


def read_csv_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshot files matching a glob pattern, tagging each record with its source file."""
    files = _load_csv_files(spark, data_dir, SNAPSHOT_FILES)
    return loading.load_snapshot_files(files, output_location(spark, "read_csv_glob"))


def read_csv_duplicate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all relation files as typed records, keeping both columns with a duplicate header."""
    files = _load_csv_files(spark, data_dir, RELATION_FILE)
    return loading.load_relation_files(
        files, output_location(spark, "read_csv_duplicate_headers")
    )


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each relation file to reveal schema mismatches."""
    return infer_file_schemas(_load_csv_files(spark, data_dir, RELATION_FILE))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input CSV file is readable, along with its header and record count."""
    return audit_csv_files(read_table(spark, data_dir, "csv_files"))


def tag_and_transcode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the reading files to UTF-8, add a constant column and read the output back."""
    files = _load_csv_files(spark, data_dir, READING_FILE)
    output = output_location(spark, "tag_and_transcode_csv")
    transcoded = loading.transcode_reading_files(files, output, {TAG_HEADER: TAG_VALUE})
    return transcoded.toDF("folder", *READING_HEADERS, "tag")


def entity_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export each working folder's report from its raw files."""
    inputs = read_tables(spark, data_dir, "workbook_files", "csv_files")
    report = report_folders(*inputs, output_location(spark, "entity_report_from_files"))
    return report.selectExpr(
        "folder", "row_no AS sheet_row", "site_id", "lat", "lon", *MEASURES
    )


def align_snapshots_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each working folder's snapshot files and align them to the ids in its workbook."""
    inputs = read_tables(spark, data_dir, "workbook_files", "csv_files")
    return align_folders(*inputs, output_location(spark, "align_snapshots_from_files"))


def relation_map_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a map per working folder and return its relations with their styles and endpoints."""
    files = read_table(spark, data_dir, "csv_files")
    output = output_location(spark, "relation_map_from_files")
    points = {
        endpoint: point(F.col(f"{endpoint}_lon"), F.col(f"{endpoint}_lat"))
        for endpoint in ("source", "target")
    }
    lines = map_folders(files, output).withColumns(points)
    endpoint_cols = (
        "source.x1 AS x1",
        "source.y1 AS y1",
        "target.x1 AS x2",
        "target.y1 AS y2",
    )
    return lines.selectExpr(
        "folder", "feature_id", "rel_type AS layer", "color", "weight", *endpoint_cols
    )


def export_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each folder's report with all workbook and site file columns, and return one row per cell."""
    inputs = read_tables(spark, data_dir, "workbook_files", "csv_files")
    report = report_folders(
        *inputs,
        output_location(spark, "export_report_columns"),
        all_columns=True,
        with_map=False,
    )
    cells = report.select(
        "folder", "feature_id", "header", F.posexplode("cells").alias("place", "cell")
    )
    return cells.withColumn(
        "is_mean", F.col("place") >= F.size("header") - len(MEASURES)
    ).selectExpr(
        "folder",
        "bigint(feature_id) + 1 AS record_no",
        "place + 1 AS column_no",
        "header[place] AS column_name",
        "IF(is_mean, NULL, cell) AS cell_text",
        "double(IF(is_mean, cell, NULL)) AS cell_number",
    )


def export_relation_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each folder's layers as GeoJSON with the source file's columns, and return the typed properties."""
    files = read_table(spark, data_dir, "csv_files")
    output = output_location(spark, "export_relation_properties")
    lines = map_folders(files, output, all_columns=True, collections=True)
    properties = lines.select(
        "folder", "feature_id", "rel_type", "types", F.posexplode("properties")
    )
    geometry_types = F.array(
        F.when(F.col("pos") < len(SOURCE_PROPERTIES), POINT),
        F.when(F.isnotnull("rel_type"), LINE),
    )
    value_cols = (
        F.when(F.expr("types[pos]") == data_type, F.col("value").cast(data_type)).alias(
            name
        )
        for data_type, name in zip(
            INFERRED_TYPES, ("int_value", "double_value", "text_value")
        )
    )
    geometry_type = F.explode(F.array_compact(geometry_types)).alias("geometry_type")
    return properties.select(
        "folder",
        geometry_type,
        "feature_id",
        F.col("key").alias("property_name"),
        *value_cols,
    )


def run_working_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every folder's report, aligned files and map together, and return a summary per folder."""
    inputs = read_tables(spark, data_dir, "workbook_files", "csv_files")
    summaries = working_folders.run_working_folders(
        *inputs, output_location(spark, "run_working_folders")
    )
    return summaries.drop("fingerprint", "version")
