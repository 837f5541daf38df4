"""Build reports and aligned snapshots for many working folders at once from their raw files.

The folder is an extra key in a single query plan, so the number of Spark jobs doesn't grow with the folder count.
Invalid inputs are recorded with a reason and don't block the other folders.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.analysis.reports import (
    assemble_report,
    report_header,
    with_all_columns,
    drop_id_cell,
)
from siteatlas.functions.means import mean
from siteatlas.jobs.entity_report import build_report_writers, write_report_map
from siteatlas.jobs.exports import export_tables
from siteatlas.operators.alignment import align_snapshots
from siteatlas.operators.casting import cast_measures
from siteatlas.operators.frames import union_all
from siteatlas.operators.joins import lookup
from siteatlas.operators.keyed import dedupe_by_key
from siteatlas.schema import ID_WORKBOOK, MEASURES, READING_FILE, SITE_FILE
from siteatlas.session import run_concurrently, scoped_settings
from siteatlas.sinks.grouping import SMALL_FILE_SETTINGS
from siteatlas.sources.files import Loaded, file_name, folder_name
from siteatlas.sources.folders import (
    folder_ids,
    read_folder_readings,
    read_folder_sites,
    read_folder_snapshots,
)
from siteatlas.storage.scratch import materialize
from siteatlas.storage.versions import publish

REQUIRED_FILES = (ID_WORKBOOK, SITE_FILE, READING_FILE)

_SITE_KEY = ["folder", "site_id"]


class ReportInputs(NamedTuple):
    """Inputs for the per-folder reports. `locations` and `means` have one row per folder and site."""

    ids: Loaded
    locations: Loaded
    means: Loaded

    @property
    def rejected(self) -> DataFrame:
        """The `file_path` and `reason` of each rejected file, including files with malformed measures."""
        malformed_files = self.means.rows.filter("is_malformed").select(
            F.concat("folder", F.lit(f"/{READING_FILE}")).alias("file_path"),
            F.lit("malformed_number").alias("reason"),
        )
        return union_all(
            [
                *(loaded.rejected.select("file_path", "reason") for loaded in self),
                malformed_files.distinct(),
            ]
        )

    def report(self, folders: DataFrame) -> DataFrame:
        """Build and materialize the numbered reports for `folders`, passing through any extra columns it has."""
        numbered_ids = self.ids.rows.withColumn(
            "feature_id", F.expr("string(record_no - 1)")
        )
        selected_ids = lookup(
            numbered_ids.drop("file_name", "record_no"), folders, "folder", "inner"
        )
        return materialize(
            assemble_report(
                selected_ids,
                self.locations.rows,
                self.means.rows.drop("is_malformed"),
                _SITE_KEY,
            )
        )


def read_report_inputs(
    workbooks: DataFrame, csv_files: DataFrame, all_cells: bool = False
) -> ReportInputs:
    """Load every folder's ID list, locations and readings, reading each file once."""
    readers = partial(folder_ids, workbooks, all_cells), partial(
        _load_first_locations, csv_files, all_cells
    )
    return ReportInputs(
        *run_concurrently(workbooks.sparkSession, *readers, partial(_means, csv_files))
    )


def report_folders(
    workbooks: DataFrame,
    csv_files: DataFrame,
    output: str,
    *,
    all_columns: bool = False,
    with_map: bool = True,
) -> DataFrame:
    """Publish each folder's report as `csv`, `geojson` and `map`, list the `failed` folders, and return the rows.

    A folder fails if one of its `REQUIRED_FILES` is missing or rejected, or if a measure is malformed. With
    `all_columns`, each folder's exports include every column of its own ID workbook and location file.
    """
    spark = workbooks.sparkSession
    inputs = read_report_inputs(workbooks, csv_files, all_columns)
    input_files = [
        files.selectExpr("file_path", "NULL AS reason")
        for files in (workbooks, csv_files)
    ]
    folders = materialize(_validate_folders(union_all([inputs.rejected, *input_files])))
    valid_folders = folders.filter("reason IS NULL").select("folder")
    failed_folders = folders.filter("reason IS NOT NULL")

    headers = (
        materialize(_build_report_headers(inputs, valid_folders))
        if all_columns
        else None
    )
    report = (
        with_all_columns(inputs.report(headers), F.col("header"))
        if all_columns
        else inputs.report(valid_folders)
    )
    with publish(spark, output) as folder, scoped_settings(spark, SMALL_FILE_SETTINGS):
        writers = build_report_writers(
            report, folder, groups=valid_folders, headers=headers
        )
        if with_map:
            writers.append(
                partial(write_report_map, report, f"{folder}/map", valid_folders)
            )
        run_concurrently(
            spark, *writers, partial(failed_folders.write.parquet, f"{folder}/failed")
        )
    return report


def align_folders(
    workbooks: DataFrame, csv_files: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Align each folder's snapshots to its IDs, publish the `rows` and `rejected` tables, and return the rows.

    With `strict`, a rejected workbook or file fails the run.
    """
    ids, snapshots = run_concurrently(
        workbooks.sparkSession,
        lambda: folder_ids(workbooks),
        lambda: read_folder_snapshots(csv_files).stored(),
    )
    if strict:
        ids.require_all_accepted()
        snapshots.require_all_accepted()

    rejected = ids.rejected.unionByName(snapshots.rejected)
    return export_tables(
        output, rows=align_snapshots_by_folder(ids.rows, snapshots), rejected=rejected
    )[0]


def align_snapshots_by_folder(ids: DataFrame, snapshots: Loaded) -> DataFrame:
    """Align each accepted snapshot file to the IDs of its folder."""
    file_names = snapshots.accepted.select(folder_name(), file_name())
    return align_snapshots(
        ids, file_names, snapshots.rows.drop("record_no"), "site_id", within="folder"
    )


def _load_first_locations(csv_files: DataFrame, all_cells: bool) -> Loaded:
    rows, files = read_folder_sites(csv_files, all_cells)
    first_locations = dedupe_by_key(
        rows.drop("file_name"), _SITE_KEY, "record_no"
    ).drop("record_no")
    if all_cells:
        with_header = lookup(
            first_locations, files.select(folder_name(), "header"), "folder"
        )
        first_locations = with_header.withColumn(
            "cells", drop_id_cell(F.col("cells"), F.col("header"))
        ).drop("header")
    return Loaded(first_locations, files)


def _means(csv_files: DataFrame) -> Loaded:
    rows, files = read_folder_readings(csv_files)
    agg_exprs = [
        F.bool_or("quarantined").alias("is_malformed"),
        *(mean(F.col(name)).alias(name) for name in MEASURES),
    ]
    return Loaded(
        cast_measures(rows, MEASURES).groupBy(*_SITE_KEY).agg(*agg_exprs), files
    ).stored()


def _build_report_headers(inputs: ReportInputs, folders: DataFrame) -> DataFrame:
    for name, loaded in (("id_header", inputs.ids), ("site_header", inputs.locations)):
        folders = folders.join(
            loaded.files.select(folder_name(), F.col("header").alias(name)), "folder"
        )
    return folders.select(
        "folder",
        report_header(F.col("id_header"), F.col("site_header")).alias("header"),
    )


def _validate_folders(file_statuses: DataFrame) -> DataFrame:
    """Return each `folder` with the `reason` for its first missing or rejected required file, or null if valid."""

    def get_failure_reason(path: str) -> Column:
        matches_path = F.col("file_path") == F.concat("folder", F.lit(f"/{path}"))
        reason = F.when(
            F.bool_or(matches_path), F.max(F.when(matches_path, F.col("reason")))
        ).otherwise("missing")
        return F.concat(F.lit(f"{path}: "), reason)

    folder_files = file_statuses.filter(F.col("file_path").contains("/")).select(
        "*", folder_name()
    )
    return folder_files.groupBy("folder").agg(
        F.coalesce(*map(get_failure_reason, REQUIRED_FILES)).alias("reason")
    )
