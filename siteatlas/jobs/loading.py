"""Load input files into tables.

Each job takes a DataFrame of files and publishes `rows` and `rejected`, which lists invalid files with a reason.
With `strict`, a rejected file fails the run and nothing is published.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.analysis.terms import parse_numeric_columns
from siteatlas.jobs.exports import export_tables
from siteatlas.operators.frames import select_as
from siteatlas.schema import (
    ID_HEADERS,
    ID_SHEET,
    ID_SHEET_TITLE_ROWS,
    READING_HEADERS,
    RELATION_FILE_HEADERS,
    RELATION_HEADERS,
    RELATION_NUMBERS,
    SITE_HEADERS,
)
from siteatlas.session import run_concurrently
from siteatlas.sinks.csv import read_csv_bom, write_csv_bom
from siteatlas.sources.csv_files import read_csv_files
from siteatlas.sources.files import Loaded, folder_name
from siteatlas.sources.workbooks import read_workbooks
from siteatlas.storage.versions import publish

_RECORD_KEY = ["file_path", "record_no"]


def load_id_workbooks(
    files: DataFrame,
    output: str,
    *,
    sheet: str | None = ID_SHEET,
    skip_rows: int = ID_SHEET_TITLE_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Load IDs and memos from the workbooks."""
    loaded = read_workbooks(
        files, ["ID"], optional=["MEMO"], sheet=sheet, skip_rows=skip_rows
    )
    return _publish_loaded(
        loaded,
        select_as(loaded.rows, ID_HEADERS, keep=["file_path", "sheet_row"]),
        output,
        strict,
    )


def load_site_files(
    files: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Load location files as string columns, accepting any column order."""
    loaded = read_csv_files(files, list(SITE_HEADERS.values()), optional=["MEMO"])
    return _publish_loaded(
        loaded,
        select_as(loaded.rows, {**SITE_HEADERS, "memo": "MEMO"}, keep=_RECORD_KEY),
        output,
        strict,
    )


def load_snapshot_files(
    files: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Load snapshot files as string columns, rejecting files with schema drift."""
    loaded = read_csv_files(files, list(READING_HEADERS.values()), exact=True)
    return _publish_loaded(
        loaded,
        select_as(loaded.rows, READING_HEADERS, keep=["file_path"]),
        output,
        strict,
    )


def load_relation_files(
    files: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Load relation files, parsing coordinates and strength as numbers.

    The two type columns are named after their headers, `target_type` and `target_type_1`, so that the table
    can be reconciled with the files. Despite its name, `target_type` holds the source type.
    """
    loaded = read_csv_files(files, list(RELATION_FILE_HEADERS.values()), exact=True)
    column_renames = {"source_type": "target_type", "target_type": "target_type_1"}
    headers = {
        column_renames.get(name, name): header
        for name, header in RELATION_HEADERS.items()
    }
    typed = select_as(loaded.rows, headers, keep=_RECORD_KEY).withColumns(
        parse_numeric_columns(*RELATION_NUMBERS)
    )
    return _publish_loaded(loaded, typed, output, strict)


def transcode_reading_files(
    files: DataFrame, output: str, tags: Mapping[str, str]
) -> DataFrame:
    """Convert reading files to spreadsheet-compatible CSV, and return the written rows.

    The first column, FOLDER, holds each record's source folder. `tags` are appended as literal columns.
    """
    spark = files.sparkSession
    headers = list(READING_HEADERS.values())
    loaded = read_csv_files(files, headers)
    tag_cols = (F.lit(value).alias(name) for name, value in tags.items())
    rows = loaded.rows.select(folder_name().alias("FOLDER"), *headers, *tag_cols)
    with publish(spark, output) as folder:
        run_concurrently(
            spark,
            lambda: write_csv_bom(rows, f"{folder}/csv"),
            lambda: loaded.rejected.write.parquet(f"{folder}/rejected"),
        )
    return read_csv_bom(spark, f"{folder}/csv", rows.schema)


def _publish_loaded(
    loaded: Loaded, rows: DataFrame, output: str, strict: bool
) -> DataFrame:
    if strict:
        loaded.require_all_accepted()
    return export_tables(output, rows=rows, rejected=loaded.rejected)[0]
