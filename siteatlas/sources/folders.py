"""Read inputs from multiple working folders into one DataFrame per input type, with a `folder` column.

Each DataFrame has `folder`, `file_name` and `record_no`, followed by the library's canonical columns. With
`all_cells`, rows also include a `cells` array of all named columns, and each file has the corresponding `header`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siteatlas import schema
from siteatlas.operators.frames import select_as
from siteatlas.sources.csv_files import read_csv_files
from siteatlas.sources.files import (
    Loaded,
    file_name,
    folder_name,
    filter_by_folder_glob,
)
from siteatlas.sources.workbooks import read_workbooks


def folder_ids(workbooks: DataFrame, all_cells: bool = False) -> Loaded:
    """Read the ID lists, using the worksheet row number as `row_no`."""
    loaded = read_workbooks(
        filter_by_folder_glob(workbooks, schema.ID_WORKBOOK),
        ["ID"],
        optional=["MEMO"],
        all_cells=all_cells,
    )
    return _select_with_folder(loaded, {"row_no": "sheet_row", **schema.ID_HEADERS})


def read_folder_sites(csv_files: DataFrame, all_cells: bool = False) -> Loaded:
    """Read the site location files, accepting any column order."""
    files = filter_by_folder_glob(csv_files, schema.SITE_FILE)
    loaded = read_csv_files(
        files, list(schema.SITE_HEADERS.values()), all_cells=all_cells
    )
    return _select_with_folder(loaded, schema.SITE_HEADERS)


def read_folder_readings(csv_files: DataFrame) -> Loaded:
    """Read site IDs and measures from the readings files, ignoring other columns."""
    headers = {
        name: schema.READING_HEADERS[name] for name in ("site_id", *schema.MEASURES)
    }
    return _select_with_folder(
        read_csv_files(
            filter_by_folder_glob(csv_files, schema.READING_FILE),
            list(headers.values()),
        ),
        headers,
    )


def read_folder_snapshots(csv_files: DataFrame) -> Loaded:
    """Read the dated snapshot files, rejecting any with schema drift."""
    files = filter_by_folder_glob(csv_files, schema.SNAPSHOT_FILES)
    return _select_with_folder(
        read_csv_files(files, list(schema.READING_HEADERS.values()), exact=True),
        schema.READING_HEADERS,
    )


def read_folder_relations(csv_files: DataFrame, all_cells: bool = False) -> Loaded:
    """Read the relation files that match the expected header exactly. `all_cells` allows extra trailing columns."""
    files = filter_by_folder_glob(csv_files, schema.RELATION_FILE)
    loaded = read_csv_files(
        files,
        list(schema.RELATION_FILE_HEADERS.values()),
        exact=True,
        all_cells=all_cells,
    )
    return _select_with_folder(loaded, schema.RELATION_HEADERS)


def _select_with_folder(loaded: Loaded, headers: Mapping[str, str]) -> Loaded:
    df = loaded.rows.select("*", folder_name(), file_name())
    passthrough_columns = [
        name
        for name in ("folder", "file_name", "record_no", "cells")
        if name in df.columns
    ]
    return Loaded(select_as(df, headers, passthrough_columns), loaded.files)
