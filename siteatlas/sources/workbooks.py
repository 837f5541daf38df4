"""Read `.xlsx` workbooks into one DataFrame. Spark has no Excel data source, so tasks unzip the files in Python."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siteatlas.errors import InputError
from siteatlas.operators.frames import ensure_parallelism
from siteatlas.schema import ID_SHEET, ID_SHEET_TITLE_ROWS
from siteatlas.session import register_pickle_by_value
from siteatlas.sources.files import Loaded, read_binary_files
from siteatlas.storage.scratch import materialize

register_pickle_by_value(__name__)

# Each workbook yields one entry with a null `sheet_row` for its validation status and header, plus one per data row.
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "reason": pa.string(),
        "record_no": pa.int64(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
# Exceptions that a corrupt ZIP archive or XML part can raise.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def scan_workbooks(
    spark: SparkSession,
    path: str,
    *,
    sheet: str | None = ID_SHEET,
    skip_rows: int = ID_SHEET_TITLE_ROWS,
) -> DataFrame:
    """Read workbooks from a file, directory or glob, taking the schema from the first workbook's header.

    Unlike `read_workbooks`, this fails if a workbook is unreadable or is missing one of those columns.
    """
    files = read_binary_files(spark, path)
    first_file = files.where(
        F.col("file_path") == files.agg(F.min("file_path")).scalar()
    )
    status = (
        _parse_workbooks(first_file, [], [], sheet, skip_rows)
        .where("sheet_row IS NULL")
        .first()
    )
    if status is None or not status.cells:
        raise InputError(
            f"Can't read {path}: {status and status.reason or 'no header'}"
        )
    headers = list(dict.fromkeys(status.cells))
    return (
        read_workbooks(files, headers, sheet=sheet, skip_rows=skip_rows)
        .require_all_accepted()
        .rows
    )


def read_workbooks(
    files: DataFrame,
    headers: Sequence[str],
    *,
    optional: Sequence[str] = (),
    sheet: str | None = ID_SHEET,
    skip_rows: int = ID_SHEET_TITLE_ROWS,
    all_cells: bool = False,
) -> Loaded:
    """Read the requested columns as strings, preceded by `file_path`, `record_no` and the physical `sheet_row`.

    The header follows the first `skip_rows` rows of `sheet`, or of the first sheet if `sheet` is None.
    Cells are read as raw values without number formatting. Empty cells are null and empty rows are skipped.
    A workbook is rejected if it is unreadable or is missing the sheet or any of `headers`.
    Workbooks are parsed once, eagerly.

    With `all_cells`, each file also has a `header` of its named columns, and each row has their values in `cells`.
    """
    column_names = [*headers, *optional]
    entries = materialize(
        _parse_workbooks(
            files, list(headers), column_names, sheet, skip_rows, all_cells
        )
    )
    data_columns = [
        F.col("cells")[index].alias(name) for index, name in enumerate(column_names)
    ]
    status_columns = ["file_path", "reason"]
    if all_cells:
        data_columns.append(
            F.slice("cells", len(column_names) + 1, F.size("cells")).alias("cells")
        )
        status_columns.append(F.col("cells").alias("header"))
    return Loaded(
        rows=entries.where("sheet_row IS NOT NULL").select(
            "file_path", "record_no", "sheet_row", *data_columns
        ),
        files=entries.where("sheet_row IS NULL").select(*status_columns),
    )


def _parse_workbooks(
    files: DataFrame,
    required: list[str],
    wanted: list[str],
    sheet: str | None,
    skip_rows: int,
    all_cells: bool = False,
) -> DataFrame:
    parse_partition = partial(
        _parse_batches,
        sheet=sheet,
        header_row=skip_rows + 1,
        required=required,
        wanted=wanted,
        all_cells=all_cells,
    )
    workbooks = ensure_parallelism(files.select("file_path", "file_bytes"), "file_path")
    return workbooks.mapInArrow(parse_partition, from_arrow_schema(_ENTRY_SCHEMA))


def _parse_batches(
    batches: Iterator[pa.RecordBatch], **layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            entries = [
                {"file_path": path, **entry}
                for entry in _parse_workbook(content.as_py(), **layout)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _parse_workbook(
    content: bytes,
    sheet: str | None,
    header_row: int,
    required: list[str],
    wanted: list[str],
    all_cells: bool,
) -> list[dict]:
    try:
        rows = _read_sheet(zipfile.ZipFile(io.BytesIO(content)), sheet)
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return [{"reason": f"unreadable: {error}"}]
    if rows is None:
        return [{"reason": f"missing_sheet: {sheet}"}]
    header = dict(sorted(rows.get(header_row, {}).items()))
    column_numbers = {name: column_no for column_no, name in reversed(header.items())}
    missing = [name for name in required if name not in column_numbers]
    if missing:
        return [{"reason": f"missing_columns: {', '.join(missing)}"}]
    data_row_numbers = sorted(row_no for row_no in rows if row_no > header_row)
    selected_columns = [
        *map(column_numbers.get, wanted),
        *(header if all_cells else ()),
    ]
    return [{"cells": list(header.values())}] + [
        {
            "record_no": record_no,
            "sheet_row": row_no,
            "cells": list(map(rows[row_no].get, selected_columns)),
        }
        for record_no, row_no in enumerate(data_row_numbers, 1)
    ]


def _read_sheet(
    archive: zipfile.ZipFile, sheet: str | None
) -> dict[int, dict[int, str]] | None:
    """Return non-empty cell values keyed by row and column number, or None if the sheet doesn't exist."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    sheet_element = next(
        (element for element in sheets if sheet in (None, element.get("name"))), None
    )
    if sheet_element is None:
        return None
    part_paths = {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        for rel in relationships
    }
    shared_strings = [
        _join_text_runs(item)
        for rel in relationships
        if rel.get("Type", "").endswith("/sharedStrings")
        for item in _iter_elements(archive, part_paths[rel.attrib["Id"]], "si")
    ]
    sheet_rel_id = {
        name.rpartition("}")[2]: value for name, value in sheet_element.attrib.items()
    }["id"]

    rows: dict[int, dict[int, str]] = {}
    row_no = 0
    for row in _iter_elements(archive, part_paths[sheet_rel_id], "row"):
        # A row or cell without an explicit address directly follows the previous one.
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        for cell in row.iterfind("{*}c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if text := _cell_text(cell, shared_strings):
                rows.setdefault(row_no, {})[column_no] = text
    return rows


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    for _, element in ElementTree.iterparse(archive.open(part_path)):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    value = cell.findtext("{*}v")
    if inline_string is not None:
        return _join_text_runs(inline_string)
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate a string's plain text and rich text runs, excluding Japanese phonetic guides (furigana)."""
    return "".join(
        element.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for element in item.iterfind(path)
    )


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
