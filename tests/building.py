"""Helpers for building small test inputs and reading job outputs."""

import io
import json
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from siteatlas.schema import TABLE_COLUMNS

_ARROW_COLUMN_TYPES = {
    "row_no": pa.int64(),
    "arrived_at": pa.timestamp("us"),
    "file_bytes": pa.binary(),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

READING_HEADER = "DATE,ID,VALUE1,VALUE2,LAT,LONG"
RELATION_HEADER = "SOURCE_ID,TARGET_TYPE,SOURCE_LAT,SOURCE_LONG,TARGET_ID,TARGET_TYPE,TARGET_LAT,TARGET_LONG,TYPE,RELATION"


def build_arrow_table(name, rows):
    schema = pa.schema(
        {
            column: _ARROW_COLUMN_TYPES.get(column, pa.string())
            for column in TABLE_COLUMNS[name]
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_parquet_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_files(root, files):
    for path, content in dict(files).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def build_csv_bytes(header, records, line_end="\n", encoding="cp932"):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set(',"\r\n')
            else text
        )

    lines = [header, *(",".join(map(format_field, record)) for record in records)]
    return "".join(line + line_end for line in lines).encode(encoding)


def build_workbook_bytes(sheets, shared_strings=""):
    """Build an XLSX workbook from a mapping of sheet names to row XML."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="link{index}"/>'
        for index, name in enumerate(sheets)
    )
    # Number the parts in reverse so that readers must resolve sheets through the workbook relationships.
    parts = {
        f"link{index}": f"worksheets/sheet{len(sheets) - index}.xml"
        for index in range(len(sheets))
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        for rel_id, part in parts.items()
    )
    relationships_xml += f'<Relationship Id="strings" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        namespaces = f'xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {namespaces}>{shared_strings}</sst>"
        )
        for part, rows_xml in zip(parts.values(), sheets.values()):
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def build_sheet_rows_xml(rows, first_row=6):
    """Build worksheet XML for consecutive rows of inline strings, omitting cells that are None."""

    def render_cell(cell_ref, text):
        return (
            ""
            if text is None
            else f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    def render_cells(row_no, row):
        return "".join(
            render_cell(f"{column}{row_no}", text)
            for column, text in zip("ABCDEFGH", row)
        )

    return "".join(
        f'<row r="{row_no}">{render_cells(row_no, row)}</row>'
        for row_no, row in enumerate(rows, first_row)
    )


def build_id_workbook(ids):
    rows = [(site_id, f"memo {index}") for index, site_id in enumerate(ids)]
    return build_workbook_bytes(
        {"sample": build_sheet_rows_xml([("ID", "MEMO"), *rows])}
    )


def list_part_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in list_part_files(folder)
        for line in path.read_bytes().splitlines()
    ]


def read_json_documents(folder):
    return [json.loads(path.read_bytes()) for path in list_part_files(folder)]
