"""Pure-Python reference implementations of the library's definitions, used to verify the Spark jobs."""

import datetime
import io
import math
import re
import statistics
import zipfile
from collections import defaultdict
from xml.dom import minidom

from tests.building import read_parquet_rows


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def day(text):
    if text is None or not re.fullmatch("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", text):
        return None
    try:
        return datetime.date(*map(int, text.split("/")))
    except ValueError:
        return None


def mean(values):
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def parse_coordinates(lat_text, lon_text):
    lat, lon = number(lat_text), number(lon_text)
    is_valid = (
        None not in (lat, lon)
        and abs(lat) <= 85
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )
    return (lat, lon) if is_valid else None


def haversine_distance(a, b):
    lon_term = (
        math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(min(1, math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + lon_term))
        )
    )


def load_site_coordinates(data_dir):
    rows = sorted(read_parquet_rows(data_dir, "site_info"), reverse=True)
    first_coords = {
        site_id: parse_coordinates(lat, lon) for _, site_id, lat, lon in rows
    }
    return {
        site_id: coords
        for site_id, coords in first_coords.items()
        if site_id is not None and coords
    }


def sum_strengths_by_pair(data_dir):
    rows = (
        (row[1], row[5], number(row[10]))
        for row in read_parquet_rows(data_dir, "relations")
    )
    valid_edges = (
        ((a, b), strength)
        for a, b, strength in rows
        if None not in (a, b, strength) and a != b and strength > 0
    )
    return {
        pair: sum(strengths) for pair, strengths in group_by_key(valid_edges).items()
    }


def parse_workbook(content):
    """Return the ID sheet's non-empty cells by row and column, or an empty mapping if it is unreadable.

    Assumes that every cell has an explicit cell reference.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return defaultdict(dict)
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if path in archive.namelist()
            else []
        )

    def get_text(element, tag):
        nodes = (
            node
            for node in element.getElementsByTagName(tag)
            if node.parentNode.tagName != "rPh"
        )
        return "".join(child.data for node in nodes for child in node.childNodes)

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {
        sheet.getAttribute("name"): parts[sheet.getAttribute("r:id")]
        for sheet in find_elements("workbook.xml", "sheet")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    grid = defaultdict(dict)
    for cell in find_elements(sheets.get("sample", ""), "c"):
        column, row = re.fullmatch("([A-Z]+)([0-9]+)", cell.getAttribute("r")).groups()
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") or get_text(cell, "t")
        )
        if value:
            grid[int(row)][column] = value
    return grid


def parse_workbook_id_rows(content):
    """Return a workbook's (row number, ID, MEMO) tuples, or an empty list if it is invalid."""
    grid = parse_workbook(content)
    columns = {header: column for column, header in reversed(grid[6].items())}
    rows = [
        (row, cells.get(columns.get("ID")), cells.get(columns.get("MEMO")))
        for row, cells in grid.items()
        if row > 6
    ]
    return rows if "ID" in columns else []


def parse_csv(content, encoding="cp932"):
    """Parse a CSV file character by character and return its status and records, header first."""
    try:
        text = content.decode(encoding)
    except UnicodeDecodeError:
        return "bad_encoding", None
    records, record, pos = [], [], 0

    def newline_length():
        return (
            1
            if text.startswith("\n", pos)
            else 2 if text.startswith("\r\n", pos) else 0
        )

    while pos < len(text) or record:
        if not record and newline_length():
            pos += newline_length()
            continue
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return "malformed", None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and text[pos] != "," and not newline_length():
                field += text[pos]
                pos += 1
            field = field or None
        record.append(field)
        if text.startswith(",", pos):
            pos += 1
        elif newline_length() or pos == len(text):
            pos += newline_length()
            records.append(record)
            record = []
        else:
            return "malformed", None
    if not records:
        return "empty", None
    return ("ok", records) if len(set(map(len, records))) == 1 else ("malformed", None)
