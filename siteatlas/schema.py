"""Input schemas: table column names, source file headers and source file paths."""

from siteatlas.functions.names import dedupe_names

MEASURES = ("value1", "value2")

# Table column name -> source file header, in file column order.
ID_HEADERS = {"site_id": "ID", "memo": "MEMO"}
SITE_HEADERS = {"site_id": "ID", "lat": "LAT", "lon": "LONG"}
READING_HEADERS = {
    "obs_date": "DATE",
    "site_id": "ID",
    "value1": "VALUE1",
    "value2": "VALUE2",
    "lat": "LAT",
    "lon": "LONG",
}
# Relation files use the header TARGET_TYPE for both site types. The readers rename the second to TARGET_TYPE.1.
RELATION_FILE_HEADERS = {
    "source_id": "SOURCE_ID",
    "source_type": "TARGET_TYPE",
    "source_lat": "SOURCE_LAT",
    "source_lon": "SOURCE_LONG",
    "target_id": "TARGET_ID",
    "target_type": "TARGET_TYPE",
    "target_lat": "TARGET_LAT",
    "target_lon": "TARGET_LONG",
    "rel_type": "TYPE",
    "strength": "RELATION",
}
RELATION_HEADERS = dict(
    zip(RELATION_FILE_HEADERS, dedupe_names(RELATION_FILE_HEADERS.values()))
)
RELATION_NUMBERS = ("source_lat", "source_lon", "target_lat", "target_lon", "strength")

# `row_no` preserves source row order: it is unique and increasing, but not consecutive.
TABLE_COLUMNS = {
    "id_list": ("row_no", *ID_HEADERS),
    "site_info": ("row_no", *SITE_HEADERS),
    "measurements": (*READING_HEADERS,),
    "snapshot_files": ("file_name", "arrived_at"),
    "snapshot_rows": ("row_no", "file_name", *READING_HEADERS),
    "relations": ("row_no", *RELATION_HEADERS),
    "workbook_files": ("file_path", "file_bytes"),
    "csv_files": ("file_path", "file_bytes"),
}

# Source CSV files use the Windows Japanese encoding. ID workbooks have five title rows above the header.
CSV_ENCODING = "cp932"
ID_SHEET = "sample"
ID_SHEET_TITLE_ROWS = 5

# Paths relative to a working directory, whose name is the first segment of the full path.
SNAPSHOT_NAMES = "*_sample.csv"
ID_WORKBOOK = "input/id.xlsx"
SITE_FILE = "model/info.csv"
READING_FILE = "model/sample.csv"
SNAPSHOT_FILES = f"model/sample/{SNAPSHOT_NAMES}"
RELATION_FILE = "model/id_id_relation.csv"
