"""Tests that compare the working-folder queries with pure-Python reference implementations."""

import re
from pathlib import Path
from urllib.parse import unquote

from siteatlas.functions.names import dedupe_names
from siteatlas.functions.style import PALETTE
from siteatlas.jobs.folder_maps import map_folders
from siteatlas.jobs.folder_reports import report_folders
from siteatlas.plans import files as queries
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.versions import current_folder
from tests.brute_force import group_by_key, mean, number, parse_csv, parse_workbook
from tests.building import (
    READING_HEADER,
    RELATION_HEADER,
    read_json_documents,
    read_json_lines,
    list_part_files,
    read_parquet_rows,
)
from tests.comparing import assert_same_rows

READING_COLUMNS = READING_HEADER.split(",")
PARSERS_BY_TYPE = {"bigint": int, "double": float, "string": str}
SNAPSHOT_PATTERN = r"sample/(?!\.)[^/]*_sample\.csv"


def read_valid_files(data_dir, pattern):
    """Yield the path, header and data records of each valid CSV file matching `<folder>/model/<pattern>`."""
    for path, content in read_parquet_rows(data_dir, "csv_files"):
        records = (
            parse_csv(content)[1]
            if re.fullmatch(f"[^/]+/model/{pattern}", path)
            else None
        )
        if records:
            yield path, records[0], records[1:]


def read_records_by_column_names(data_dir, pattern, required, optional=()):
    def select_columns(header, record):
        return [
            record[header.index(name)] if name in header else None
            for name in (*required, *optional)
        ]

    return {
        path: [select_columns(header, record) for record in records]
        for path, header, records in read_valid_files(data_dir, pattern)
        if set(required) <= set(header)
    }


def read_records_matching_header(data_dir, pattern, header):
    return {
        path: records
        for path, columns, records in read_valid_files(data_dir, pattern)
        if columns == header.split(",")
    }


def get_top_level_folder(path):
    return path.partition("/")[0]


def read_excel_rows_by_folder(spark, data_dir):
    return group_by_key(
        (get_top_level_folder(row.file_path), row)
        for row in queries.read_excel(spark, data_dir).collect()
    )


def all_numeric_or_null(values):
    return all(value is None or number(value) is not None for value in values)


def has_valid_numeric_fields(relations):
    return all_numeric_or_null(
        record[index] for record in relations for index in (2, 3, 6, 7, 9)
    )


def infer_column_type(cells):
    if cells and all(cell and re.fullmatch(" *[+-]?[0-9]+ *", cell) for cell in cells):
        return "bigint"
    return "double" if cells and all_numeric_or_null(filter(None, cells)) else "string"


def test_audit(spark, data_dir):
    expected = []
    for path, content in read_parquet_rows(data_dir, "csv_files"):
        status, records = parse_csv(content)
        expected.append(
            (
                path,
                len(content),
                status,
                records and "|".join(records[0]),
                records and len(records) - 1,
            )
        )
    assert_same_rows(queries.csv_file_audit(spark, data_dir), expected)


def test_reads_location_files(spark, data_dir):
    records_by_path = read_records_by_column_names(
        data_dir, r"info\.csv", ["ID", "LAT", "LONG"], ["MEMO"]
    )
    expected = [
        (path, record_no, *record)
        for path, records in records_by_path.items()
        for record_no, record in enumerate(records, 1)
    ]
    assert_same_rows(queries.read_csv_strings(spark, data_dir), expected)


def test_reads_snapshot_files(spark, data_dir):
    records_by_path = read_records_matching_header(
        data_dir, SNAPSHOT_PATTERN, READING_HEADER
    )
    expected = [
        (path, *record)
        for path, records in records_by_path.items()
        for record in records
    ]
    assert_same_rows(queries.read_csv_glob(spark, data_dir), expected)


def test_reads_relation_files(spark, data_dir):
    expected = [
        (
            path,
            record_no,
            *(
                number(cell) if index in (2, 3, 6, 7, 9) else cell
                for index, cell in enumerate(record)
            ),
        )
        for path, records in read_records_matching_header(
            data_dir, r"id_id_relation\.csv", RELATION_HEADER
        ).items()
        for record_no, record in enumerate(records, 1)
    ]
    assert_same_rows(queries.read_csv_duplicate_headers(spark, data_dir), expected)


def test_inferred_schemas(spark, data_dir):
    expected = []
    for path, header, records in read_valid_files(data_dir, r"id_id_relation\.csv"):
        for index, name in enumerate(dedupe_names(header)):
            cells = [record[index] for record in records]
            expected.append(
                (
                    path,
                    index + 1,
                    name,
                    infer_column_type(cells),
                    sum(not cell for cell in cells),
                )
            )
    assert_same_rows(queries.read_csv_inferred(spark, data_dir), expected)


def test_transcoding(spark, data_dir):
    records_by_path = read_records_by_column_names(
        data_dir, r"sample\.csv", READING_COLUMNS
    )
    expected = [
        (get_top_level_folder(path), *record, "ああああ")
        for path, records in records_by_path.items()
        for record in records
    ]
    assert_same_rows(queries.tag_and_transcode_csv(spark, data_dir), expected)


def test_reports(spark, data_dir):
    sites = read_records_by_column_names(data_dir, r"info\.csv", ["ID", "LAT", "LONG"])
    readings = read_records_by_column_names(
        data_dir, r"sample\.csv", ["ID", "VALUE1", "VALUE2"]
    )
    expected = []
    for folder, rows in read_excel_rows_by_folder(spark, data_dir).items():
        site_rows, reading_rows = sites.get(f"{folder}/model/info.csv"), readings.get(
            f"{folder}/model/sample.csv"
        )
        if (
            site_rows is None
            or reading_rows is None
            or not all(all_numeric_or_null(record[1:]) for record in reading_rows)
        ):
            continue
        for row in rows:
            locations = [
                coords
                for site, *coords in site_rows
                if site is not None and site == row.site_id
            ]
            values = [
                pair
                for site, *pair in reading_rows
                if site is not None and site == row.site_id
            ]
            means = (mean(number(pair[index]) for pair in values) for index in range(2))
            expected.append(
                (
                    folder,
                    row.sheet_row,
                    row.site_id,
                    *(locations[0] if locations else (None, None)),
                    *means,
                )
            )
    assert expected
    assert_same_rows(queries.entity_report_from_files(spark, data_dir), expected)


def test_snapshot_alignment(spark, data_dir):
    id_rows_by_folder = read_excel_rows_by_folder(spark, data_dir)
    expected = []
    for path, records in read_records_matching_header(
        data_dir, SNAPSHOT_PATTERN, READING_HEADER
    ).items():
        for site in {
            row.site_id for row in id_rows_by_folder[get_top_level_folder(path)]
        }:
            matches = [
                record for record in records if site is not None and record[1] == site
            ]
            for date, _, *rest in matches or [[None] * 6]:
                expected.append(
                    (
                        get_top_level_folder(path),
                        path.rpartition("/")[2],
                        site,
                        date,
                        *rest,
                    )
                )
    assert_same_rows(queries.align_snapshots_from_files(spark, data_dir), expected)


def test_relation_maps(spark, data_dir):
    def parse_point(lat, lon):
        return (None, None) if None in (lat, lon) else (number(lon), number(lat))

    expected = []
    for path, records in read_records_matching_header(
        data_dir, r"id_id_relation\.csv", RELATION_HEADER
    ).items():
        if not has_valid_numeric_fields(records):
            continue
        relation_types = dict.fromkeys(
            record[8] for record in records if record[8] is not None
        )
        colors = {
            name: PALETTE[index % 10] for index, name in enumerate(relation_types)
        }
        strengths = {number(record[9]) for record in records} - {None}
        for feature_id, record in enumerate(records):
            weight = None
            if record[9] is not None and len(strengths) > 1:
                weight = (number(record[9]) - min(strengths)) / (
                    max(strengths) - min(strengths)
                ) * 10 + 1
            endpoints = (*parse_point(*record[2:4]), *parse_point(*record[6:8]))
            expected.append(
                (
                    get_top_level_folder(path),
                    str(feature_id),
                    record[8],
                    colors.get(record[8]),
                    weight,
                    *endpoints,
                )
            )
    assert_same_rows(queries.relation_map_from_files(spark, data_dir), expected)


def test_report_columns(spark, data_dir):
    sites = {
        path: (header, records)
        for path, header, records in read_valid_files(data_dir, r"info\.csv")
    }
    sheets = {
        get_top_level_folder(path): parse_workbook(content)
        for path, content in read_parquet_rows(data_dir, "workbook_files")
        if path.endswith("/input/id.xlsx")
    }
    reports = group_by_key(
        (row.folder, row)
        for row in queries.entity_report_from_files(spark, data_dir).collect()
    )
    expected = []
    for folder, rows in reports.items():
        sheet, (header, records) = sheets[folder], sites[f"{folder}/model/info.csv"]
        key_index = header.index("ID")
        value_indices, columns = [
            index for index, name in enumerate(header) if name and index != key_index
        ], []
        for name in [
            *sheet[6].values(),
            *(header[index] for index in value_indices),
            "VALUE1",
            "VALUE2",
        ]:
            while name in columns:
                name += "_right"
            columns.append(name)
        for record_no, row in enumerate(sorted(rows), 1):
            first_match = next(
                (
                    record
                    for record in records
                    if row.site_id is not None and record[key_index] == row.site_id
                ),
                None,
            )
            text_values = [
                *map(sheet[row.sheet_row].get, sheet[6]),
                *(first_match and first_match[index] for index in value_indices),
            ]
            cells = [
                *((text, None) for text in text_values),
                (None, row.value1),
                (None, row.value2),
            ]
            expected += [
                (folder, record_no, column_no, name, *cell)
                for column_no, (name, cell) in enumerate(zip(columns, cells), 1)
            ]
    assert_same_rows(queries.export_report_columns(spark, data_dir), expected)


def test_relation_properties(spark, data_dir):
    expected = []
    for path, header, records in read_valid_files(data_dir, r"id_id_relation\.csv"):
        if header[:10] != RELATION_HEADER.split(",") or not has_valid_numeric_fields(
            records
        ):
            continue
        for index, name in enumerate(dedupe_names(header)):
            cells = [record[index] or None for record in records]
            column_type = infer_column_type(cells)
            for feature_id, (record, cell) in enumerate(zip(records, cells)):
                values = [
                    cell and parse(cell) if column_type == dtype else None
                    for dtype, parse in PARSERS_BY_TYPE.items()
                ]
                geom_types = ["Point"] * (index < 4) + ["LineString"] * (
                    record[8] is not None
                )
                expected += [
                    (
                        get_top_level_folder(path),
                        geom_type,
                        str(feature_id),
                        name,
                        *values,
                    )
                    for geom_type in geom_types
                ]
    assert_same_rows(queries.export_relation_properties(spark, data_dir), expected)


def test_working_folders_end_to_end(spark, data_dir):
    sheets = {
        path: parse_workbook(content)
        for path, content in read_parquet_rows(data_dir, "workbook_files")
    }
    sites = read_records_by_column_names(data_dir, r"info\.csv", ["ID", "LAT", "LONG"])
    readings = read_records_by_column_names(
        data_dir, r"sample\.csv", ["ID", "VALUE1", "VALUE2"]
    )
    relations = read_records_matching_header(
        data_dir, r"id_id_relation\.csv", RELATION_HEADER
    )
    snapshots = read_records_matching_header(data_dir, SNAPSHOT_PATTERN, READING_HEADER)
    valid_paths = {
        *sites,
        *snapshots,
        *(path for path, sheet in sheets.items() if "ID" in sheet[6].values()),
    }
    valid_paths |= {
        path
        for path, records in readings.items()
        if all(all_numeric_or_null(record[1:]) for record in records)
    }
    valid_paths |= {
        path for path, records in relations.items() if has_valid_numeric_fields(records)
    }

    id_rows_by_folder = read_excel_rows_by_folder(spark, data_dir)
    expected = []
    for folder, paths in group_by_key(
        (get_top_level_folder(path), path)
        for path in [*sheets, *dict(read_parquet_rows(data_dir, "csv_files"))]
    ).items():
        snapshot_paths = [
            path
            for path in paths
            if re.fullmatch(f"[^/]+/model/{SNAPSHOT_PATTERN}", path)
        ]
        required_paths = [
            f"{folder}/{name}"
            for name in (
                "input/id.xlsx",
                "model/sample.csv",
                "model/info.csv",
                "model/id_id_relation.csv",
            )
        ]
        if n_bad_files := len({*required_paths, *snapshot_paths} - valid_paths):
            expected.append((folder, n_bad_files, *[None] * 6))
            continue
        ids, edges = [row.site_id for row in id_rows_by_folder[folder]], relations[
            required_paths[3]
        ]
        first_coords_by_site = {
            site: (number(lat), number(lon))
            for site, lat, lon in reversed(sites[required_paths[2]])
            if site is not None
        }
        locations = [
            first_coords_by_site[site]
            for site in ids
            if None not in first_coords_by_site.get(site, [None])
        ]
        match_counts = (
            sum(site is not None and record[1] == site for record in snapshots[path])
            for path in snapshot_paths
            for site in set(ids)
        )
        n_layers = len({edge[8] for edge in edges} - {None}) + 2
        centre = (mean(coords[axis] for coords in locations) for axis in (0, 1))
        expected.append(
            (
                folder,
                0,
                len(ids),
                sum(max(1, count) for count in match_counts),
                len(edges),
                n_layers,
                *centre,
            )
        )
    assert_same_rows(queries.run_working_folders(spark, data_dir), expected)


def list_partition_dirs(folder):
    return {
        unquote(path.name.partition("=")[2]): path
        for path in Path(folder).glob("folder=*")
    }


def test_reports_valid_folders_and_records_failure_reasons(spark, odd_dir, output):
    report_df = report_folders(
        *read_tables(spark, odd_dir, "workbook_files", "csv_files"), output
    )
    version_dir = current_folder(spark, output)
    failure_reasons = dict(spark.read.parquet(f"{version_dir}/failed").collect())
    assert failure_reasons.pop("cut").startswith("input/id.xlsx: unreadable")
    assert failure_reasons == {
        "no_info": "model/info.csv: missing",
        "bad_measure": "model/sample.csv: malformed_number",
        "damaged": "model/info.csv: bad_encoding",
        "lone": "input/id.xlsx: missing_sheet: sample",
    }

    row_counts = {"no_ids": 0, **dict(report_df.groupBy("folder").count().collect())}
    assert set(row_counts) == {"plain", "007", "東京 a=b%", "drifted", "no_ids"}
    assert {
        layer["folder"]: layer["features"]
        for layer in read_json_lines(f"{version_dir}/map/manifest")
    } == row_counts
    for folder, row_count in row_counts.items():
        (csv_path,) = list_part_files(list_partition_dirs(f"{version_dir}/csv")[folder])
        assert csv_path.read_bytes().startswith(
            b"\xef\xbb\xbfID,MEMO,LAT,LONG,VALUE1,VALUE2\n"
        )
        memos = [
            record[1] for record in parse_csv(csv_path.read_bytes(), "utf-8-sig")[1][1:]
        ]
        assert memos == [f"memo {n}" for n in range(row_count)]
        (collection,) = read_json_documents(
            list_partition_dirs(f"{version_dir}/geojson")[folder]
        )
        assert len(collection["features"]) == row_count
    points = read_json_lines(
        list_partition_dirs(f"{version_dir}/map/features")["plain"]
    )
    assert {point["id"]: point["properties"]["MEMO"] for point in points} == {
        str(n): f"memo {n}" for n in range(9)
    }


def test_folder_maps_order_line_layers_before_point_layer(spark, odd_dir, output):
    map_folders(read_table(spark, odd_dir, "csv_files"), output)
    version_dir = current_folder(spark, output)
    assert dict(spark.read.parquet(f"{version_dir}/failed").collect()) == {
        "bad_measure/model/id_id_relation.csv": "malformed_number",
        "damaged/model/id_id_relation.csv": "malformed",
    }

    manifests = group_by_key(
        (layer["folder"], layer)
        for layer in read_json_lines(f"{version_dir}/map/manifest")
    )
    assert [(layer["layer"], layer["features"]) for layer in manifests["no_ids"]] == [
        ("loc", 0)
    ]
    layers = sorted(manifests["plain"], key=lambda layer: layer["layer_order"])
    assert [layer["geometry_type"] for layer in layers] == ["LineString"] * (
        len(layers) - 1
    ) + ["Point"]
    features = read_json_lines(
        list_partition_dirs(f"{version_dir}/map/features")["plain"]
    )
    expected_order = [
        order for order, layer in enumerate(layers) for _ in range(layer["features"])
    ]
    assert [feature["layer_order"] for feature in features] == expected_order
    assert list(features[0]["properties"]) == [
        *dedupe_names(RELATION_HEADER.split(",")),
        "color",
        "weight",
    ]
    assert {
        name: type(value) for name, value in features[-1]["properties"].items()
    }.items() >= {
        ("TARGET_TYPE", str),
        ("SOURCE_LAT", float),
    }
