"""End-to-end CLI tests that run each job on input files for three Tokyo sites with known results."""

import json
import shutil

import pytest

from siteatlas.cli import main
from siteatlas.plans import sql_terms
from siteatlas.plans.reports import entity_map_layer, popup_fields
from siteatlas.sinks.layers import read_layer
from siteatlas.storage import versions
from tests.brute_force import mean, parse_csv
from tests.building import (
    READING_HEADER,
    RELATION_HEADER,
    build_csv_bytes,
    read_json_documents,
    read_json_lines,
    list_part_files,
    build_sheet_rows_xml,
    build_workbook_bytes,
    write_files,
)
from tests.comparing import assert_same_rows, run_sql

SITES = {
    "1": ("35.6814279", "139.7671784"),
    "2": ("35.7140332", "139.7770907"),
    "3": ("35.68964035", "139.7005604"),
}
VALUES = {
    "1": [(100, 90), (200, 80)],
    "2": [(200, 80), (300, 70)],
    "3": [(300, 70), (100, 90)],
}
READINGS = [
    (f"2024/1/{day + 1}", site, *VALUES[site][day % 2], *SITES[site])
    for day in range(6)
    for site in SITES
]
LINKS = [
    ("1", "1", "B", 100),
    ("1", "2", "A", 40),
    ("2", "1", "A", 20),
    ("3", "1", "B", 500),
]
RELATIONS = [
    (src, "A", *SITES[src], dst, kind, *SITES[dst], f"A->{kind}", strength)
    for src, dst, kind, strength in LINKS
]


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "root" / "tokyo",
        {
            "input/id.xlsx": build_workbook_bytes(
                {"sample": build_sheet_rows_xml([("ID",), *SITES])}
            ),
            "model/info.csv": build_csv_bytes(
                "ID,LAT,LONG", [(site, *coords) for site, coords in SITES.items()]
            ),
            "model/sample.csv": build_csv_bytes(READING_HEADER, READINGS),
            "model/sample/2024-02-23_sample.csv": build_csv_bytes(
                READING_HEADER, READINGS
            ),
            "model/sample/2024-02-24_sample.csv": build_csv_bytes(READING_HEADER, []),
            "model/id_id_relation.csv": build_csv_bytes(RELATION_HEADER, RELATIONS),
        },
    )


@pytest.fixture
def run(spark, output, capsys):
    """Return a function that runs a CLI command and returns the output directory it prints."""

    def run_command(*args):
        assert main([*args, "--output", output]) == 0
        return capsys.readouterr().out.strip()

    return run_command


def build_report_input_args(folder, readings_path="model/sample.csv"):
    return [
        f"--ids={folder}/input/id.xlsx",
        f"--sites={folder}/model/info.csv",
        f"--readings={folder}/{readings_path}",
    ]


def read_csv_records(folder):
    return [
        record
        for path in list_part_files(folder)
        for record in parse_csv(path.read_bytes(), "utf-8-sig")[1][1:]
    ]


def assert_tokyo_report(version_dir):
    means = {"1": (150.0, 85.0), "2": (250.0, 75.0), "3": (200.0, 80.0)}
    rows = [[site, None, *SITES[site], *means[site]] for site in SITES]
    assert read_csv_records(f"{version_dir}/csv") == [
        row[:4] + [str(value) for value in row[4:]] for row in rows
    ]

    expected = [
        {
            "type": "Feature",
            "geometry": {
                "type": "Point",
                "coordinates": [float(row[3]), float(row[2])],
            },
            "properties": dict(
                zip(["ID", "MEMO", "LAT", "LONG", "VALUE1", "VALUE2"], row)
            ),
        }
        for row in rows
    ]
    assert [
        point
        for doc in read_json_documents(f"{version_dir}/geojson")
        for point in doc["features"]
    ] == expected
    points = {
        point["id"]: point for point in read_json_lines(f"{version_dir}/map/features")
    }
    assert [
        {key: points[feature_id][key] for key in expected[0]} for feature_id in "012"
    ] == expected
    (layer,) = read_json_lines(f"{version_dir}/map/manifest")
    assert (layer["layer"], layer["popup_fields"], layer["zoom"]) == (
        "id",
        ["ID", "VALUE1"],
        10,
    )
    assert layer["view_centre"] == pytest.approx(
        [35.695033816666665, 139.7482765], rel=1e-14
    )


def assert_tokyo_map(version_dir):
    features = read_json_lines(f"{version_dir}/map/features")
    assert {
        line["id"]: (line["layer_order"], *line["style"].values())
        for line in features
        if "style" in line
    } == {
        "0": (0, "#1f77b4", 2.6666666666666665),
        "1": (1, "#ff7f0e", 1.4166666666666665),
        "2": (1, "#ff7f0e", 1.0),
        "3": (0, "#1f77b4", 11.0),
    }
    assert sorted(point["id"] for point in features if point["layer_order"] == 2) == [
        "0",
        "1",
        "2",
        "3",
    ]
    keys = ("layer_order", "layer", "features", "min_x", "min_y", "max_x", "max_y")
    assert sorted(
        tuple(layer[key] for key in keys)
        for layer in read_json_lines(f"{version_dir}/map/manifest")
    ) == [
        (0, "A->B", 2, 139.7005604, 35.6814279, 139.7671784, 35.68964035),
        (1, "A->A", 2, 139.7671784, 35.6814279, 139.7770907, 35.7140332),
        (2, "loc", 4, 139.7005604, 35.6814279, 139.7770907, 35.7140332),
    ]


def test_report_rerun_publishes_new_version(run, folder):
    first_dir = run("report", *build_report_input_args(folder))
    second_dir = run(
        "report",
        *build_report_input_args(folder),
        "--standard-columns",
        "--srid",
        "3857",
    )
    assert first_dir != second_dir
    assert_tokyo_report(second_dir)
    assert (
        read_json_documents(f"{second_dir}/geojson")[0]["crs"]["properties"]["name"]
        == "urn:ogc:def:crs:EPSG::3857"
    )


@pytest.mark.parametrize("command", ["report", "report-folders"])
def test_report_preserves_input_columns_and_id_list_order(
    run, folder, tmp_path, command
):
    sheet = build_sheet_rows_xml(
        [
            ("担当 No.", None, "ID", "LAT", "lat"),
            ("007", "unnamed", "2", "x", "y"),
            (None, None, "9"),
            ("a", None, "1"),
        ]
    )
    sites = build_csv_bytes(
        "LAT,ID,,LONG,VALUE1,LAT_right",
        [("35", "1", "?", "139", "", "n"), ("36", "2", "?", "140", "v", None)],
    )
    write_files(
        tmp_path / "root/tokyo",
        {
            "input/id.xlsx": build_workbook_bytes({"sample": sheet}),
            "model/info.csv": sites,
        },
    )
    version_dir = run(
        command,
        *(
            build_report_input_args(folder)
            if command == "report"
            else ["--root", str(tmp_path / "root")]
        ),
    )

    header = [
        "担当 No.",
        "ID",
        "LAT",
        "lat",
        "LAT_right",
        "LONG",
        "VALUE1",
        "LAT_right_right",
        "VALUE1_right",
        "VALUE2",
    ]
    rows = [
        ["007", "2", "x", "y", "36", "140", "v", None, 250.0, 75.0],
        [None, "9", *[None] * 8],
        ["a", "1", None, None, "35", "139", "", "n", 150.0, 85.0],
    ]
    assert (
        parse_csv(list_part_files(f"{version_dir}/csv")[0].read_bytes(), "utf-8-sig")[
            1
        ][0]
        == header
    )
    assert read_csv_records(f"{version_dir}/csv") == [
        [cell and str(cell) for cell in row] for row in rows
    ]
    expected = [list(zip(header, row)) for row in rows]
    geojson_points = [
        point
        for doc in read_json_documents(f"{version_dir}/geojson")
        for point in doc["features"]
    ]
    for points in (
        geojson_points,
        sorted(
            read_json_lines(f"{version_dir}/map/features"),
            key=lambda point: point["id"],
        ),
    ):
        assert [list(point["properties"].items()) for point in points] == expected
        assert points[0]["geometry"]["coordinates"] == [140, 36]


def test_report_folders_command(run, folder, tmp_path):
    assert_tokyo_report(
        run("report-folders", "--root", str(tmp_path / "root"), "--standard-columns")
    )


def test_report_and_align_fail_on_unclosed_quote(spark, folder, tmp_path, output):
    # The CSV is intentionally malformed.
    malformed_csv = build_csv_bytes(
        READING_HEADER + '\n2026/1/1,1,10,1,35,"139', READINGS
    )
    write_files(
        tmp_path / "root/tokyo/model",
        {"sample.csv": malformed_csv, "sample/x_sample.csv": malformed_csv},
    )
    assert main(["report", *build_report_input_args(folder), "--output", output]) == 1
    assert (
        main(
            [
                "align",
                f"--ids={folder}/input/id.xlsx",
                f"--snapshots={folder}/model/sample",
                "--output",
                output,
            ]
        )
        == 1
    )
    assert versions.get_latest_version(spark, output) is None


def test_malformed_measures_are_reported_or_fail_in_strict_mode(
    spark, run, folder, tmp_path, output
):
    files = {
        "dirty.csv": b"ID,VALUE1,VALUE2\n1,N/A,2\n1,4,\n",
        "narrow.csv": b"ID,VALUE1\n1,2\n",
    }
    write_files(tmp_path / "root/tokyo", files)
    assert (
        main(
            [
                "report",
                *build_report_input_args(folder, "narrow.csv"),
                "--output",
                output,
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "report",
                *build_report_input_args(folder, "dirty.csv"),
                "--strict",
                "--output",
                output,
            ]
        )
        == 1
    )
    assert versions.get_latest_version(spark, output) is None
    version_dir = run("report", *build_report_input_args(folder, "dirty.csv"))
    assert [record[-2:] for record in read_csv_records(f"{version_dir}/csv")] == [
        ["4.0", "2.0"],
        [None, None],
        [None, None],
    ]
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/malformed").select("site_id", "value1"),
        [("1", "N/A")],
    )


def test_missing_input_is_reported_without_traceback(spark, folder, output, capsys):
    assert main(["map", "--relations", f"{folder}/absent.csv", "--output", output]) == 1
    assert "absent.csv" in capsys.readouterr().err


def test_map_command(spark, run, folder):
    version_dir = run("map", "--relations", f"{folder}/model/id_id_relation.csv")
    assert_tokyo_map(version_dir)
    second_layer = read_layer(spark, f"{version_dir}/map", 1).collect()
    assert sorted(json.loads(row.feature)["id"] for row in second_layer) == ["1", "2"]


def test_map_folders_command(run, folder, tmp_path):
    version_dir = run("map-folders", "--root", str(tmp_path / "root"))
    assert_tokyo_map(version_dir)
    first_feature = min(
        read_json_lines(f"{version_dir}/map/features"),
        key=lambda item: (item["layer_order"], item["id"]),
    )
    property_reprs = [
        repr(first_feature["properties"][name])
        for name in ("SOURCE_ID", "TARGET_TYPE.1", "RELATION")
    ]
    assert property_reprs == ["1", "'B'", "100"]


def test_map_and_map_folders_produce_same_properties(run, folder, tmp_path):
    records = [
        (*relation, "?", note, f"00{index}")
        for index, (relation, note) in enumerate(zip(RELATIONS, ["a", "", None, "1"]))
    ]
    write_files(
        tmp_path / "root/tokyo",
        {
            "model/id_id_relation.csv": build_csv_bytes(
                f"{RELATION_HEADER},,type,TYPE", records
            )
        },
    )
    layers = []
    for command in (
        ["map", f"--relations={folder}/model/id_id_relation.csv"],
        ["map-folders", f"--root={tmp_path}/root"],
    ):
        features_dir = f"{run(*command, '--collections')}/map/features"
        assert {path.suffix for path in list_part_files(features_dir)} == {".geojson"}
        layers.append(
            {
                doc["name"]: sorted(doc["features"], key=lambda feature: feature["id"])
                for doc in read_json_documents(features_dir)
            }
        )
    assert layers[0] == layers[1] and list(layers[0]) == ["A->B", "A->A", "loc"]
    assert [
        repr(layers[0]["A->A"][0]["properties"][name])
        for name in ("SOURCE_ID", "type", "TYPE.1")
    ] == ["1", "None", "1"]
    assert list(layers[0]["loc"][0]["properties"]) == RELATION_HEADER.split(",")[:4]


def test_files_skipped_by_spark_are_aligned_or_rejected(
    spark, run, folder, tmp_path, output
):
    root_arg = f"--root={tmp_path}/root"
    align_args = [f"--ids={folder}/input/id.xlsx", f"--snapshots={folder}/model/sample"]
    content = build_csv_bytes(READING_HEADER, READINGS[:4])
    write_files(
        tmp_path / "root/tokyo/model/sample",
        {"_b_sample.csv": content, ".hidden_sample.csv": content},
    )
    assert (
        len(read_csv_records(f"{run('align', *align_args)}/csv"))
        == len(READINGS) + 3 + 4
    )
    write_files(tmp_path / "root/tokyo/model/sample", {"c_sample.csv": b""})
    version_dir = run("align-folders", root_arg)
    assert spark.read.parquet(f"{version_dir}/rows").count() == len(READINGS) + 3 + 4
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/rejected"),
        [("tokyo/model/sample/c_sample.csv", "empty")],
    )
    for command in (["align-folders", root_arg, "--strict"], ["align", *align_args]):
        assert main([*command, "--output", output]) == 1


def test_run_folders_reprocesses_only_folders_with_changed_inputs(
    spark, run, folder, tmp_path
):
    def run_and_get_versions():
        version_dir = run("run-folders", "--root", str(tmp_path / "root"))
        return version_dir, dict(
            spark.read.parquet(f"{version_dir}/folders")
            .select("folder", "version")
            .collect()
        )

    for name in ("osaka", "kyoto"):
        shutil.copytree(folder, tmp_path / "root" / name)
    first_dir, versions_by_folder = run_and_get_versions()
    assert versions_by_folder == dict.fromkeys(["tokyo", "osaka", "kyoto"], "v000001")
    layers = sorted(
        (layer["layer_order"], layer["layer"])
        for layer in read_json_lines(f"{first_dir}/map/manifest")
    )
    assert layers[::3] == list(enumerate(["id", "A->B", "A->A", "loc"]))
    assert (
        len(read_csv_records(f"{first_dir}/aligned/folder=osaka")) == len(READINGS) + 3
    )

    write_files(tmp_path / "root", {"tokyo/notes.txt": b"no input"})
    assert run_and_get_versions() == (first_dir, versions_by_folder)
    write_files(
        tmp_path / "root",
        {
            "osaka/model/info.csv": b"ID,LAT,LONG\n",
            "kyoto/model/sample/x_sample.csv": b"ID\n",
        },
    )
    second_dir, versions_by_folder = run_and_get_versions()
    assert versions_by_folder == {"tokyo": "v000001", "osaka": "v000002", "kyoto": None}
    assert {path.parent.name for path in list_part_files(f"{second_dir}/csv")} == {
        "folder=osaka"
    }
    (bad_file,) = spark.read.parquet(f"{second_dir}/bad_files").collect()
    assert (
        bad_file.file_path == "kyoto/model/sample/x_sample.csv"
        and bad_file.reason.startswith("missing_columns")
    )


def test_query_persists_exports_and_resumes_from_them(spark, run, sample_dir, output):
    run("query", "--name", "write_layers", "--data", sample_dir)
    assert list_part_files(
        f"{versions.current_folder(spark, f'{output}/exports/write_layers')}/map/features"
    )
    version_dirs = [
        run("query", "--name", "stream_layer_legend", "--data", sample_dir)
        for _ in range(2)
    ]
    assert_same_rows(
        *(spark.read.parquet(f"{version_dir}/result") for version_dir in version_dirs)
    )
    assert (
        versions.get_latest_version(
            spark, f"{output}/exports/stream_layer_legend/table"
        ).number
        == 3
    )


def test_align_command(run, folder):
    version_dir = run(
        "align",
        "--ids",
        f"{folder}/input/id.xlsx",
        "--snapshots",
        f"{folder}/model/sample",
    )
    matched_rows = [
        ("2024-02-23_sample.csv", site, date, *map(str, rest))
        for date, site, *rest in READINGS
    ]
    null_padded_rows = [("2024-02-24_sample.csv", site, *[None] * 5) for site in SITES]
    assert_same_rows(
        read_csv_records(f"{version_dir}/csv"), matched_rows + null_padded_rows
    )


def test_align_folders_command(spark, run, folder, tmp_path, output):
    root = str(tmp_path / "root")
    assert (
        spark.read.parquet(
            f"{run('align-folders', '--root', root, '--strict')}/rows"
        ).count()
        == len(READINGS) + 3
    )
    write_files(
        tmp_path / "root", {"tokyo/model/sample/drifted_sample.csv": b"ID\n1\n"}
    )
    assert main(["align-folders", "--root", root, "--strict", "--output", output]) == 1


def test_query_command(spark, run, sample_dir):
    assert (
        spark.read.parquet(
            f"{run('query', '--name', 'head', '--data', sample_dir)}/result"
        ).count()
        == 5
    )


def test_report_layer_has_popups_and_shared_centre(spark, data_dir):
    _, report = run_sql(
        f"SELECT row_no, site_id, value1, x, y FROM {sql_terms.REPORT} ORDER BY row_no",
        data_dir,
    )
    centre = mean(row[4] for row in report), mean(row[3] for row in report)

    def parse_popup(popup):
        assert list(json.loads(popup)) == ["ID", "VALUE1"]
        return json.loads(popup).values()

    points = [
        (*row[:5], *parse_popup(row.popup), *row[6:])
        for row in entity_map_layer(spark, data_dir).collect()
    ]
    assert_same_rows(
        points,
        [
            (str(index), *row[1:], *row[1:3], *centre)
            for index, row in enumerate(report)
        ],
    )
    popups = [
        (row_no, *parse_popup(popup))
        for row_no, popup in popup_fields(spark, data_dir).collect()
    ]
    assert_same_rows(popups, [row[:3] for row in report])
