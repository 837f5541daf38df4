"""Test the side outputs that jobs write in addition to their named query's result."""

import pytest

from siteatlas import InputError
from siteatlas.analysis.maps import build_tile_pyramid
from siteatlas.analysis.snapshots import build_reading_history
from siteatlas.jobs import cleaning
from siteatlas.jobs.exports import export_partitioned
from siteatlas.jobs.loading import transcode_reading_files
from siteatlas.jobs.relation_map import export_relation_map
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.versions import current_folder
from tests.brute_force import number
from tests.building import (
    READING_HEADER,
    build_csv_bytes,
    read_json_lines,
    list_part_files,
    read_parquet_rows,
    create_input_df,
)
from tests.comparing import assert_same_rows


def test_quarantine_preserves_raw_strings(spark, output):
    rows = [
        ("2026/1/1", "a", " 1 ", None, "35", "139"),
        ("2026/1/1", "b", "1e1", "N/A", "35", "139"),
    ]
    readings_df = create_input_df(spark, "measurements", rows)
    typed_df, quarantine_df = cleaning.cast_readings(readings_df, output)
    assert_same_rows(typed_df, [("2026/1/1", "a", 1.0, None, "35", "139")])
    assert_same_rows(quarantine_df, rows[1:])
    with pytest.raises(InputError, match="N/A"):
        cleaning.cast_readings(readings_df, output, strict=True)


def test_each_relation_appears_once_in_valid_or_quarantine_output(
    spark, sample_dir, output
):
    relations_df, sites_df = read_tables(spark, sample_dir, "relations", "site_info")
    valid_df, quarantine_df = cleaning.validate_relations(
        relations_df, sites_df, output
    )
    assert_same_rows(valid_df.union(quarantine_df.drop("rules")), relations_df)


def test_rows_that_cannot_be_projected_are_reported(spark, output):
    rows = [
        (1, "a", "35", "139"),
        (2, "b", "90", "0"),
        (3, "c", None, "1"),
        (4, "d", "4256874", "15558811"),
    ]
    for srid, unprojected in {4326: rows[1:], 3857: rows[2:3]}.items():
        cleaning.project_sites(create_input_df(spark, "site_info", rows), output, srid)
        assert_same_rows(
            spark.read.parquet(f"{current_folder(spark, output)}/unprojected"),
            unprojected,
        )


def test_reading_history_rejects_missing_column(spark, sample_dir):
    measurements_df, snapshot_df = read_tables(
        spark, sample_dir, "measurements", "snapshot_rows"
    )
    with pytest.raises(InputError, match="value2"):
        build_reading_history(measurements_df, snapshot_df.drop("value2"))


def test_zoom_partition_can_be_read_independently(spark, sample_dir, output):
    tiles_df = build_tile_pyramid(
        *read_tables(spark, sample_dir, "site_info", "measurements")
    )
    export_partitioned(tiles_df, output, "tiles", "zoom")
    zoom_zero_df = spark.read.parquet(f"{current_folder(spark, output)}/tiles/zoom=0")
    assert_same_rows(zoom_zero_df.select("tile_x", "tile_y"), [(0, 0)])


def test_transcoding_appends_tag_column(spark, output):
    files_df = create_input_df(
        spark,
        "csv_files",
        [
            ("a/x.csv", build_csv_bytes(READING_HEADER, [list("髙12345")])),
            ("b/x.csv", b""),
        ],
    )
    transcode_reading_files(files_df, output, {"テスト": "あ"})
    published_dir = current_folder(spark, output)
    longest_csv = max(
        (path.read_text("utf-8") for path in list_part_files(f"{published_dir}/csv")),
        key=len,
    )
    assert longest_csv == f"\ufeffFOLDER,{READING_HEADER},テスト\na,髙,1,2,3,4,5,あ\n"
    assert_same_rows(
        spark.read.parquet(f"{published_dir}/rejected"), [("b/x.csv", "empty")]
    )


def test_written_layers_match_manifest(spark, odd_dir, output):
    export_relation_map(read_table(spark, odd_dir, "relations"), output)
    published_dir = current_folder(spark, output)
    *line_layers, point_layer = layers = sorted(
        read_json_lines(f"{published_dir}/map/manifest"),
        key=lambda layer: layer["layer_order"],
    )
    assert {"A->B", "A->B ", "a->b", "A/B", "不明", "loc", ""} <= {
        layer["layer"] for layer in line_layers
    }
    first_centre = [line_layers[0]["centre_lat"], line_layers[0]["centre_lon"]]
    assert [layer["view_centre"] for layer in layers] == [first_centre] + [None] * len(
        line_layers
    )
    for layer in layers:
        features = read_json_lines(
            f"{published_dir}/map/features/layer_order={layer['layer_order']}"
        )
        assert (len(features), sum("bbox" in feature for feature in features)) == (
            layer["features"],
            layer["drawn"],
        )
        if layer is point_layer:
            assert list(features[0]["properties"]) == [
                "source_id",
                "source_type",
                "source_lat",
                "source_lon",
            ]
        else:
            assert {feature["properties"]["rel_type"] for feature in features} == {
                layer["layer"]
            }

    missing_value_flags = [
        (
            row[0],
            row[9] is None,
            None in map(number, row[3:5] + row[7:9]),
            number(row[10]) is None,
        )
        for row in read_parquet_rows(odd_dir, "relations")
    ]
    assert_same_rows(
        spark.read.parquet(f"{published_dir}/incomplete"),
        [row for row in missing_value_flags if any(row[1:])],
    )
