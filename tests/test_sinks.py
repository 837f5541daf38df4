import json
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siteatlas.functions import geometry
from siteatlas.jobs.exports import export_csv, export_geojson
from siteatlas.plans.geometry import to_features
from siteatlas.schema import RELATION_HEADERS, RELATION_NUMBERS
from siteatlas.session import scoped_settings
from siteatlas.sinks import csv
from siteatlas.sinks.csv import read_csv_bom, write_csv_bom, write_sheets
from siteatlas.sinks.geojson import write_geojson
from tests.brute_force import number, parse_csv
from tests.building import (
    read_json_documents,
    read_json_lines,
    list_part_files,
    read_parquet_rows,
)
from tests.comparing import assert_same_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "#x",
]
EDGE_CASE_STRINGS += ["007", "髙😀", "x" * 70_000]


def create_points_df(spark, n_points):
    x = F.when(F.col("id") > 0, F.col("id").cast("double"))
    return spark.range(n_points, numPartitions=3).withColumn(
        "geometry", geometry.point(x, F.lit(35.5))
    )


def test_each_csv_part_file_is_independently_readable(spark, output):
    records = [(text, str(index), text) for index, text in enumerate(EDGE_CASE_STRINGS)]
    df = spark.createDataFrame(records, ["名前", "n", "a.b"]).repartition(3)
    write_csv_bom(df, output)
    parsed = [
        parse_csv(path.read_bytes(), "utf-8")[1] for path in list_part_files(output)
    ]
    assert [header for header, *_ in parsed] == [["\ufeff名前", "n", "a.b"]] * 3
    assert_same_rows([record for _, *body in parsed for record in body], records)
    assert_same_rows(read_csv_bom(spark, output, df.schema), records)


def test_position_column_preserves_row_order_across_files(spark, output, monkeypatch):
    monkeypatch.setattr(csv, "MAX_ROWS_PER_FILE", 20)
    df = spark.range(100).repartition(5).selectExpr("id", "id AS position")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_csv_bom(df, output, position="position")
    files = [path.read_text().split()[1:] for path in list_part_files(output)]
    assert len(files) == 5 and [int(line) for lines in files for line in lines] == list(
        range(100)
    )


def test_empty_dataframe_exports_header_only_csv(spark, output):
    output_dir = export_csv(spark.range(5).filter("false"), output)
    assert [path.read_bytes() for path in list_part_files(output_dir)] == [
        b"\xef\xbb\xbfid\n"
    ]


def test_path_unsafe_group_values_get_distinct_partitions(spark, output):
    names = ["", "a/b", "/" * 80, "長" * 200, "長" * 201]
    df = spark.createDataFrame(list(enumerate(names)), ["n", "group"])
    write_csv_bom(df.filter("n < 4"), output, groups=df.select("group"))
    value_by_label = {
        entry["label"]: entry["value"] for entry in read_json_lines(f"{output}/_labels")
    }
    labels = [
        unquote(path.name.partition("=")[2]) for path in Path(output).glob("group=*")
    ]
    assert sorted(value_by_label.get(label, label) for label in labels) == sorted(names)


def test_sheets_with_different_schemas_preserve_row_order_across_files(spark, output):
    headers = [("wide", ["ID", "id", "a,b"]), ("narrow", ["N"]), ("bare", ["X"])]
    records = [
        ("wide", n, [str(n), text, None]) for n, text in enumerate(EDGE_CASE_STRINGS)
    ] + [("narrow", 0, ["1"])]
    df = spark.createDataFrame(
        records[::-1], "name string, position long, cells array<string>"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_sheets(
            df, spark.createDataFrame(headers, ["name", "header"]), output, max_rows=3
        )
    for name, (first_col, *other_cols) in headers:
        parsed = [
            parse_csv(path.read_bytes(), "utf-8")[1]
            for path in list_part_files(f"{output}/name={name}")
        ]
        assert parsed and all(
            header == [f"\ufeff{first_col}", *other_cols] and len(body) <= 3
            for header, *body in parsed
        )
        assert [record for _, *body in parsed for record in body] == [
            row[2] for row in records if row[0] == name
        ]


def test_geojson_preserves_edge_case_strings(spark, output):
    texts = [*EDGE_CASE_STRINGS, "\x01\x02"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    write_geojson(
        df.withColumn("geometry", geometry.point(F.lit(1.0), F.lit(2.0))), output, "x"
    )
    assert [
        feature["properties"]["text"]
        for doc in read_json_documents(output)
        for feature in doc["features"]
    ] == texts


def test_rejects_first_column_name_that_requires_quoting(spark, output):
    with pytest.raises(ValueError, match="byte-order mark"):
        write_csv_bom(spark.range(1).toDF("a,b"), output)


def test_each_geojson_file_is_a_feature_collection_of_bounded_size(spark, output):
    write_geojson(
        create_points_df(spark, 100).filter("id >= 50"),
        output,
        'a "name"',
        geometry.JGD2011,
        max_bytes=1_000,
    )
    collections = read_json_documents(output)
    assert len(collections) > 3
    assert all(
        path.stat().st_size < 1_400 and path.suffix == ".geojson"
        for path in list_part_files(output)
    )
    metadata = {
        (doc["type"], doc["name"], doc["crs"]["properties"]["name"])
        for doc in collections
    }
    assert metadata == {("FeatureCollection", 'a "name"', "urn:ogc:def:crs:EPSG::6668")}
    features = [feature for doc in collections for feature in doc["features"]]
    assert sorted(features, key=lambda feature: feature["properties"]["id"]) == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [n, 35.5]},
            "properties": {"id": n},
        }
        for n in range(50, 100)
    ]


def test_null_and_non_finite_values_are_written_as_json_null(spark, output):
    exprs = ("string(NULL) AS text", "double('NaN') AS `a.b`", "double('-inf') AS c")
    df = create_points_df(spark, 1).selectExpr("geometry", *exprs)
    features = [
        feature
        for doc in read_json_documents(export_geojson(df, output, "x"))
        for feature in doc["features"]
    ]
    assert features == [
        {
            "type": "Feature",
            "geometry": None,
            "properties": {"text": None, "a.b": None, "c": None},
        }
    ]


def test_empty_dataframe_exports_empty_feature_collection(spark, output):
    output_dir = export_geojson(create_points_df(spark, 5).filter("false"), output, "x")
    assert [
        collection["features"] for collection in read_json_documents(output_dir)
    ] == [[]]


def test_reprojection_is_idempotent_and_rejects_unsupported_srids(spark):
    tokyo_df = spark.range(1).select(
        geometry.point(F.lit(139.7671784), F.lit(35.6814279), geometry.JGD2011).alias(
            "g"
        )
    )
    mercator_col = geometry.to_web_mercator(F.col("g")).alias("g")
    once = tokyo_df.select(mercator_col).first().g
    twice = tokyo_df.select(mercator_col).select(mercator_col).first().g
    assert (once.x1, once.y1, once.srid) == pytest.approx(
        (15558811.129, 4256874.419, 3857), abs=1e-3
    )
    assert twice == once
    with pytest.raises(ValueError, match="EPSG:2451"):
        geometry.set_crs(F.col("g"), 2451)
    with pytest.raises(PySparkException, match="EPSG:2451"):
        tokyo_df.select(F.col("g").withField("srid", F.lit(2451)).alias("g")).select(
            mercator_col
        ).collect()


def test_features_include_id_bbox_and_typed_properties(spark, data_dir):
    expected = {}
    for index, (row_no, *cells) in enumerate(
        sorted(read_parquet_rows(data_dir, "relations"))
    ):
        properties = dict(zip(RELATION_HEADERS, cells))
        properties |= {name: number(properties[name]) for name in RELATION_NUMBERS}
        endpoints = [
            [properties[f"{prefix}_lon"], properties[f"{prefix}_lat"]]
            for prefix in ("source", "target")
        ]
        expected[row_no] = {
            "type": "Feature",
            "id": str(index),
            "geometry": None,
            "properties": properties,
        }
        if None not in endpoints[0] + endpoints[1]:
            bbox = [*map(min, *endpoints), *map(max, *endpoints)]
            expected[row_no] |= {
                "bbox": bbox,
                "geometry": {"type": "LineString", "coordinates": endpoints},
            }

    rows = to_features(spark, data_dir).collect()
    assert {row.row_no: json.loads(row.feature) for row in rows} == expected
    bboxes = [
        (row_no, feature["id"], *feature.get("bbox", [None] * 4))
        for row_no, feature in expected.items()
    ]
    assert_same_rows([row[:-1] for row in rows], bboxes)
