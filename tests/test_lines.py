"""Compare per-group CSV and map files written directly by tasks with the output of Spark's writers."""

from pyspark.sql import functions as F

from siteatlas.functions import geometry
from siteatlas.sinks import csv, layers
from tests.test_sinks import EDGE_CASE_STRINGS
from tests.test_small_files import GROUPS, assert_matches_spark_without_sidecar_files

NON_NULL_GROUPS = [name for name in GROUPS if name is not None]


def test_grouped_csv_matches_spark_without_sidecar_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "MAX_ROWS_PER_FILE", 10)
    monkeypatch.setitem(csv._OPTIONS, "maxRecordsPerFile", 10)
    records = [
        (name, n, text, n / 3 or None, text)
        for name in NON_NULL_GROUPS
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(records, ["group", "position", "名前", "a.b", "c,d"])
    groups_df = spark.createDataFrame(
        [(name,) for name in [*NON_NULL_GROUPS, "bare"]], ["group"]
    )

    def write(output_dir):
        csv.write_csv_bom(df, output_dir, groups_df, position="position")

    assert_matches_spark_without_sidecar_files(write, csv, tmp_path, monkeypatch)


def test_grouped_maps_match_spark_without_sidecar_files(spark, tmp_path, monkeypatch):
    records = [
        (name, order, f"層{order}", "0")
        for name in NON_NULL_GROUPS
        for order in (2, 0, 1)
    ]
    df = spark.createDataFrame(records, ["group", "layer_order", "layer", "feature_id"])
    points_df = df.withColumn("geometry", geometry.point(F.lit(1.0), F.lit(2.0)))
    layers_df = layers.describe_layers(df, geometry.POINT, by="group")

    def write(output_dir):
        layers.write_layers(
            layers_df,
            layers.layer_features(points_df, F.struct("layer"), "group"),
            output_dir,
            1,
            "group",
        )

    assert_matches_spark_without_sidecar_files(
        write, layers, tmp_path, monkeypatch, "features"
    )
