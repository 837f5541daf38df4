"""Compare partitioned files written directly by tasks with the output of Spark's writers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siteatlas.functions import geometry
from siteatlas.sinks import geojson, small_files
from siteatlas.storage.scratch import materialize
from tests.building import list_part_files

GROUPS = ["plain", None, "", "a/b", "..", "東京 a=b%", "\t\"#'*:?\\{}[]^", "長" * 200]


def read_part_files(directory):
    return [
        (path.parent.relative_to(directory), path.suffix, path.read_bytes())
        for path in list_part_files(directory)
    ]


def assert_matches_spark_without_sidecar_files(
    write, module, tmp_path, monkeypatch, subdir=""
):
    direct_dir = tmp_path / "direct" / subdir
    spark_dir = tmp_path / "by_spark" / subdir
    write(f"{tmp_path}/direct")
    assert sorted(direct_dir.glob("group=*/*")) == sorted(
        direct_dir.glob("group=*/part-*")
    )
    monkeypatch.setattr(module, "is_mounted", lambda *_: False)
    write(f"{tmp_path}/by_spark")
    assert read_part_files(direct_dir) and read_part_files(
        direct_dir
    ) == read_part_files(spark_dir)


def test_partitioned_geojson_matches_spark_without_sidecar_files(
    spark, tmp_path, monkeypatch
):
    df = spark.createDataFrame(
        [(name, n) for name in GROUPS for n in range(7)], ["group", "n"]
    ).coalesce(1)
    points_df = df.withColumn("geometry", geometry.point(F.lit(1.0), F.lit(2.0)))
    groups_df = spark.createDataFrame(
        [(name,) for name in [*GROUPS, "bare"]], ["group"]
    )

    def write(output_dir):
        geojson.write_geojson(
            points_df, output_dir, "x", groups=groups_df, max_bytes=400
        )

    assert_matches_spark_without_sidecar_files(write, geojson, tmp_path, monkeypatch)


def test_task_retries_do_not_duplicate_files(spark, output, monkeypatch):
    def materialize_twice(df):
        materialize(df)
        retried_df = materialize(df)
        return retried_df.union(retried_df)

    def write():
        df = spark.createDataFrame([("a", "one"), ("b", "two")], ["group", "text"])
        small_files.write_files(
            df,
            lambda part: small_files.split_into_files(part, "text", "", 9),
            output,
            ["group"],
            "txt",
        )

    monkeypatch.setattr(small_files, "materialize", materialize_twice)
    write()
    with pytest.raises(FileExistsError):
        write()
    assert read_part_files(output) == [
        (Path("group=a"), ".txt", b"one"),
        (Path("group=b"), ".txt", b"two"),
    ]
