"""Test the shuffle volume of snapshot merges and that all merge strategies produce the same table."""

import datetime

import pytest

from siteatlas.jobs import snapshots
from siteatlas.operators import joins
from siteatlas.session import scoped_settings
from tests.building import create_input_df
from tests.comparing import assert_same_rows
from tests.measuring import count_scanned_rows, count_shuffled_rows, task_metrics


def store_base(spark, output, n_sites):
    rows = [
        ("2024/1/1", str(site), "base", None, None, None) for site in range(n_sites)
    ]
    snapshots.init_readings_table(create_input_df(spark, "measurements", rows), output)


def merge_snapshot(spark, output, name, sites):
    files_df = create_input_df(
        spark, "snapshot_files", [(name, datetime.datetime(2024, 2, 1))]
    )
    rows = [
        (row_no, name, "2024/1/1", site, name, None, None, None)
        for row_no, site in enumerate(sites)
    ]
    snapshots.merge_snapshots(
        files_df, create_input_df(spark, "snapshot_rows", rows), output
    )


def value_counts(spark, output):
    return (
        snapshots.get_current_readings_table(spark, output)
        .read()
        .groupBy("value1")
        .count()
    )


@pytest.mark.parametrize(("max_keys", "most_shuffled"), [(10, 100), (0, 5_500)])
def test_existing_readings_are_shuffled_at_most_once(
    spark, output, tmp_path, monkeypatch, max_keys, most_shuffled
):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_KEYS", max_keys, raising=False)
    monkeypatch.setattr(snapshots, "SMALL_FILE_BYTES", 0, raising=False)
    store_base(spark, output, 5_000)
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), task_metrics(spark, tmp_path) as tasks:
        merge_snapshot(spark, output, "a", ["7", "7", "new"])
    assert_same_rows(value_counts(spark, output), [("base", 4_999), ("a", 3)])
    assert count_shuffled_rows(tasks) < most_shuffled


def test_merge_keeps_only_latest_snapshot_for_skewed_site(spark, output, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    store_base(spark, output, 50)
    merge_snapshot(spark, output, "b", ["7"] * 500 + ["8"])
    merge_snapshot(spark, output, "a", ["7", "9"] + ["8"] * 500)
    assert_same_rows(value_counts(spark, output), [("base", 47), ("b", 501), ("a", 1)])


@pytest.mark.parametrize(
    ("name", "expected"), [("c", [("b", 1), ("c", 2)]), ("a", [("b", 2), ("a", 1)])]
)
def test_updated_partition_is_scanned_once(
    spark, output, tmp_path, monkeypatch, name, expected
):
    monkeypatch.setattr(snapshots, "SMALL_FILE_BYTES", 0)
    store_base(spark, output, 5_000)
    merge_snapshot(spark, output, "b", ["7", "8"])
    with task_metrics(spark, tmp_path) as tasks:
        merge_snapshot(spark, output, name, ["8", "9"])
    assert_same_rows(value_counts(spark, output), [("base", 4_997), *expected])
    assert count_scanned_rows(tasks) < 5_500


@pytest.mark.parametrize(
    ("max_keys", "small_file_bytes"), [(100, 0), (100, 1_000_000), (1, 0), (0, 0)]
)
def test_all_strategies_handle_late_duplicate_and_undated_rows(
    spark, output, monkeypatch, max_keys, small_file_bytes
):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(snapshots, "SMALL_FILE_BYTES", small_file_bytes)
    sites_by_file = {
        "c": ["0", "1", "1"],
        "empty": [],
        "a": ["0", "1", "2", "2", "", None],
        "d": ["0"],
    }
    records = [
        (name, "2024/1/1", site)
        for name in sites_by_file
        for site in sites_by_file[name]
    ]
    records += [
        ("c", "0001/1/1", "0"),
        ("a", "0001/01/01", "0"),
        ("d", "2024/2/30", "3"),
        ("d", None, "3"),
    ]
    snapshot_df = create_input_df(
        spark,
        "snapshot_rows",
        [(row_no, *row, None, None, None, None) for row_no, row in enumerate(records)],
    )
    files_df = create_input_df(
        spark,
        "snapshot_files",
        [
            (name, datetime.datetime(2024, 2, 1, n))
            for n, name in enumerate(sites_by_file)
        ],
    )
    store_base(spark, output, 4)
    readings_table = snapshots.get_current_readings_table(spark, output)
    assert readings_table.read().count() == 4
    assert [
        snapshots.merge_snapshots(files_df, snapshot_df, output, max_files=2)
        for _ in range(2)
    ] == [2, 0]

    expected_latest = [
        ("0", "d"),
        ("1", "c"),
        ("1", "c"),
        ("2", "a"),
        ("2", "a"),
        ("", "a"),
        ("3", None),
    ]
    assert_same_rows(
        readings_table.read().selectExpr("string(obs_day)", "site_id", "file_name"),
        [("0001-01-01", "0", "c"), *(("2024-01-01", *row) for row in expected_latest)],
    )
    assert_same_rows(
        readings_table.log("quarantine").select("file_name", "obs_date", "site_id"),
        [("a", "2024/1/1", None), ("d", "2024/2/30", "3"), ("d", None, "3")],
    )
    assert_same_rows(readings_table.log("applied"), files_df)
