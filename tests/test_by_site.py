"""Test shuffle volume of per-site daily aggregations and that all partitioning strategies agree. Data is synthetic."""

import pytest

from siteatlas.analysis import by_site, network
from siteatlas.analysis.readings import compute_rolling_means
from siteatlas.analysis.terms import filter_dated_readings
from siteatlas.plans.catalog import named_queries, sql_statement
from siteatlas.session import PARTITION_BYTES_SETTING, partition_bytes, scoped_settings
from tests.building import write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import max_shuffle_read_rows, count_shuffled_rows, task_metrics

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
PARTITIONING_STRATEGIES = {
    "dealt": {"BUSY_SHARE_OF_TASK": float("inf"), "MAX_READINGS_PER_DAY": 1_000},
    "one_busy": {"MAX_BUSY_SITES": 1, "MAX_READINGS_PER_DAY": 1_000},
    "all_busy": {"BUSY_SHARE_OF_TASK": 0},
    "combined": {"BUSY_SHARE_OF_TASK": float("inf"), "MAX_READINGS_PER_DAY": 0},
}


def create_20_day_readings(spark, n_sites, per_day=1):
    ids_df = spark.range(n_sites * per_day * 20, numPartitions=4)
    site_days_df = ids_df.selectExpr(
        f"string(id % {n_sites}) AS site_id",
        f"string(id div {n_sites * per_day} + 1) AS day",
    )
    return site_days_df.selectExpr(
        "site_id", "'2024/1/' || day AS obs_date", "day AS value1", "'1' AS value2"
    )


def correlate(readings):
    relations = readings.sparkSession.createDataFrame(
        [("0", "1", "1")], ["source_id", "target_id", "strength"]
    )
    assert_same_rows(
        network.correlate_related_sites(relations, readings), [("0", "1", 20, 1.0)]
    )


def smooth(readings):
    last_day_rows = [
        row
        for row in compute_rolling_means(readings).collect()
        if row.obs_day.day == 20
    ]
    assert [(row.n_days, row.value1, row.value2) for row in last_day_rows] == [
        (7, 17.0, 1.0)
    ] * 1_000


@pytest.fixture(params=[correlate, smooth])
def analyse(request):
    return request.param


def test_daily_readings_are_shuffled_once_without_skew_from_hot_site(
    spark, tmp_path, analyse
):
    readings = create_20_day_readings(spark, 1_000).union(
        create_20_day_readings(spark, 1, per_day=500)
    )
    with scoped_settings(spark, NO_COALESCE_CONF), task_metrics(
        spark, tmp_path
    ) as tasks:
        analyse(readings)
    assert count_shuffled_rows(tasks) < 23_000
    assert (
        max_shuffle_read_rows(tasks)
        < 20_000 / spark.sparkContext.defaultParallelism + 2_000
    )


def test_high_frequency_readings_are_aggregated_before_shuffle(
    spark, tmp_path, analyse
):
    with task_metrics(spark, tmp_path) as tasks:
        analyse(create_20_day_readings(spark, 1_000, per_day=10))
    assert count_shuffled_rows(tasks) < 43_000


def test_partition_count_scales_with_reading_count(spark, monkeypatch):
    monkeypatch.setattr(by_site, "MAX_READINGS_PER_TASK", 500)
    readings = create_20_day_readings(spark, 2_500)
    (partitioned_df,) = by_site.split_by_site(filter_dated_readings(readings), readings)
    assert partitioned_df.rdd.getNumPartitions() >= 100


def test_daily_series_is_sorted_by_date_regardless_of_input_order(spark):
    unsorted_df = spark.range(20).selectExpr(
        "'a' AS site_id", "date_from_unix_date(id * 7 % 20) AS obs_day", "1D AS value"
    )
    (days,) = (
        network._build_daily_series(unsorted_df).selectExpr("map_keys(days)").first()
    )
    assert len(days) == 20 and days == sorted(days)


def test_series_join_uses_half_the_configured_partition_size(spark, tmp_path):
    relations = spark.range(8_000).selectExpr(
        "string(id) source_id", "string(id + 1) target_id", "'1' strength"
    )
    settings = {
        PARTITION_BYTES_SETTING: "200000",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings), task_metrics(spark, tmp_path) as tasks:
        assert (
            len(
                network.correlate_related_sites(
                    relations, create_20_day_readings(spark, 1_000)
                ).collect()
            )
            == 8_000
        )
        assert partition_bytes(spark) == 200_000
    assert (
        max(task["Shuffle Read Metrics"]["Local Bytes Read"] for task in tasks)
        < 110_000
    )


@pytest.mark.parametrize("route", PARTITIONING_STRATEGIES)
@pytest.mark.parametrize("name", ["related_site_correlation", "rolling_site_means"])
def test_each_strategy_handles_null_duplicate_and_malformed_rows(
    spark, tmp_path, monkeypatch, name, route
):
    for setting, value in PARTITIONING_STRATEGIES[route].items():
        monkeypatch.setattr(by_site, setting, value)
    sites = ["17", "0017", "17 ", "", "東京", None]
    rows = [
        (f"2024/1/{day}", site, str(day**n), None)
        for n, site in enumerate(sites)
        for day in (9, 1, 2, 7, 8)
    ]
    rows += [("2024/01/02", "", " 5 ", "1e2")] * 200 + [
        ("2024/1/7", "0017", "3", "2")
    ] * 2
    rows += [(date, "17", "9", "9") for date in (None, "", "2024/2/30")] + [
        ("2024/1/3", "blank", "NaN", "")
    ]
    pairs = [
        (source, target) for source in sites for target in (*sites, "blank", "silent")
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=[(*row, None, None) for row in rows],
        relations=[
            (n, source, *[None] * 3, target, *[None] * 5)
            for n, (source, target) in enumerate(pairs)
        ],
    )
    query = named_queries()[name]
    assert_matches_sql(query(spark, data_dir), sql_statement(query), data_dir)
