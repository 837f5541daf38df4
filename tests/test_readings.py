"""Test how readings analysis is distributed across tasks."""

import datetime

from siteatlas.analysis import readings
from tests.comparing import assert_same_rows
from tests.measuring import task_metrics


def test_flatline_detection_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(readings, "READINGS_PER_TASK", 1_000, raising=False)
    uniform_df = spark.range(20_000).selectExpr(
        "string(id div 5) AS site_id",
        "'2024/1/' || (id % 5 + 1) AS obs_date",
        "string(IF(id < 5, 7, id)) AS value1",
    )
    duplicates_df = spark.range(10_000, numPartitions=40).selectExpr(
        "'0'", "'2024/1/3'", "'7.0'"
    )
    with task_metrics(spark, tmp_path) as tasks:
        periods = readings.find_flatline_periods(
            uniform_df.union(duplicates_df)
        ).collect()
    assert_same_rows(
        periods, [("0", 7.0, datetime.date(2024, 1, 1), datetime.date(2024, 1, 5), 5)]
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 2_500
    )
