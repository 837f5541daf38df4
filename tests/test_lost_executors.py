"""Test that job results are unchanged when shuffle output is repeatedly dropped to simulate executor loss."""

import threading
from contextlib import contextmanager

import pytest

from siteatlas.operators import joins, quantiles
from siteatlas.plans.catalog import named_queries, sql_statement
from siteatlas.session import scoped_settings
from tests.comparing import assert_matches_sql, assert_same_rows

EXECUTOR_LOSS_INTERVAL_SECONDS = 0.7
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        # Back off exponentially so the job eventually completes, even on a slow machine.
        delay_seconds = EXECUTOR_LOSS_INTERVAL_SECONDS
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        with scoped_settings(spark, FORCE_SHUFFLE_CONF):
            yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "relation_lines",
        "measurement_outliers",
        "upsert_snapshots",
        "relation_components",
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, odd_dir, many_ranges, monkeypatch, name
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(quantiles, "MAX_ROWS_PER_GROUP", 20)
    query = named_queries()[name]
    reference_sql = sql_statement(query)
    baseline_rows = None if reference_sql else query(spark, odd_dir).collect()
    with losing_shuffle_output(spark):
        if reference_sql:
            assert_matches_sql(query(spark, odd_dir), reference_sql, odd_dir)
        else:
            assert_same_rows(query(spark, odd_dir), baseline_rows)
