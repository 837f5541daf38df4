"""Use the Spark event log to check how many times each job scans its largest input."""

import json
from contextlib import contextmanager

import pytest

from siteatlas.plans.catalog import named_queries


@contextmanager
def logging_events(spark, folder):
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def count_scans(folder, table):
    """Count the scans of `table` that actually read files, across all logged query plans."""
    scan_accumulator_ids = set()
    updated_accumulator_ids = set()

    def visit(node):
        if f"/{table}.parquet" in node["metadata"].get("Location", ""):
            scan_accumulator_ids.update(
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of files read"
            )
        for child in node["children"]:
            visit(child)

    (log_path,) = folder.glob("test*")
    for event in map(json.loads, log_path.read_text().splitlines()):
        if "sparkPlanInfo" in event:
            visit(event["sparkPlanInfo"])
        updated_accumulator_ids.update(
            accumulator_id for accumulator_id, _ in event.get("accumUpdates", [])
        )
    return len(scan_accumulator_ids & updated_accumulator_ids)


@pytest.mark.parametrize(
    ("name", "table", "n_scans"),
    [
        ("write_layers", "relations", 3),
        ("source_points", "relations", 3),
        ("relation_validation", "relations", 2),
        ("measurement_outliers", "measurements", 1),
        ("entity_report", "measurements", 1),
        ("align_snapshots", "snapshot_rows", 2),
        ("upsert_snapshots", "snapshot_rows", 2),
        ("read_csv_glob", "csv_files", 1),
    ],
)
def test_scan_count_is_within_limit(
    spark, sample_dir, tmp_path, many_ranges, name, table, n_scans
):
    with logging_events(spark, tmp_path):
        named_queries()[name](spark, sample_dir).collect()
    assert 1 <= count_scans(tmp_path, table) <= n_scans
