"""Helpers for reading task metrics from the Spark event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path

from tests.test_scans import logging_events


@contextmanager
def task_metrics(spark, parent):
    """Yield a list that is populated on exit with the metrics of each task run inside the block."""
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    tasks = []
    with logging_events(spark, log_dir):
        yield tasks
    (log_file,) = log_dir.glob("test*")
    events = map(json.loads, log_file.read_text().splitlines())
    tasks.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def count_shuffled_rows(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_scanned_rows(tasks):
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def max_shuffle_read_rows(tasks):
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
