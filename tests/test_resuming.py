"""Test that incremental jobs and streams resume correctly after an interruption."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from siteatlas.jobs import snapshots
from siteatlas.plans import snapshots as snapshot_plans
from siteatlas.plans import streams as stream_plans
from siteatlas.session import scoped_settings
from siteatlas.sources.tables import read_table, read_tables, table_location
from siteatlas.storage import filesystem, versions
from siteatlas.streaming import listed, summaries
from siteatlas.streaming.running import backfill, result_location
from tests.brute_force import day
from tests.building import read_parquet_rows, create_input_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import SNAPSHOT_FILE_NAMES


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopping(at_version, published):
    """Interrupt the job once `at_version` is written: just after publishing if `published`, otherwise just before."""
    original_create_marker = filesystem.create_marker

    def create_marker_with_failure(spark, location):
        should_interrupt = f"/v{at_version:06d}" in location and location.endswith(
            "_PUBLISHED"
        )
        if published or not should_interrupt:
            original_create_marker(spark, location)
        if should_interrupt:
            raise SimulatedInterruption("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedInterruption, StreamingQueryException), match="by the test"
    ):
        patch.setattr(filesystem, "create_marker", create_marker_with_failure)
        yield


def get_undated_rows(rows):
    return [row for row in rows if row[-5] is None or day(row[-6]) is None]


def test_generates_only_missing_snapshot_reports(spark, odd_dir, output):
    ids_df, sites_df, files_df, snapshot_df = read_tables(
        spark, odd_dir, "id_list", "site_info", "snapshot_files", "snapshot_rows"
    )
    assert (
        snapshots.report_new_snapshots(
            ids_df,
            sites_df,
            files_df.filter(files_df.file_name == SNAPSHOT_FILE_NAMES[0]),
            snapshot_df,
            output,
        )
        == 1
    )
    with stopping(2, published=False):
        snapshots.report_new_snapshots(ids_df, sites_df, files_df, snapshot_df, output)
    assert (
        snapshots.report_new_snapshots(ids_df, sites_df, files_df, snapshot_df, output)
        == 3
    )
    assert (
        snapshots.report_new_snapshots(ids_df, sites_df, files_df, snapshot_df, output)
        == 0
    )
    reports_df = snapshots.read_snapshot_reports(spark, output)
    assert_matches_sql(
        reports_df, snapshot_plans.ENTITY_REPORT_PER_SNAPSHOT_SQL, odd_dir
    )


def test_snapshot_merge_resumes_and_late_file_does_not_overwrite_newer_rows(
    spark, odd_dir, output
):
    measurements_df, files_df, snapshot_df = read_tables(
        spark, odd_dir, "measurements", "snapshot_files", "snapshot_rows"
    )
    snapshots.init_readings_table(measurements_df, output)
    assert snapshots.merge_snapshots(files_df, snapshot_df, output, max_files=2) == 2
    with stopping(3, published=False):
        snapshots.merge_snapshots(files_df, snapshot_df, output)
    snapshots.init_readings_table(measurements_df, output)
    for _ in range(2):
        assert snapshots.merge_snapshots(files_df, snapshot_df, output) == 0

    readings_table = snapshots.get_current_readings_table(spark, output)
    assert_matches_sql(
        readings_table.read(), snapshot_plans.UPSERT_SNAPSHOTS_SQL, odd_dir
    )
    assert_same_rows(readings_table.log("applied"), files_df)
    input_rows = [(None, *row) for row in read_parquet_rows(odd_dir, "measurements")]
    input_rows += [
        row[1:]
        for row in read_parquet_rows(odd_dir, "snapshot_rows")
        if row[1] in SNAPSHOT_FILE_NAMES
    ]
    assert_same_rows(readings_table.log("quarantine"), get_undated_rows(input_rows))


def test_merge_reads_and_rewrites_only_affected_partitions(spark, output):
    base_rows = [
        (f"2026/1/{day_of_month}", site, "1", None, None, None)
        for day_of_month in range(1, 6)
        for site in "ab"
    ]
    snapshots.init_readings_table(
        create_input_df(spark, "measurements", base_rows), output
    )
    # Temporarily corrupt the files in the other day partitions so the merge fails if it reads any of them.
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(output).glob("v*/rows/day=*[1245]/part-*")
    }
    for path, content in unaffected_files.items():
        path.write_bytes(bytes(len(content)))
    snapshot_df = create_input_df(
        spark, "snapshot_rows", [(1, "f", "2026/1/3", "a", "2", None, None, None)]
    )
    snapshots.merge_snapshots(
        create_input_df(spark, "snapshot_files", [("f", None)]), snapshot_df, output
    )
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    assert len(unaffected_files) == 4
    assert [path.name for path in Path(output).glob("v000002/rows/day=*")] == [
        "day=2026-01-03"
    ]
    assert_same_rows(
        snapshots.get_current_readings_table(spark, output)
        .read()
        .groupBy("value1")
        .count(),
        [("1", 9), ("2", 1)],
    )


def test_location_merge_is_idempotent_and_ignores_stale_updates(spark, odd_dir, output):
    sites_df, snapshot_df = read_tables(spark, odd_dir, "site_info", "snapshot_rows")
    locations_table = snapshots.get_current_locations_table(spark, output)
    snapshots.init_locations_table(sites_df, output)
    with stopping(2, published=False):
        snapshots.merge_locations(snapshot_df, output)
    assert {row.outcome for row in locations_table.read().collect()} == {"kept"}
    for updates_df in (
        snapshot_df,
        snapshot_df,
        snapshot_df.filter(snapshot_df.file_name == SNAPSHOT_FILE_NAMES[0]),
    ):
        snapshots.merge_locations(updates_df, output)
    assert_matches_sql(
        locations_table.read().drop("last_report"),
        snapshot_plans.UPSERT_SITE_LOCATIONS_SQL,
        odd_dir,
    )


STREAMS = {
    "stream_daily_means": (
        summaries.maintain_daily_means,
        summaries.read_daily_means,
        ["measurements"],
    ),
    "stream_latest_readings": (
        summaries.maintain_latest_readings,
        summaries.read_latest_readings,
        ["snapshot_rows"],
    ),
    "stream_layer_legend": (
        summaries.maintain_legend,
        summaries.read_legend,
        ["relations"],
    ),
    "stream_snapshot_ingest": (
        listed.maintain_readings,
        listed.read_readings,
        ["snapshot_rows", "id_list"],
    ),
    "stream_entity_report": (
        listed.maintain_report,
        listed.read_report,
        ["snapshot_rows", "id_list", "site_info", "measurements"],
    ),
}


def test_backfill_processes_appended_files(spark, odd_dir, tmp_path, output):
    readings_df = read_table(spark, odd_dir, "measurements")
    landing_dir = str(tmp_path / "landing")
    for batch_filter, n_files in (("site_id <=> '1'", 1), ("NOT site_id <=> '1'", 3)):
        readings_df.filter(batch_filter).repartition(n_files).write.parquet(
            landing_dir, mode="append"
        )
        backfill(spark, landing_dir, output, summaries.maintain_daily_means)
    assert_matches_sql(
        summaries.read_daily_means(spark, output),
        stream_plans.STREAM_DAILY_MEANS_SQL,
        odd_dir,
    )


@pytest.mark.parametrize("n_files", [1, 6])
@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_rows_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, output, name, n_files
):
    maintain_result, read_result, (stream_table, *static_tables) = STREAMS[name]
    source_path = table_location(odd_dir, stream_table)
    if n_files > 1:
        spark.read.parquet(source_path).repartition(n_files).write.parquet(
            source_path := str(tmp_path / "table")
        )

    def run_backfill():
        static_dfs = [read_table(spark, odd_dir, table) for table in static_tables]
        backfill(
            spark,
            source_path,
            output,
            lambda stream, location: maintain_result(stream, *static_dfs, location),
        )
        return len(
            list(versions.iter_published_versions(spark, result_location(output)))
        )

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        with stopping(2, published=False):
            run_backfill()
        with stopping(3, published=True):
            run_backfill()
        assert run_backfill() == run_backfill() >= 3

    assert_matches_sql(
        read_result(spark, output),
        getattr(stream_plans, f"{name.upper()}_SQL"),
        odd_dir,
    )
    if name == "stream_snapshot_ingest":
        assert_same_rows(
            listed.read_quarantine(spark, output),
            get_undated_rows(read_parquet_rows(odd_dir, "snapshot_rows")),
        )
