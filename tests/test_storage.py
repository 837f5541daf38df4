from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from siteatlas.session import run_concurrently, scoped_settings
from siteatlas.storage import filesystem, versions
from siteatlas.storage.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
    shared_folder,
)
from siteatlas.storage.upserts import UpsertTable
from tests.comparing import assert_same_rows


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, n_rows = materialize_with_count(spark.range(7))
    assert n_rows == 7
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    outer_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    assert [
        filesystem.exists(spark, path)
        for path in (outer_path, *scoped_paths, write_scratch_file())
    ] == [True, False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_publish_preserves_previous_output_until_rerun(spark, output):
    def write(text, interrupt=False):
        with versions.publish(spark, output) as version_dir:
            Path(version_dir, "result").write_text(text)
            if interrupt:
                raise KeyboardInterrupt

    def read():
        return Path(versions.current_folder(spark, output), "result").read_text()

    with pytest.raises(FileNotFoundError):
        read()
    write("old")
    with pytest.raises(KeyboardInterrupt):
        write("half", interrupt=True)
    assert read() == "old"
    write("new")
    assert read() == "new"


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, output):
    table, expected = UpsertTable(spark, output, ("key",), max_change_sets=2), {}
    batches = [
        {"a": [1, 1], "b": [2]},
        {"a": [3]},
        {"c": [4, 5]},
        {"a": [6, 7]},
        {"c": [8]},
    ]
    for tag, batch in enumerate(batches):
        changes_df = spark.createDataFrame(
            [(key, value) for key in batch for value in batch[key]], ["key", "value"]
        )
        table.upsert(
            changes_df.coalesce(1), str(tag), logs={"steps": spark.range(tag, tag + 1)}
        )
        expected |= batch
        assert_same_rows(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )
        assert table.last_tag() == str(tag)
        assert len(table.read().inputFiles()) <= 3
    assert_same_rows(table.log("steps"), spark.range(len(batches)))


def test_publish_and_read_filesystem_calls_do_not_grow_with_version_count(
    spark, output, monkeypatch
):
    calls, original_locate = [], filesystem._locate
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: calls.append(args) or original_locate(*args),
    )
    call_counts = []
    for n_versions in (20, 200):
        for version in range(1, n_versions):
            Path(output, f"v{version:06d}").mkdir(parents=True, exist_ok=True)
            Path(output, f"v{version:06d}", "_PUBLISHED").touch()
        calls.clear()
        assert versions.get_latest_version(spark, output).number == n_versions - 1
        with versions.publish(spark, output):
            assert versions.read_accumulated(spark, output, "rows") is None
        call_counts.append(len(calls))
    assert call_counts[0] == call_counts[1]


def test_setting_is_restored_after_last_overlapping_scope_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with scoped_settings(spark, {conf_key: "7"}):
            stack.enter_context(scoped_settings(spark, {conf_key: "7"}))
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key) == "0"


def test_run_concurrently_propagates_action_failure(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
