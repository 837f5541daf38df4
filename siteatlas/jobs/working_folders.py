"""Incrementally build the report, aligned snapshots and map for each working folder.

Each run publishes one version, containing the outputs of the rebuilt folders and two tables covering all folders:

    folders/     per-folder counts, map centre, input `fingerprint` and the `version` that holds its outputs
    bad_files/   each missing or invalid file, with the reason

A folder's outputs are therefore updated atomically, and `folders` points to the current ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas import schema
from siteatlas.jobs.entity_report import ZOOM, build_report_layer, build_report_writers
from siteatlas.jobs.folder_maps import read_relation_files, styled_maps
from siteatlas.jobs.folder_reports import align_snapshots_by_folder, read_report_inputs
from siteatlas.operators.frames import select_as, union_all
from siteatlas.operators.joins import lookup
from siteatlas.session import run_concurrently, scoped_settings
from siteatlas.sinks.csv import write_csv_bom
from siteatlas.sinks.grouping import SMALL_FILE_SETTINGS
from siteatlas.sinks.layers import write_layers
from siteatlas.sources.files import folder_name, filter_by_folder_glob
from siteatlas.sources.folders import read_folder_snapshots
from siteatlas.storage import versions
from siteatlas.storage.scratch import materialize, materialize_with_count, write_table

_REQUIRED_CSV = (schema.SITE_FILE, schema.READING_FILE, schema.RELATION_FILE)


def run_working_folders(
    workbooks: DataFrame, csv_files: DataFrame, output: str
) -> DataFrame:
    """Publish `csv`, `geojson`, `aligned` and `map` for each folder whose input files changed, and return `folders`.

    A folder with any bad file gets no outputs, and its columns after `bad_files` are null. Deleted folders are dropped.
    """
    spark = workbooks.sparkSession
    latest_version = versions.get_latest_version(workbooks.sparkSession, output)
    current = materialize(_compute_fingerprints(workbooks, csv_files))

    stale, carried_over = current, {}
    if latest_version is not None:
        previous = {
            name: spark.read.parquet(f"{latest_version.folder}/{name}")
            for name in ("folders", "bad_files")
        }
        unchanged, n_unchanged = materialize_with_count(
            current.join(previous["folders"], current.columns, "semi")
        )
        if n_unchanged == current.count() == previous["folders"].count():
            return previous["folders"]
        stale = materialize(current.join(unchanged, "folder", "anti"))
        workbooks = _filter_by_folders(workbooks, stale)
        csv_files = _filter_by_folders(csv_files, stale)
        carried_over = {
            name: [df.join(unchanged, "folder", "semi")]
            for name, df in previous.items()
        }

    with versions.publish(spark, output) as version_dir, scoped_settings(
        spark, SMALL_FILE_SETTINGS
    ):
        rebuilt, bad_files = _rebuild_folders(stale, workbooks, csv_files, version_dir)
        union_all([bad_files, *carried_over.get("bad_files", [])]).write.parquet(
            f"{version_dir}/bad_files"
        )
        return write_table(
            union_all([rebuilt, *carried_over.get("folders", [])]),
            f"{version_dir}/folders",
        )


def _compute_fingerprints(workbooks: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Return every `folder` with a `fingerprint` of its input files, ignoring any other files."""
    inputs = filter_by_folder_glob(
        workbooks, schema.ID_WORKBOOK
    ), filter_by_folder_glob(csv_files, *_REQUIRED_CSV, schema.SNAPSHOT_FILES)
    zero_hashes = [
        df.select(folder_name(), F.lit(0).cast("long").alias("hash"))
        for df in (workbooks, csv_files)
    ]
    file_hashes = [
        df.select(folder_name(), F.xxhash64("file_path", "file_bytes").alias("hash"))
        for df in inputs
    ]
    return (
        union_all(zero_hashes + file_hashes)
        .groupBy("folder")
        .agg(F.bit_xor("hash").alias("fingerprint"))
    )


def _filter_by_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    return lookup(files.select("*", folder_name()), folders, "folder", "semi").drop(
        "folder"
    )


def _rebuild_folders(
    folders: DataFrame, workbooks: DataFrame, csv_files: DataFrame, version_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write outputs for the folders with no bad files, and return the new `folders` and `bad_files` rows."""
    spark = folders.sparkSession
    inputs, snapshots, relations = run_concurrently(
        spark,
        partial(read_report_inputs, workbooks, csv_files),
        lambda: read_folder_snapshots(csv_files).stored(),
        partial(read_relation_files, csv_files),
    )
    required = F.array(
        *(
            F.concat("folder", F.lit(f"/{path}"))
            for path in (schema.ID_WORKBOOK, *_REQUIRED_CSV)
        )
    )
    present = union_all(
        loaded.files.select("file_path") for loaded in (*inputs, relations)
    )
    missing = folders.select(F.explode(required).alias("file_path")).join(
        present, "file_path", "anti"
    )
    error_dfs = [
        missing.withColumn("reason", F.lit("missing")),
        inputs.rejected,
        snapshots.rejected,
        relations.rejected,
    ]
    bad_files = materialize(
        union_all(df.select(folder_name(), "file_path", "reason") for df in error_dfs)
    )
    valid_folders = materialize(
        folders.select("folder").join(bad_files, "folder", "anti")
    )

    report, aligned, maps = run_concurrently(
        spark,
        partial(inputs.report, valid_folders),
        lambda: materialize(
            align_snapshots_by_folder(
                lookup(inputs.ids.rows, valid_folders, "folder", "semi"), snapshots
            )
        ),
        partial(
            styled_maps,
            relations._replace(
                files=relations.files.join(valid_folders, "folder", "semi")
            ),
            first_layer=1,
        ),
    )
    id_layer, points = build_report_layer(report, valid_folders)
    headers = {header: name for name, header in schema.READING_HEADERS.items()}
    manifest, *_ = run_concurrently(
        spark,
        partial(
            write_layers,
            id_layer.union(maps.layers),
            points.union(maps.features),
            f"{version_dir}/map",
            ZOOM,
            "folder",
        ),
        partial(
            write_csv_bom,
            select_as(aligned, headers, ["folder", "file_name"]),
            f"{version_dir}/aligned",
            valid_folders,
        ),
        *build_report_writers(report, version_dir, groups=valid_folders),
    )
    output_stats = _count_written_rows(manifest, aligned).withColumn(
        "version", F.lit(version_dir.rpartition("/")[2])
    )
    bad_counts = bad_files.groupBy("folder").agg(F.count("*").alias("bad_files"))
    return (
        folders.join(bad_counts, "folder", "left")
        .fillna(0, ["bad_files"])
        .join(output_stats, "folder", "left"),
        bad_files,
    )


def _count_written_rows(manifest: DataFrame, aligned: DataFrame) -> DataFrame:
    map_stats = manifest.groupBy("folder").agg(
        F.min_by(F.struct("features", "centre_lat", "centre_lon"), "layer_order").alias(
            "ids"
        ),
        F.max_by("features", "layer_order").alias("relation_rows"),
        F.count("*").alias("n_layers"),
    )
    return map_stats.join(
        aligned.groupBy("folder").count(), "folder", "left"
    ).selectExpr(
        "folder",
        "ids.features AS report_rows",
        "coalesce(count, 0) AS aligned_rows",
        "relation_rows",
        "n_layers",
        "ids.centre_lat",
        "ids.centre_lon",
    )
