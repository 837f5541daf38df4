"""Command-line interface. Every command prints the path of its published output folder."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from siteatlas.errors import InputError
from siteatlas.functions.geometry import SUPPORTED_SRIDS, WGS84
from siteatlas.jobs.entity_report import run_entity_report
from siteatlas.jobs.exports import export_csv, export_tables
from siteatlas.jobs.folder_maps import map_folders
from siteatlas.jobs.folder_reports import align_folders, report_folders
from siteatlas.jobs.relation_map import export_relation_map
from siteatlas.jobs.snapshots import align_snapshot_folder
from siteatlas.jobs.working_folders import run_working_folders
from siteatlas.plans.catalog import named_queries
from siteatlas.schema import CSV_ENCODING
from siteatlas.session import get_session
from siteatlas.sources.files import read_files
from siteatlas.sources.inputs import read_ids, read_relations
from siteatlas.storage.scratch import outputs_under, scratch_scope
from siteatlas.storage.versions import current_folder

_INPUT_HELP = "a Parquet table, or a path or pattern ending in .xlsx or .csv"

_OPTIONS = {
    "--ids": {"required": True, "help": f"the id list: {_INPUT_HELP}"},
    "--sites": {"required": True, "help": f"the locations: {_INPUT_HELP}"},
    "--readings": {"required": True, "help": f"the readings: {_INPUT_HELP}"},
    "--relations": {"required": True, "help": f"the relations: {_INPUT_HELP}"},
    "--snapshots": {"required": True, "help": "the folder of the dated CSV files"},
    "--root": {"required": True, "help": "the folder that holds the working folders"},
    "--data": {"required": True, "help": "the folder that holds the Parquet tables"},
    "--name": {
        "required": True,
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--standard-columns": {
        "action": "store_true",
        "help": "export just ID, MEMO, LAT, LONG, VALUE1 and VALUE2",
    },
    "--collections": {
        "action": "store_true",
        "help": "write layers as .geojson collections, not a feature per line",
    },
    "--encoding": {
        "default": CSV_ENCODING,
        "help": "the encoding of CSV inputs (default: %(default)s)",
    },
    "--srid": {
        "type": int,
        "default": WGS84,
        "choices": SUPPORTED_SRIDS,
        "help": "the GeoJSON's EPSG label",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--output": {"required": True, "help": "where to publish the result"},
}


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report each listed id's location and mean measures as CSV, GeoJSON and a map layer."""
    inputs = (args.ids, args.sites, args.readings)
    options = {"strict": args.strict, "srid": args.srid, "encoding": args.encoding}
    run_entity_report(
        spark, *inputs, args.output, all_columns=not args.standard_columns, **options
    )


def _cmd_align(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stack dated CSV files, each aligned to the id list, as CSV."""
    ids = read_ids(spark, args.ids, args.encoding).rows.withColumnRenamed(
        "site_id", "ID"
    )
    export_csv(
        align_snapshot_folder(ids, args.snapshots, "ID", encoding=args.encoding),
        args.output,
    )


def _cmd_map(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the relations as styled line layers and a layer of source points."""
    export_relation_map(
        read_relations(spark, args.relations, args.encoding),
        args.output,
        collections=args.collections,
    )


def _cmd_report_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run `report` for every working folder."""
    files = read_files(spark, args.root)
    report_folders(files, files, args.output, all_columns=not args.standard_columns)


def _cmd_align_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run `align` for every working folder, into one Parquet table."""
    files = read_files(spark, args.root)
    align_folders(files, files, args.output, strict=args.strict)


def _cmd_map_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run `map` for every working folder."""
    map_folders(
        read_files(spark, args.root),
        args.output,
        all_columns=True,
        collections=args.collections,
    )


def _cmd_run_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the report, aligned files and one combined map of every working folder whose inputs changed."""
    files = read_files(spark, args.root).filter("contains(file_path, '/')")
    run_working_folders(files, files, args.output)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder. Its result is stored as Parquet, and what else it writes in `exports`."""
    with outputs_under(f"{args.output}/exports"):
        export_tables(args.output, result=named_queries()[args.name](spark, args.data))


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]]
] = {
    "report": (
        _cmd_report,
        [
            "--ids",
            "--sites",
            "--readings",
            "--standard-columns",
            "--encoding",
            "--srid",
            "--strict",
        ],
    ),
    "align": (_cmd_align, ["--ids", "--snapshots", "--encoding"]),
    "map": (_cmd_map, ["--relations", "--encoding", "--collections"]),
    "report-folders": (_cmd_report_folders, ["--root", "--standard-columns"]),
    "align-folders": (_cmd_align_folders, ["--root", "--strict"]),
    "map-folders": (_cmd_map_folders, ["--root", "--collections"]),
    "run-folders": (_cmd_run_folders, ["--root"]),
    "query": (_cmd_query, ["--name", "--data"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="siteatlas", description="Site reports and relation maps on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    spark = get_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (InputError, AnalysisException) as error:
        print(f"siteatlas: {error}", file=sys.stderr)
        return 1
    print(current_folder(spark, args.output))
    return 0
