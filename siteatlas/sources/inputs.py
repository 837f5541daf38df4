"""Read job inputs by location, from either a table or raw files.

DataFrames use the library's canonical column names. With `all_cells`, they also include a `cells` string array
holding all of the input's named columns.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.errors import InputError
from siteatlas.functions.names import columns, dedupe_names
from siteatlas.operators.casting import infer_cell_types, typed_cells
from siteatlas.operators.frames import require_columns
from siteatlas.operators.ranking import with_row_index
from siteatlas.schema import (
    CSV_ENCODING,
    ID_HEADERS,
    READING_HEADERS,
    RELATION_HEADERS,
    SITE_HEADERS,
)
from siteatlas.sources.csv_scan import scan_cells
from siteatlas.sources.files import read_binary_files
from siteatlas.sources.workbooks import read_workbooks
from siteatlas.storage.scratch import materialize


class Input(NamedTuple):
    rows: DataFrame
    header: list[str]
    """Column names for the values in `cells`."""


def read_ids(
    spark: SparkSession,
    location: str,
    encoding: str = CSV_ENCODING,
    all_cells: bool = False,
) -> Input:
    """Read the ID list as `row_no`, `site_id` and `memo`."""
    return _read_input(
        spark, location, ID_HEADERS, encoding, optional=["memo"], all_cells=all_cells
    )


def read_sites(
    spark: SparkSession,
    location: str,
    encoding: str = CSV_ENCODING,
    all_cells: bool = False,
) -> Input:
    """Read site locations as `row_no`, `site_id`, `lat` and `lon`."""
    return _read_input(spark, location, SITE_HEADERS, encoding, all_cells=all_cells)


def read_readings(
    spark: SparkSession, location: str, encoding: str = CSV_ENCODING
) -> DataFrame:
    """Load readings without tracking row order. Only the ID and measure columns are required."""
    return _read_input(
        spark,
        location,
        READING_HEADERS,
        encoding,
        optional=["obs_date", "lat", "lon"],
        ordered=False,
    ).rows


def read_relations(
    spark: SparkSession, location: str, encoding: str = CSV_ENCODING
) -> DataFrame:
    """Read relations as `row_no`, both endpoints, `rel_type`, `strength` and `properties`.

    `properties` holds all input columns with inferred types.
    """
    df, header = _read_input(
        spark, location, RELATION_HEADERS, encoding, all_cells=True
    )
    (cell_types,) = infer_cell_types(df).first()
    properties = typed_cells(
        F.lit(dedupe_names(header)),
        F.col("cells"),
        F.lit(cell_types).cast("array<string>"),
    )
    return df.withColumn("properties", properties).drop("cells")


def _read_input(
    spark: SparkSession,
    location: str,
    column_mapping: Mapping[str, str],
    encoding: str,
    *,
    optional: Sequence[str] = (),
    ordered: bool = True,
    all_cells: bool = False,
) -> Input:
    """Read `location` as Excel or CSV if it ends in `.xlsx` or `.csv`, and as a Parquet table otherwise."""
    extension = location.lower().rpartition(".")[2]
    if extension == "xlsx":
        sheets = read_workbooks(
            read_binary_files(spark, location), [], all_cells=True
        ).require_all_accepted()
        header = sheets.common_header(location)
        df = materialize(
            with_row_index(sheets.rows, ["file_path", "sheet_row"], "row_no")
        )
    elif extension == "csv":
        header, df = scan_cells(spark, location, encoding, ordered=ordered)
    else:
        df = spark.read.parquet(location)
        names = [name for name in df.columns if name != "row_no"]
        header = [column_mapping.get(name, name) for name in names]
    values = (
        [F.col("cells")[index] for index in range(len(header))]
        if extension in ("xlsx", "csv")
        else columns(names)
    )

    values_by_header = dict(zip(dedupe_names(header), values))
    if missing := [
        source_name
        for name, source_name in column_mapping.items()
        if name not in optional and source_name not in values_by_header
    ]:
        raise InputError(f"{location} lacks the column(s) {', '.join(missing)}")
    projection = [
        values_by_header.get(source_name, F.lit(None).cast("string")).alias(name)
        for name, source_name in column_mapping.items()
    ]
    if all_cells:
        projection.append(
            F.array(
                *(value.cast("string") for name, value in zip(header, values) if name)
            ).alias("cells")
        )
    order_columns = ["row_no"] if ordered else []
    return Input(
        require_columns(df, order_columns, location).select(
            *order_columns, *projection
        ),
        [name for name in header if name],
    )
