"""CSV that spreadsheets open correctly: UTF-8, and a byte-order mark at the start of every file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteatlas.functions.names import columns
from siteatlas.operators.joins import attach_totals, lookup
from siteatlas.sinks.grouping import (
    repartition_for_write,
    with_folder_labels,
    write_label_index,
)
from siteatlas.sinks.lines import write_lines
from siteatlas.sinks.small_files import is_mounted

BYTE_ORDER_MARK = "\ufeff"
# Stay below the spreadsheet limit of 1,048,576 rows.
MAX_ROWS_PER_FILE = 1_000_000

_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
}
_READ_OPTIONS = {
    "escape": '"',
    "mode": "FAILFAST",
    # With column pruning, records with too few or too many fields go undetected.
    "columnPruning": "false",
    # By default, quoted empty fields are also read as null. With an unused sentinel, only unquoted ones are.
    "nullValue": "\uffffnull",
}


def write_csv_bom(
    rows: DataFrame,
    folder: str,
    groups: DataFrame | None = None,
    position: str | None = None,
) -> None:
    """Write CSV files that each start with a BOM and a header. Empty input produces a header-only file.

    Nulls are written as unquoted empty fields and empty strings as quoted ones. `groups` lists partition column
    values: each gets its own subdirectory, even if it has no rows. `position` names a zero-based row index that
    orders rows within and across files, in file name order. Neither it nor the partition columns appear in the files.
    """
    partition_cols = [] if groups is None else groups.columns
    if position:
        partitioned_df = with_folder_labels(rows, partition_cols).repartitionByRange(
            *partition_cols, F.floor(F.col(position) / MAX_ROWS_PER_FILE)
        )
        output_df = partitioned_df.sortWithinPartitions(*partition_cols, position).drop(
            position
        )
    else:
        output_df = (
            repartition_for_write(rows, partition_cols) if partition_cols else rows
        )
    first_col, *other_cols = (
        name for name in output_df.columns if name not in partition_cols
    )
    if set(first_col) & set(',"\r\n'):
        raise ValueError(
            f"The first column's name would be quoted, which hides the byte-order mark: {first_col!r}"
        )
    # Prefixing the first column name adds the BOM to every file without a second pass over the output.
    header = [BYTE_ORDER_MARK + first_col, *other_cols]
    bom_df = output_df.toDF(
        *(header[0] if name == first_col else name for name in output_df.columns)
    )
    if groups is None:
        bom_df.write.options(**_OPTIONS).csv(folder, header=True)
        return

    empty_groups_df = with_folder_labels(
        lookup(groups, rows.select(*partition_cols).distinct(), partition_cols, "anti"),
        partition_cols,
    )
    header_cols = [F.lit(name).alias(name) for name in header]
    # A single-column row with a null value produces no line, which only Spark's writer handles.
    if other_cols and is_mounted(rows.sparkSession, folder):
        (header_line,) = (
            rows.sparkSession.range(1, numPartitions=1)
            .select(_line(header_cols))
            .first()
        )
        lines_df = bom_df.select(*partition_cols, _line(columns(header))).unionByName(
            empty_groups_df, allowMissingColumns=True
        )
        write_lines(
            lines_df, folder, partition_cols, "csv", header_line, MAX_ROWS_PER_FILE
        )
    else:
        bom_df.write.options(**_OPTIONS).partitionBy(*partition_cols).csv(
            folder, header=True
        )
        empty_groups_df.select(*partition_cols, *header_cols).write.options(
            **_OPTIONS
        ).partitionBy(*partition_cols).csv(folder, mode="append")
    write_label_index(groups, folder)


def _line(fields: list[Column]) -> Column:
    return F.to_csv(
        F.struct(*fields), {name: str(value) for name, value in _OPTIONS.items()}
    ).alias("_line")


def write_sheets(
    records: DataFrame,
    headers: DataFrame,
    folder: str,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write tables with dynamic columns like `write_csv_bom`, preserving row order across files sorted by name.

    `headers` holds each table's `header`. Any other columns identify the table and its subdirectory. `records`
    has the same key columns, plus a string array `cells` and a consecutive, zero-based `position`.
    If the first column name needs quoting, the BOM ends up inside the quotes.
    """
    partition_cols = headers.drop("header").columns
    data_df = records.select(
        *partition_cols,
        F.expr(f"position div {max_rows} AS file_no"),
        "position",
        "cells",
    )
    files_df = (
        data_df.select(*partition_cols, "file_no")
        .union(headers.select(*partition_cols, F.lit(0)))
        .distinct()
    )
    bom_header = F.transform(
        "header",
        lambda name, index: F.concat_ws("", F.when(index == 0, BYTE_ORDER_MARK), name),
    )
    file_headers_df = (
        lookup(files_df, headers, partition_cols)
        if partition_cols
        else attach_totals(files_df, headers)
    )
    lines_df = with_folder_labels(
        data_df.union(
            file_headers_df.select(*partition_cols, "file_no", F.lit(-1), bom_header)
        ),
        partition_cols,
    )
    # The writer needs a fixed schema, so run one write per distinct column count.
    for (n_cols,) in headers.select(F.size("header")).distinct().collect():
        partitioned_df = lines_df.filter(F.size("cells") == n_cols).repartitionByRange(
            *partition_cols, "file_no"
        )
        cells = (F.col("cells")[index].alias(f"_{index}") for index in range(n_cols))
        writer = (
            partitioned_df.sortWithinPartitions(*partition_cols, "file_no", "position")
            .select(*partition_cols, *cells)
            .write.partitionBy(*partition_cols)
        )
        writer.options(**_OPTIONS | {"maxRecordsPerFile": max_rows + 1}).csv(
            folder, mode="append"
        )
    if partition_cols:
        write_label_index(headers.drop("header"), folder)


def read_csv_bom(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv_bom` losslessly."""
    return spark.read.options(**_READ_OPTIONS).csv(
        folder, schema, header=True, multiLine=True, lineSep="\n"
    )
