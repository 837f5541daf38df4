"""Read many moderately sized CSV files, accepting or rejecting each file as a whole.

Spark's CSV reader can't report which files are corrupt, handle schemas that differ between files, or read
file contents stored in a table. This module decodes, validates and parses the files using only built-in string
functions. For a few very large files use `csv_scan`, which splits each file across tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import dedupe_names, dedupe_names_in_array
from siteatlas.operators.casting import inferred_type
from siteatlas.operators.frames import with_columns_no_pushdown, ensure_parallelism
from siteatlas.schema import CSV_ENCODING
from siteatlas.sources.charsets import with_decoded_text
from siteatlas.sources.csv_dialect import (
    FIELD_PATTERN,
    FIELDS_PATTERN,
    header_names,
    raw_fields,
    unquote,
)
from siteatlas.sources.files import Loaded
from siteatlas.storage.scratch import materialize_measured

MAX_UNSPLIT_BYTES = 500_000
RECORDS_PER_BLOCK = 10_000

_RECORD_END_PATTERN = r"(?:\r?\n|\z)"
_RECORD_PATTERN = rf"(?:\r?\n)*+(?!\z)({FIELDS_PATTERN}){_RECORD_END_PATTERN}"
_NEXT_RECORD_PATTERN = rf"\G{_RECORD_PATTERN}"
_NEXT_BLOCK_PATTERN = rf"\G(?:{_RECORD_PATTERN}){{1,{RECORDS_PER_BLOCK}}}+"
# Matches an entire file in which every record has exactly %d field delimiters.
_VALID_FILE_PATTERN = (
    rf"\A(?:\r?\n|{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{%d}}+{_RECORD_END_PATTERN})*+\z"
)


class _Blocks(NamedTuple):
    texts: DataFrame
    verdicts: DataFrame


def audit_csv_files(files_df: DataFrame, encoding: str = CSV_ENCODING) -> DataFrame:
    """Return each file's size and `status`, plus its header and data record count if the status is `ok`."""
    is_valid = F.col("status") == "ok"
    return _with_file_status(files_df, encoding).select(
        "file_path",
        F.octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        "status",
        F.when(is_valid, F.array_join("header", "|")).alias("header_names"),
        F.when(is_valid, F.size(_extract_records()) - 1)
        .cast("bigint")
        .alias("n_records"),
    )


def read_csv_files(
    files_df: DataFrame,
    headers: Sequence[str],
    *,
    optional: Sequence[str] = (),
    exact: bool = False,
    encoding: str = CSV_ENCODING,
    all_cells: bool = False,
) -> Loaded:
    """Read the `headers` columns as strings, preceded by `file_path` and a one-based `record_no`.

    Columns are resolved by name in each file, with duplicate names suffixed as in `X.1`. A file is rejected if it
    is invalid or missing any of `headers`. With `exact`, extra or reordered columns also cause rejection.
    Missing `optional` columns are null. Files are decoded and validated once, eagerly.

    With `all_cells`, the result also includes each file's `header` and each row's `cells` for all named columns,
    and `exact` allows extra columns after `headers`.
    """
    required_cols = dedupe_names(headers)
    header = F.col("header")
    names = F.col("names")
    output_cols = [*required_cols, *optional]
    missing_cols = F.array_except(F.lit(required_cols), names)
    header_mismatch = F.lit(exact) & (
        (F.slice(header, 1, len(headers)) if all_cells else header)
        != F.lit(list(headers))
    )
    rejection_reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("missing_columns: "), F.array_join(missing_cols, ", ")),
        )
        .when(
            header_mismatch,
            F.concat(F.lit("other_header: "), F.array_join(header, ", ")),
        )
    )
    with_names_df = _with_file_status(files_df, encoding).withColumn(
        "names", dedupe_names_in_array(header)
    )
    col_indices = F.transform(
        F.lit(output_cols), lambda name: F.array_position(names, name).cast("int") - 1
    )
    blocks = _materialize_blocks(
        with_columns_no_pushdown(
            with_names_df, reason=rejection_reason, places=col_indices
        ),
        "places",
        "header",
    )

    raw_df = _split_records(blocks).filter("record_no > 0")
    raw_df = raw_df.withColumns(
        {
            f"_{index}": F.expr(f"get(fields, places[{index}])")
            for index in range(len(output_cols))
        }
    )
    value_exprs = {
        f"_{index}": unquote(F.col(f"_{index}")) for index in range(len(output_cols))
    }
    validation_df = blocks.verdicts.select(
        "file_path", "reason", F.array_remove(header, "").alias("header")
    )
    if all_cells:
        output_cols.append("cells")
        value_exprs["cells"] = F.transform(
            F.filter("fields", lambda _, index: header[index] != ""), unquote
        )
    parsed_df = (
        with_columns_no_pushdown(raw_df, **value_exprs)
        .select("file_path", "record_no", *value_exprs)
        .toDF("file_path", "record_no", *output_cols)
    )
    return Loaded(
        parsed_df, validation_df if all_cells else validation_df.drop("header")
    )


def infer_file_schemas(files_df: DataFrame, encoding: str = CSV_ENCODING) -> DataFrame:
    """Return each column's name, type inferred from all records, and missing value count for every valid file."""
    valid_df = _with_file_status(files_df, encoding).filter("status = 'ok'")
    with_names_df = with_columns_no_pushdown(
        valid_df,
        names=dedupe_names_in_array(F.col("header")),
        reason=F.lit(None).cast("string"),
    )
    cells_df = (
        _split_records(_materialize_blocks(with_names_df, "names"))
        .select(
            "file_path",
            "names",
            "record_no",
            F.posexplode("fields").alias("index", "raw"),
        )
        .select(
            "file_path",
            "index",
            F.get("names", "index").alias("column_name"),
            "record_no",
            "raw",
        )
        .withColumn("cell", unquote(F.col("raw")))
    )
    # Keep the header cells so that header-only files still report their columns.
    is_data = F.col("record_no") > 0
    return cells_df.groupBy(
        "file_path", (F.col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        inferred_type("cell", where=is_data).alias("data_type"),
        F.count_if(is_data & (F.coalesce("cell", F.lit("")) == "")).alias("missing"),
    )


def _with_file_status(files_df: DataFrame, encoding: str) -> DataFrame:
    """Add each file's `text`, `header` and `status`: `bad_encoding`, `empty`, `malformed` or `ok`."""
    text = F.col("text")
    decoded_df = with_decoded_text(
        ensure_parallelism(files_df, "file_path"),
        "file_bytes",
        encoding,
        starts_file=F.lit(True),
    )
    with_header_df = decoded_df.withColumn(
        "first_record", F.regexp_extract(text, _NEXT_RECORD_PATTERN, 1)
    )
    with_header_df = with_header_df.withColumn(
        "header", header_names(F.col("first_record"))
    )
    status = (
        F.when(text.isNull(), "bad_encoding")
        .when(text.rlike(r"\A(?:\r?\n)*+\z"), "empty")
        .when(
            F.rlike(text, F.format_string(_VALID_FILE_PATTERN, F.size("header") - 1)),
            "ok",
        )
        .otherwise("malformed")
    )
    return with_columns_no_pushdown(with_header_df, status=status)


def _extract_records() -> Column:
    return F.regexp_extract_all("text", F.lit(_NEXT_RECORD_PATTERN), 1)


def _materialize_blocks(files_df: DataFrame, *passthrough_cols: str) -> _Blocks:
    """Materialize per-file validation results and the text of accepted files, splitting large files into blocks."""
    text_blocks = F.when(F.octet_length("text") <= MAX_UNSPLIT_BYTES, F.array("text"))
    text_blocks = F.when(
        F.isnull("reason"),
        text_blocks.otherwise(
            F.regexp_extract_all("text", F.lit(_NEXT_BLOCK_PATTERN), 0)
        ),
    )
    blocks_df = files_df.select(
        "file_path",
        "reason",
        *passthrough_cols,
        F.posexplode_outer(text_blocks).alias("block", "text"),
    )
    materialized_df, n_extra_blocks = materialize_measured(
        blocks_df, F.count_if(F.col("block") > 0)
    )
    # Shuffle only the blocks after each file's first, to distribute large files evenly across tasks.
    text_df = materialized_df.filter("block = 0")
    if n_extra_blocks:
        text_df = text_df.union(
            materialized_df.filter("block > 0").hint("rebalance", "file_path", "block")
        )
    return _Blocks(text_df, materialized_df.filter("block IS NULL OR block = 0"))


def _split_records(blocks: _Blocks) -> DataFrame:
    """Explode blocks into one row per record, with quotes preserved in `fields`. The header has `record_no` 0."""
    records_df = blocks.texts.select("*", F.posexplode(_extract_records()))
    record_no = F.expr(f"block * {RECORDS_PER_BLOCK}L + pos")
    return records_df.withColumns(
        {"record_no": record_no, "fields": raw_fields(F.col("col"))}
    )
