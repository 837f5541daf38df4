"""Read large CSV files in parallel, allowing input splits at any line break.

Files are read and decoded once, line by line. A line break may fall inside a quoted field, which can only be
determined from the preceding lines. Each line is therefore flagged with its effect on the quote state: whether it
would open a multiline field and whether it would close one. These transitions are accumulated within each split and
then across splits, and the lines of each record are concatenated. No task reads beyond its own split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from siteatlas.functions.names import dedupe_names
from siteatlas.operators.casting import infer_types
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import lookup
from siteatlas.operators.ranking import with_row_index
from siteatlas.schema import CSV_ENCODING
from siteatlas.sources.charsets import with_decoded_text
from siteatlas.sources.csv_dialect import (
    FIELD_PATTERN,
    FIELDS_PATTERN,
    header_names,
    raw_fields,
    unquote,
)
from siteatlas.sources.files import Loaded, file_name
from siteatlas.storage.scratch import materialize, materialize_measured

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_OPENS = rf'\A(?:{FIELD_PATTERN},)*+"{_QUOTED_TEXT}\z'
_CLOSES = rf'\A{_QUOTED_TEXT}"(?:,{FIELD_PATTERN})*+\r?\z'
_SPLIT = ["file_path", "split"]
_PLACE = [*_SPLIT, "line"]


def scan_csv(
    spark: SparkSession,
    path: str,
    *,
    encoding: str = CSV_ENCODING,
    infer: bool = False,
    file_column: str | None = None,
    order_column: str | None = None,
    also: DataFrame | None = None,
) -> DataFrame:
    """Read CSV data with a header from a file, directory or glob. Columns are strings unless `infer` is set.

    Duplicate column names get a numeric suffix, e.g. `X.1`. Fails fast if a file is invalid or the headers differ.
    `file_column` and `order_column` name optional columns for the source file name and the zero-based row index.
    `also` is a DataFrame of additional files to read.
    """
    header, df = scan_cells(
        spark, path, encoding, also, ordered=order_column is not None
    )
    column_names = dedupe_names(header)
    metadata_columns = {file_column: file_name(), order_column: F.col("row_no")}
    df = df.select(
        *(F.col("cells")[index].alias(name) for index, name in enumerate(column_names)),
        *(column.alias(name) for name, column in metadata_columns.items() if name),
    )
    return infer_types(df, column_names) if infer else df


def scan_cells(
    spark: SparkSession,
    path: str,
    encoding: str,
    also: DataFrame | None = None,
    *,
    ordered: bool,
) -> tuple[list[str], DataFrame]:
    """Like `scan_csv`, but return the header and a DataFrame of `cells` arrays, with `row_no` if `ordered`."""
    loaded = scan_files(spark, path, encoding, also).require_all_accepted()
    header = loaded.common_header(path)
    return header, (
        materialize(with_row_index(loaded.rows, _PLACE, "row_no"))
        if ordered
        else loaded.rows
    )


def scan_files(
    spark: SparkSession,
    path: str,
    encoding: str = CSV_ENCODING,
    also: DataFrame | None = None,
) -> Loaded:
    """Parse the data records of valid files into `cells`, and report each file's `header` and validation status."""
    lines, n_opening_lines = materialize_measured(
        _read_lines(spark, path, encoding, also), F.count_if("opens")
    )
    flagged_lines = _with_crlf_flag(lines)
    records = (
        materialize(_with_field_count(_merge_multiline_records(flagged_lines)))
        if n_opening_lines
        else _with_field_count(_strip_trailing_cr(flagged_lines))
    )
    records = records.filter("text IS NULL OR text != ''")

    first_record = F.min(F.struct("split", "line", "text"))
    file_summary = records.groupBy("file_path").agg(
        first_record.dropFields("text").alias("header_place"),
        header_names(first_record["text"]).alias("header"),
        F.expr(
            """CASE WHEN bool_or(text IS NULL) THEN 'bad_encoding'
            WHEN min(width) = 0 OR min(width) < max(width) THEN 'malformed' END AS reason"""
        ),
    )
    file_status = (
        lines.select("file_path").distinct().join(file_summary, "file_path", "left")
    )
    files = materialize(
        file_status.withColumn(
            "reason", F.expr("IF(header_place IS NULL, 'empty', reason)")
        )
    )
    valid_records = lookup(
        records,
        files.filter("reason IS NULL").select("file_path", "header_place"),
        "file_path",
        "inner",
    )
    cells = F.transform(raw_fields(F.col("text")), unquote)
    return Loaded(
        with_columns_no_pushdown(
            valid_records.filter("struct(split, line) > header_place"), cells=cells
        ).select(*_PLACE, "cells"),
        files,
    )


def _read_lines(
    spark: SparkSession, path: str, encoding: str, also: DataFrame | None
) -> DataFrame:
    """Read each line as `text` (without the LF, null if undecodable), with `opens` and `closes` quote flags."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        # Spark URI-encodes the path but leaves plus signs literal, so escape them before decoding.
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "binary(value) AS bytes",
    )
    if also is not None:
        explode_expr = r"posexplode(split(decode(file_bytes, 'ISO-8859-1'), '\n')) AS (line, bytes)"
        extra_lines = also.selectExpr(
            "file_path",
            "octet_length(file_bytes) AS file_size",
            "0 AS split",
            explode_expr,
        )
        lines = lines.unionByName(
            extra_lines.withColumn("bytes", F.encode("bytes", "ISO-8859-1"))
        )
    text = F.col("text")
    decoded = with_decoded_text(
        lines, "bytes", encoding, starts_file=F.expr("split = 0 AND line = 0")
    )
    opens, closes = (
        (text.contains('"') & text.rlike(pattern)).eqNullSafe(True)
        for pattern in (_OPENS, _CLOSES)
    )
    return decoded.withColumns(
        {"opens": opens, "closes": closes, "bytes": F.octet_length("bytes")}
    )


def _with_crlf_flag(lines: DataFrame) -> DataFrame:
    """Add a `has_crlf` flag. A CR at the end of a file with no following LF belongs to the last field."""
    file_sizes = lines.groupBy("file_path", "file_size").agg(
        F.sum(F.col("bytes") + 1).alias("size_with_lf"),
        F.max(F.struct("split", "line")).alias("unended"),
    )
    unterminated_lines = materialize(
        file_sizes.filter("size_with_lf > file_size").select("file_path", "unended")
    )
    has_crlf = F.expr(r"endswith(text, '\r') AND NOT struct(split, line) <=> unended")
    return lookup(lines, unterminated_lines, "file_path").withColumn(
        "has_crlf", has_crlf
    )


def _strip_trailing_cr(lines: DataFrame) -> DataFrame:
    """Treat each line as the end of a record and strip the CR of a CRLF line ending."""
    return lines.selectExpr(
        *_PLACE, "IF(has_crlf, left(text, length(text) - 1), text) AS text"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return each record's `text` and first-line position. Unterminated records are truncated to their first line."""
    # A line that only opens or only closes a field sets the quote state. One that could do either toggles it.
    new_state = F.when(F.col("opens") != F.col("closes"), F.col("opens").cast("int"))
    toggles = (F.col("opens") & F.col("closes")).cast("int")
    line_states = materialize(
        _with_cumulative_state(
            lines, new_state, toggles, Window.partitionBy(*_SPLIT).orderBy("line")
        )
    )

    splits = line_states.groupBy(*_SPLIT).agg(
        F.max_by(F.struct("base", "flips"), "line").alias("last")
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    splits = _with_cumulative_state(
        splits,
        F.col("last.base") + F.col("last.flips"),
        F.col("last.flips"),
        file_window,
    )
    starts_in_quotes = F.lag(
        (F.coalesce("base", F.lit(0)) + F.col("flips")) % 2, default=0
    ).over(file_window)
    initial_states = materialize(
        splits.select(*_SPLIT, starts_in_quotes.alias("starts_inside"))
    )

    resolved_lines = lookup(line_states, initial_states, _SPLIT).withColumns(
        {
            "runs_on": F.expr("(coalesce(base, starts_inside) + flips) % 2 = 1"),
            "starts": F.expr(
                "1 - (coalesce(base_before, starts_inside) + flips_before) % 2"
            ),
        }
    )
    is_single_line = F.expr("starts = 1 AND NOT runs_on")
    fragments = with_row_index(
        materialize(resolved_lines.filter(~is_single_line)),
        _PLACE,
        "record",
        weight="starts",
    )
    record_columns = {
        "record": F.expr("record + starts"),
        "has_crlf": F.expr("has_crlf AND NOT runs_on"),
    }
    fragments = materialize(fragments.withColumns(record_columns))
    unterminated = materialize(
        fragments.groupBy("record")
        .agg(F.bool_and("runs_on").alias("endless"))
        .filter("endless")
    )
    fragments = lookup(fragments, unterminated, "record").filter(
        "endless IS NULL OR starts = 1 OR text IS NULL"
    )

    fragment = F.expr(
        "struct(split, line, IF(has_crlf, left(text, length(text) - 1), text) AS text)"
    )
    grouped = fragments.groupBy("file_path", "record").agg(
        F.sort_array(F.collect_list(fragment)).alias("parts")
    )
    text_expr = r"IF(exists(parts, part -> part.text IS NULL), NULL, array_join(parts.text, '\n')) AS text"
    records = grouped.selectExpr(
        "file_path", "parts[0].split AS split", "parts[0].line AS line", text_expr
    )
    return _strip_trailing_cr(resolved_lines.filter(is_single_line)).unionByName(
        records
    )


def _with_cumulative_state(
    steps: DataFrame, new_state: Column, n_toggles: Column, window: WindowSpec
) -> DataFrame:
    """Accumulate transitions that set or toggle a binary state over `window`.

    The state after each step is the parity of `base` + `flips`, where a null `base` means the initial state.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_flips = steps.withColumn("flips", F.sum(n_toggles).over(running_window))
    with_base = with_flips.withColumn(
        "base",
        F.last(new_state + F.col("flips"), ignorenulls=True).over(running_window),
    )
    return with_base.withColumns(
        {
            "base_before": F.lag("base").over(window),
            "flips_before": F.col("flips") - n_toggles,
        }
    )


def _with_field_count(records: DataFrame) -> DataFrame:
    """Add each record's field count as `width`, or 0 if its quoting is malformed."""
    text = F.col("text")
    is_well_formed = ~text.contains('"') | text.rlike(rf"\A{FIELDS_PATTERN}\z")
    return records.withColumn(
        "width", F.when(is_well_formed, F.size(raw_fields(text))).otherwise(0)
    )
