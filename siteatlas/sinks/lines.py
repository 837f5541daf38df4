"""Partitioned text output for local or mounted file systems."""

import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from siteatlas.session import register_pickle_by_value
from siteatlas.sinks.small_files import Files, split_into_files, write_files

register_pickle_by_value(__name__)


def write_lines(
    lines_df: DataFrame,
    folder: str,
    by: Sequence[str],
    suffix: str,
    header: str = "",
    max_rows: int = sys.maxsize,
) -> None:
    """Write the single non-partition column as lines of text, starting each file with `header` if given.

    Rows must already be clustered by the `by` columns. A null ensures that a file exists without adding a line.
    """
    (text_col,) = (name for name in lines_df.columns if name not in by)

    def render(batches: Iterator[pa.RecordBatch]) -> Files:
        for group, chunks in split_into_files(
            batches, text_col, "\n", max_rows, by_rows=True
        ):
            yield group, (
                f"{chunk}\n" for chunk in chain([header] if header else [], chunks)
            )

    write_files(lines_df, render, folder, by, suffix)
