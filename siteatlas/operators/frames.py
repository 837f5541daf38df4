"""Small DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from siteatlas.errors import InputError
from siteatlas.functions.names import quoted


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], description: str
) -> DataFrame:
    """Return `rows` unchanged, or raise `InputError` if any required column is missing."""
    missing_cols = [name for name in required_cols if name not in rows.columns]
    if missing_cols:
        raise InputError(f"{description} lacks the column(s) {', '.join(missing_cols)}")
    return rows


def select_as(
    rows: DataFrame, column_mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by `old` aliased as `new` for each `new: old` in `column_mapping`."""
    alias_exprs = (
        f"{quoted(old)} AS {quoted(new)}" for new, old in column_mapping.items()
    )
    return rows.selectExpr(*map(quoted, keep), *alias_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_no_pushdown(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace expensive columns and block predicate pushdown through them. They come last in the result.

    Catalyst pushes a filter through a projection by inlining its expressions, which would parse the same text
    once per reference. It can't push a filter through a generator, so the values are wrapped in `inline`.
    """
    passthrough_cols = [
        quoted(name) for name in rows.columns if name not in expressions
    ]
    derived_cols_sql = ", ".join(map(quoted, expressions))
    return rows.withColumns(expressions).selectExpr(
        *passthrough_cols, f"inline(array(struct({derived_cols_sql})))"
    )


def ensure_parallelism(rows: DataFrame, key_col: str) -> DataFrame:
    """Repartition a file-backed DataFrame ahead of expensive per-row work if it has fewer files than cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, quoted(key_col))
        if count_files(rows) < n_cores
        else rows
    )


def count_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths to Python."""
    return len(rows._jdf.inputFiles())
