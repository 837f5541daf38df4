"""Read from a data directory containing one Parquet table per input, named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siteatlas.operators.frames import require_columns
from siteatlas.schema import TABLE_COLUMNS
from siteatlas.session import run_concurrently


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, failing if a required column is missing."""
    return require_columns(
        spark.read.parquet(table_location(data_dir, name)), TABLE_COLUMNS[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
