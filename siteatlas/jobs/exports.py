"""Publish one or more tables. A rerun replaces the previous output."""

from functools import partial

from pyspark.sql import DataFrame

from siteatlas.functions.geometry import WGS84
from siteatlas.session import run_concurrently
from siteatlas.sinks.csv import write_csv_bom
from siteatlas.sinks.geojson import write_geojson
from siteatlas.storage.scratch import write_table
from siteatlas.storage.versions import publish


def export_tables(output: str, **tables: DataFrame) -> list[DataFrame]:
    """Publish Parquet tables together, each in a folder named after it, and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    with publish(spark, output) as folder:
        return run_concurrently(
            spark,
            *(
                partial(write_table, df, f"{folder}/{name}")
                for name, df in tables.items()
            ),
        )


def export_partitioned(
    df: DataFrame, output: str, name: str, partition_col: str
) -> DataFrame:
    """Publish a Parquet table partitioned by `partition_col` to allow partition pruning."""
    with publish(df.sparkSession, output) as folder:
        return write_table(
            df.hint("rebalance", partition_col),
            f"{folder}/{name}",
            partition_by=(partition_col,),
        )


def export_csv(df: DataFrame, output: str) -> str:
    """Publish a table as spreadsheet-compatible CSV, and return the output folder."""
    with publish(df.sparkSession, output) as folder:
        write_csv_bom(df, f"{folder}/csv")
    return f"{folder}/csv"


def export_geojson(df: DataFrame, output: str, name: str, srid: int = WGS84) -> str:
    """Publish a table with a `geometry` column as GeoJSON feature collections, and return the output folder."""
    with publish(df.sparkSession, output) as folder:
        write_geojson(df, f"{folder}/geojson", name, srid)
    return f"{folder}/geojson"
