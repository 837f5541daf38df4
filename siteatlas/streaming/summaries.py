"""Streaming aggregations backed by Spark's state store.

Each micro-batch emits the full updated value for every changed key, so writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteatlas.analysis.terms import (
    filter_valid_positions,
    filter_dated_readings,
    parse_numeric_columns,
    with_obs_day,
)
from siteatlas.functions.style import palette_color, scaled_weight
from siteatlas.jobs.exports import export_tables
from siteatlas.operators.joins import attach_totals
from siteatlas.operators.keyed import dedupe_by_key, group_mean
from siteatlas.operators.ranking import with_row_index
from siteatlas.schema import MEASURES
from siteatlas.storage.scratch import materialize_with_count
from siteatlas.storage.upserts import UpsertTable
from siteatlas.storage.versions import current_folder
from siteatlas.streaming.running import result_location, start

CELLS_PER_DEGREE = 4

_DAY_CELL_KEYS = ("obs_day", "cell_x", "cell_y")
_SITE_KEYS = ("site_id",)


def maintain_daily_means(
    readings: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mean of each measure per day and grid cell, updating past days when late readings arrive."""
    valid_df = filter_valid_positions(
        with_obs_day(readings).filter("obs_day IS NOT NULL")
    )
    gridded_df = valid_df.selectExpr(
        "*",
        f"int(floor(lon * {CELLS_PER_DEGREE})) AS cell_x",
        f"int(floor(lat * {CELLS_PER_DEGREE})) AS cell_y",
    )
    means_df = group_mean(gridded_df, _DAY_CELL_KEYS, MEASURES, n_rows=F.count("*"))
    return _upsert_changes(means_df, location, _DAY_CELL_KEYS, interval)


def read_daily_means(spark: SparkSession, location: str) -> DataFrame:
    """Return the current means per day and grid cell."""
    return UpsertTable(spark, result_location(location), _DAY_CELL_KEYS).read()


def maintain_latest_readings(
    rows: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest dated reading per site. A late-arriving older reading never overwrites a newer one."""
    order_by = ["obs_day", "file_name", "row_no"]
    latest_df = dedupe_by_key(
        filter_dated_readings(rows).select(*_SITE_KEYS, *order_by, *MEASURES),
        _SITE_KEYS,
        order_by,
        keep="last",
    )
    return _upsert_changes(
        latest_df.drop("row_no").withColumns(parse_numeric_columns(*MEASURES)),
        location,
        _SITE_KEYS,
        interval,
    )


def read_latest_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest reading per site, with `silent_days` as its age relative to the latest date of any site."""
    latest_df = UpsertTable(spark, result_location(location), _SITE_KEYS).read()
    return latest_df.withColumn(
        "silent_days", F.datediff(latest_df.agg(F.max("obs_day")).scalar(), "obs_day")
    )


def _upsert_changes(
    changes_df: DataFrame, location: str, keys: tuple[str, ...], interval: str | None
) -> StreamingQuery:
    table = UpsertTable(changes_df.sparkSession, result_location(location), keys)
    return start(
        changes_df,
        location,
        "update",
        lambda batch_df, _: table.upsert(batch_df),
        interval,
    )


def maintain_legend(
    relations: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the relation map's legend: each layer's order, color, feature count and weight range.

    A single new relation can change every layer's order or weights, so each batch republishes the full legend.
    """
    grouped_by_layer = relations.withColumns(parse_numeric_columns("strength")).groupBy(
        F.col("rel_type").alias("layer")
    )
    summary_df = grouped_by_layer.agg(
        F.min("row_no").alias("first_row"),
        F.count("*").alias("features"),
        F.min("strength").alias("weakest"),
        F.max("strength").alias("strongest"),
    )

    def publish_legend(batch_df: DataFrame, _: int) -> None:
        export_tables(result_location(location), legend=_build_legend(batch_df))

    return start(summary_df, location, "complete", publish_legend, interval)


def read_legend(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest published legend."""
    return spark.read.parquet(
        f"{current_folder(spark, result_location(location))}/legend"
    )


def _build_legend(summary_df: DataFrame) -> DataFrame:
    summary_df, n_types = materialize_with_count(summary_df)
    layers_df = with_row_index(
        summary_df.filter("layer IS NOT NULL"),
        "first_row",
        "layer_order",
        n_rows=n_types,
    )
    with_bounds_df = attach_totals(
        layers_df,
        summary_df.agg(F.min("weakest").alias("low"), F.max("strongest").alias("high")),
    )
    return with_bounds_df.select(
        "layer",
        "layer_order",
        palette_color(F.col("layer_order")).alias("color"),
        "features",
        scaled_weight(F.col("weakest"), F.col("low"), F.col("high")).alias(
            "min_weight"
        ),
        scaled_weight(F.col("strongest"), F.col("low"), F.col("high")).alias(
            "max_weight"
        ),
    )
