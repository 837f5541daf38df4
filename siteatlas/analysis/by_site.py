"""Skew-aware partitioning of readings for aggregation by day and then by site."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.session import shuffle_partitions

MIN_READINGS_PER_TASK = 100_000
MAX_READINGS_PER_TASK = 500_000
MAX_BUSY_SITES = 1_000
BUSY_SHARE_OF_TASK = 0.1
# Pre-aggregating by day takes two shuffles, so it is only worthwhile if it at least halves the row count.
MAX_READINGS_PER_DAY = 2


def split_by_site(values: DataFrame, readings: DataFrame) -> list[DataFrame]:
    """Split the dated `values` derived from `readings` into one or two DataFrames with disjoint sets of sites.

    When sites report about once a day, partial aggregation by day only widens the rows. The rows are therefore
    repartitioned by site unaggregated, so later per-site aggregations and windows need no further shuffle. Hot
    sites would skew a partition, so they are not repartitioned and Spark aggregates them by day on the map side.
    If map-side aggregation is cheaper overall, no site is repartitioned.

    The estimates come from one pass over the ids and dates of `readings`. They affect only the plan, not the result.
    """
    estimates = readings.filter("site_id IS NOT NULL").selectExpr(
        "count(*)",
        "approx_count_distinct(xxhash64(site_id, obs_date))",
        f"approx_top_k(site_id, {MAX_BUSY_SITES}, {MAX_BUSY_SITES})",
    )
    n_rows, n_site_days, top_sites = estimates.first()
    n_partitions = _estimate_num_partitions(readings.sparkSession, n_rows)
    hot_sites = {
        site: count
        for site, count in top_sites
        if count > BUSY_SHARE_OF_TASK * n_rows / n_partitions
    }
    if n_rows - sum(hot_sites.values()) > MAX_READINGS_PER_DAY * n_site_days:
        return [values]
    is_hot = F.col("site_id").isin(list(hot_sites))
    repartitioned = values.filter(~is_hot).repartition(n_partitions, "site_id")
    return [repartitioned, values.filter(is_hot)] if hot_sites else [repartitioned]


def _estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that targets a third of the usual partition size.

    Each task holds its rows three times: in the partial aggregation, the final aggregation and a sort.
    """
    rows_per_task = min(
        max(n_rows / (3 * shuffle_partitions(spark)), MIN_READINGS_PER_TASK),
        MAX_READINGS_PER_TASK,
    )
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)
