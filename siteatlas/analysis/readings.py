"""Per-site time series analysis and distribution statistics for readings.

Readings can be heavily skewed towards one site, so window functions only run on one row per site and day.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.by_site import split_by_site
from siteatlas.analysis.terms import (
    filter_valid_positions,
    filter_dated_readings,
    get_listed_ids,
    means_from_totals,
    aggregate_measure_totals,
    parse_numeric_columns,
    with_obs_day,
)
from siteatlas.functions.text import number
from siteatlas.operators.frames import with_columns_no_pushdown, union_all
from siteatlas.operators.joins import attach_totals, hot_keys, lookup
from siteatlas.operators.keyed import dedupe_by_key
from siteatlas.operators.quantiles import exact_quantiles, large_groups
from siteatlas.schema import MEASURES
from siteatlas.session import run_concurrently
from siteatlas.storage.scratch import materialize

# 2**14 registers: at most 16 KB per day, with a standard error of 0.8%.
SKETCH_PRECISION = 14
READINGS_PER_TASK = 500_000


def compute_rolling_means(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the mean of all readings in the trailing window for each site and reporting day."""
    # Parse first to reduce shuffle size: doubles are smaller than their string form.
    values = filter_dated_readings(readings).withColumns(
        parse_numeric_columns(*MEASURES)
    )
    return union_all(
        _compute_trailing_means(batch, window_days)
        for batch in split_by_site(values, readings)
    )


def _compute_trailing_means(values: DataFrame, window_days: int) -> DataFrame:
    daily = aggregate_measure_totals(values, "site_id", "obs_day", parsed=True)
    window = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_date("obs_day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = {name: F.sum(name).over(window) for name in daily.columns[2:]}
    windowed = daily.withColumns(
        {**rolling_sums, "n_days": F.count("*").over(window).cast("int")}
    )
    return windowed.select(
        "site_id", "obs_day", "n_rows", "n_days", *means_from_totals()
    )


def reporting_gaps(ids: DataFrame, readings: DataFrame) -> DataFrame:
    """Find the date ranges with no readings for each listed id, within the overall date range of the readings."""
    site_days = materialize(
        with_obs_day(readings)
        .groupBy("site_id")
        .agg(F.collect_set("obs_day").alias("days"))
    )
    # Add sentinel dates just outside the range so that leading and trailing gaps need no special handling.
    sentinels = site_days.agg(
        F.expr("array(min(array_min(days)) - 1, max(array_max(days)) + 1) AS fences")
    )
    padded = attach_totals(
        get_listed_ids(ids).join(site_days, "site_id", "left"), sentinels
    ).selectExpr(
        "site_id", "sort_array(concat(coalesce(days, array()), fences)) AS days"
    )
    day_pairs = padded.selectExpr(
        "site_id",
        "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (day, next_day)",
    )
    return day_pairs.selectExpr(
        "site_id",
        "day + 1 AS gap_start",
        "next_day - 1 AS gap_end",
        "datediff(next_day, day) - 1 AS n_days",
    ).filter("n_days > 0")


def location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location history from each site's most frequent position per day."""
    by_position = filter_valid_positions(filter_dated_readings(readings)).groupBy(
        "site_id", "obs_day", "lat", "lon"
    )
    ranked = by_position.agg((-F.count("*")).alias("rarity"))
    daily = dedupe_by_key(ranked, ["site_id", "obs_day"], ["rarity", "lat", "lon"])

    window = Window.partitionBy("site_id").orderBy("obs_day")
    position = F.struct("lat", "lon")
    position_changes = daily.withColumns(
        {
            "moved": ~position.eqNullSafe(F.lag(position).over(window)),
            "day_no": F.row_number().over(window),
            "total_days": F.count("*").over(Window.partitionBy("site_id")),
        }
    ).filter("moved")
    next_day_no = F.coalesce(F.lead("day_no").over(window), F.col("total_days") + 1)
    return position_changes.select(
        "site_id",
        F.col("obs_day").alias("valid_from"),
        F.lead("obs_day").over(window).alias("valid_to"),
        "lat",
        "lon",
        (next_day_no - F.col("day_no")).alias("n_days"),
    )


def find_flatline_periods(
    readings: DataFrame, measure: str = "value1", min_days: int = 4
) -> DataFrame:
    """Find each site's runs of consecutive reporting days with a constant measure, e.g. from a stuck sensor."""
    window = Window.partitionBy("site_id").orderBy("obs_day")
    daily = _compute_daily_ranges(readings, measure).withColumn(
        measure, F.expr("IF(low = high, low, NULL)")
    )
    flagged = daily.withColumn(
        "changed", ~F.col(measure).eqNullSafe(F.lag(measure).over(window))
    )
    runs = flagged.withColumn("run", F.count_if("changed").over(window)).groupBy(
        "site_id", "run", measure
    )
    periods = runs.agg(
        F.min("obs_day").alias("first_day"),
        F.max("obs_day").alias("last_day"),
        F.count("*").alias("n_days"),
    )
    return periods.filter(
        F.col(measure).isNotNull() & (F.col("n_days") >= min_days)
    ).drop("run")


def _compute_daily_ranges(readings: DataFrame, measure: str) -> DataFrame:
    """Compute the `low` and `high` numeric value per site and day, in bounded-size partitions keyed by site.

    There are nearly as many site-days as readings, and they compress so well that Spark's byte-based sizing would
    put many millions in one task. Partitions are therefore sized by row count, with no aggregation in the scan stage.
    """
    cores = readings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(readings.count() / READINGS_PER_TASK), cores)
    values = with_columns_no_pushdown(
        filter_dated_readings(readings), value=number(measure)
    ).filter("value IS NOT NULL")
    # Salt the first aggregation with the source partition id to spread skewed site-days across tasks.
    keys = ["site_id", "obs_day", "origin"]
    salted = (
        values.withColumn("origin", F.spark_partition_id())
        .select(*keys, "value")
        .repartition(n_partitions, *keys)
    )
    partial_aggs = (
        salted.groupBy(*keys)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .drop("origin")
    )
    daily = partial_aggs.repartition(n_partitions, "site_id").groupBy(
        "site_id", "obs_day"
    )
    return daily.agg(F.min("low").alias("low"), F.max("high").alias("high"))


def compute_summary_stats(readings: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, exact median and p95, and sample standard deviation per site and measure."""
    values = (
        readings.filter("site_id IS NOT NULL")
        .select("site_id", *MEASURES)
        .withColumns(parse_numeric_columns(*MEASURES))
    )
    agg_exprs = {
        f"{name}_{stat}": F.expr(f"{stat}({name})")
        for name in MEASURES
        for stat in ("count", "min", "max", "avg", "stddev")
    }
    wide = exact_quantiles(
        values,
        "site_id",
        MEASURES,
        [0.5, 0.95],
        large_groups(values, "site_id"),
        **agg_exprs,
    )
    per_measure = (
        F.expr(
            f"""struct('{name}' AS measure_name, {name}_count AS n_values,
                {name}_min AS min_value, {name}_max AS max_value, {name}_avg AS mean_value,
                {name}[0] AS median_value, {name}[1] AS p95_value, {name}_stddev AS std_value)"""
        )
        for name in MEASURES
    )
    return wide.select("site_id", F.inline(F.array(*per_measure))).filter(
        "n_values > 0"
    )


def find_outliers(
    readings: DataFrame, measure: str = "value1", threshold: float = 6.0
) -> DataFrame:
    """Find readings more than `threshold` median absolute deviations (MAD) from their site's median."""
    keyed = readings.filter("site_id IS NOT NULL").select(
        "site_id", "obs_date", measure
    )
    values = materialize(
        with_columns_no_pushdown(keyed, **parse_numeric_columns(measure)).filter(
            F.isnotnull(measure)
        )
    )
    skew_checks = (
        partial(check, values, "site_id") for check in (large_groups, hot_keys)
    )
    large_sites, hot_sites = run_concurrently(values.sparkSession, *skew_checks)

    def compute_medians(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        quantiles = exact_quantiles(
            df.select("site_id", value_col), "site_id", value_col, [0.5], large_sites
        )
        return materialize(
            quantiles.select("site_id", F.col(value_col)[0].alias(output_col))
        )

    deviation = F.abs(F.col(measure) - F.col("site_median"))
    site_medians = compute_medians(values, measure, "site_median")
    with_median = lookup(values, site_medians, "site_id", hot=hot_sites)
    site_mads = compute_medians(
        with_median.withColumn("deviation", deviation), "deviation", "site_mad"
    )
    site_stats = materialize(
        site_medians.join(site_mads.filter("site_mad > 0"), "site_id")
    )
    return lookup(values, site_stats, "site_id", "inner", hot=hot_sites).filter(
        deviation > threshold * F.col("site_mad")
    )


def build_daily_site_sketches(*readings: DataFrame) -> DataFrame:
    """Compute the exact `n_rows` and a HyperLogLog `sketch` of the reporting sites for each day."""
    dated = filter_dated_readings(
        union_all(df.select("obs_date", "site_id") for df in readings)
    )
    # Hash first so that empty-string ids are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("site_id"), SKETCH_PRECISION)
    return dated.groupBy("obs_day").agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )


def estimate_distinct_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct site counts per day, per month and overall from `build_daily_site_sketches` output."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', obs_day, 'month', trunc(obs_day, 'month'), 'all', NULL) AS (grain, period)",
    )
    return (
        periods.groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("obs_day")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_sites"),
        )
        .drop("period")
    )
