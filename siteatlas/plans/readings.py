"""Time series and distribution queries on site readings."""

from pyspark.sql import DataFrame, SparkSession

from siteatlas.analysis import readings
from siteatlas.jobs.exports import export_tables
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables
from siteatlas.storage.scratch import output_location


def rolling_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's trailing seven-day means for every day on which it reported."""
    return readings.compute_rolling_means(read_table(spark, data_dir, "measurements"))


ROLLING_SITE_MEANS_SQL = f"""
WITH dated AS {sql.READINGS}
SELECT d.site_id, d.obs_day, count(*) AS n_rows, count(DISTINCT r.obs_day)::INT AS n_days,
    avg(v1) AS value1, avg(v2) AS value2
FROM (SELECT DISTINCT site_id, obs_day FROM dated) d
JOIN dated r ON r.site_id = d.site_id AND r.obs_day BETWEEN d.obs_day - 6 AND d.obs_day GROUP BY ALL
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a listed site has no readings, which its means silently exclude."""
    return readings.reporting_gaps(
        *read_tables(spark, data_dir, "id_list", "measurements")
    )


REPORTING_GAPS_SQL = f"""
WITH dated AS {sql.READINGS},
span AS (SELECT unnest(generate_series(min(obs_day), max(obs_day), INTERVAL 1 DAY))::DATE AS obs_day FROM dated),
missing AS (
    SELECT *, obs_day - (row_number() OVER (PARTITION BY site_id ORDER BY obs_day))::INT AS run
    FROM (SELECT * FROM {sql.LISTED_IDS}, span) ANTI JOIN dated USING (site_id, obs_day))
SELECT site_id, min(obs_day) AS gap_start, max(obs_day) AS gap_end, count(*)::INT AS n_days
FROM missing GROUP BY site_id, run
"""


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's location history (SCD Type 2) from the coordinates in its readings."""
    return readings.location_history(read_table(spark, data_dir, "measurements"))


LOCATION_HISTORY_SQL = f"""
WITH daily AS (
    SELECT site_id, obs_day, y, x FROM {sql.READINGS}
    WHERE site_id IS NOT NULL AND obs_day IS NOT NULL AND {sql.is_valid_position("y", "x")} GROUP BY site_id, obs_day, y, x
    QUALIFY row_number() OVER (PARTITION BY site_id, obs_day ORDER BY count(*) DESC, y, x) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY obs_day)
        - row_number() OVER (PARTITION BY site_id, y, x ORDER BY obs_day) AS run FROM daily)
SELECT site_id, min(obs_day) AS valid_from,
    lead(min(obs_day)) OVER (PARTITION BY site_id ORDER BY min(obs_day)) AS valid_to,
    y AS lat, x AS lon, count(*) AS n_days
FROM runs GROUP BY site_id, y, x, run
"""


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more reporting days with constant value1, which bias a site's mean."""
    return readings.find_flatline_periods(read_table(spark, data_dir, "measurements"))


STUCK_READINGS_SQL = f"""
WITH daily AS (
    SELECT site_id, obs_day, if(count(DISTINCT v1) = 1, min(v1), NULL) AS value1 FROM {sql.READINGS}
    WHERE site_id IS NOT NULL AND obs_day IS NOT NULL AND v1 IS NOT NULL GROUP BY site_id, obs_day),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY obs_day)
        - row_number() OVER (PARTITION BY site_id, value1 ORDER BY obs_day) AS run FROM daily)
SELECT site_id, value1, min(obs_day) AS first_day, max(obs_day) AS last_day, count(*) AS n_days
FROM runs WHERE value1 IS NOT NULL GROUP BY site_id, value1, run HAVING n_days >= 4
"""


def site_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, 95th percentile, min, max and standard deviation per site and measure."""
    return readings.compute_summary_stats(read_table(spark, data_dir, "measurements"))


SITE_VALUE_DISTRIBUTION_SQL = f"""
SELECT site_id, measure_name, count(*) AS n_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
    quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.95) AS p95_value, stddev_samp(v) AS std_value
FROM (SELECT site_id, unnest(['value1', 'value2']) AS measure_name, unnest([v1, v2]) AS v FROM {sql.READINGS})
WHERE site_id IS NOT NULL AND v IS NOT NULL GROUP BY ALL
"""


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value1 outliers that distort a site's mean, using its median absolute deviation (MAD)."""
    return readings.find_outliers(read_table(spark, data_dir, "measurements"))


MEASUREMENT_OUTLIERS_SQL = f"""
SELECT site_id, obs_date, v1 AS value1, site_median,
    median(abs(v1 - site_median)) OVER (PARTITION BY site_id) AS site_mad
FROM (SELECT *, median(v1) OVER (PARTITION BY site_id) AS site_median FROM {sql.READINGS} WHERE site_id IS NOT NULL)
QUALIFY site_mad > 0 AND abs(v1 - site_median) > 6 * site_mad
"""


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting sites per day, per month and overall from stored daily sketches."""
    sketches = readings.build_daily_site_sketches(
        *read_tables(spark, data_dir, "measurements", "snapshot_rows")
    )
    (stored_sketches,) = export_tables(
        output_location(spark, "approx_reporting_sites"), daily_sketches=sketches
    )
    return readings.estimate_distinct_sites(stored_sketches)
