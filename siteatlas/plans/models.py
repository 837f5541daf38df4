"""Model training and prediction queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.analysis import models
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables

LAST_TRAINING_DAY = datetime.date(2026, 1, 24)
HELD_OUT_ENDINGS = ("0", "5")


def site_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into ten k-means clusters by location, each with a map centre."""
    return models.cluster_sites_kmeans(read_table(spark, data_dir, "site_info"))


def value2_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress value2 on value1 per site and compute mean value2, imputing missing values from the fit."""
    return models.fit_value2_regression(read_table(spark, data_dir, "measurements"))


VALUE2_REGRESSION_SQL = f"""
WITH fits AS (
    SELECT site_id, regr_slope(v2, v1) AS slope, regr_intercept(v2, v1) AS intercept FROM {sql.READINGS}
    WHERE v2 IS NOT NULL GROUP BY site_id HAVING count(DISTINCT v1) > 1)
SELECT site_id, count(v1 + v2) AS n_pairs, slope, intercept, count(slope * v1) FILTER (v2 IS NULL) AS n_filled,
    avg(coalesce(v2, intercept + slope * v1)) AS value2_filled
FROM {sql.READINGS} LEFT JOIN fits USING (site_id) WHERE site_id IS NOT NULL GROUP BY site_id, slope, intercept
"""


def value1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's daily mean value1 for the week after the training period, alongside the actuals."""
    return models.forecast_value1(
        read_table(spark, data_dir, "measurements"), LAST_TRAINING_DAY
    )


def relation_strength_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model per relation type, predicting strength from distance and each endpoint's mean value1."""
    return models.fit_gravity_model(
        *read_tables(spark, data_dir, "relations", "measurements")
    )


def site_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's type from its weekly pattern. IDs ending in 0 or 5 are held out of training."""
    is_held_out = F.substring("site_id", -1, 1).isin(*HELD_OUT_ENDINGS)
    return models.classify_sites(
        *read_tables(spark, data_dir, "measurements", "relations"), is_held_out
    )
