"""Models of sites and relations. Each is fitted from aggregates, so no task has to collect a whole group's rows."""

import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.analysis.terms import (
    filter_dated_readings,
    filter_drawable_relations,
    parse_numeric_columns,
    get_geolocated_sites,
    relation_length_m,
    compute_site_means,
)
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import attach_totals, hot_keys, lookup, cross_join_items
from siteatlas.operators.keyed import dedupe_by_key, group_mean
from siteatlas.operators.regression import least_squares
from siteatlas.storage.scratch import materialize, materialize_with_count

WEEKDAYS = range(7)


def cluster_sites_kmeans(
    sites: DataFrame, n_clusters: int = 10, seed: int = 0, max_iterations: int = 10_000
) -> DataFrame:
    """Assign each geolocated site to the nearest of `n_clusters` k-means centres, fitted on unprojected degrees.

    Raises RuntimeError if k-means doesn't converge within `max_iterations`.
    """
    points, n_points = materialize_with_count(
        get_geolocated_sites(sites).selectExpr("site_id", "lon AS x", "lat AS y")
    )
    if n_points == 0:
        return points.selectExpr("*", "0 AS area_no", "x AS centre_x", "y AS centre_y")
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    model = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=max_iterations,
        tol=1e-7,
        predictionCol="area_no",
    ).fit(vectors)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"The centres were still moving after {max_iterations} iterations"
        )
    centres = {
        f"centre_{axis}": F.get(F.lit([float(value) for value in values]), "area_no")
        for axis, values in zip("xy", zip(*model.clusterCenters()))
    }
    return model.transform(vectors).drop("features").withColumns(centres)


def fit_value2_regression(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line of value2 on value1 per site, and compute mean value2 with nulls imputed from it."""
    parsed = readings.filter("site_id IS NOT NULL").withColumns(
        parse_numeric_columns("value1", "value2")
    )
    fits = (
        parsed.selectExpr(
            "site_id",
            "value2",
            "IF(value2 IS NULL, NULL, value1) AS paired",
            "IF(value2 IS NULL, value1, NULL) AS lone",
        )
        .groupBy("site_id")
        .agg(
            F.expr("count(paired) AS n_pairs"),
            F.expr(
                "IF(min(paired) < max(paired), regr_slope(value2, paired), NULL) AS slope"
            ),
            F.expr(
                "IF(min(paired) < max(paired), regr_intercept(value2, paired), NULL) AS intercept"
            ),
            F.expr("IF(min(paired) < max(paired), count(lone), 0) AS n_filled"),
            F.expr("sum(lone) AS lone_sum"),
            F.expr("sum(value2) AS known_sum"),
            F.expr("count(value2) AS n_known"),
        )
    )
    imputed_sum = "coalesce(intercept * n_filled + slope * lone_sum, 0)"
    mean_expr = (
        f"try_divide(known_sum + {imputed_sum}, n_known + n_filled) AS value2_filled"
    )
    return fits.selectExpr(
        "site_id", "n_pairs", "slope", "intercept", "n_filled", mean_expr
    )


def forecast_value1(
    readings: DataFrame,
    last_training_day: datetime.date,
    horizon_days: int = 7,
    min_training_days: int = 14,
) -> DataFrame:
    """Forecast each site's daily mean value1 after the training period, alongside the actual value and a baseline.

    The forecast is the site's median for that weekday, which captures weekly seasonality and is robust to outliers.
    The baseline is the site's mean over the training period.
    """
    daily = _compute_daily_means(readings).withColumn(
        "seen", F.expr(f"IF(obs_day <= '{last_training_day}', value1, NULL)")
    )

    def build_forecast(day: datetime.date) -> Column:
        return F.struct(
            F.lit(day).alias("obs_day"),
            F.expr(f"max(value1) FILTER (WHERE obs_day = '{day}') AS actual"),
            F.avg("seen").alias("baseline"),
            F.coalesce(_weekday_median("seen", day.weekday()), F.avg("seen")).alias(
                "forecast"
            ),
        )

    days = (
        last_training_day + datetime.timedelta(offset + 1)
        for offset in range(horizon_days)
    )
    per_site = daily.groupBy("site_id").agg(
        F.count("seen").alias("n_seen"),
        F.array(*map(build_forecast, days)).alias("days"),
    )
    return per_site.filter(F.col("n_seen") >= min_training_days).select(
        "site_id", F.inline("days")
    )


def _compute_daily_means(readings: DataFrame) -> DataFrame:
    """Return mean value1 per site and day, partitioned by site because medians can't be combined map-side."""
    daily = group_mean(
        filter_dated_readings(readings), ["site_id", "obs_day"], "value1"
    )
    return daily.filter("value1 IS NOT NULL").repartition("site_id")


def _weekday_median(name: str, weekday: int) -> Column:
    """Return a column's exact median for a weekday. Grouped by site, it buffers at most one value per calendar day."""
    return F.expr(f"median({name}) FILTER (WHERE weekday(obs_day) = {weekday})")


def fit_gravity_model(
    relations: DataFrame, readings: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit a gravity model per relation type, regressing log strength on both endpoints' log load and log(1 + km).

    A site's load is its mean value1. The coefficients and `rmse` are null where the fit has no unique solution.
    """
    means = compute_site_means(readings, ["value1"]).filter("value1 > 0")
    loads = materialize(means.selectExpr("site_id", "ln(value1) AS load"))
    lines = with_columns_no_pushdown(
        filter_drawable_relations(relations.filter("rel_type IS NOT NULL")),
        **parse_numeric_columns("strength"),
    )
    samples = lines.filter("strength > 0").select(
        "rel_type",
        "source_id",
        "target_id",
        F.log1p(relation_length_m() / 1000).alias("distance"),
        F.ln("strength").alias("strength"),
    )
    for endpoint in ("source", "target"):
        join_key = f"{endpoint}_id"
        samples = lookup(
            samples,
            loads.toDF(join_key, endpoint),
            join_key,
            "inner",
            hot=hot_keys(relations, join_key),
        )
    fits = least_squares(
        samples, "rel_type", ["source", "target", "distance"], "strength"
    )
    return fits.withColumnRenamed("n_rows", "n_lines").filter(
        F.col("n_lines") >= min_lines
    )


def classify_sites(
    readings: DataFrame, relations: DataFrame, held_out: Column, min_days: int = 14
) -> DataFrame:
    """Predict each site's type from its weekly profile, training on the sites whose type is labelled in `relations`.

    A site's profile is its median value1 per weekday, normalised by the mean absolute value of those medians. The
    prediction is the type with the nearest median profile, with each weekday weighted by the inverse of its
    within-type interquartile range. Sites matching `held_out` are excluded from training so that they can be used
    to measure accuracy.
    """
    feature_cols = [f"shape_{weekday}" for weekday in WEEKDAYS]
    sites = _build_weekly_profiles(readings, feature_cols, min_days).join(
        _get_site_type_labels(relations), "site_id", "left"
    )
    sites = materialize(sites.withColumn("held_out", held_out))

    training = sites.filter("known_type IS NOT NULL AND NOT held_out")
    type_profiles = materialize(
        training.groupBy(F.col("known_type").alias("candidate")).agg(
            F.count("*").alias("n_sites"),
            *(
                F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
                for name in feature_cols
            ),
        )
    )
    pooled_iqrs = type_profiles.agg(
        *(
            F.expr(
                f"sum(n_sites * ({name}_quartiles[2] - {name}_quartiles[0])) / sum(n_sites) + 1e-3 AS {name}_spread"
            )
            for name in feature_cols
        )
    )
    distance = " + ".join(
        f"abs({name} - {name}_quartiles[1]) / {name}_spread" for name in feature_cols
    )
    scored = cross_join_items(
        sites, attach_totals(type_profiles, pooled_iqrs)
    ).selectExpr("site_id", f"{distance} AS distance", "candidate AS predicted_type")
    predictions = sites.join(
        dedupe_by_key(scored, "site_id", "distance"), "site_id", "left"
    )
    return predictions.select("site_id", "known_type", "held_out", "predicted_type")


def _build_weekly_profiles(
    readings: DataFrame, feature_cols: list[str], min_days: int
) -> DataFrame:
    medians = (
        F.coalesce(_weekday_median("value1", weekday), F.avg("value1")).alias(name)
        for weekday, name in zip(WEEKDAYS, feature_cols)
    )
    profiles = (
        _compute_daily_means(readings)
        .groupBy("site_id")
        .agg(F.count("*").alias("n_days"), *medians)
    )
    mean_abs = (
        "("
        + " + ".join(f"abs({name})" for name in feature_cols)
        + f") / {len(feature_cols)}"
    )
    normalised_cols = (
        f"coalesce(try_divide({name}, {mean_abs}), 1) AS {name}"
        for name in feature_cols
    )
    return profiles.filter(F.col("n_days") >= min_days).selectExpr(
        "site_id", *normalised_cols
    )


def _get_site_type_labels(relations: DataFrame) -> DataFrame:
    labels = relations.selectExpr(
        "source_id AS site_id", "source_type AS known_type"
    ).dropna()
    label_counts = labels.groupBy("site_id", "known_type").agg(
        (-F.count("*")).alias("rarity")
    )
    return dedupe_by_key(label_counts, "site_id", "rarity").drop("rarity")
