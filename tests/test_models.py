"""Validate models and approximations against reference fits, held-out data and error bounds."""

import bisect
import datetime
import math
from collections import Counter

import numpy as np
import pytest

from siteatlas.analysis.maps import sample_lines
from siteatlas.analysis.models import forecast_value1, cluster_sites_kmeans
from siteatlas.functions import text
from siteatlas.operators.regression import least_squares
from siteatlas.plans import models
from siteatlas.plans.maps import approx_strength_breaks, sample_layer_lines
from siteatlas.plans.readings import approx_reporting_sites
from siteatlas.sources.tables import read_table
from tests.brute_force import (
    day,
    haversine_distance,
    group_by_key,
    mean,
    number,
    load_site_coordinates,
    parse_coordinates,
)
from tests.building import read_parquet_rows, create_input_df
from tests.comparing import assert_same_rows


def load_daily_values(data_dir):
    readings = (
        (site, day(date), number(value))
        for date, site, value, *_ in read_parquet_rows(data_dir, "measurements")
    )
    values_by_site_day = group_by_key(
        (reading[:2], reading[2]) for reading in readings if None not in reading
    )
    means_by_site = group_by_key(
        (site, (date, mean(group)))
        for (site, date), group in values_by_site_day.items()
    )
    return {site: dict(daily_means) for site, daily_means in means_by_site.items()}


def test_kmeans_converges_to_compact_clusters(spark, larger_dir):
    rows = models.site_area_clusters(spark, larger_dir).collect()
    assert {row.site_id: (row.y, row.x) for row in rows} == load_site_coordinates(
        larger_dir
    )
    points = np.array([row[1:3] for row in rows])
    centroids = np.array([row[4:6] for row in rows])
    costs = ((points - centroids) ** 2).sum(axis=1)
    assert costs == pytest.approx(
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )

    def compute_inertia(cluster):
        return ((cluster - np.mean(cluster, axis=0)) ** 2).sum()

    assert costs.sum() <= compute_inertia(points) / 4
    assert (
        sum(
            map(
                compute_inertia,
                group_by_key(zip((row.area_no for row in rows), points)).values(),
            )
        )
        >= 0.98 * costs.sum()
    )


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    sites_df = create_input_df(
        spark,
        "site_info",
        [(1, "a", "35", "139"), (2, "b", "35", "139"), (3, "c", "0", "0")],
    )
    assert_same_rows(
        cluster_sites_kmeans(sites_df),
        [(site, 139.0, 35.0, 0, 139.0, 35.0) for site in "ab"],
    )


def test_forecast_beats_baseline_without_data_leakage(spark, larger_dir):
    cutoff, expected = models.LAST_TRAINING_DAY, []
    for site, values in load_daily_values(larger_dir).items():
        train_values = [value for date, value in values.items() if date <= cutoff]
        forecast_dates = (
            [cutoff + datetime.timedelta(offset) for offset in range(1, 8)]
            if len(train_values) >= 14
            else []
        )
        expected += [
            (site, date, values.get(date), mean(train_values))
            for date in forecast_dates
        ]
    rows = models.value1_forecast(spark, larger_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)

    labelled_rows = [row for row in rows if row.actual is not None]
    errors = {
        name: sum(abs(row[name] - row.actual) for row in labelled_rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.8 * errors["baseline"]
    train_only_forecast_df = forecast_value1(
        read_table(spark, larger_dir, "measurements").filter(
            text.day("obs_date") <= cutoff
        ),
        cutoff,
    )
    assert_same_rows(
        train_only_forecast_df.select("site_id", "obs_day", "forecast"),
        [(*row[:2], row.forecast) for row in rows],
    )


def test_strength_model_matches_numpy_least_squares(spark, larger_dir):
    values_by_site = group_by_key(
        (site, number(value))
        for _, site, value, *_ in read_parquet_rows(larger_dir, "measurements")
    )
    site_means = {
        site: mean(group) for site, group in values_by_site.items() if site is not None
    }
    samples = []
    for row in read_parquet_rows(larger_dir, "relations"):
        endpoints = parse_coordinates(*row[3:5]), parse_coordinates(*row[7:9])
        raw_values = site_means.get(row[1]), site_means.get(row[5]), number(row[10])
        if (
            row[9] is not None
            and all(endpoints)
            and all(value and value > 0 for value in raw_values)
        ):
            log_source, log_target, log_strength = map(math.log, raw_values)
            samples.append(
                (
                    row[9],
                    [
                        1,
                        log_source,
                        log_target,
                        math.log1p(haversine_distance(*endpoints) / 1000),
                        log_strength,
                    ],
                )
            )

    expected = []
    for rel_type, group in group_by_key(samples).items():
        if len(group) >= 30:
            coefficients, (rss,), *_ = np.linalg.lstsq(
                np.array(group)[:, :4], np.array(group)[:, 4]
            )
            expected.append(
                (
                    rel_type,
                    len(group),
                    *map(float, coefficients),
                    math.sqrt(rss / len(group)),
                )
            )
    assert_same_rows(models.relation_strength_model(spark, larger_dir), expected)


def test_least_squares_returns_null_for_rank_deficient_input(spark):
    feature_fns = {
        "exact": lambda a: a * a,
        "constant": lambda a: 0.1,
        "dependent": lambda a: 0.3 * a + 7,
    }
    rows = [
        (name, a, fn(a), 1 + 2 * a - fn(a))
        for name, fn in feature_fns.items()
        for a in np.linspace(0, 5, 30).tolist()
    ]
    fits = least_squares(
        spark.createDataFrame(rows, ["name", "a", "b", "y"]), "name", ["a", "b"], "y"
    ).collect()
    assert {name: fit for name, _, *fit in fits} == {
        "exact": pytest.approx([1, 2, -1, 0], abs=1e-6),
        "constant": [None] * 4,
        "dependent": [None] * 4,
    }


def test_classifier_beats_majority_class_baseline_on_held_out_sites(spark, larger_dir):
    types_by_site = group_by_key(
        row[1:3]
        for row in read_parquet_rows(larger_dir, "relations")
        if row[2] is not None
    )
    labels = {
        site: max(sorted(types), key=types.count)
        for site, types in types_by_site.items()
    }
    eligible_sites = [
        site
        for site, values in load_daily_values(larger_dir).items()
        if len(values) >= 14
    ]
    rows = models.site_type_classifier(spark, larger_dir).collect()
    expected = [
        (site, labels.get(site), site.endswith(("0", "5"))) for site in eligible_sites
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    train_label_counts = Counter(
        row.known_type for row in rows if row.known_type and not row.held_out
    )
    assert {row.predicted_type for row in rows} <= set(train_label_counts)
    held_out = [row for row in rows if row.held_out and row.known_type]
    baseline_errors = sum(
        row.known_type != train_label_counts.most_common(1)[0][0] for row in held_out
    )
    assert len(held_out) >= 50
    assert (
        sum(row.known_type != row.predicted_type for row in held_out)
        <= baseline_errors / 2
    )


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_approx_site_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_parquet_rows(data_dir, "measurements") + [
        row[2:] for row in read_parquet_rows(data_dir, "snapshot_rows")
    ]
    observations = [
        (day(date), site) for date, site, *_ in rows if site is not None and day(date)
    ]
    first_date = min(observations)[0]
    sites_by_period = group_by_key(
        (period, site)
        for date, site in observations
        for period in (
            ("day", date),
            ("month", date.replace(day=1)),
            ("all", first_date),
        )
    )
    estimates = approx_reporting_sites(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*period, len(sites)) for period, sites in sites_by_period.items()],
    )
    assert all(
        row.approx_sites == pytest.approx(len(set(sites_by_period[row[:2]])), rel=0.05)
        for row in estimates
    )


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_approx_strength_deciles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = (
        (row[9], number(row[10])) for row in read_parquet_rows(data_dir, "relations")
    )
    strengths = group_by_key(sorted(pair for pair in pairs if None not in pair))
    breaks = approx_strength_breaks(spark, data_dir).collect()
    expected = [
        (name, decile, len(values))
        for name, values in strengths.items()
        for decile in range(1, 10)
    ]
    assert_same_rows([row[:3] for row in breaks], expected)
    for name, decile, size, value in breaks:
        ranks = range(
            bisect.bisect_left(strengths[name], value) + 1,
            bisect.bisect_right(strengths[name], value) + 1,
        )
        assert any(abs(rank - size * decile / 10) <= 0.01 * size + 1 for rank in ranks)


def test_sample_is_unbiased_and_independent_of_partitioning(spark, larger_dir):
    layers = group_by_key(
        (row[9], row)
        for row in sorted(read_parquet_rows(larger_dir, "relations"))
        if row[9] is not None
    )
    sample = sample_layer_lines(spark, larger_dir).collect()
    assert_same_rows(
        sample_lines(read_table(spark, larger_dir, "relations").repartition(5)), sample
    )

    sampled_ids = {row.row_no for row in sample}
    expected = []
    for name, rows in layers.items():
        sampled_rows = [row for row in rows if row[0] in sampled_ids]
        assert len(sampled_rows) == min(200, len(rows))
        if len(rows) > 200:
            assert (
                60
                <= sum(row[0] in sampled_ids for row in rows[: len(rows) // 2])
                <= 140
            )
        expected += [
            (name, rank, len(rows), row[0], row[1], row[5], row[10])
            for rank, row in enumerate(sampled_rows, 1)
        ]
    assert_same_rows(sample, expected)
