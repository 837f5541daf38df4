import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteatlas.functions.style import PALETTE
from siteatlas.operators import quantiles
from siteatlas.operators.ranking import (
    store_with_feature_ids,
    with_row_index,
    with_sort_range,
)
from siteatlas.operators.styling import assign_palette, scale_min_max
from siteatlas.plans.catalog import sql_statement
from siteatlas.plans.readings import measurement_outliers, site_value_distribution
from tests.brute_force import group_by_key
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_row_index_follows_code_point_order_regardless_of_partitioning(
    spark, many_ranges, n_partitions
):
    keys = [None, *sorted({"", "😀", "ｚ", 'a"\\', *map(str, range(500))})]
    df = spark.createDataFrame([(key,) for key in keys], "key string").repartition(
        n_partitions
    )
    assert_same_rows(
        with_row_index(df, "key", "position"),
        [(key, index) for index, key in enumerate(keys)],
    )


@pytest.mark.parametrize("n_rows", [0, 1, 700])
def test_stored_feature_ids_are_consecutive_across_ranges(spark, many_ranges, n_rows):
    df = spark.range(n_rows).selectExpr("id * id - 50 AS key").repartition(3)
    indexed_df, metrics = store_with_feature_ids(df, "key", F.count("key"))
    assert_same_rows(
        indexed_df, [(index * index - 50, str(index)) for index in range(n_rows)]
    )
    assert metrics == [n_rows]


def test_sort_ranges_are_balanced_with_skewed_key_and_narrow_value_range(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS site", "1 + id * 1e-12 AS value"
    )
    sizes = [
        size
        for _, size in with_sort_range(df, ["site", "value"], "range")
        .groupBy("range")
        .count()
        .collect()
    ]
    assert len(sizes) > 20
    assert max(sizes) < 20_000


def test_quantiles_are_exact_for_group_spanning_many_ranges(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_ROWS_PER_GROUP", 5)
    rng = random.Random(1)
    values = [("hot", rng.choice([5.0, rng.gauss(0, 10)])) for _ in range(2_000)]
    values += [
        (str(rng.randrange(40)), float(rng.randrange(9))) for _ in range(200)
    ] + [("lone", -1.5)]
    df = spark.createDataFrame(values, ["site", "value"])
    probabilities = [0.0, 0.25, 0.5, 0.95, 1.0]
    expected = [
        (site, *np.quantile(group, probabilities).tolist())
        for site, group in group_by_key(values).items()
    ]
    actual_df = quantiles.exact_quantiles(
        df, "site", "value", probabilities, quantiles.large_groups(df, "site")
    )
    assert_same_rows(
        [(site, *site_quantiles) for site, site_quantiles in actual_df.collect()],
        expected,
    )


@pytest.mark.parametrize("query", [site_value_distribution, measurement_outliers])
def test_results_match_sql_when_site_exceeds_max_group_size(
    spark, odd_dir, many_ranges, monkeypatch, query
):
    monkeypatch.setattr(quantiles, "MAX_ROWS_PER_GROUP", 20)
    assert_matches_sql(query(spark, odd_dir), sql_statement(query), odd_dir)


def test_palette_wraps_after_ten_categories(spark):
    df = spark.range(22).selectExpr("id", "string(10 - id % 11) AS kind")
    expected = [(str(10 - order), order, PALETTE[order % 10]) for order in range(11)]
    assert_same_rows(assign_palette(df, "kind", "id"), expected)


def test_min_max_scaling_returns_null_for_constant_column_and_nan(spark):
    assert_same_rows(
        scale_min_max(spark.range(2).select(F.lit(3.0).alias("v")), "v"),
        [(3.0, None)] * 2,
    )
    df = spark.createDataFrame([(0.0,), (4.0,), (float("nan"),)], ["v"])
    assert_same_rows(
        scale_min_max(df, "v").select("weight"), [(1.0,), (11.0,), (None,)]
    )
