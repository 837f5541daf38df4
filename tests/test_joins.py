import itertools

import pytest
from pyspark.sql import functions as F

from siteatlas.operators.alignment import align_snapshots
from siteatlas.operators.joins import hot_keys, lookup, cross_join_items
from siteatlas.operators.keyed import dedupe_by_key, lookup_join
from siteatlas.session import scoped_settings
from siteatlas.sources.tables import read_tables
from tests.comparing import assert_same_rows

# Thresholds at which a few hundred thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_tables(spark, hot_key_expr, payload_expr):
    key_expr = f"IF(id % 3 = 0, {hot_key_expr}, string(id % 1000)) AS key"
    fact_df = spark.range(300_000, numPartitions=16).selectExpr(
        key_expr, f"{payload_expr} AS payload"
    )
    return fact_df, spark.range(900).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS value"
    )


def rows_per_task(joined_df):
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("payload"), F.max("value"))
        .collect()
    )
    return [row[1] for row in partition_stats]


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_aqe_splits_skewed_partition_when_joining_to_aggregate(spark, hot_key):
    fact_df, dim_df = create_skewed_tables(spark, hot_key, "md5(string(id))")
    with scoped_settings(spark, LARGE_TABLE_CONF):
        row_counts = rows_per_task(lookup(fact_df, dedupe_by_key(dim_df, "key"), "key"))
    assert sum(row_counts) == 300_000
    assert max(row_counts) < 30_000


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_salting_distributes_duplicate_rows_without_aqe(spark, hot_key):
    with scoped_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        row_counts = rows_per_task(
            lookup_join(*create_skewed_tables(spark, hot_key, "'same'"), "key")
        )
    assert sum(row_counts) == 300_000
    assert max(row_counts) < 40_000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df, dim_df = create_skewed_tables(spark, "'hot'", "'same'")
    skewed_keys = hot_keys(fact_df, "key")
    assert len(skewed_keys) == 1
    salted_df = lookup(fact_df, dim_df, "key", how, hot=skewed_keys)
    unsalted_df = fact_df.join(dim_df, "key", how)
    assert_same_rows(
        *(df.groupBy(*df.columns).count() for df in (salted_df, unsalted_df))
    )


def test_salts_all_hot_keys(spark):
    fact_df = spark.range(2_000_000, numPartitions=16).selectExpr(
        "string(id % 40) AS key", "'same' AS payload"
    )
    dim_df = spark.range(40).selectExpr("string(id) AS key", "id AS value")
    settings = {
        **LARGE_TABLE_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "200",
    }
    with scoped_settings(spark, settings):
        assert len(hot_keys(fact_df, "key")) == 40
        row_counts = rows_per_task(lookup_join(fact_df, dim_df, "key"))
    assert (
        sum(row_counts) == 2_000_000
        and len(row_counts) > 120
        and max(row_counts) <= 50_000
    )


def test_filter_is_pushed_down_through_join_with_small_table(spark, larger_dir):
    readings_df, sites_df = read_tables(spark, larger_dir, "measurements", "site_info")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        filtered_df = lookup_join(readings_df, sites_df, "site_id", "row_no").filter(
            "obs_date = '2026/1/9'"
        )
        assert (
            "EqualTo(obs_date,2026/1/9)"
            in filtered_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("page_size", [400, 2_000])
def test_cross_join_is_partitioned_by_output_size(spark, page_size):
    ids_df = spark.range(3_000, numPartitions=1).toDF("payload")
    files_df = spark.range(1_500).toDF("value")
    row_counts = rows_per_task(cross_join_items(ids_df, files_df, page_size))
    assert (
        sum(row_counts) == 4_500_000
        and len(row_counts) > 10
        and max(row_counts) < 1_000_000
    )


def test_lookup_join_preserves_left_rows_and_suffixes_conflicting_columns(spark):
    ids_df = spark.createDataFrame(
        [("1", "a"), ("1", "b"), ("001", "c"), (None, "d")], ["I.D", "LAT"]
    )
    sites_df = spark.createDataFrame(
        [("1", "second", 2), ("1", "first", 1), (None, "null", 3)], ["I.D", "LAT", "n"]
    )
    joined_df = lookup_join(ids_df, sites_df, "I.D", "n")
    assert joined_df.columns == ["I.D", "LAT", "LAT_right"]
    assert_same_rows(
        joined_df,
        [
            ("1", "a", "first"),
            ("1", "b", "first"),
            ("001", "c", None),
            (None, "d", None),
        ],
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            spark.range(2),
            spark.range(2).selectExpr("string(id) AS id", "1 AS value"),
            "id",
        )


def test_dedupe_does_not_combine_values_from_different_rows(spark):
    df = spark.createDataFrame([("k", None, "b"), ("k", "a", None)], ["key", "x", "y"])
    assert_same_rows(dedupe_by_key(df, "key"), [("k", None, "b")])
    assert_same_rows(dedupe_by_key(df, "key", keep="last"), [("k", "a", None)])


@pytest.mark.parametrize("page_size", [3, 100])
def test_cross_join_returns_all_pairs_regardless_of_page_size(spark, page_size):
    items_df = spark.range(20).selectExpr("string(id) AS name", "id / 3 AS third")
    expected = [
        (row, str(item), item / 3)
        for row, item in itertools.product(range(4), range(20))
    ]
    assert_same_rows(cross_join_items(spark.range(4), items_df, page_size), expected)


def test_alignment_pads_missing_keys_and_suffixes_conflicting_column(spark):
    keys_df = spark.createDataFrame([("1",), ("1",), ("9",), (None,)], ["key"])
    snapshots_df = spark.createDataFrame([("full",), ("bare",)], ["file"])
    rows = [
        ("full", "1", "x"),
        ("full", "1", "x"),
        ("full", None, "y"),
        ("full", "2", "z"),
        ("stray", "1", "w"),
    ]
    aligned_df = align_snapshots(
        keys_df,
        snapshots_df,
        spark.createDataFrame(rows, ["file", "ID", "key"]),
        "key",
        "ID",
    )
    assert aligned_df.columns == ["file", "key", "key_right"]
    unmatched_keys = [
        ("full", "9"),
        ("full", None),
        ("bare", "1"),
        ("bare", "9"),
        ("bare", None),
    ]
    assert_same_rows(aligned_df, rows[:2] + [(*key, None) for key in unmatched_keys])
