"""Graph analysis of the relations between sites. Keys may be skewed: a hub can appear in a large share of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.by_site import split_by_site
from siteatlas.analysis.terms import (
    filter_dated_readings,
    filter_drawable_relations,
    get_listed_ids,
    parse_numeric_columns,
    sum_strength_by_pair,
    relation_length_m,
    compute_site_means,
)
from siteatlas.functions.means import mean
from siteatlas.functions.text import number
from siteatlas.operators.frames import with_columns_no_pushdown, union_all
from siteatlas.operators.graph.communities import find_communities
from siteatlas.operators.graph.components import connected_components
from siteatlas.operators.graph.pagerank import pagerank
from siteatlas.operators.graph.reach import multi_source_bfs
from siteatlas.operators.joins import hot_keys, is_broadcastable, lookup, salted_lookup
from siteatlas.session import PARTITION_BYTES_SETTING, partition_bytes, scoped_settings
from siteatlas.storage.scratch import materialize

LENGTH_BANDS_M = (0, 100, 1_000, 10_000, 100_000)


def compute_site_degrees(relations: DataFrame) -> DataFrame:
    """Return each site's distinct target and source counts, and its outgoing, incoming and self-loop strength."""
    edges = relations.filter("source_id IS NOT NULL AND target_id IS NOT NULL")
    pairs = edges.withColumns(parse_numeric_columns("strength")).groupBy(
        "source_id", "target_id"
    )
    endpoints = pairs.agg(F.sum("strength").alias("strength")).selectExpr(
        "strength",
        """stack(2, source_id, IF(source_id = target_id, 'self', 'out'),
                    target_id, IF(source_id = target_id, NULL, 'in')) AS (site_id, way)""",
    )
    return endpoints.groupBy("site_id").agg(
        F.expr("count_if(way = 'out') AS n_targets"),
        F.expr("count_if(way = 'in') AS n_sources"),
        *(
            F.expr(
                f"coalesce(sum(strength) FILTER (WHERE way = '{direction}'), 0) AS {direction}_strength"
            )
            for direction in ("out", "in", "self")
        ),
    )


def get_top_targets(relations: DataFrame, k: int = 5) -> DataFrame:
    """Return each source's top `k` targets by strength, with their share of the source's total strength."""
    pairs = sum_strength_by_pair(relations)
    # Spark applies the rank limit in each task before the shuffle, so no single task receives all of a hub's pairs.
    rank = F.row_number().over(
        Window.partitionBy("source_id").orderBy(F.desc("strength"), "target_id")
    )
    top_targets = pairs.withColumn("target_rank", rank).filter(
        F.col("target_rank") <= k
    )
    totals = pairs.groupBy("source_id").agg(F.sum("strength").alias("total"))
    return top_targets.join(totals, "source_id").selectExpr(
        "source_id",
        "target_rank",
        "target_id",
        "strength",
        "strength / total AS strength_share",
    )


def aggregate_undirected_pairs(relations: DataFrame) -> DataFrame:
    """Return one row per unordered pair of sites, with the row count and total strength in each direction."""
    edges = relations.filter("source_id != target_id").withColumns(
        parse_numeric_columns("strength")
    )
    pairs = edges.groupBy(
        F.least("source_id", "target_id").alias("site_a"),
        F.greatest("source_id", "target_id").alias("site_b"),
    )
    return pairs.agg(
        F.expr("count_if(source_id < target_id) AS rows_ab"),
        F.expr("count_if(source_id > target_id) AS rows_ba"),
        F.expr("sum(strength) FILTER (WHERE source_id < target_id) AS strength_ab"),
        F.expr("sum(strength) FILTER (WHERE source_id > target_id) AS strength_ba"),
    ).withColumn("two_way", F.expr("rows_ab > 0 AND rows_ba > 0"))


def compute_length_histogram(
    relations: DataFrame, bands_m: Sequence[int] = LENGTH_BANDS_M
) -> DataFrame:
    """Return the line count, mean length, mean strength and cumulative share per relation type and length band."""
    drawable = filter_drawable_relations(relations.filter("rel_type IS NOT NULL"))
    lines = drawable.select(
        "rel_type",
        relation_length_m().alias("length_m"),
        number("strength").alias("strength"),
    )
    band = F.coalesce(
        *(
            F.when(F.col("length_m") >= start, start)
            for start in sorted(bands_m, reverse=True)
        )
    )
    histogram = lines.groupBy("rel_type", band.alias("band_from_m")).agg(
        F.count("*").alias("n_lines"),
        F.avg("length_m").alias("mean_length_m"),
        F.avg("strength").alias("mean_strength"),
    )
    type_window = Window.partitionBy("rel_type")
    share = F.sum("n_lines").over(type_window.orderBy("band_from_m")) / F.sum(
        "n_lines"
    ).over(type_window)
    return histogram.withColumn("cumulative_share", share)


def compute_neighbour_means(
    relations: DataFrame, readings: DataFrame, measure: str = "value2"
) -> DataFrame:
    """Return each source's own mean and the strength-weighted average of its targets' means."""
    means = materialize(compute_site_means(readings, [measure]))
    neighbours = lookup(
        sum_strength_by_pair(relations), means.toDF("target_id", "mean"), "target_id"
    )
    weighted_means = neighbours.groupBy(F.col("source_id").alias("site_id")).agg(
        F.count("mean").alias("n_neighbours"),
        F.expr(
            "sum(strength * mean) / sum(strength) FILTER (WHERE mean IS NOT NULL)"
        ).alias(f"neighbour_{measure}"),
    )
    joined = weighted_means.join(
        means.toDF("site_id", f"own_{measure}"), "site_id", "left"
    )
    return joined.select(
        "site_id", f"own_{measure}", "n_neighbours", f"neighbour_{measure}"
    )


def correlate_related_sites(
    relations: DataFrame, readings: DataFrame, measure: str = "value1"
) -> DataFrame:
    """Return the `correlation` of daily means for each unordered pair of related sites, over the `n_days` they share.

    The correlation is null if fewer than two days overlap, or if either site's means are constant on those days.
    Each site's time series is packed into one map column, so a pair is shuffled once rather than once per day.
    """
    values = with_columns_no_pushdown(
        filter_dated_readings(readings), value=number(measure)
    ).filter("value IS NOT NULL")
    series = materialize(
        union_all(map(_build_daily_series, split_by_site(values, readings)))
    )

    pairs = aggregate_undirected_pairs(relations).select("site_a", "site_b")
    for side in "ab":
        pairs = lookup(
            pairs,
            series.toDF(f"site_{side}", f"days_{side}", f"unit_{side}"),
            f"site_{side}",
        )
    aligned_days = "map_values(map_zip_with(days_a, days_b, (day, a, b) -> struct(a / unit_a AS a, b / unit_b AS b)))"
    overlapping_days = f"filter({aligned_days}, day -> day.a + day.b IS NOT NULL)"
    paired_values = pairs.select(
        "site_a", "site_b", F.inline_outer(F.expr(overlapping_days))
    )
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations = paired_values.groupBy("site_a", "site_b").agg(
        F.count("a").alias("n_days"),
        F.when(F.abs(coefficient) > 1, F.sign(coefficient))
        .otherwise(coefficient)
        .alias("correlation"),
    )
    # Use smaller partitions: Spark sizes them by compressed bytes, and sorted series expand severalfold in memory.
    spark = readings.sparkSession
    with scoped_settings(
        spark, {PARTITION_BYTES_SETTING: str(partition_bytes(spark) // 2 + 1)}
    ):
        return materialize(correlations)


def _build_daily_series(values: DataFrame) -> DataFrame:
    """Return one row per site with `days`, a map from day to mean `value`, and `unit`, a scale factor for the means."""
    # Clamp the mean to the day's range so that identical readings average to exactly that value despite rounding.
    daily_mean = F.least(
        F.greatest(mean(F.col("value")), F.min("value")), F.max("value")
    )
    daily = values.groupBy("site_id", "obs_day").agg(daily_mean.alias("value"))
    # Scaling by a power of two near the site's largest absolute value keeps squares from overflowing.
    scale = F.pow(2.0, F.coalesce(F.floor(F.log2(F.max(F.abs("value")) / 4)), F.lit(0)))
    # Sorting by date makes the map keys nearly identical across sites, so they compress well in a shuffle.
    days = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("obs_day", "value")))
    )
    return daily.groupBy("site_id").agg(days.alias("days"), scale.alias("unit"))


def get_listed_relations(
    ids: DataFrame, readings: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return the relations whose source is a listed site, with `target_listed` and both endpoints' mean value1."""
    listed = get_listed_ids(ids).withColumn("listed", F.lit(True))
    site_attrs = materialize(
        listed.join(compute_site_means(readings, ["value1"]), "site_id", "full")
    )
    sources = site_attrs.filter("listed").selectExpr(
        "site_id AS source_id", "value1 AS source_value1"
    )
    targets = site_attrs.toDF("target_id", "target_listed", "target_value1")
    outgoing = salted_lookup(relations, sources, "source_id", "inner")
    hot_targets = (
        None if is_broadcastable(targets) else hot_keys(relations, "target_id")
    )
    enriched = lookup(outgoing, targets, "target_id", hot=hot_targets)
    return enriched.fillna(False, ["target_listed"])


def find_site_components(relations: DataFrame) -> DataFrame:
    """Return each site's connected component, labelled by its minimum id. Direction and strength are ignored."""
    edges = relations.selectExpr(
        "coalesce(source_id, target_id) AS src", "coalesce(target_id, source_id) AS dst"
    )
    return _relabel_by_min_id(
        connected_components(edges.filter("src IS NOT NULL")), "component"
    )


def detect_site_communities(relations: DataFrame) -> DataFrame:
    """Assign each site to a community: a group more strongly connected than its members' total strengths predict.

    A site with no positive strength to or from another site forms a singleton community.
    """
    labels = find_communities(
        sum_strength_by_pair(relations).toDF("src", "dst", "weight")
    )
    sites = (
        relations.selectExpr("explode(array(source_id, target_id)) AS node")
        .filter("node IS NOT NULL")
        .distinct()
    )
    labelled_sites = lookup(sites, labels, "node").withColumn(
        "community", F.coalesce("community", "node")
    )
    return _relabel_by_min_id(labelled_sites, "community")


def _relabel_by_min_id(labels: DataFrame, label_col: str) -> DataFrame:
    labels = materialize(labels)
    groups = labels.groupBy(label_col).agg(
        F.min("node").alias(f"{label_col}_id"), F.count("*").alias(f"{label_col}_size")
    )
    return (
        lookup(labels, materialize(groups), label_col)
        .drop(label_col)
        .withColumnRenamed("node", "site_id")
    )


def compute_site_pagerank(relations: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each site's PageRank `score`, using strength as the edge weight."""
    return pagerank(
        sum_strength_by_pair(relations).toDF("src", "dst", "weight"), iterations
    ).toDF("site_id", "score")


def find_reachable_sites(ids: DataFrame, relations: DataFrame) -> DataFrame:
    """Return every site reachable from a listed site, with the shortest path's `hops` and `origin_id`."""
    edges = relations.selectExpr("source_id AS src", "target_id AS dst")
    return multi_source_bfs(edges, get_listed_ids(ids).toDF("node")).toDF(
        "site_id", "hops", "origin_id"
    )
