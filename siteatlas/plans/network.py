"""Graph queries on the network of site relations."""

from pyspark.sql import DataFrame, SparkSession

from siteatlas.analysis import network
from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables


def site_relation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's incoming and outgoing degree and strength, for sizing markers and finding hubs."""
    return network.compute_site_degrees(read_table(spark, data_dir, "relations"))


SITE_RELATION_TOTALS_SQL = f"""
WITH lines AS (SELECT * FROM {sql.LINES} WHERE source_id IS NOT NULL AND target_id IS NOT NULL)
SELECT site_id, count(DISTINCT target_id) FILTER (target_id != site_id) AS n_targets,
    count(DISTINCT source_id) FILTER (source_id != site_id) AS n_sources,
    coalesce(sum(s) FILTER (target_id != site_id), 0) AS out_strength,
    coalesce(sum(s) FILTER (source_id != site_id), 0) AS in_strength,
    coalesce(sum(s) FILTER (source_id = target_id), 0) AS self_strength
FROM (SELECT source_id AS site_id, * FROM lines UNION SELECT target_id, * FROM lines) GROUP BY site_id
"""


def top_relations_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's top five targets by strength, to reduce map clutter."""
    return network.get_top_targets(read_table(spark, data_dir, "relations"))


TOP_RELATIONS_PER_SOURCE_SQL = f"""
SELECT source_id, (row_number() OVER (PARTITION BY source_id ORDER BY strength DESC, target_id))::INT AS target_rank,
    target_id, strength, strength / sum(strength) OVER (PARTITION BY source_id) AS strength_share
FROM {sql.PAIRS} QUALIFY target_rank <= 5
"""


def two_way_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relations to one row per undirected site pair, since reciprocal relations overlap on the map."""
    return network.aggregate_undirected_pairs(read_table(spark, data_dir, "relations"))


TWO_WAY_RELATIONS_SQL = f"""
WITH directed AS (
    SELECT source_id, target_id, count(*) AS n, sum(s) AS s FROM {sql.LINES} GROUP BY source_id, target_id),
ab AS (SELECT source_id AS site_a, target_id AS site_b, n, s FROM directed WHERE source_id < target_id),
ba AS (SELECT target_id AS site_a, source_id AS site_b, n, s FROM directed WHERE source_id > target_id)
SELECT site_a, site_b, coalesce(ab.n, 0) AS rows_ab, coalesce(ba.n, 0) AS rows_ba,
    ab.s AS strength_ab, ba.s AS strength_ba, ab.n + ba.n IS NOT NULL AS two_way
FROM ab FULL JOIN ba USING (site_a, site_b)
"""


def relation_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a length histogram per relation type, with the line count and mean strength of each bin."""
    return network.compute_length_histogram(read_table(spark, data_dir, "relations"))


RELATION_LENGTHS_SQL = f"""
WITH lines AS (
    SELECT *, {sql.distance("y1", "x1", "y2", "x2")} AS m, CASE WHEN m < 100 THEN 0 WHEN m < 1000 THEN 100
        WHEN m < 10000 THEN 1000 WHEN m < 100000 THEN 10000 ELSE 100000 END AS band_from_m
    FROM {sql.LINES} WHERE drawable AND rel_type IS NOT NULL)
SELECT rel_type, band_from_m, count(*) AS n_lines, avg(m) AS mean_length_m, avg(s) AS mean_strength,
    sum(count(*)) OVER (PARTITION BY rel_type ORDER BY band_from_m) / sum(count(*)) OVER (PARTITION BY rel_type)
        AS cumulative_share
FROM lines GROUP BY rel_type, band_from_m
"""


def neighbour_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source site's mean value2 and the strength-weighted mean of its targets."""
    return network.compute_neighbour_means(
        *read_tables(spark, data_dir, "relations", "measurements")
    )


NEIGHBOUR_WEIGHTED_MEANS_SQL = f"""
SELECT source_id AS site_id, a.value2 AS own_value2, count(b.value2) AS n_neighbours,
    sum(strength * b.value2) / sum(strength) FILTER (b.value2 IS NOT NULL) AS neighbour_value2
FROM {sql.PAIRS} LEFT JOIN {sql.MEANS} a ON a.site_id = source_id LEFT JOIN {sql.MEANS} b ON b.site_id = target_id
GROUP BY source_id, a.value2
"""


def related_site_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily value1 for each pair of related sites, to check whether the data supports the relation."""
    return network.correlate_related_sites(
        *read_tables(spark, data_dir, "relations", "measurements")
    )


RELATED_SITE_CORRELATION_SQL = f"""
WITH daily AS (
    SELECT site_id, obs_day, if(min(v1) = max(v1), min(v1), avg(v1)) AS v FROM {sql.READINGS}
    WHERE obs_day IS NOT NULL AND v1 IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT DISTINCT least(source_id, target_id) AS site_a, greatest(source_id, target_id) AS site_b
    FROM relations WHERE source_id != target_id),
shared AS (
    SELECT site_a, site_b, a.v AS a, b.v AS b
    FROM pairs JOIN daily a ON a.site_id = site_a JOIN daily b ON b.site_id = site_b AND b.obs_day = a.obs_day)
SELECT site_a, site_b, count(a) AS n_days, if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM pairs LEFT JOIN shared USING (site_a, site_b) GROUP BY ALL
"""


def relation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components so that each can be mapped separately."""
    return network.find_site_components(read_table(spark, data_dir, "relations"))


def relation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of strongly related sites, for colouring and segmenting the map."""
    return network.detect_site_communities(read_table(spark, data_dir, "relations"))


def relation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by PageRank, using relation strength as the edge weight."""
    return network.compute_site_pagerank(read_table(spark, data_dir, "relations"))


def listed_site_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites reachable from the ID list, with each site's hop count and origin."""
    return network.find_reachable_sites(
        *read_tables(spark, data_dir, "id_list", "relations")
    )
