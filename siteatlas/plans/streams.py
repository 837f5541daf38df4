"""Streaming queries, backfilled by replaying a full table as a stream.

Within a `storage.scratch.outputs_under` context, rerunning a query resumes its stream.
"""

from pyspark.sql import DataFrame, SparkSession

from siteatlas.plans import sql_terms as sql
from siteatlas.sources.tables import read_table, read_tables, table_location
from siteatlas.storage.scratch import output_location
from siteatlas.streaming import listed, summaries
from siteatlas.streaming.running import backfill


def stream_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the entity report incrementally as snapshot rows arrive, without rescanning earlier readings."""
    static_dfs = read_tables(spark, data_dir, "id_list", "site_info", "measurements")
    output_path = output_location(spark, "stream_entity_report")
    input_path = table_location(data_dir, "snapshot_rows")
    backfill(
        spark,
        input_path,
        output_path,
        lambda stream, path: listed.maintain_report(stream, *static_dfs, path),
    )
    return listed.read_report(spark, output_path)


STREAM_ENTITY_REPORT_SQL = f"""
SELECT site_id, lat, lon, count(seen) AS n_rows, avg(v1) AS value1, avg(v2) AS value2
FROM {sql.LISTED_IDS} LEFT JOIN {sql.DEDUPED_SITES} USING (site_id)
LEFT JOIN (SELECT site_id, v1, v2, true AS seen FROM {sql.READINGS}
    UNION ALL SELECT site_id, v1, v2, true FROM {sql.SNAPSHOT_ROWS}) USING (site_id)
GROUP BY ALL
"""


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate readings for the listed IDs as they arrive."""
    ids = read_table(spark, data_dir, "id_list")
    output_path = output_location(spark, "stream_snapshot_ingest")
    input_path = table_location(data_dir, "snapshot_rows")
    backfill(
        spark,
        input_path,
        output_path,
        lambda stream, path: listed.maintain_readings(stream, ids, path),
    )
    return listed.read_readings(spark, output_path)


STREAM_SNAPSHOT_INGEST_SQL = f"""
SELECT DISTINCT site_id, obs_day, value1, value2, lat, lon FROM {sql.SNAPSHOT_ROWS}
WHERE obs_day IS NOT NULL AND site_id IN {sql.LISTED_IDS}
"""


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily means per quarter-degree grid cell, with no cutoff for late-arriving readings."""
    output_path = output_location(spark, "stream_daily_means")
    input_path = table_location(data_dir, "measurements")
    backfill(spark, input_path, output_path, summaries.maintain_daily_means)
    return summaries.read_daily_means(spark, output_path)


STREAM_DAILY_MEANS_SQL = f"""
SELECT obs_day, floor(x * 4)::INT AS cell_x, floor(y * 4)::INT AS cell_y, count(*) AS n_rows,
    avg(v1) AS value1, avg(v2) AS value2
FROM {sql.READINGS} WHERE obs_day IS NOT NULL AND {sql.is_valid_position("y", "x")} GROUP BY ALL
"""


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each site's latest reading for a live map, with the number of days since it last reported."""
    output_path = output_location(spark, "stream_latest_readings")
    input_path = table_location(data_dir, "snapshot_rows")
    backfill(spark, input_path, output_path, summaries.maintain_latest_readings)
    return summaries.read_latest_readings(spark, output_path)


STREAM_LATEST_READINGS_SQL = f"""
SELECT site_id, obs_day, file_name, v1 AS value1, v2 AS value2, (max(obs_day) OVER () - obs_day)::INT AS silent_days
FROM {sql.SNAPSHOT_ROWS} WHERE site_id IS NOT NULL AND obs_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY obs_day DESC, file_name DESC, row_no DESC) = 1
"""


def stream_layer_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the relation map's legend incrementally as relations arrive."""
    output_path = output_location(spark, "stream_layer_legend")
    input_path = table_location(data_dir, "relations")
    backfill(spark, input_path, output_path, summaries.maintain_legend)
    return summaries.read_legend(spark, output_path)


STREAM_LAYER_LEGEND_SQL = f"""
SELECT rel_type AS layer, layer_order, color, count(*) AS features, min(weight) AS min_weight, max(weight) AS max_weight
FROM (SELECT rel_type, {sql.scaled_weight("s")} AS weight FROM {sql.LINES}) JOIN {sql.LEGEND} USING (rel_type) GROUP BY ALL
"""
