"""Shared DuckDB SQL expressions and subqueries for the `*_SQL` statements that accompany the queries."""

from siteatlas.functions.style import PALETTE

_DECIMAL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_PATTERN = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or NULL if invalid."""
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END)"


def day(expr: str) -> str:
    """Return SQL that parses a string as a date, or NULL if invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '{_DATE_PATTERN}') AND {expr} NOT LIKE '0000%'"
    )
    return f"(CASE WHEN {matches_format} THEN try_cast(replace({expr}, '/', '-') AS DATE) END)"


def is_valid_position(lat: str, lon: str) -> str:
    """Return a SQL predicate that checks whether a latitude/longitude pair is valid."""
    return f"coalesce(abs({lat}) <= 85 AND abs({lon}) <= 180 AND ({lat} != 0 OR {lon} != 0), false)"


def distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in metres."""
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def easting(lon: str) -> str:
    """Return SQL for the Web Mercator x coordinate in metres."""
    return f"(6378137 * radians({lon}))"


def northing(lat: str) -> str:
    """Return SQL for the Web Mercator y coordinate in metres."""
    return f"(6378137 * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def tile_x(lon: str, zoom: str) -> str:
    """Return SQL for a map tile's column index."""
    return (
        f"least(floor(({lon} + 180) / 360 * pow(2, {zoom})), pow(2, {zoom}) - 1)::INT"
    )


def tile_y(lat: str, zoom: str) -> str:
    """Return SQL for a map tile's row index."""
    return f"floor((1 - asinh(tan(radians({lat}))) / pi()) / 2 * pow(2, {zoom}))::INT"


def scaled_weight(value: str) -> str:
    """Return SQL that min-max scales a value to [1, 11] over all rows of the enclosing SELECT."""
    return f"(({value} - min({value}) OVER ()) / nullif(max({value}) OVER () - min({value}) OVER (), 0) * 10 + 1)"


FEATURE_ID = "(row_number() OVER (ORDER BY row_no) - 1)::VARCHAR"

LISTED_IDS = "(SELECT DISTINCT site_id FROM id_list WHERE site_id IS NOT NULL)"

SITES = f"(SELECT *, {number('lon')} AS x, {number('lat')} AS y, x + y IS NOT NULL AS has_point FROM site_info)"

DEDUPED_SITES = f"""(SELECT * FROM {SITES} WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY row_no) = 1)"""

LOCATED_SITES = f"(SELECT site_id, y AS lat, x AS lon FROM {DEDUPED_SITES} WHERE {is_valid_position('y', 'x')})"

_READING_VALUES = f"""{day("obs_date")} AS obs_day, {number("value1")} AS v1, {number("value2")} AS v2,
    {number("lon")} AS x, {number("lat")} AS y"""

READINGS = f"(SELECT *, {_READING_VALUES} FROM measurements)"

SNAPSHOT_ROWS = f"(SELECT *, {_READING_VALUES} FROM snapshot_rows)"

MEANS = f"(SELECT site_id, avg(v1) AS value1, avg(v2) AS value2 FROM {READINGS} GROUP BY site_id)"

REPORT = f"""(SELECT i.row_no, i.site_id, memo, lat, lon, value1, value2,
        CASE WHEN has_point THEN x END AS x, CASE WHEN has_point THEN y END AS y
    FROM id_list i LEFT JOIN {DEDUPED_SITES} USING (site_id) LEFT JOIN {MEANS} USING (site_id))"""

LINES = f"""(SELECT *, {number("strength")} AS s,
        {number("source_lon")} AS x1, {number("source_lat")} AS y1,
        {number("target_lon")} AS x2, {number("target_lat")} AS y2,
        x1 + y1 + x2 + y2 IS NOT NULL AS has_line, {is_valid_position("y1", "x1")} AND {is_valid_position("y2", "x2")} AS drawable
    FROM relations)"""

PAIRS = f"""(SELECT source_id, target_id, sum(s) AS strength FROM {LINES}
    WHERE source_id != target_id AND s > 0 GROUP BY source_id, target_id)"""

LEGEND = f"""(SELECT *, {list(PALETTE)}[layer_order % 10 + 1] AS color FROM (
    SELECT rel_type, row_number() OVER (ORDER BY min(row_no)) - 1 AS layer_order
    FROM relations WHERE rel_type IS NOT NULL GROUP BY rel_type))"""
