"""Reports of the location and mean measures of each listed site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.terms import (
    get_first_locations,
    get_listed_ids,
    compute_site_means,
    with_obs_day,
)
from siteatlas.functions.geometry import WGS84, point
from siteatlas.functions.names import dedupe_names_with_suffix
from siteatlas.functions.text import number
from siteatlas.operators.joins import (
    hot_keys,
    is_broadcastable,
    lookup,
    cross_join_items,
)
from siteatlas.operators.keyed import group_mean
from siteatlas.operators.ranking import with_row_index
from siteatlas.schema import MEASURES, READING_HEADERS, SITE_HEADERS
from siteatlas.storage.scratch import materialize, materialize_with_count


def entity_report(ids: DataFrame, sites: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich every row of the id list with its site's first location, mean measures and point `geometry`."""
    return assemble_report(
        ids, get_first_locations(sites), compute_site_means(readings), ["site_id"]
    )


def assemble_report(
    ids: DataFrame, locations: DataFrame, means: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Build the entity report from locations and means that already have one row per join key.

    Locations and means are joined first, reusing their partitioning, so the id list is shuffled at most once.
    """
    skewed_keys = None if is_broadcastable(ids) else hot_keys(ids, join_keys)
    return with_site_point(
        lookup(
            ids,
            locations.join(means, list(join_keys), "full"),
            join_keys,
            hot=skewed_keys,
        )
    )


def with_all_columns(report: DataFrame, header: Column) -> DataFrame:
    """Concatenate the id list's `cells`, the locations' `cells_right` and the means to match a `report_header`.

    Replaces both arrays with `cells`, holding all values as strings, and a `properties` map with numeric means.
    """
    null_padding = F.array_repeat(
        F.lit(None).cast("string"), F.size(header) - F.size("cells") - len(MEASURES)
    )
    text_cells = F.concat("cells", F.coalesce("cells_right", null_padding))
    means = F.array(*MEASURES)
    values = F.concat(text_cells.cast("array<variant>"), means.cast("array<variant>"))
    exprs = {
        "cells": F.concat(text_cells, means.cast("array<string>")),
        "properties": F.map_from_arrays(header, values),
    }
    return report.withColumns(exprs).drop("cells_right")


def report_header(id_header: Column, site_header: Column) -> Column:
    """Concatenate the id list, location (minus the id) and measure headers, suffixing duplicates with `_right`."""
    measures = F.lit([READING_HEADERS[name] for name in MEASURES])
    return dedupe_names_with_suffix(
        F.concat(id_header, drop_id_cell(site_header, site_header), measures)
    )


def drop_id_cell(cells: Column, site_header: Column) -> Column:
    """Remove the join key from a location file's cell array or header."""
    return F.filter(
        cells,
        lambda _, index: index + 1
        != F.array_position(site_header, SITE_HEADERS["site_id"]),
    )


def with_site_point(df: DataFrame, srid: int = WGS84) -> DataFrame:
    """Add a point `geometry` parsed from the `lon` and `lat` strings, or null unless both are numeric."""
    parsed = df.withColumns({"_x": number("lon"), "_y": number("lat")})
    return parsed.withColumn("geometry", point(F.col("_x"), F.col("_y"), srid)).drop(
        "_x", "_y"
    )


def rank_site_means(readings: DataFrame) -> DataFrame:
    """Compute mean measures per id, including null, with a 1-based `sort_rank` in lexicographic id order."""
    means, n_ids = materialize_with_count(group_mean(readings, "site_id", MEASURES))
    ranked = with_row_index(means, "site_id", "position", n_rows=n_ids)
    return ranked.selectExpr("position + 1 AS sort_rank", "site_id", *MEASURES)


def build_monthly_report(ids: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each listed id's means and month-over-month value1 ratio for every month that has any reading."""
    dated = (
        with_obs_day(readings)
        .filter("obs_day IS NOT NULL")
        .withColumn("month_start", F.trunc("obs_day", "month"))
    )
    keys = ["site_id", "month_start"]
    monthly = materialize(group_mean(dated, keys, MEASURES, n_rows=F.count("*")))
    spine = cross_join_items(
        get_listed_ids(ids), monthly.select("month_start").distinct()
    )
    filled = spine.join(monthly, keys, "left").fillna(0, ["n_rows"])
    return filled.withColumn(
        "value1_ratio", F.try_divide("value1", _previous_month_value("value1"))
    )


def _previous_month_value(name: str) -> Column:
    window = Window.partitionBy("site_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(name).over(window))
