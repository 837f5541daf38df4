"""Transformations shared by the analyses. Ids are compared as exact strings: `0017` and `17` are different sites."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.globe import distance_m, is_valid_position
from siteatlas.functions.means import OVERFLOW_SCALE, overflow_safe_mean
from siteatlas.functions.text import day, number
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.keyed import dedupe_by_key, group_mean
from siteatlas.schema import MEASURES

ENDPOINT_COLUMNS = ("source_lat", "source_lon", "target_lat", "target_lon")


def parse_numeric_columns(*names: str) -> dict[str, Column]:
    """Return expressions that parse string columns as doubles, for `withColumns` or `with_columns_no_pushdown`."""
    return {name: number(name) for name in names}


def get_listed_ids(ids: DataFrame) -> DataFrame:
    """Return the distinct non-null `site_id`s in the id list."""
    return ids.filter("site_id IS NOT NULL").select("site_id").distinct()


def get_first_locations(sites: DataFrame) -> DataFrame:
    """Return the raw `lat` and `lon` from the first row of each `site_id`, even if only a later row is valid."""
    keyed = sites.filter("site_id IS NOT NULL").select(
        "site_id", "row_no", "lat", "lon"
    )
    return dedupe_by_key(keyed, "site_id", "row_no").drop("row_no")


def filter_valid_positions(df: DataFrame) -> DataFrame:
    """Parse `lat` and `lon` as doubles and keep the rows with a valid position."""
    return with_columns_no_pushdown(df, **parse_numeric_columns("lat", "lon")).filter(
        is_valid_position("lat", "lon")
    )


def get_geolocated_sites(sites: DataFrame) -> DataFrame:
    """Return `site_id`, `lat` and `lon` for sites whose first location is a valid position."""
    return filter_valid_positions(get_first_locations(sites))


def compute_site_means(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the mean of each measure's numeric values per non-null `site_id`."""
    return group_mean(readings.filter("site_id IS NOT NULL"), "site_id", measures)


def with_obs_day(readings: DataFrame) -> DataFrame:
    """Add `obs_day`, which is null where `obs_date` isn't a valid date."""
    return with_columns_no_pushdown(readings, obs_day=day("obs_date"))


def filter_dated_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `site_id` and a valid date, and add `obs_day`."""
    return with_obs_day(readings.filter("site_id IS NOT NULL")).filter(
        "obs_day IS NOT NULL"
    )


def filter_undated_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a null `site_id` or no valid date: the complement of `filter_dated_readings`."""
    return readings.filter(F.col("site_id").isNull() | day("obs_date").isNull())


def aggregate_measure_totals(
    readings: DataFrame, *keys: str, parsed: bool = False
) -> DataFrame:
    """Compute `total_agg_exprs` per key. Set `parsed` if the measures already went through `parse_numeric_columns`."""
    values = (
        readings if parsed else readings.withColumns(parse_numeric_columns(*MEASURES))
    )
    return values.groupBy(*keys).agg(*total_agg_exprs())


def total_agg_exprs() -> list[Column]:
    """Return aggregates for `n_rows` and each numeric measure's sums and count. Unlike means, these are additive."""
    measure_aggs = (
        agg_expr.alias(f"{name}_{suffix}")
        for name in MEASURES
        for suffix, agg_expr in (
            ("sum", F.sum(name)),
            ("large_sum", F.sum(F.col(name) * (1 / OVERFLOW_SCALE))),
            ("count", F.count(name)),
        )
    )
    return [F.count("*").alias("n_rows"), *measure_aggs]


def means_from_totals(total_fn: Callable[[str], Column] = F.col) -> list[Column]:
    """Derive each measure's mean from the `total_agg_exprs` columns. Pass `F.sum` to combine multiple rows."""

    def build_mean(name: str) -> Column:
        count = total_fn(f"{name}_count")
        return overflow_safe_mean(
            F.try_divide(total_fn(f"{name}_sum"), count),
            F.try_divide(total_fn(f"{name}_large_sum"), count),
        )

    return [build_mean(name).alias(name) for name in MEASURES]


def has_valid_endpoints() -> Column:
    """Check that both endpoints of a relation are valid positions. The coordinates must already be numeric."""
    return is_valid_position("source_lat", "source_lon") & is_valid_position(
        "target_lat", "target_lon"
    )


def filter_drawable_relations(relations: DataFrame) -> DataFrame:
    """Parse the four endpoint coordinates as doubles and keep the relations with two valid endpoints."""
    return with_columns_no_pushdown(
        relations, **parse_numeric_columns(*ENDPOINT_COLUMNS)
    ).filter(has_valid_endpoints())


def relation_length_m() -> Column:
    """Return the distance in metres between the endpoints of a drawable relation."""
    return distance_m(*ENDPOINT_COLUMNS)


def sum_strength_by_pair(relations: DataFrame) -> DataFrame:
    """Sum the positive `strength` values per directed pair of sites, excluding self-loops."""
    edges = with_columns_no_pushdown(
        relations.filter("source_id != target_id"), **parse_numeric_columns("strength")
    )
    pairs = edges.filter("strength > 0").groupBy("source_id", "target_id")
    return pairs.agg(F.sum("strength").alias("strength"))
