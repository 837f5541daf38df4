"""Exact quantiles for groups of any size.

Spark's `percentile` collects all of a group's values in one task, so it is only used for groups within a size limit.
For larger groups, values are counted and ranked with range partitioning, and only those at the target ranks are
combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import Names, to_name_list, quoted
from siteatlas.operators.joins import lookup
from siteatlas.operators.ranking import with_row_index
from siteatlas.storage.scratch import materialize, materialize_with_count

MAX_ROWS_PER_GROUP = 100_000


def large_groups(rows: DataFrame, by: Names) -> DataFrame | None:
    """Return the keys that have too many rows for one task, or None if there are none."""
    sizes = rows.groupBy(*map(quoted, to_name_list(by))).agg(
        F.count("*").alias("_size")
    )
    keys, n_keys = materialize_with_count(
        sizes.filter(F.col("_size") > MAX_ROWS_PER_GROUP).drop("_size")
    )
    return keys if n_keys else None


def exact_quantiles(
    rows: DataFrame,
    by: Names,
    values: Names,
    probs: Sequence[float],
    large_keys: DataFrame | None,
    **aggs: Column,
) -> DataFrame:
    """For each non-null key, return any `aggs` followed by an array of quantiles named after each value column.

    Quantiles are linearly interpolated and nulls are ignored. `large_keys` is the result of `large_groups` on
    `rows` or on a superset of them.
    """
    keys, values = [quoted(name) for name in to_name_list(by)], to_name_list(values)
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    small_rows = (
        rows
        if large_keys is None
        else lookup(rows, large_keys, large_keys.columns, "anti")
    )
    # Repartition first: partial aggregation cannot reduce these values before the shuffle.
    grouped = small_rows.repartition(*keys).groupBy(*keys)
    result = grouped.agg(
        *agg_exprs,
        *(F.percentile(quoted(name), list(probs)).alias(name) for name in values),
    )
    if large_keys is None:
        return result

    large_rows = materialize(lookup(rows, large_keys, large_keys.columns, "semi"))
    summary = (
        large_rows.groupBy(*keys)
        .agg(F.count("*").alias("_size"), *agg_exprs)
        .drop("_size")
    )
    for name in values:
        summary = summary.join(
            _ranked_quantiles(large_rows, to_name_list(by), name, probs),
            to_name_list(by),
            "left",
        )
    return result.unionByName(summary)


def _ranked_quantiles(
    rows: DataFrame, by: list[str], name: str, probs: Sequence[float]
) -> DataFrame:
    keys = [quoted(key) for key in by]
    value = quoted(name)
    counts = (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_copies"))
    )
    counts, n_counts = materialize_with_count(counts)
    ranked = with_row_index(
        counts, [*by, name], "_position", weight="_copies", n_rows=n_counts
    )
    sizes, n_groups = materialize_with_count(
        counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    )
    group_offsets = with_row_index(sizes, by, "_start", weight="_size", n_rows=n_groups)

    def value_at_rank(rank: str) -> str:
        return f"max({value}) FILTER (WHERE _start + {rank} BETWEEN _position AND _position + _copies - 1)"

    def quantile_expr(prob: float) -> Column:
        rank = f"(_size - 1) * {prob}D"
        lower = value_at_rank(f"floor({rank})")
        upper = value_at_rank(f"ceil({rank})")
        fraction = f"max({rank} - floor({rank}))"
        return F.expr(
            f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
        )

    return (
        lookup(ranked, group_offsets, by)
        .groupBy(*keys)
        .agg(F.array(*map(quantile_expr, probs)).alias(name))
    )
