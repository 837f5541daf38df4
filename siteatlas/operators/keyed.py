"""Per-key deduplication and aggregation.

These operators use aggregates rather than windows, so hot keys are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.means import mean
from siteatlas.functions.names import Names, column, to_name_list, quoted
from siteatlas.functions.text import number
from siteatlas.operators.joins import salted_lookup


def dedupe_by_key(
    rows: DataFrame,
    keys: Names,
    order_by: Names = (),
    *,
    keep: str = "first",
    **aggs: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the `first` or `last` whole row by `order_by`. Null is treated as a regular key.

    Ties are broken by the remaining columns, so the result does not depend on physical row order. `aggs` are
    computed over all rows for the key and added as columns.
    """
    keys, order_cols = to_name_list(keys), to_name_list(order_by)
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order_cols
    ]
    agg_func = {"first": F.min, "last": F.max}[keep]
    deduped = rows.groupBy(*map(quoted, keys)).agg(
        agg_func(F.struct(*map(quoted, [*order_cols, *other_cols]))).alias("_row"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    select_exprs = (
        quoted(name) if name in keys else f"_row.{quoted(name)}"
        for name in rows.columns
    )
    return deduped.selectExpr(*select_exprs, *map(quoted, aggs))


def group_mean(
    rows: DataFrame, keys: Names, measures: Names, **aggs: Column
) -> DataFrame:
    """Parse the string `measures` as numbers and average them per key. They keep their names and follow any `aggs`."""
    measures = to_name_list(measures)
    return (
        rows.withColumns({name: number(name) for name in measures})
        .groupBy(*map(quoted, to_name_list(keys)))
        .agg(
            *(agg.alias(name) for name, agg in aggs.items()),
            *(mean(column(name)).alias(name) for name in measures),
        )
    )


def lookup_join(
    rows: DataFrame, dimension: DataFrame, keys: Names, order_by: Names = ()
) -> DataFrame:
    """Left join the first `dimension` row per key, excluding its `order_by` columns. The row count is unchanged."""
    deduped = dedupe_by_key(dimension, keys, order_by).drop(*to_name_list(order_by))
    return salted_lookup(rows, deduped, keys)


def aggregate_join(
    rows: DataFrame, facts: DataFrame, keys: Names, measures: Names
) -> DataFrame:
    """Left join the per-key means of `measures` in `facts`; unmatched keys get null. The row count is unchanged."""
    return salted_lookup(rows, group_mean(facts, keys, measures), keys)
