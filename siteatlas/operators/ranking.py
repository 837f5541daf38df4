"""Global row numbering without a single-partition sort.

Rows are split by sort key into ranges of roughly equal size. Each range is numbered in its own window partition,
then offset by the sizes of the preceding ranges. Only the range bounds and sizes, at most `MAX_RANGES` of each, are
collected to the driver. They are embedded in the plan as literals, so range assignment is stable across task retries.

The input is scanned several times, mostly just its sort columns, so it should be materialized.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from siteatlas.functions.constants import array_literal
from siteatlas.functions.names import Names, column, to_name_list, quoted
from siteatlas.session import shuffle_partitions
from siteatlas.storage.scratch import materialize_with_count, materialize_measured

MIN_ROWS_PER_RANGE = 5_000
RANGES_PER_PARTITION = 4
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16

# An all-null key, as JSON. It sorts before every other key, so it is the lower bound of the first range.
_LEAST_KEY = "{}"


def with_row_index(
    rows: DataFrame,
    order_by: Names,
    name: str,
    *,
    weight: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the column `name` with each row's zero-based index in the sort order, nulls first.

    Rows must be unique on `order_by`; aggregate duplicates first and pass their count column as `weight`.
    Pass `n_rows` if it is known, to avoid a count.
    """
    size = column(weight) if weight else F.lit(1)
    bounds = _sample_range_bounds(rows, order_by, n_rows)
    bucketed = _with_range_id(rows, order_by, "_range", bounds)
    sizes = (
        dict(bucketed.groupBy("_range").agg(F.sum(size)).collect())
        if len(bounds) > 1
        else {}
    )
    row_index = _range_offset(sizes) + _offset_within_range(order_by, size)
    return (
        _repartition_by_range(bucketed, len(bounds))
        .withColumn(name, row_index)
        .drop("_range")
    )


def with_feature_ids(rows: DataFrame, order_by: Names) -> DataFrame:
    """Add `feature_id`, the zero-based global row index as a string."""
    return with_row_index(rows, order_by, "feature_id").withColumn(
        "feature_id", F.expr("string(feature_id)")
    )


def store_with_feature_ids(
    rows: DataFrame, order_by: Names, *measures: Column, n_rows: int | None = None
) -> tuple[DataFrame, list]:
    """Return a materialized equivalent of `with_feature_ids` and the `measures` aggregated during the write.

    The rows are counted (unless `n_rows` is given), sampled and then scanned once. Each range's size is taken from
    its last row number during the write, which avoids a separate pass.
    """
    bounds = _sample_range_bounds(rows, order_by, n_rows)
    window = _range_window(order_by)
    bucketed = _repartition_by_range(
        _with_range_id(rows, order_by, "_range", bounds), len(bounds)
    )
    is_last = F.lead("_range").over(window).isNull()
    numbered = bucketed.withColumns(
        {"_number": F.row_number().over(window), "_is_last": is_last}
    )
    range_ends = F.collect_list(
        F.when(F.col("_is_last"), F.struct("_range", "_number"))
    )
    materialized, (sizes, *metrics) = materialize_measured(
        numbered, F.struct(range_ends, *measures)
    )
    feature_id = (_range_offset(dict(sizes)) + F.col("_number") - 1).cast("string")
    return (
        materialized.withColumn("feature_id", feature_id).drop(
            "_range", "_number", "_is_last"
        ),
        metrics,
    )


def get_first_rows(rows: DataFrame, order_by: str, n_rows: int) -> DataFrame:
    """Return the first `n_rows` rows by a unique, non-null column.

    Only that column is read to find the cutoff value, which lets the main scan skip nearly all other rows.
    """
    key = column(order_by)
    return rows.filter(
        key <= rows.select(key).orderBy(key).limit(n_rows).agg(F.max(key)).scalar()
    )


def categories_in_order(
    rows: DataFrame, category: str, order_by: str, name: str
) -> DataFrame:
    """Return the distinct non-null values of `category`, indexed from 0 in `name` by first occurrence."""
    first_seen = rows.filter(column(category).isNotNull()).groupBy(quoted(category))
    first_seen, n_categories = materialize_with_count(
        first_seen.agg(F.min(quoted(order_by)).alias("_first"))
    )
    return with_row_index(first_seen, "_first", name, n_rows=n_categories).drop(
        "_first"
    )


def with_sort_range(
    rows: DataFrame, order_by: Names, name: str, n_rows: int | None = None
) -> DataFrame:
    """Add the column `name` with each row's range ID, for partitioning a window that only needs nearby rows.

    If there are several ranges and no ties, each range has at least `SAMPLES_PER_RANGE` rows.
    """
    return _with_range_id(
        rows, order_by, name, _sample_range_bounds(rows, order_by, n_rows)
    )


def _sample_range_bounds(
    rows: DataFrame, order_by: Names, n_rows: int | None
) -> list[str]:
    """Return the lower bound of each range as JSON, chosen from a sample of bounded size."""
    n_rows = rows.count() if n_rows is None else n_rows
    n_partitions = shuffle_partitions(rows.sparkSession)
    n_ranges = min(
        n_rows // MIN_ROWS_PER_RANGE, n_partitions * RANGES_PER_PARTITION, MAX_RANGES
    )
    if n_ranges < 2:
        return [_LEAST_KEY]
    keys = rows.select(F.struct(*map(quoted, to_name_list(order_by))).alias("key"))
    sampled = keys.sample(min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows), seed=0)
    (sample,) = sampled.selectExpr(
        "transform(sort_array(collect_list(key)), k -> to_json(k))"
    ).first()
    return [_LEAST_KEY, *sample[SAMPLES_PER_RANGE:-SAMPLES_PER_RANGE:SAMPLES_PER_RANGE]]


def _with_range_id(
    rows: DataFrame, order_by: Names, name: str, bounds: list[str]
) -> DataFrame:
    """Add each row's range ID, the number of bounds at or below its key, by binary search with one projection per bit.

    A higher-order function over one array would be shorter, but Spark interprets those, at ten times the cost.
    """
    keys = [quoted(key) for key in to_name_list(order_by)]
    schema = rows.select(*keys).schema
    key = F.struct(*keys)
    range_id = column(name)
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], schema)
        rows = rows.withColumn(
            name, range_id * 2 + F.when(F.get(pivots, range_id) <= key, 1).otherwise(0)
        )
    return rows


def _repartition_by_range(bucketed: DataFrame, n_ranges: int) -> DataFrame:
    """Assign ranges to partitions round-robin, since hash partitioning would distribute so few values unevenly."""
    return bucketed.repartitionById(
        min(n_ranges, shuffle_partitions(bucketed.sparkSession)), "_range"
    )


def _range_window(order_by: Names) -> WindowSpec:
    return Window.partitionBy("_range").orderBy(*map(quoted, to_name_list(order_by)))


def _offset_within_range(order_by: Names, size: Column) -> Column:
    return (
        F.sum(size).over(
            _range_window(order_by).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        - size
    )


def _range_offset(sizes: Mapping[int, int]) -> Column:
    """Return the cumulative size of the ranges preceding the row's range, given the sizes of non-empty ranges."""
    if len(sizes) < 2:
        return F.lit(0)
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes))), initial=0
    )
    return F.get(array_literal(list(map(str, offsets)), LongType()), "_range")
