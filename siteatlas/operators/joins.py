"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.constants import array_literal, map_values
from siteatlas.functions.names import Names, to_name_list, quoted
from siteatlas.operators.frames import union_all
from siteatlas.session import shuffle_partitions
from siteatlas.storage.scratch import materialize, materialize_with_count

HOT_KEY_SAMPLE = 0.01
MIN_SAMPLES_PER_SLICE = 20
ROWS_PER_BLOCK = 1_000
ITEMS_PER_PAGE = 2_000
REPEATS_PER_TASK = 250_000

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def hot_keys(rows: DataFrame, on: Names) -> HotKeys:
    """Sample the key columns to find keys that would fill more than one shuffle partition, for use with `lookup`.

    The number of hot keys is bounded by the number of partitions.
    """
    n_partitions = shuffle_partitions(rows.sparkSession)
    sample = rows.select(_key_hash(to_name_list(on)).alias("key")).sample(
        HOT_KEY_SAMPLE, seed=0
    )
    frequent_keys = (
        sample.rollup("key").count().filter(F.col("count") > MIN_SAMPLES_PER_SLICE)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(n_partitions + 1))
    bucket_size = max(counts.pop(None, 0) / n_partitions, MIN_SAMPLES_PER_SLICE)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }


def hot_keys_from_counts(counts: DataFrame, on: Names, n_rows: int) -> HotKeys:
    """Compute `hot_keys` from a precomputed `count` per key, without scanning the source rows."""
    bucket_size = max(
        n_rows / shuffle_partitions(counts.sparkSession),
        MIN_SAMPLES_PER_SLICE / HOT_KEY_SAMPLE,
    )
    hot = counts.filter(F.col("count") > bucket_size)
    return dict(
        hot.select(
            _key_hash(to_name_list(on)), F.ceil(F.col("count") / bucket_size)
        ).collect()
    )


def salted_hash(on: Names, hot: HotKeys | None) -> Column:
    """Return a hash of the key to partition by, salted for hot keys.

    The salt comes from the source partition ID, so it separates even exact duplicates and is stable across retries.
    """
    keys = to_name_list(on)
    return (
        _key_hash(keys).bitwiseXOR(F.spark_partition_id() % _n_salt_buckets(keys, hot))
        if hot
        else _key_hash(keys)
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    suffix: str = "_right",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `lookup_df`, which has one or a few rows per key.

    `how` is `left`, `inner`, `semi` or `anti`. Null keys never match. The result has the columns of `rows`, then
    those of `lookup_df`, with `suffix` appended to conflicting names. No broadcast is forced: Spark broadcasts
    `lookup_df` if it finds it small enough. Otherwise skew is handled in two ways:

    - The `hot` keys are salted. Pass them when rows may be duplicates, which compress so well that Spark's
      size-based skew detection misses them.
    - Adaptive query execution (AQE) splits other skewed keys. This requires both sides to be shuffled for this
      join, rather than reusing the partitioning of an aggregation on the same key. Joining on the key's hash
      prevents that reuse.

    If key cardinality may be low, materialize `lookup_df`. Spark then knows at planning time that it is small and
    avoids shuffling `rows` into one partition per key.
    """
    keys = to_name_list(on)
    if any(dict(rows.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(
            f"The key {', '.join(keys)} must have the same type on both sides"
        )
    lookup_df = _rename_conflicting_columns(lookup_df, rows, keys, suffix)
    replicated = lookup_df.withColumn("_route", _explode_salted_hashes(keys, hot))
    joined = rows.withColumn("_route", salted_hash(keys, hot)).join(
        replicated, [*keys, "_route"], how
    )
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in keys]
    )
    return joined.selectExpr(*map(quoted, [*rows.columns, *lookup_cols]))


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Run `lookup` with the hot keys of `rows` salted, unless `lookup_df` is small enough to broadcast.

    A broadcast join needs no shuffle, so salting would only add a scan and block predicate pushdown.
    """
    if is_broadcastable(lookup_df):
        return lookup(rows, F.broadcast(lookup_df), on, how)
    return lookup(rows, lookup_df, on, how, hot=hot_keys(rows, on))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, estimated from its files, is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _key_hash(keys: list[str]) -> Column:
    return F.xxhash64(*map(quoted, keys))


def _n_salt_buckets(keys: list[str], hot: HotKeys) -> Column:
    return F.coalesce(map_values(_key_hash(keys), hot), F.lit(1))


def _explode_salted_hashes(keys: list[str], hot: HotKeys | None) -> Column:
    """Replicate a hot key's row for each value that `salted_hash` can produce."""
    if not hot:
        return _key_hash(keys)
    salts = F.sequence(F.lit(0), _n_salt_buckets(keys, hot) - 1)
    return F.explode(F.transform(salts, lambda salt: _key_hash(keys).bitwiseXOR(salt)))


def join_in_blocks(
    left: DataFrame, right: DataFrame, on: Names, suffix: str = "_right"
) -> DataFrame:
    """Perform a many-to-many inner join. Each side is scanned twice.

    AQE measures a task's input bytes and cannot detect join fan-out. Each key's rows are therefore split into
    blocks on both sides, and the block pairs are distributed over a fixed number of tasks.
    """
    keys = to_name_list(on)
    right = _rename_conflicting_columns(right, left, keys, suffix)
    sides = {"_left": left, "_right": right}
    tagged = union_all(
        rows.selectExpr(*map(quoted, keys), f"'{side}' AS _side")
        for side, rows in sides.items()
    )
    count_exprs = (
        F.expr(f"ceil(count_if(_side = '{side}') / {ROWS_PER_BLOCK}) AS {side}")
        for side in sides
    )
    block_counts = materialize(
        tagged.groupBy(*map(quoted, keys))
        .agg(*count_exprs)
        .filter("_left > 0 AND _right > 0")
    )
    n_tasks = shuffle_partitions(left.sparkSession)

    def split_into_blocks(side: str, other: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64(*map(quoted, sides[side].columns)), side)
        with_block_id = lookup(sides[side], block_counts, keys, "inner").withColumn(
            side, block_id
        )
        replicated = with_block_id.withColumn(
            other, F.expr(f"explode(sequence(0L, {other} - 1))")
        )
        return replicated.repartition(n_tasks, *map(quoted, [*keys, *sides]))

    right_blocks = split_into_blocks("_right", "_left").hint("merge")
    return (
        split_into_blocks("_left", "_right")
        .join(right_blocks, [*keys, *sides])
        .drop(*sides)
    )


def _rename_conflicting_columns(
    df: DataFrame, other: DataFrame, keys: list[str], suffix: str
) -> DataFrame:
    renames = {
        name: name + suffix
        for name in df.columns
        if name in other.columns and name not in keys
    }
    return df.withColumnsRenamed(renames) if renames else df


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row aggregate `totals` to every row, using a scalar subquery instead of a join."""
    subquery = totals.select(F.struct("*")).scalar()
    return rows.withColumn("_totals", subquery).selectExpr(
        *map(quoted, rows.columns), "_totals.*"
    )


def cross_join_items(
    rows: DataFrame,
    items: DataFrame,
    page_size: int = ITEMS_PER_PAGE,
    n_rows: int | None = None,
) -> DataFrame:
    """Cross join `rows` with a set of distinct `items`, for example to produce one row per ID and month.

    Items that fit on one page are exploded from an array literal. Larger sets are split into pages of roughly
    `page_size`, and each row is joined to every page. In both cases the rows are first repartitioned according to
    the output size, which Spark cannot estimate. Pass `n_rows` if they are materialized and their count is known.
    """
    if n_rows is None:
        rows, n_rows = materialize_with_count(rows)
    first_page = [
        item for (item,) in items.select(F.to_json(F.struct("*"))).take(page_size + 1)
    ]
    n_items = len(first_page) if len(first_page) <= page_size else items.count()
    n_pages = math.ceil(n_items / page_size)
    n_tasks = n_rows * n_items // REPEATS_PER_TASK + 1
    if n_pages <= 1:
        partitioned = rows.repartition(n_tasks) if n_tasks > 1 else rows
        return partitioned.select(
            "*", F.inline(array_literal(first_page, items.schema))
        )
    item = F.struct(*map(quoted, items.columns))
    pages = items.groupBy(F.pmod(F.hash(item), F.lit(n_pages)).alias("_page")).agg(
        F.collect_list(item).alias("_items")
    )
    # Replicate the pages so that each task joins a page replica to a subset of the rows.
    n_replicas = math.ceil(n_tasks / n_pages)
    join_keys = ["_page", "_copy"]
    replicas = pages.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    salted = rows.withColumn(
        "_copy", F.pmod(F.hash(*map(quoted, rows.columns)), F.lit(n_replicas))
    )
    exploded = salted.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
    )
    joined = exploded.repartition(n_tasks, *join_keys).join(
        replicas.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.selectExpr(*map(quoted, rows.columns), "inline(_items)")
