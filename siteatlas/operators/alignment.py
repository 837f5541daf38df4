"""Align snapshots to a set of keys so that every key appears in every snapshot."""

from pyspark.sql import DataFrame

from siteatlas.functions.names import Names, to_name_list, quoted
from siteatlas.operators.joins import lookup, cross_join_items, salted_lookup
from siteatlas.storage.scratch import materialize_with_count


def align_snapshots(
    keys: DataFrame,
    snapshots: DataFrame,
    df: DataFrame,
    left_on: Names,
    right_on: Names | None = None,
    within: Names = (),
) -> DataFrame:
    """Return the matching rows of `df` for each snapshot and distinct key, or one null-padded row if none match.

    `snapshots` has one row per snapshot, including empty ones, and only the columns that identify it in `df`.
    The join key is `left_on` in `keys` and in the result, and `right_on` in `df`. A key containing a null never
    matches and is always padded. `within` lists columns common to all three DataFrames; if given, each snapshot
    is aligned only to the keys with the same values in those columns.

    This is equivalent to a left join from all (snapshot, key) pairs to `df`. It is implemented as a union of
    matches and padding because Spark can't split a skewed key on the right side of a left join.
    """
    scope_cols = to_name_list(within)
    left_key_cols = to_name_list(left_on)
    right_key_cols = left_key_cols if right_on is None else to_name_list(right_on)
    if len(left_key_cols) != len(right_key_cols):
        raise ValueError("left_on and right_on must name the same number of columns")
    collision_renames = {
        name: f"{name}_right" for name in left_key_cols if name not in right_key_cols
    }
    renames = {**collision_renames, **dict(zip(right_key_cols, left_key_cols))}
    df = df.toDF(*(renames.get(name, name) for name in df.columns))

    distinct_keys, n_keys = materialize_with_count(
        keys.select(*map(quoted, [*scope_cols, *left_key_cols])).distinct()
    )
    spine_df = (
        lookup(distinct_keys, snapshots, scope_cols, "inner")
        if scope_cols
        else cross_join_items(distinct_keys, snapshots, n_rows=n_keys)
    )
    spine_cols = [*snapshots.columns, *left_key_cols]
    matched_df = lookup(
        salted_lookup(df, distinct_keys, distinct_keys.columns, "semi"),
        snapshots,
        snapshots.columns,
        "semi",
    )
    padding_df = lookup(
        spine_df,
        matched_df.select(*map(quoted, spine_cols)).distinct(),
        spine_cols,
        "anti",
    )

    value_cols = [name for name in df.columns if name not in spine_cols]
    aligned_df = matched_df.unionByName(padding_df, allowMissingColumns=True)
    return aligned_df.select(*map(quoted, [*spine_cols, *value_cols]))
