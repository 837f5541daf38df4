"""Helpers for partitioned writes, with one directory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import column, quoted

# Escaping can triple a name's length, and file systems limit names to 255 bytes.
MAX_NAME_BYTES = 80
# Session settings for writing many small groups. Write time depends on file count rather than data size, so
# even small datasets should use every core.
SMALL_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_LABEL_INDEX_SCHEMA = "struct<column: string, label: string, value: string>"


def repartition_for_write(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Apply directory labels, then rebalance and sort for `partitionBy`. Large groups are split across tasks."""
    partition_cols = [quoted(name) for name in by]
    return (
        with_folder_labels(df, by)
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, *map(quoted, order_by))
    )


def with_folder_labels(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace partition values that are empty or too long for a directory name with a prefix and a hash."""
    return df.withColumns({name: _folder_label(name) for name in by})


def write_label_index(groups: DataFrame, folder: str) -> None:
    """Write `column`, `label` and original `value` to `_labels` for any partition values that were replaced."""
    entries = (
        F.struct(F.lit(name), _folder_label(name), column(name).cast("string")).cast(
            _LABEL_INDEX_SCHEMA
        )
        for name in groups.columns
    )
    replaced_df = groups.select(F.inline(F.array(*entries))).filter(
        "NOT label <=> value"
    )
    if not replaced_df.isEmpty():
        replaced_df.distinct().write.json(f"{folder}/_labels", ignoreNullFields=False)


def _folder_label(name: str) -> Column:
    value = column(name).cast("string")
    hashed_label = F.concat_ws("~", F.substring(value, 1, 12), F.md5(value))
    return F.when(F.octet_length(value).between(1, MAX_NAME_BYTES), value).otherwise(
        hashed_label
    )
