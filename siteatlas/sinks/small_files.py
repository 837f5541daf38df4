"""Direct file writer for output with many small partitions.

On a mounted file system, Spark's writers create a checksum file for each data file and, without Hadoop's native
library, spawn a process to set permissions on both files and their directory. This overhead dominates for small
files, so tasks write the files directly instead, using the same directory layout as `partitionBy`.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from siteatlas.session import register_pickle_by_value
from siteatlas.storage import filesystem
from siteatlas.storage.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

# One (group key, content chunks) pair per file.
Files = Iterator[tuple[dict, Iterable[str]]]

_MOUNTED = re.compile(r"\Afile:(//[^/]*)?")
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` is on a local or mounted file system, as `write_files` requires."""
    return bool(_MOUNTED.match(filesystem.qualify_path(spark, folder)))


def write_files(
    rows: DataFrame,
    render: Callable[[Iterator[pa.RecordBatch]], Files],
    folder: str,
    by: Sequence[str],
    suffix: str,
) -> None:
    """Apply `render` to each Spark partition and write its files to a new `folder`, partitioned by the `by` columns.

    Files are staged under hidden names and committed only for the task attempts that Spark accepts, so retried
    or speculative tasks don't produce duplicates.
    """
    spark = rows.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    root = _MOUNTED.sub("", filesystem.qualify_path(spark, folder))

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4()}"
        staged_files = []
        for file_index, (group, chunks) in enumerate(render(batches)):
            parent = "/".join(
                [root, *(_partition_folder_name(name, group[name]) for name in by)]
            )
            name = f"{stem}-c{file_index:09d}.{suffix}"
            os.makedirs(parent.encode(), exist_ok=True)
            with open(f"{parent}/.{name}.pending".encode(), "xb") as file:
                file.writelines(map(str.encode, chunks))
            staged_files.append({"parent": parent, "name": name})
        if staged_files:
            yield pa.RecordBatch.from_pylist(staged_files)

    def commit_files(files: Iterable[tuple[str, str]]) -> None:
        for parent, name in files:
            path = f"{parent}/{name}".encode()
            try:
                os.rename(f"{parent}/.{name}.pending".encode(), path)
            except FileNotFoundError:
                if not os.path.exists(path):
                    raise

    with scratch_scope(spark):
        materialize(
            rows.mapInArrow(stage_files, "parent string, name string")
        ).foreachPartition(commit_files)
    filesystem.create_marker(spark, f"{folder}/_SUCCESS")


def split_into_files(
    batches: Iterator[pa.RecordBatch],
    text: str,
    separator: str,
    limit: int,
    *,
    by_rows: bool = False,
) -> Files:
    """Split the `text` column into files, rolling over when any other column changes or at `limit` bytes or rows.

    Each chunk holds consecutive values joined by `separator`. A null ensures that a file exists without adding to it.
    """
    for (group, _), slices in groupby(
        _iter_file_slices(batches, text, limit, by_rows),
        key=lambda file_slice: file_slice[:2],
    ):
        non_null_slices = (
            values.drop_null()
            for *_, values in slices
            if values.null_count < len(values)
        )
        yield group, (
            separator.join(values.to_numpy(zero_copy_only=False))
            for values in non_null_slices
        )


def _iter_file_slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int, by_rows: bool
) -> Iterator[tuple[dict, int, pa.Array]]:
    """Yield (group key, file index, values) for each slice of the `text` column."""
    group, group_size = None, 0
    for batch in batches:
        keys, text_values = batch.drop_columns(text), batch[text]
        encoded_keys = [
            pc.dictionary_encode(values, "encode").indices.to_numpy()
            for values in keys.columns
        ]
        sizes = (
            np.ones(len(batch), int)
            if by_rows
            else pc.binary_length(text_values).fill_null(0).to_numpy()
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        for group_start, group_end in _find_group_bounds(len(batch), *encoded_keys):
            key = {name: keys[name][group_start].as_py() for name in keys.column_names}
            group, group_size = key, group_size if key == group else 0
            file_indices = (
                group_size + offsets[group_start:group_end] - offsets[group_start]
            ) // limit
            file_bounds = (
                [(0, group_end - group_start)]
                if file_indices[0] == file_indices[-1]
                else _find_group_bounds(group_end - group_start, file_indices)
            )
            yield from (
                (
                    group,
                    file_indices[start],
                    text_values[group_start + start : group_start + stop],
                )
                for start, stop in file_bounds
            )
            group_size += offsets[group_end] - offsets[group_start]


def _find_group_bounds(n_rows: int, *columns: np.ndarray) -> Iterator[tuple[int, int]]:
    boundaries = np.unique(
        np.concatenate(
            [[0, n_rows], *(np.flatnonzero(np.diff(values)) + 1 for values in columns)]
        )
    )
    return zip(boundaries, boundaries[1:])


def _partition_folder_name(name: str, value: object) -> str:
    label = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    return "=".join(
        _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in (name, label)
    )
