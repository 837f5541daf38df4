"""A date-partitioned Parquet table whose updates read and rewrite only the affected partitions."""

import datetime
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.session import run_concurrently
from siteatlas.storage import filesystem, versions

_INDEX_SCHEMA = pa.schema({"day": pa.string(), "version": pa.string()})


@dataclass(frozen=True)
class DailyTable:
    """A versioned table with one partition per day.

    Each version stores the partitions it overwrote and an index mapping every partition to its current version,
    so reads need no join and don't slow down as versions accumulate. `day` names a non-null date column.
    Supports concurrent readers, but only one writer at a time.
    """

    spark: SparkSession
    location: str
    day: str
    _opened: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return versions.get_latest_version(self.spark, self.location) is not None

    def read(self, days: Collection[datetime.date] | None = None) -> DataFrame:
        """Read the current rows, optionally pruning to the partitions for `days`."""
        index, empty_df = self._current()
        partitions = (
            index.keys()
            if days is None
            else index.keys() & {f"day={day}" for day in days}
        )
        paths = [
            f"{self.location}/{index[name]}/rows/{name}" for name in sorted(partitions)
        ]
        reader = self.spark.read.schema(empty_df.schema)
        return reader.parquet(*paths, recursiveFileLookup=True) if paths else empty_df

    def replace_days(
        self, df: DataFrame, logs: Mapping[str, DataFrame], *, gathered: bool = False
    ) -> None:
        """Overwrite the day partitions present in `df` and append to the named `logs` in one atomic commit.

        Set `gathered` to skip the shuffle when `df` is already clustered with few days per Spark partition.
        """
        index = dict(self._current()[0]) if self.exists() else {}
        with_day = df.withColumn("day", F.col(self.day).cast("string"))
        clustered = with_day if gathered else with_day.hint("rebalance", "day")
        with versions.publish(self.spark, self.location) as version_dir:
            tables = {"columns": df.limit(0), **logs}
            writes = (
                partial(table.write.parquet, f"{version_dir}/{name}")
                for name, table in tables.items()
            )
            write_rows = partial(
                clustered.write.parquet,
                f"{version_dir}/rows",
                partitionBy="day",
                compression="zstd",
            )
            run_concurrently(self.spark, write_rows, *writes)
            written_partitions = (
                name
                for name in filesystem.list_child_names(
                    self.spark, f"{version_dir}/rows"
                )
                if name.startswith("day=")
            )
            index |= dict.fromkeys(written_partitions, version_dir.rpartition("/")[2])
            index_table = pa.table(
                [list(index), list(index.values())], schema=_INDEX_SCHEMA
            )
            self.spark.createDataFrame(index_table).coalesce(1).write.parquet(
                f"{version_dir}/index"
            )

    def log(self, name: str) -> DataFrame | None:
        """Return all rows appended to the named log, or None if it was never written."""
        return versions.read_accumulated(self.spark, self.location, name)

    def _current(self) -> tuple[Mapping[str, str], DataFrame]:
        """Return the latest version's partition index and an empty DataFrame with its schema.

        Published versions are immutable, so the result is cached per version.
        """
        version_dir = versions.current_folder(self.spark, self.location)
        if version_dir not in self._opened:
            self._opened[version_dir] = self._index(
                version_dir
            ), self.spark.read.parquet(f"{version_dir}/columns")
        return self._opened[version_dir]

    def _index(self, version_dir: str) -> dict[str, str]:
        return dict(
            self.spark.read.schema("day string, version string")
            .parquet(f"{version_dir}/index")
            .collect()
        )
