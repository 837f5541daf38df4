"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.operators.frames import union_all
from siteatlas.operators.joins import lookup
from siteatlas.session import run_concurrently
from siteatlas.storage import versions

_BASE = "whole"
_CHANGES = "changes"


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as a base snapshot followed by change sets, each published as a version.

    Each key resolves to its rows in the latest version that contains it. Key columns must be non-null, and each key
    should have few rows. After `max_change_sets` upserts, the table is compacted into a new base snapshot to keep
    reads cheap. Supports concurrent readers, but only one writer at a time.
    """

    spark: SparkSession
    location: str
    keys: tuple[str, ...]
    max_change_sets: int = 16

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return versions.get_latest_version(self.spark, self.location) is not None

    def last_tag(self) -> str | None:
        """Return the latest upsert's tag, which lets callers detect that a retried step has already committed."""
        version = versions.get_latest_version(self.spark, self.location)
        return version.label.partition("-")[2] if version else None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Given a materialized `keys` DataFrame, merge only the rows for those keys."""
        parts = self._read_parts()
        if keys is not None:
            parts = [
                lookup(part, keys.select(*self.keys), self.keys, "semi")
                for part in parts
            ]
        return self._merge(parts)

    def upsert(
        self,
        changes: DataFrame,
        tag: str = "",
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Insert or replace the rows for each key in `changes` and append to the named `logs` in one atomic commit."""
        n_parts = len(self._live_folders())
        version_type = _CHANGES if 0 < n_parts <= self.max_change_sets else _BASE
        df = (
            self._merge([*self._read_parts(), changes])
            if n_parts and version_type == _BASE
            else changes
        )
        with versions.publish(
            self.spark, self.location, f"{version_type}-{tag}" if tag else version_type
        ) as version_dir:
            tables = {"rows": df, **(logs or {})}
            writes = [
                partial(table.write.parquet, f"{version_dir}/{name}")
                for name, table in tables.items()
            ]
            run_concurrently(self.spark, *writes)

    def log(self, name: str) -> DataFrame | None:
        """Return all rows appended to the named log, or None if it was never written."""
        return versions.read_accumulated(self.spark, self.location, name)

    def _live_folders(self) -> list[str]:
        paths = []
        for version in versions.iter_published_versions(self.spark, self.location):
            paths.append(f"{version.folder}/rows")
            if version.label.startswith(_BASE):
                break
        return paths[::-1]

    def _read_parts(self) -> list[DataFrame]:
        paths = self._live_folders()
        if not paths:
            raise FileNotFoundError(f"There is no table at {self.location}")
        base = self.spark.read.parquet(paths[0])
        return [
            base,
            *(self.spark.read.schema(base.schema).parquet(path) for path in paths[1:]),
        ]

    def _merge(self, parts: list[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        base, *change_sets = (
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
        )
        changes = union_all(change_sets)
        latest_part_per_key = changes.groupBy(*self.keys).agg(
            F.max("_part").alias("_winner")
        )
        joined = lookup(base.unionByName(changes), latest_part_per_key, self.keys)
        return joined.filter("_part = coalesce(_winner, 0)").drop("_part", "_winner")
