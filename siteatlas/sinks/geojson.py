"""GeoJSON output for GIS tools, split into `.geojson` files that are each a FeatureCollection of bounded size."""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from siteatlas.functions.geojson import feature, properties_struct
from siteatlas.functions.geometry import WGS84, crs_name
from siteatlas.session import register_pickle_by_value
from siteatlas.sinks.grouping import repartition_for_write, write_label_index
from siteatlas.sinks.small_files import Files, split_into_files, is_mounted, write_files

register_pickle_by_value(__name__)

MAX_BYTES_PER_FILE = 16_000_000

# Only Spark's CSV writer supports a custom file extension. These options make it write a single JSON column
# verbatim, since the JSON contains no control characters.
_VERBATIM = {
    "extension": "geojson",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
    "maxRecordsPerFile": 1,
}


def write_geojson(
    rows: DataFrame,
    folder: str,
    name: str,
    srid: int = WGS84,
    groups: DataFrame | None = None,
    max_bytes: int = MAX_BYTES_PER_FILE,
    members: Column | None = None,
) -> None:
    """Write each row's `geometry` as a feature, with properties from the `members` map or else the other columns.

    Every file includes the collection `name` and declares `srid` as its CRS; coordinates are not reprojected.
    Empty input produces an empty collection. `groups` lists partition column values: each gets its own
    subdirectory, even if it has no rows, and the partition columns are excluded from the properties.

    Without `groups` there is no shuffle: Spark serializes the features and each task wraps its own in collections.
    """
    partition_cols = [] if groups is None else groups.columns
    if members is None:
        members = properties_struct(
            rows.schema,
            [
                column
                for column in rows.columns
                if column not in (*partition_cols, "geometry")
            ],
        )
    features_df = rows.select(
        *partition_cols, feature(F.col("geometry"), members).alias("feature")
    )
    placeholder = F.lit(None).cast("string").alias("feature")
    if groups is not None:
        features_df = repartition_for_write(
            features_df.union(groups.select(*partition_cols, placeholder)),
            partition_cols,
        )
    elif rows.isEmpty():
        features_df = rows.sparkSession.range(1, numPartitions=1).select(placeholder)
    write_collections(features_df, folder, partition_cols, name, srid, max_bytes)
    if groups is not None:
        write_label_index(groups, folder)


def write_collections(
    features_df: DataFrame,
    folder: str,
    by: Sequence[str],
    name: str | None = None,
    srid: int = WGS84,
    max_bytes: int = MAX_BYTES_PER_FILE,
) -> None:
    """Write serialized features as FeatureCollections, partitioned by the `by` columns.

    Consecutive rows that match on every column except `feature` are grouped together. The `name` column, if
    present, supplies the collection name. A null feature ensures that a collection exists without adding to it.
    """
    schema = to_arrow_schema(features_df.schema)
    render = partial(
        _render_collections,
        name=name,
        crs=crs_name(srid),
        limit=max_bytes,
        grouped=len(schema) > 1,
    )

    def render_files(batches: Iterator[pa.RecordBatch]) -> Files:
        return ((group, [*chunks, "\n"]) for group, chunks in render(batches))

    def render_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, chunks in render(batches):
            yield pa.RecordBatch.from_pylist(
                [{**group, "feature": "".join(chunks)}], schema
            )

    if by and is_mounted(features_df.sparkSession, folder):
        write_files(features_df, render_files, folder, by, "geojson")
    else:
        collections_df = features_df.mapInArrow(
            render_documents, features_df.schema
        ).select(*by, "feature")
        collections_df.write.options(**_VERBATIM).partitionBy(*by).csv(folder)


def _render_collections(
    batches: Iterator[pa.RecordBatch],
    name: str | None,
    crs: str,
    limit: int,
    grouped: bool,
) -> Files:
    def build_collection(group: dict, chunks: Iterable[str]) -> list[str]:
        metadata = {
            "name": group.get("name", name),
            "crs": {"type": "name", "properties": {"name": crs}},
        }
        return [
            f'{{"type": "FeatureCollection", {json.dumps(metadata)[1:-1]}, "features": [',
            ",".join(chunks),
            "]}",
        ]

    group = None
    for group, chunks in split_into_files(batches, "feature", ",", limit):
        yield group, build_collection(group, chunks)
    # An unpartitioned write always creates a file for the first task, so it must hold a valid collection too.
    if group is None and not grouped and TaskContext.get().partitionId() == 0:
        yield {}, build_collection({}, [])


def read_geojson(
    spark: SparkSession, folder: str, property_schema: StructType
) -> DataFrame:
    """Read one row per feature: properties, `geometry_type`, `coordinates` as a variant, and collection metadata."""
    geometry_schema = (
        StructType().add("type", StringType()).add("coordinates", VariantType())
    )
    features_schema = ArrayType(
        StructType().add("geometry", geometry_schema).add("properties", property_schema)
    )
    crs_schema = StructType().add("properties", StructType().add("name", StringType()))
    schema = (
        StructType()
        .add("name", StringType())
        .add("crs", crs_schema)
        .add("features", features_schema)
    )
    collections_df = spark.read.json(folder, schema, multiLine=True, mode="FAILFAST")
    return collections_df.selectExpr("name", "crs", "inline(features)").selectExpr(
        "properties.*",
        "geometry.type AS geometry_type",
        "geometry.coordinates",
        "name AS collection_name",
        "crs.properties.name AS crs_name",
    )
