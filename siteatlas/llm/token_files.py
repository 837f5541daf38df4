"""Store a tokenized corpus in Parquet, with a layout optimised for selective reads.

    tokens/   one row per document, sorted by ascending `doc_id` within and across files:
              `doc_id`, `shard`, `offset` (token offset within the shard), `n_tokens` and the `ids` array
    shards/   one row per file: `shard`, `start` (global token offset), `n_tokens`, `n_docs`, its `doc_id` range

Row group and page sizes are set explicitly, and every page is covered by the page indexes. Because the rows are
sorted, a filter on `doc_id` or on a token range skips all other files, row groups and pages. A query that does
not select `ids` reads only the small columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteatlas.llm.batches import iter_chunks
from siteatlas.llm.documents import low_footprint_conf, to_working_df
from siteatlas.llm.tokenizing import ENCODE_CHUNK_BYTES, broadcast_encoder
from siteatlas.storage import versions

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group size and page size for the token files.

    `dictionary` bit-packs each token id based on the number of distinct ids in its row group. `delta` needs no
    dictionary page, which suits single-page reads. The sorted columns are always delta encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1024

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A row can hold an entire book, so check sizes more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    docs: DataFrame,
    output_path: str,
    vocabulary: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> str:
    """Tokenize each text, append `eos_id`, publish a new version of `output_path` and return its directory.

    `vocabulary` is the path to a `tokenizers` file. A null or empty text yields only `eos_id`. No rows are
    dropped: null ids sort first, and rows with the same id are adjacent, ordered deterministically by content.
    Other columns are dropped. Each shuffle partition writes one file, so the partition count controls file size.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, vocabulary)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for chunk in iter_chunks(batches, ENCODE_CHUNK_BYTES):
            encoded = get_encoder().encode(chunk["text"])
            doc_offsets = encoded.id_offsets[encoded.text_offsets]
            ids = np.insert(encoded.ids, doc_offsets[1:], eos_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": shard_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pa.ListArray.from_arrays(doc_offsets, ids),
                }
            )
            shard_offset += len(ids)

    # The order of duplicate rows is irrelevant, so the source partition id can act as a salt to reduce skew.
    sort_cols = ("doc_id", "row_key", "origin")
    working_df = to_working_df(docs).select("doc_id", "row_key", "text")
    sorted_df = (
        working_df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    tokens = sorted_df.select("doc_id", "text").mapInArrow(encode_shard, _TOKENS_SCHEMA)
    with versions.publish(spark, output_path) as version_dir, low_footprint_conf(spark):
        tokens.write.options(**layout.writer_options()).parquet(f"{version_dir}/tokens")
        _build_shard_index(_read_stored_tokens(spark, version_dir)).write.parquet(
            f"{version_dir}/shards"
        )
    return version_dir


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the `doc_id`, `start` (global token offset), `n_tokens` and `ids` of each stored document."""
    version_dir = versions.current_folder(spark, path)
    return _with_global_offsets(
        _read_stored_tokens(spark, version_dir),
        spark.read.parquet(f"{version_dir}/shards"),
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read documents as in `read_tokens`, sliced to the global token range [`start`, `end`)."""
    version_dir = versions.current_folder(spark, path)
    overlap_start = F.greatest("start", F.lit(start))
    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    shards = spark.read.parquet(f"{version_dir}/shards").filter(
        overlap_start < overlap_end
    )
    shard_info = F.struct("shard", "start", "longest")
    first_shard, last_shard = shards.agg(F.min(shard_info), F.max(shard_info)).first()
    predicate = F.lit(False)
    if first_shard:
        # Compare stored columns with literals so the predicate can be pushed down to the page indexes.
        shard, offset = F.col("shard"), F.col("offset")
        above_lower_bound = (shard > first_shard.shard) | (
            offset > start - first_shard.start - first_shard.longest
        )
        below_upper_bound = (shard < last_shard.shard) | (
            offset < end - last_shard.start
        )
        predicate = (
            shard.between(first_shard.shard, last_shard.shard)
            & above_lower_bound
            & below_upper_bound
        )
    overlapping_df = _with_global_offsets(
        _read_stored_tokens(spark, version_dir).filter(predicate), shards
    ).filter(overlap_start < overlap_end)
    ids = F.slice(
        "ids",
        (overlap_start - F.col("start") + 1).cast("int"),
        (overlap_end - overlap_start).cast("int"),
    )
    return overlapping_df.select(
        "doc_id",
        overlap_start.alias("start"),
        (overlap_end - overlap_start).alias("n_tokens"),
        ids.alias("ids"),
    )


def _read_stored_tokens(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{version_dir}/tokens")


def _build_shard_index(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.count("*").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined_df = tokens.join(shards.select("shard", "start"), "shard")
    return joined_df.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")
