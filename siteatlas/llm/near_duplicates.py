"""Cluster and deduplicate documents that differ by only a few edits.

Texts with a matching Order MinHash sketch share a *bucket*. Two texts in a bucket have an *edge* if sequence
alignment shows them to be similar, and each cluster is a connected component. Every such edge is accounted for
without enumerating all pairs in a bucket:

1. Deduplicate identical texts.
2. In large buckets, prune texts that have too many unique shingles to match any other text.
   This empties buckets whose texts only share a common passage.
3. Align the remaining texts with the bucket's pivot (its most typical text), which connects most near-duplicates.
4. Compare pairs that are still unconnected in tiles of bounded size, where a shingle overlap filter rules
   most of them out.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.llm.batches import chunk_slices, factorize, make_text_udf
from siteatlas.llm.documents import (
    text_digest,
    materialize_with_cleanup,
    to_result_df,
    to_working_df,
)
from siteatlas.llm.sketches import (
    are_similar,
    max_edits,
    compute_order_minhash,
    hash_shingles,
)
from siteatlas.operators.graph.components import connected_components
from siteatlas.operators.joins import hot_keys_from_counts, hot_keys, lookup
from siteatlas.session import scoped_settings
from siteatlas.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
    new_location,
    scratch_scope,
    write_table,
)

CROWDED_BUCKET = 8
# A tile is a pair of blocks. Each block holds about BLOCK_TEXTS texts, or fewer if they would exceed BLOCK_BYTES.
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 << 20

# A runtime Bloom filter on the candidates avoids shuffling most other texts. Spark caps the filter's size.
_FILTER_BEFORE_SHUFFLE = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their sequences of `shingle_words`-word shingles reach `min_similarity`.

    Each text gets `n_sketches` sketches of `sketch_length` shingles. With the defaults, a pair exactly at the
    threshold with scattered edits shares a bucket with probability 0.9997. Recall is higher for more similar pairs.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_sketches: int = 24
    sketch_length: int = 3


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the lowest `doc_id` in the row's cluster), `class_size` in rows, and `is_duplicate`.

    One row with the lowest id represents each cluster. All other rows are flagged as duplicates, except those
    identical to that row. Null ids sort last. Words are compared exactly, ignoring whitespace. A text shorter than
    a shingle only matches texts with the same words, so all null, empty and blank texts form one cluster.
    """
    working_df = _with_digest(docs)
    labelled = _cluster_texts(working_df, similarity)
    # Most clusters are singletons, which need no entry in the lookup table.
    clustered = lookup(
        labelled,
        _summarise_clusters(labelled).filter("class_size > 1"),
        "label",
        "inner",
    )
    entries = clustered.selectExpr(
        "digest", "n_rows AS count", "class_id", "kept_row", "class_size"
    )
    cluster_lookup, n_rows = materialize_measured(entries, F.sum("count"))
    return to_result_df(
        lookup(
            working_df,
            cluster_lookup,
            "digest",
            hot=hot_keys_from_counts(cluster_lookup, "digest", n_rows or 0),
        ),
        docs,
        class_id=F.coalesce("class_id", "doc_id"),
        class_size=F.coalesce("class_size", F.lit(1)),
        is_duplicate=F.coalesce("kept_row", "row_key") != F.col("row_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per `find_near_duplicates` cluster, keeping the lowest id."""
    working_df = _with_digest(docs)
    keys_to_keep = materialize(
        _summarise_clusters(_cluster_texts(working_df, similarity)).select(
            F.col("kept_row").alias("row_key")
        )
    )
    return to_result_df(
        working_df.join(keys_to_keep, "row_key", "semi").dropDuplicates(["row_key"]),
        docs,
    )


def _with_digest(docs: DataFrame) -> DataFrame:
    return to_working_df(docs).withColumn("digest", text_digest("text"))


def _summarise_clusters(labelled: DataFrame) -> DataFrame:
    first_row = F.min("first")
    return labelled.groupBy("label").agg(
        first_row["doc_id"].alias("class_id"),
        first_row["row_key"].alias("kept_row"),
        F.sum("n_rows").alias("class_size"),
    )


def _cluster_texts(working_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `digest` with its `first` row, `n_rows` and cluster `label`. Intermediate tables are deleted."""
    location = new_location(working_df.sparkSession, "labelled-texts")
    with scratch_scope(working_df.sparkSession):
        texts = materialize_with_cleanup(_get_distinct_texts(working_df, similarity))
        components = _find_text_components(working_df, texts, similarity)
        return write_table(
            _with_cluster_label(texts, components).drop("node", "buckets"), location
        )


def _get_distinct_texts(
    working_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per distinct text, with a `node` id, its `first` row, `n_rows` and `buckets`."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, similarity.shingle_words)
        sketches = compute_order_minhash(
            shingles, similarity.n_sketches, similarity.sketch_length
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * similarity.n_sketches, sketches.ravel()
        )

    texts = working_df.withColumn(
        "buckets", make_text_udf(compute_buckets, "array<long>")("text")
    ).groupBy("digest")
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")
    )
    distinct_texts = texts.agg(
        first_row.alias("first"),
        F.count("*").alias("n_rows"),
        F.first("buckets").alias("buckets"),
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _find_text_components(
    working_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    node_buckets = texts.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    members = materialize_with_cleanup(
        lookup(node_buckets, shared_buckets, "bucket", "inner")
    )
    candidates = _get_candidates(working_df, texts, members)

    may_match = (F.col("crowd") < CROWDED_BUCKET) | (
        F.col("own_share") <= 1 - similarity.min_similarity + 1e-9
    )
    eligible = materialize(
        lookup(
            members,
            _compute_unique_shingle_ratios(candidates, similarity),
            "node",
            "inner",
        ).filter(may_match)
    )
    pivots = eligible.groupBy("bucket").agg(
        F.min(F.struct("own_share", "node"))["node"].alias("pivot")
    )
    pivot_pairs = materialize(
        lookup(eligible, pivots, "bucket", "inner").filter("node != pivot")
    )
    components = _compute_components(
        _find_pivot_edges(pivot_pairs, candidates, similarity)
    )

    labelled = _with_cluster_label(pivot_pairs, components)
    unresolved_buckets, n_unresolved = materialize_with_count(
        _find_unresolved_buckets(labelled)
    )
    if not n_unresolved:
        return components
    tile_components = _compute_components(
        _find_tile_edges(
            _assign_tiles(labelled, unresolved_buckets), candidates, similarity
        )
    )
    # Tile edges connect labels, each of which is either an existing component or a previously isolated node.
    connected_nodes = components.union(
        tile_components.join(components, "node", "anti").select("node", "node")
    )
    return _with_cluster_label(
        connected_nodes.toDF("member", "node"), tile_components
    ).selectExpr("member AS node", "label AS component")


def _get_candidates(
    working_df: DataFrame, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the `text` of each `node` that shares a bucket, and the size of its largest bucket as `crowd`."""
    max_bucket_sizes = members.groupBy("node").agg(F.max("crowd").alias("crowd"))
    candidate_keys = materialize(
        lookup(max_bucket_sizes, texts.select("node", "first.row_key"), "node")
    )
    # Spark only builds a runtime Bloom filter from a join side that has a filter predicate.
    candidates = (
        working_df.select("row_key", "text")
        .join(candidate_keys.filter("crowd > 1"), "row_key")
        .dropDuplicates(["row_key"])
    )
    with scoped_settings(working_df.sparkSession, _FILTER_BEFORE_SHUFFLE):
        return materialize_with_cleanup(candidates.drop("row_key"))


def _compute_components(edges: DataFrame) -> DataFrame:
    materialized_edges, n_edges = materialize_with_count(edges)
    return connected_components(materialized_edges, n_edges=n_edges)


def _with_cluster_label(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `label`: its component id, or its own id if it has no component."""
    return (
        lookup(nodes, components, "node")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


def _compute_unique_shingle_ratios(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's size in blocks (`load`) and its fraction of unique shingles (`own_share`).

    A shingle is unique if no other text in a large bucket has it. Each costs one edit against any text in such a bucket.
    """

    def hash_labelled_shingles(texts: pa.Array) -> pa.Array:
        labelled = hash_shingles(texts, similarity.shingle_words).labelled()
        return pa.ListArray.from_arrays(
            labelled.offsets, labelled.hashes.view(np.int64)
        )

    large_bucket_texts = candidates.filter(F.col("crowd") >= CROWDED_BUCKET)
    with_shingles = large_bucket_texts.select(
        "node",
        make_text_udf(hash_labelled_shingles, "array<long>")("text").alias("shingles"),
    )
    occurrences = with_shingles.select(
        "node",
        F.size("shingles").alias("n_shingles"),
        F.explode_outer("shingles").alias("shingle"),
    )
    shingle_counts = occurrences.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.min("node").alias("node"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unique_ratios = (
        shingle_counts.filter("n = 1")
        .groupBy("node")
        .agg((F.count("*") / F.min("n_shingles")).alias("own_share"))
    )
    size_in_blocks = F.greatest(
        F.lit(1 / BLOCK_TEXTS), F.octet_length("text") / BLOCK_BYTES
    )
    return lookup(
        candidates.select("node", size_in_blocks.alias("load")), unique_ratios, "node"
    ).fillna(0.0)


def _find_pivot_edges(
    pivot_pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_pairs(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        match_flags = []
        for chunk in chunk_slices(texts):
            shingles, pivot_shingles = (
                hash_shingles(side[chunk], similarity.shingle_words)
                for side in (texts, pivot_texts)
            )
            n_pairs = chunk.stop - chunk.start
            match_flags += [
                are_similar(
                    shingles.of(i), pivot_shingles.of(i), similarity.min_similarity
                )
                for i in range(n_pairs)
            ]
        return pa.array(match_flags, pa.bool_())

    texts = candidates.select("node", "text")
    pairs = pivot_pairs.select("node", "pivot").distinct()
    with_pivots = lookup(
        pairs,
        texts.toDF("pivot", "pivot_text"),
        "pivot",
        "inner",
        hot=hot_keys(pivot_pairs, "pivot"),
    )
    text_pairs = lookup(with_pivots, texts, "node", "inner")
    matched_pivot = F.when(
        F.arrow_udf(compare_pairs, "boolean")("text", "pivot_text"), F.array("pivot")
    )
    return text_pairs.select(
        F.col("node").alias("src"), F.explode(matched_pivot).alias("dst")
    )


def _find_unresolved_buckets(labelled_nodes: DataFrame) -> DataFrame:
    """Return the buckets whose nodes have more than one label, deduplicated by node set.

    Nodes with a bucket's dominant label form its `core`. Core and non-core nodes are split into `core_blocks` and
    `stray_blocks` blocks respectively.
    """
    label_stats = labelled_nodes.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.count("*").alias("n_labels"),
        F.bit_xor("members").alias("members"),
        F.max(F.struct("load", "label"))["label"].alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    return bucket_stats.filter("n_labels > 1").dropDuplicates(["members", "core"])


def _assign_tiles(
    labelled_nodes: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Assign nodes to tiles so that any two nodes in a bucket with different labels share a `tile`.

    Each non-core block is paired with every later block. Core blocks need no comparison with each other.
    """
    in_core = F.col("label") == F.col("core")
    n_core = F.col("core_blocks")
    n_non_core = F.col("stray_blocks")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n_blocks)

    block_pairs = lookup(labelled_nodes, unresolved_buckets, "bucket", "inner").select(
        "bucket",
        "node",
        "label",
        F.when(in_core, n_non_core + hash_to_block(n_core))
        .otherwise(hash_to_block(n_non_core))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
            )
        ).alias("other"),
    )
    tile_key = F.concat_ws(
        "-", "bucket", F.least("block", "other"), F.greatest("block", "other")
    )
    return block_pairs.filter("block != other").select(
        tile_key.alias("tile"), "node", "label"
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, similarity)

    tile_texts = lookup(tiles, candidates.select("node", "text"), "node", "inner")
    return tile_texts.groupBy("tile").applyInArrow(find_edges, "src long, dst long")


def _find_edges_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest that connects the tile's labels with similar texts."""
    shingles = hash_shingles(tile["text"].combine_chunks(), similarity.shingle_words)
    codes = factorize(shingles.labelled().hashes)
    lengths = np.diff(shingles.offsets)
    labels = tile["label"].to_numpy().copy()
    edges = []
    unique_labels, counts = np.unique(labels, return_counts=True)
    unvisited = np.ones(len(labels), bool)
    for i in np.flatnonzero(labels != unique_labels[counts.argmax()]):
        unvisited[i] = False
        shingle_mask = np.zeros(len(codes), bool)
        shingle_mask[codes[shingles.offsets[i] : shingles.offsets[i + 1]]] = True
        max_lengths = np.maximum(lengths, lengths[i])
        min_edits = max_lengths - np.add.reduceat(
            shingle_mask[codes], shingles.offsets[:-1], dtype=np.int32
        )
        for j in np.flatnonzero(
            unvisited & (min_edits <= max_edits(max_lengths, similarity.min_similarity))
        ):
            labels_differ = labels[j] != labels[i]
            if labels_differ and are_similar(
                shingles.of(i), shingles.of(j), similarity.min_similarity
            ):
                edges.append((labels[i], labels[j]))
                labels[labels == labels[i]] = labels[j]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return pa.table({"src": src, "dst": dst})
