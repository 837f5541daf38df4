"""A word-level suffix tree over a corpus, built as independent subtrees that each fit in memory.

As in ERA (Mansour et al., 2011), suffixes are partitioned by variable-length prefixes: a hot prefix is extended
one word at a time until few enough suffixes share it. Suffixes with the same prefix form a subtree, and small
subtrees share a group. Each subtree is built top-down, and only to the depth of the minimum repeat length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.llm.batches import iter_chunks, factorize, mix64, split_words
from siteatlas.llm.documents import text_digest, materialize_with_cleanup
from siteatlas.llm.regrouping import RUN, find_in_groups, estimate_num_groups
from siteatlas.operators.joins import hot_keys, lookup
from siteatlas.storage.scratch import materialize

# A prefix is extended if its suffixes would exceed this fraction of a group.
MAX_PREFIX_SHARE = 1 / 16
SAMPLES_PER_PREFIX = 32
MAX_CROWDED_PREFIXES = 4_000_000
SUFFIX_CHUNK_BYTES = 1 << 19


class PrefixPlan(NamedTuple):
    """Partitioning plan: prefixes start at `min_words` words and are extended while their hash is in `crowded`."""

    min_words: int
    crowded: np.ndarray

    def of_suffixes(
        self, word_hashes: np.ndarray, starts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the prefix hash of the suffix at each start position."""
        prefixes = np.zeros(len(starts), np.uint64)
        active_idx = np.arange(len(starts))
        for n_words in range(1, depth + 1):
            prefixes[active_idx] = extended = mix64(
                prefixes[active_idx] + word_hashes[starts[active_idx] + n_words - 1]
            )
            if n_words >= self.min_words:
                active_idx = active_idx[
                    self.crowded.searchsorted(extended)
                    < self.crowded.searchsorted(extended, "right")
                ]
        return prefixes


def find_duplicate_suffixes(
    segments_df: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Return the runs of suffix positions per (`doc`, `content`) whose first `depth` words appear in a lower `doc`.

    `segments_df` is a materialized table of [`start`, `end`) runs whose suffixes form the leaves. Each `text`
    extends `depth` words from the start of its last suffix. Segments with identical text have identical tree paths,
    so only those with the lowest `doc` are inserted, and the rest are reported directly as duplicates.
    """
    hashed_df = segments_df.withColumn("digest", text_digest("text"))
    doc_ranges_df = hashed_df.groupBy("digest").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")
    )
    joined_df = lookup(
        hashed_df,
        materialize(doc_ranges_df.filter("first_doc < last_doc")),
        "digest",
        hot=hot_keys(hashed_df, "digest"),
    )
    first_doc_text = F.when(
        F.col("doc") <= F.coalesce("first_doc", "doc"), F.col("text")
    )
    deduplicated_df = materialize_with_cleanup(
        joined_df.select(*RUN, first_doc_text.alias("text"))
    )
    duplicate_runs_df = _find_duplicate_suffixes(
        deduplicated_df.filter("text IS NOT NULL"), depth, group_size
    )
    return duplicate_runs_df.union(deduplicated_df.filter("text IS NULL").select(*RUN))


def _find_duplicate_suffixes(
    segments_df: DataFrame, depth: int, group_size: int
) -> DataFrame:
    n_suffixes = segments_df.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    n_groups = estimate_num_groups(segments_df, n_suffixes, group_size)
    prefix_plan = plan_prefixes(segments_df, depth, group_size * MAX_PREFIX_SHARE)
    broadcast_plan = segments_df.sparkSession.sparkContext.broadcast(tuple(prefix_plan))

    def generate_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches, SUFFIX_CHUNK_BYTES):
            words = split_words(chunk["text"])
            row, starts = words.windows(depth)
            path_words = (
                pc.ascii_split_whitespace(chunk["text"])
                .flatten()
                .take((starts[:, None] + np.arange(depth)).ravel())
            )
            prefixes = PrefixPlan(*broadcast_plan.value).of_suffixes(
                words.hashes(), starts, depth
            )
            yield pa.table(
                {
                    "group": (prefixes % np.uint64(n_groups)).astype(np.int32),
                    "doc": chunk["doc"].take(row),
                    "content": chunk["content"].take(row),
                    "position": (
                        chunk["start"].to_numpy()[row] + starts - words.offsets[row]
                    ).astype(np.int32),
                    "path": pc.binary_join(
                        pa.ListArray.from_arrays(
                            np.arange(len(row) + 1) * depth, path_words
                        ),
                        " ",
                    ),
                }
            )

    def flag_duplicates(subtrees: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        suffix_idx, node_ids = find_deep_nodes(subtrees["path"].combine_chunks(), depth)
        doc = subtrees["doc"].to_numpy()[suffix_idx]
        first_doc = np.full(len(subtrees), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, node_ids, doc)
        is_duplicate = np.zeros(len(subtrees), bool)
        is_duplicate[suffix_idx] = doc > first_doc[node_ids]
        return is_duplicate, ~is_duplicate

    return find_in_groups(segments_df, generate_suffixes, flag_duplicates, n_groups)


def find_deep_nodes(paths: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree level by level from the first `depth` words of each suffix.

    Returns the indices of the suffixes below an internal node at least that deep, and the node id for each. A
    suffix is pruned once it is alone on its edge, as it has reached a leaf. Words are compared by value, not by hash.
    """
    words = pc.split_pattern(paths, " ").flatten()
    suffix_idx = np.arange(len(paths))
    node_ids = np.zeros(len(paths), np.int64)
    for level in range(depth):
        child_ids = factorize(
            node_ids << 32 | factorize(words.take(suffix_idx * depth + level))
        )
        is_internal = np.bincount(child_ids)[child_ids] > 1
        suffix_idx = suffix_idx[is_internal]
        node_ids = child_ids[is_internal]
    return suffix_idx, node_ids


def plan_prefixes(
    segments_df: DataFrame, depth: int, max_suffixes: float
) -> PrefixPlan:
    """Find the hot prefixes, those shared by more than `max_suffixes` suffixes.

    Sampling is sufficient because the plan only affects load balancing across groups. If there are more than
    `MAX_CROWDED_PREFIXES` hot prefixes, the minimum prefix length is increased instead.
    """
    sample_interval = max(1, int(max_suffixes / SAMPLES_PER_PREFIX))

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            starts = words.windows(depth)[1]
            hashes = words.hashes()
            starts = starts[rng.integers(sample_interval, size=len(starts)) == 0]
            prefixes = np.zeros((depth, len(starts)), np.uint64)
            for n_words in range(1, depth):
                prefixes[n_words] = mix64(
                    prefixes[n_words - 1] + hashes[starts + n_words - 1]
                )
            lengths = np.arange(1, depth).repeat(len(starts))
            yield pa.record_batch(
                {"n_words": lengths, "prefix": prefixes[1:].ravel().view(np.int64)}
            )

    samples_df = segments_df.select("text").mapInArrow(
        sample_prefixes, "n_words long, prefix long"
    )
    hot_threshold = max(max_suffixes / sample_interval, SAMPLES_PER_PREFIX)
    hot_prefixes_df = materialize(
        samples_df.groupBy("n_words", "prefix")
        .count()
        .filter(F.col("count") > hot_threshold)
    )
    counts_by_length = dict(hot_prefixes_df.groupBy("n_words").count().collect())
    min_words = 1
    while (
        sum(
            count for n_words, count in counts_by_length.items() if n_words >= min_words
        )
        > MAX_CROWDED_PREFIXES
    ):
        min_words += 1
    hashes = (
        hot_prefixes_df.filter(F.col("n_words") >= min_words)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )
    return PrefixPlan(min_words, np.sort(hashes.view(np.uint64)))
