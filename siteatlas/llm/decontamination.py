"""Detect test set contamination in a document corpus.

Test items are stored in a BM25 index that is broadcast to the executors, so searching doesn't shuffle the corpus.
Every passage of every document is run as a query. Each candidate item that meets the score threshold is then
verified by the n-gram overlap of its question and answer with the text around the passage.

Texts are compared as lowercase alphanumeric words, so matching is robust to changes in case, whitespace and
punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.llm.batches import (
    iter_chunks,
    split_normalised_words,
    run_start_mask,
    parent_indices,
    concat_ranges,
    hash_windows,
)
from siteatlas.llm.bm25 import Index, build_index
from siteatlas.llm.documents import to_result_df, to_working_df
from siteatlas.operators.frames import require_columns, union_all
from siteatlas.operators.joins import lookup
from siteatlas.storage.scratch import materialize

# Fraction of trailing words treated as the answer when an item has a single `text` column.
ANSWER_WEIGHT = 0.25

_LEAK_FIELDS = ("item_id", "score", "question_overlap", "answer_overlap")
_LEAK_SCHEMA = "row_key string, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and settings for leak detection.

    Items are indexed in segments of up to `segment_words`. Passages are twice as long and overlap by half, so a
    copied segment always fits in one passage. A segment is retrieved if its normalised score reaches `min_score`.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length `ngram` that also
    occur in the document. An item has leaked if its question reaches `min_overlap`, or if its answer does and its
    question reaches `min_context`. Items shorter than `ngram` words could match by chance and are never flagged.

    Each index holds about `max_index_bytes` of items. Larger test sets are sharded, with one corpus scan per shard.
    """

    segment_words: int = 32
    min_score: float = 0.5
    ngram: int = 4
    min_overlap: float = 0.7
    min_context: float = 0.3
    max_index_bytes: int = 8 << 20


class _TestItems(NamedTuple):
    """Tokenised test items. Item `i` has words `offsets[i]:offsets[i + 1]`; `ngrams` has one hash per start word."""

    ids: pa.Array
    offsets: np.ndarray
    question_words: np.ndarray
    ngrams: np.ndarray
    segment_item: np.ndarray


def find_leaks(
    docs: DataFrame, test_set: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add `leaks`, a sorted array of (`item_id`, `score`, `question_overlap`, `answer_overlap`), and `contaminated`.

    `test_set` must have an integer `item_id`, and either `question` and `answer` or a single `text`. Null or empty
    texts on either side never match, and neither does an empty test set. Duplicate items are reported once, and
    duplicate documents get the same result.
    """
    working_df = to_working_df(docs)
    leaks = (
        _search_all_shards(working_df, test_set, rules)
        .groupBy("row_key")
        .agg(F.collect_set(F.struct(*_LEAK_FIELDS)).alias("leaks"))
    )
    joined_df = lookup(working_df, materialize(leaks), "row_key")
    sorted_leaks = F.sort_array(F.coalesce("leaks", F.array()))
    return to_result_df(
        joined_df, docs, leaks=sorted_leaks, contaminated=F.isnotnull("leaks")
    )


def drop_contaminated(
    docs: DataFrame, test_set: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, leaving the other rows unchanged."""
    working_df = to_working_df(docs)
    contaminated_keys = materialize(
        _search_all_shards(working_df, test_set, rules).select("row_key").distinct()
    )
    return to_result_df(lookup(working_df, contaminated_keys, "row_key", "anti"), docs)


def _search_all_shards(
    working_df: DataFrame, test_set: DataFrame, rules: LeakRules
) -> DataFrame:
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(test_set.columns)
        else ["text"]
    )
    require_columns(test_set, ["item_id", *text_cols], "The test set")
    texts = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in text_cols
    )
    items = test_set.select(F.col("item_id").cast("long"), *texts).distinct()
    n_bytes = items.agg(F.sum(F.octet_length(F.concat(*text_cols)) + 8)).first()[0] or 1
    n_shards = math.ceil(n_bytes / rules.max_index_bytes)
    shard = F.pmod(F.xxhash64("item_id", *text_cols), F.lit(n_shards))
    return union_all(
        _search_shard(working_df, items.filter(shard == shard_id).toArrow(), rules)
        for shard_id in range(n_shards)
    )


def _search_shard(
    working_df: DataFrame, shard: pa.Table, rules: LeakRules
) -> DataFrame:
    broadcast_index = working_df.sparkSession.sparkContext.broadcast(
        [tuple(part) for part in _build_shard_index(shard, rules)]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(*broadcast_index.value[0])
        items = _TestItems(*broadcast_index.value[1])
        for chunk in iter_chunks(batches):
            if leaks := list(_iter_leaks(chunk["text"], index, items, rules)):
                row, item, *metrics = map(np.array, zip(*leaks))
                values = [chunk["row_key"].take(row), items.ids.take(item), *metrics]
                yield pa.record_batch(values, ["row_key", *_LEAK_FIELDS])

    return working_df.select("row_key", "text").mapInArrow(
        search_partition, _LEAK_SCHEMA
    )


def _build_shard_index(shard: pa.Table, rules: LeakRules) -> tuple[Index, _TestItems]:
    ids, *text_cols = (values.combine_chunks() for values in shard.columns)
    words = split_normalised_words(pc.binary_join_element_wise(*text_cols, " "))
    hashes, counts = words.hashes(), words.counts()
    question_lengths = (
        split_normalised_words(text_cols[0]).counts()
        if len(text_cols) > 1
        else counts - (counts * ANSWER_WEIGHT).astype(int)
    )
    n_segments = -(-counts // rules.segment_words)
    item = parent_indices(n_segments)
    segment_idx = concat_ranges(0, n_segments)
    lengths = (
        counts[item] * (segment_idx + 1) // n_segments[item]
        - counts[item] * segment_idx // n_segments[item]
    )
    items = _TestItems(
        ids, words.offsets, question_lengths, hash_windows(hashes, rules.ngram), item
    )
    return build_index(hashes, lengths), items


def _iter_leaks(
    texts: pa.Array, index: Index, items: _TestItems, rules: LeakRules
) -> Iterator[tuple]:
    """Yield (row index, item index, best score, question overlap, answer overlap) for each leak."""
    words = split_normalised_words(texts)
    stride = rules.segment_words
    hashes = words.hashes()
    n_passages = np.maximum(-(-words.counts() // stride) - 1, 1)
    passage_row = parent_indices(n_passages)
    starts = words.offsets[passage_row] + concat_ranges(0, n_passages) * stride
    lengths = np.minimum(words.offsets[passage_row + 1] - starts, 2 * stride)
    hits = index.search(
        parent_indices(lengths),
        index.term_numbers(hashes)[concat_ranges(starts, lengths)],
        rules.min_score,
    )

    pair_keys = (
        passage_row[hits.query] * len(items.ids) + items.segment_item[hits.entry]
    )
    order = np.argsort(pair_keys)
    for hit_group in np.split(order, np.flatnonzero(run_start_mask(pair_keys[order])))[
        1:
    ]:
        row, item = divmod(pair_keys[hit_group[0]], len(items.ids))
        n_words = items.offsets[item + 1] - items.offsets[item]
        passage_starts = starts[hits.query[hit_group]]
        context_start = max(passage_starts.min() - n_words, words.offsets[row])
        context_end = min(
            passage_starts.max() + 2 * stride + n_words, words.offsets[row + 1]
        )
        question_overlap, answer_overlap = _compute_overlaps(
            hashes[context_start:context_end], items, item, rules.ngram
        )
        if question_overlap >= rules.min_overlap or (
            answer_overlap >= rules.min_overlap
            and question_overlap >= rules.min_context
        ):
            yield row, item, min(
                hits.score[hit_group].max(), 1.0
            ), question_overlap, answer_overlap


def _compute_overlaps(
    context_hashes: np.ndarray, items: _TestItems, item: int, ngram: int
) -> tuple[float, float]:
    """Return the question and answer overlaps with the context. If either part is empty, use the other's overlap."""
    start, end = items.offsets[item : item + 2]
    if min(end - start, len(context_hashes)) < ngram:
        return 0.0, 0.0
    ngram_matches = np.isin(
        items.ngrams[start : end - ngram + 1], hash_windows(context_hashes, ngram)
    )
    is_covered = np.convolve(ngram_matches, np.ones(ngram)) > 0
    question, answer = np.split(is_covered, [items.question_words[item]])
    return (question if len(question) else answer).mean(), (
        answer if len(answer) else question
    ).mean()
