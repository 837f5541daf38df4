"""Exact substring deduplication: remove passages that already appear in an earlier document.

Repeats correspond to the deep nodes of a suffix tree. Most suffixes in a corpus diverge well before that depth,
so a prefilter uses a four-byte fingerprint per suffix to drop those whose leading words are provably unique.
The prefilter allows false positives but no false negatives. The tree compares actual words, so the result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.llm.batches import (
    chunk_slices,
    iter_chunks,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    split_words,
    hash_windows,
)
from siteatlas.llm.documents import (
    materialize_with_cleanup,
    to_result_df,
    to_working_df,
)
from siteatlas.llm.regrouping import find_in_groups, estimate_num_groups
from siteatlas.llm.suffix_trees import find_duplicate_suffixes
from siteatlas.operators.joins import lookup

# A fingerprint takes far less memory than a suffix with its words.
FINGERPRINTS_PER_SUFFIX = 6
TYPICAL_WORD_BYTES = 6
FINGERPRINT_CHUNK_BYTES = 5 << 19
MAX_STRETCH_SUFFIXES = 8192

_DOCUMENT = ["doc", "content"]
_RESULTS = {
    "n_words": "long",
    "n_removed": "long",
    "repeats": "array<struct<start: long, end: long>>",
    "kept_text": "string",
}


def remove_repeats(
    docs: DataFrame, min_words: int = 13, group_size: int = 125_000
) -> DataFrame:
    """Remove every window of `min_words` consecutive words that also appears in a document with a lower `doc_id`.

    Adds `n_words`, `n_removed`, `repeats` (the maximal removed runs, as word indices `start` and `end`, end
    exclusive) and `kept_text` (the text without those words and their trailing whitespace). Matching is exact
    and uses the original input, not the deduplicated text. `group_size` suffixes are held in memory at a time.

    A passage is kept if it only repeats within its first document, or only across rows with the same id.
    Null ids sort last. Nothing is removed from texts that are null, empty or shorter than `min_words`.
    """
    key_columns = {
        "doc": F.coalesce("doc_id", F.lit(2**63 - 1)),
        "content": F.xxhash64("text"),
    }
    working_df = to_working_df(docs).withColumns(key_columns)
    texts = working_df.select(*_DOCUMENT, "text")
    candidates_df = _collect_runs_by_document(
        _find_candidate_repeats(texts, min_words, group_size * FINGERPRINTS_PER_SUFFIX)
    )
    segments_df = materialize_with_cleanup(
        _extract_segments(lookup(texts, candidates_df, _DOCUMENT, "inner"), min_words)
    )
    repeats_df = _collect_runs_by_document(
        find_duplicate_suffixes(segments_df, min_words, group_size)
    )

    def deduplicate_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_spans(texts[chunk], runs[chunk], min_words)
                for chunk in chunk_slices(texts)
            ]
        )

    deduplicate_udf = F.arrow_udf(
        deduplicate_batch, ", ".join(map(" ".join, _RESULTS.items()))
    )
    deduplicated_df = lookup(working_df, repeats_df, _DOCUMENT).withColumn(
        "cut", deduplicate_udf("text", "runs")
    )
    return to_result_df(
        deduplicated_df, docs, **{name: F.col("cut")[name] for name in _RESULTS}
    )


def _collect_runs_by_document(runs_df: DataFrame) -> DataFrame:
    return materialize_with_cleanup(
        runs_df.groupBy(*_DOCUMENT).agg(
            F.collect_set(F.struct("start", "end")).alias("runs")
        )
    )


def _find_candidate_repeats(
    texts: DataFrame, window_size: int, group_size: int
) -> DataFrame:
    """Return the runs of positions whose word window shares a fingerprint with another window."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = estimate_num_groups(texts, n_bytes // TYPICAL_WORD_BYTES, group_size)

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches, FINGERPRINT_CHUNK_BYTES):
            words = split_words(chunk["text"])
            row, starts = words.windows(window_size)
            hashes = hash_windows(words.hashes(), window_size)[starts]
            yield pa.table(
                {
                    "group": (
                        (hashes >> np.uint64(32)) * np.uint64(n_groups) >> np.uint64(32)
                    ).astype(np.int32),
                    "doc": chunk["doc"].take(row),
                    "content": chunk["content"].take(row),
                    "position": (starts - words.offsets[row]).astype(np.int32),
                    "fingerprint": hashes.astype(np.uint32),
                }
            )

    return find_in_groups(
        texts.sortWithinPartitions(*_DOCUMENT),
        compute_fingerprints,
        _find_duplicate_fingerprints,
        n_groups,
    )


def _find_duplicate_fingerprints(items: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flag all items with a duplicate fingerprint, and keep one item per fingerprint for later stages."""
    keys = (
        items["group"].to_numpy().astype(np.int64) << 32
        | items["fingerprint"].to_numpy()
    )
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[~run_start_mask(sorted_keys)]
    duplicate_idx = pc.index_in(keys, pa.array(duplicate_keys)).fill_null(-1).to_numpy()
    duplicate_rows = np.flatnonzero(duplicate_idx >= 0)
    first_row = np.full(len(duplicate_keys), len(keys))
    np.minimum.at(first_row, duplicate_idx[duplicate_rows], duplicate_rows)
    is_needed = duplicate_idx < 0
    is_needed[first_row[duplicate_idx[duplicate_rows]]] = True
    return duplicate_idx >= 0, is_needed


def _extract_segments(candidates_df: DataFrame, window_size: int) -> DataFrame:
    """Extract the `text` covered by each run of windows, splitting long runs so they can be spread across tasks."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, (row, start, end) = split_words(chunk["text"]), _flatten_runs(
                chunk["runs"]
            )
            n_segments = -((start - end) // MAX_STRETCH_SUFFIXES)
            run_idx = parent_indices(n_segments)
            row = row[run_idx]
            start = start[run_idx] + concat_ranges(0, n_segments) * MAX_STRETCH_SUFFIXES
            end = np.minimum(end[run_idx], start + MAX_STRETCH_SUFFIXES)
            byte_ranges = zip(
                words.starts[words.offsets[row] + start],
                words.ends[words.offsets[row] + end + window_size - 2],
            )
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row),
                    "content": chunk["content"].take(row),
                    "start": start.astype(np.int32),
                    "end": end.astype(np.int32),
                    "text": pa.array(
                        [words.data[low:high].tobytes() for low, high in byte_ranges],
                        pa.string(),
                    ),
                }
            )

    return candidates_df.mapInArrow(
        extract_from_batches, "doc long, content long, start int, end int, text string"
    )


def _remove_repeated_spans(
    texts: pa.Array, runs: pa.Array, window_size: int
) -> pa.Array:
    """Remove the windows in `runs` and return a result struct per text. Overlapping or adjacent windows are merged."""
    words, (row, start, end) = split_words(texts), _flatten_runs(runs)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[
        concat_ranges(words.offsets[row] + start, end - start + window_size - 1)
    ] = True
    removed_idx = np.flatnonzero(is_removed)
    row = np.searchsorted(words.offsets, removed_idx, "right") - 1
    is_span_start = run_start_mask(row) | run_start_mask(
        removed_idx - np.arange(len(removed_idx))
    )
    n_removed = np.bincount(row, minlength=len(texts))
    row = row[is_span_start]
    first_word = removed_idx[is_span_start]
    last_word = removed_idx[np.roll(is_span_start, -1)]
    repeats = pa.StructArray.from_arrays(
        [first_word - words.offsets[row], last_word + 1 - words.offsets[row]],
        ["start", "end"],
    )

    # Once the text and repeat boundaries are sorted, the slices between them alternate between kept and removed.
    text_starts, text_ends = words.text_bounds()
    repeat_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_word + 1], text_ends[row]
    )
    bounds = np.sort(
        np.concatenate([text_starts, words.starts[first_word], repeat_ends, text_ends])
    )
    slices = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(words.data)
    )
    n_repeats = np.bincount(row, minlength=len(texts))
    kept_text = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_repeats + 1), slices[::2].cast(pa.string())
        ),
        "",
    )
    results = [
        words.counts(),
        n_removed,
        pa.ListArray.from_arrays(lengths_to_offsets(n_repeats), repeats),
        kept_text,
    ]
    return pa.StructArray.from_arrays(results, list(_RESULTS))


def _flatten_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every run."""
    start, end = (values.to_numpy() for values in runs.flatten().flatten())
    return (
        parent_indices(pc.list_value_length(runs).fill_null(0).to_numpy()),
        start,
        end,
    )
