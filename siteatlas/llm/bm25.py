"""A BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

Each entry's score is normalised by its self-match score, so one threshold works for both long and short entries.
All posting lists share the same block boundaries and the threshold is fixed, so blocks whose upper bound is below
it can be pruned for all queries at once. In the remaining blocks, WAND cursors advance from pivot to pivot, also
vectorised across queries.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siteatlas.llm.batches import run_start_mask, parent_indices, concat_ranges

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 8
# Scores are quantised to multiples of 1 / FULL_SCORE, so bounds and sums compare without rounding error.
FULL_SCORE = 1 << 16
# The most frequent terms occur in nearly every block, so their maxima are also stored in a dense matrix.
FREQUENT_TERMS = 128
MAX_BOUNDS_AT_ONCE = 1 << 20


class Hits(NamedTuple):
    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


class Index(NamedTuple):
    """Inverted index with term ids in descending frequency order. Blocks and postings are sorted by (term, entry)."""

    n_entries: int
    term_hashes: np.ndarray
    term_blocks: np.ndarray
    frequent_maxima: np.ndarray
    block_keys: np.ndarray
    block_maxima: np.ndarray
    block_postings: np.ndarray
    posting_keys: np.ndarray
    impacts: np.ndarray

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 for out-of-vocabulary terms."""
        return pc.index_in(hashes, pa.array(self.term_hashes)).fill_null(-1).to_numpy()

    def search(self, query: np.ndarray, term: np.ndarray, min_score: float) -> Hits:
        """Return the entries scoring at least `min_score` (> 0) for each query. Terms are deduplicated per query."""
        pairs = np.sort(query[term >= 0] << 32 | term[term >= 0])
        pairs = pairs[run_start_mask(pairs)]
        query, term = pairs >> 32, pairs & 0xFFFFFFFF
        threshold = int(np.ceil(min_score * FULL_SCORE))
        batch_size = max(1, MAX_BOUNDS_AT_ONCE // max(*self.frequent_maxima.shape, 1))
        batch_offsets = [
            *np.flatnonzero(run_start_mask(query // batch_size)),
            len(query),
        ]
        results = [(np.empty(0, np.int64),) * 3]
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            batch = query[start:end], term[start:end]
            results += self._wand(
                *batch, *self._live_blocks(*batch, threshold), threshold
            )
        hit_query, entry, score = map(np.concatenate, zip(*results))
        return Hits(hit_query, entry, score / FULL_SCORE)

    def _live_blocks(
        self, query: np.ndarray, term: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs where the block maxima of the query's terms sum to at least the threshold."""
        n_frequent, n_blocks = self.frequent_maxima.shape
        row = query - query[0]
        is_frequent = term < n_frequent
        query_term_matrix = np.zeros((row[-1] + 1, n_frequent), np.float32)
        query_term_matrix[row[is_frequent], term[is_frequent]] = 1
        upper_bounds = (query_term_matrix @ self.frequent_maxima).ravel()
        row, term = row[~is_frequent], term[~is_frequent]
        block_counts = self.term_blocks[term + 1] - self.term_blocks[term]
        block_idx = concat_ranges(self.term_blocks[term], block_counts)
        np.add.at(
            upper_bounds,
            np.repeat((row - term) * n_blocks, block_counts)
            + self.block_keys[block_idx],
            self.block_maxima[block_idx],
        )
        live_idx = np.flatnonzero(upper_bounds >= threshold)
        return live_idx // n_blocks + query[0], live_idx % n_blocks

    def _wand(
        self,
        query: np.ndarray,
        term: np.ndarray,
        lane_query: np.ndarray,
        lane_block: np.ndarray,
        threshold: int,
    ) -> list[tuple[np.ndarray, ...]]:
        """Run vectorised WAND. Each lane is a (query, live block) pair with one posting list cursor per term."""
        query_starts = np.searchsorted(query, lane_query)
        n_lanes = len(lane_query)
        n_terms = np.searchsorted(query, lane_query, "right") - query_starts
        lane = parent_indices(n_terms)
        lookup_keys = (
            term[concat_ranges(query_starts, n_terms)] * self.frequent_maxima.shape[1]
            + lane_block[lane]
        )
        block = np.minimum(
            np.searchsorted(self.block_keys, lookup_keys), len(self.block_keys) - 1
        )
        lane, block = (
            values[self.block_keys[block] == lookup_keys] for values in (lane, block)
        )
        cursor, results = self.block_postings[block], []
        while len(lane):
            entry = self.posting_keys[cursor] % self.n_entries
            order = np.argsort(lane * self.n_entries + entry, kind="stable")
            block, cursor, entry = block[order], cursor[order], entry[order]

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            lane_starts = np.flatnonzero(run_start_mask(lane))
            bound = self.block_maxima[block].astype(np.int64)
            cum_bound = np.cumsum(bound)
            cum_bound -= np.repeat(
                cum_bound[lane_starts] - bound[lane_starts],
                np.diff(lane_starts, append=len(lane)),
            )
            pivot = np.full(n_lanes, self.n_entries)
            pivot[lane[lane_starts]] = np.minimum.reduceat(
                np.where(cum_bound >= threshold, entry, self.n_entries), lane_starts
            )

            # Score the pivot once all cursors have reached it. Otherwise, advance the lagging cursors to it.
            scored_lanes = lane[lane_starts][
                entry[lane_starts] == pivot[lane[lane_starts]]
            ]
            score = np.bincount(
                lane, self.impacts[cursor] * (entry == pivot[lane]), n_lanes
            ).astype(np.int64)
            hits = scored_lanes[score[scored_lanes] >= threshold]
            results.append((lane_query[hits], pivot[hits], score[hits]))
            pivot[scored_lanes] += 1
            lagging = np.flatnonzero(entry < pivot[lane])
            target = (
                self.posting_keys[cursor[lagging]]
                + pivot[lane[lagging]]
                - entry[lagging]
            )
            cursor[lagging] = np.searchsorted(self.posting_keys, target)
            in_block = cursor < self.block_postings[block + 1]
            lane, block, cursor = lane[in_block], block[in_block], cursor[in_block]
        return results


def build_index(word_hashes: np.ndarray, lengths: np.ndarray) -> Index:
    """Build an index from the entries' concatenated word hashes and their lengths, which must be positive."""
    n_entries = max(len(lengths), 1)
    n_blocks = -(-n_entries // BLOCK_ENTRIES)
    hashes, word_term, term_counts = np.unique(
        word_hashes, return_inverse=True, return_counts=True
    )
    by_frequency = np.argsort(-term_counts, kind="stable")
    keys = np.argsort(by_frequency)[word_term] * n_entries + parent_indices(lengths)
    posting_keys, term_freq = np.unique(keys, return_counts=True)
    term, entry = np.divmod(posting_keys, n_entries)

    doc_freq = np.bincount(term)[term]
    idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = lengths[entry] * n_entries / max(lengths.sum(), 1)
    weight = (
        idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))
    )
    impacts = np.ceil(FULL_SCORE * weight / np.bincount(entry, weight)[entry]).astype(
        np.float32
    )

    posting_block = term * n_blocks + entry // BLOCK_ENTRIES
    block_starts = np.flatnonzero(run_start_mask(posting_block))
    block_keys = posting_block[block_starts]
    block_maxima = np.maximum.reduceat(impacts, block_starts)
    frequent_maxima = np.zeros((min(FREQUENT_TERMS, len(hashes)), n_blocks), np.float32)
    is_frequent = block_keys < frequent_maxima.size
    frequent_maxima.flat[block_keys[is_frequent]] = block_maxima[is_frequent]
    return Index(
        n_entries=n_entries,
        term_hashes=hashes[by_frequency],
        term_blocks=np.searchsorted(block_keys, np.arange(len(hashes) + 1) * n_blocks),
        frequent_maxima=frequent_maxima,
        block_keys=block_keys,
        block_maxima=block_maxima,
        block_postings=np.append(block_starts, len(posting_keys)),
        posting_keys=posting_keys,
        impacts=impacts,
    )
