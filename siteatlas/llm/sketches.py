"""Order MinHash (Marçais et al., 2019) and banded alignment over word shingles.

Each text is represented as a sequence of shingles. The similarity of two texts is 1 - d / n, where d is the edit
distance between their sequences and n is the length of the longer one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from siteatlas.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    split_words,
    hash_windows,
)

INITIAL_BAND_SLACK = 12
MAX_CELLS_PER_BATCH = 1 << 22

_UINT64_MAX = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    """Shingle hashes, where text `i` spans `offsets[i]` to `offsets[i + 1]`. Short texts are padded to one shingle."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return the shingle hashes of one text."""
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def labelled(self) -> "Shingles":
        """Label each shingle with its occurrence number, making the hashes unique within each text."""
        keys = (
            self.hashes
            + parent_indices(np.diff(self.offsets)).view(np.uint64) * GOLDEN_GAMMA
        )
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        # Duplicate shingles are rare, so only they are sorted back into text order.
        duplicate_idx = np.sort(
            order[~(is_run_start & np.append(is_run_start[1:], True))]
        )
        duplicate_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
        n_occurrences = np.diff(
            np.flatnonzero(run_start_mask(keys[duplicate_idx])),
            append=len(duplicate_idx),
        )
        labelled_hashes = self.hashes.copy()
        labelled_hashes[duplicate_idx] += mix64(
            concat_ranges(0, n_occurrences).view(np.uint64)
        )
        return Shingles(labelled_hashes, self.offsets)


def hash_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Hash every window of `shingle_size` consecutive words in each text."""
    words = split_words(texts)
    counts = words.counts()
    starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
    padded_hashes = np.zeros(len(words.starts) + len(texts) * shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts, counts)] = words.hashes()
    n_shingles = np.maximum(counts - shingle_size + 1, 1)
    return Shingles(
        hash_windows(padded_hashes, shingle_size)[concat_ranges(starts, n_shingles)],
        lengths_to_offsets(n_shingles),
    )


def compute_order_minhash(
    shingles: Shingles, n_sketches: int, sketch_length: int
) -> np.ndarray:
    """Compute `n_sketches` Order MinHash values per text, each using a different hash permutation.

    Each value is a hash of the `sketch_length` lowest-ranked labelled shingles, in text order. Two texts match only
    if they have the same lowest-ranked shingles in the same order, which is unlikely if their content is reordered.
    """
    labelled_hashes = shingles.labelled().hashes
    starts = shingles.offsets[:-1]
    counts = np.diff(shingles.offsets)
    # Pack each shingle's position into the low bits of its rank, so the minimum also gives the argmin.
    positions = concat_ranges(0, counts).view(np.uint64)
    position_mask = np.uint64(2**30 - 1)
    sketches = np.empty((len(counts), n_sketches), np.uint64)
    for sketch_idx, seed in enumerate(
        mix64(np.arange(1, n_sketches + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        | np.uint64(1)
    ):
        ranks = labelled_hashes * seed
        ranks &= ~position_mask
        ranks |= positions
        min_indices = np.empty((sketch_length, len(counts)), np.int64)
        for k in range(sketch_length):
            min_positions = (np.minimum.reduceat(ranks, starts) & position_mask).view(
                np.int64
            )
            min_indices[k] = starts + np.minimum(min_positions, counts - 1)
            ranks[min_indices[k]] = _UINT64_MAX
        sketch = np.full(len(counts), seed)
        for indices in np.sort(min_indices, axis=0):
            sketch = mix64(sketch + labelled_hashes[indices])
        sketches[:, sketch_idx] = sketch
    return sketches


def max_edits(n_shingles: np.ndarray | int, min_similarity: float) -> np.ndarray:
    """Return the largest edit distance that meets `min_similarity` when the longer sequence has `n_shingles`."""
    return np.floor(n_shingles * (1 - min_similarity) + 1e-9).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, min_similarity: float) -> bool:
    """Check whether two sequences meet `min_similarity`, widening the alignment band only as needed."""
    shorter, longer = sorted((left, right), key=len)
    max_distance = int(max_edits(len(longer), min_similarity))
    length_diff = len(longer) - len(shorter)
    sorted_shorter = np.sort(shorter)
    n_unmatched = np.count_nonzero(
        sorted_shorter[
            np.minimum(sorted_shorter.searchsorted(longer), len(sorted_shorter) - 1)
        ]
        != longer
    )
    if max(length_diff, n_unmatched) > max_distance:
        return False
    # An alignment that deviates by `slack` diagonals must also return, so it costs `2 * slack` edits.
    slack = INITIAL_BAND_SLACK
    max_slack = (max_distance - length_diff) // 2
    while banded_distance(longer, shorter, min(slack, max_slack)) > max_distance:
        if slack >= max_slack:
            return False
        slack *= 8
    return True


def banded_distance(longer: np.ndarray, shorter: np.ndarray, slack: int) -> int:
    """Compute the edit distance within a band extending `slack` diagonals beyond the start and end diagonals.

    Each column of the band is stored as bit vectors of its positive and negative deltas (Hyyrö, 2003).
    """
    length_diff = len(longer) - len(shorter)
    band_width = length_diff + 2 * slack + 1
    band_mask = (1 << band_width) - 1
    end_diagonal = 1 << (length_diff + slack)
    vert_pos = band_mask >> slack << slack
    vert_neg = 0
    distance = length_diff
    for match_mask in _iter_match_masks(longer, shorter, slack, band_width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & end_diagonal:
            distance += 1
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
        vert_neg = diag_shifted & horiz_pos
    return distance


def _iter_match_masks(
    longer: np.ndarray, shorter: np.ndarray, slack: int, band_width: int
) -> Iterator[int]:
    """For each element of `shorter`, yield a bitmask of the matching elements of `longer` within its band."""
    padded = np.full(len(longer) + 2 * slack, _UINT64_MAX)
    padded[slack : slack + len(longer)] = longer
    bands = sliding_window_view(padded, band_width)
    batch_size = max(1, MAX_CELLS_PER_BATCH // band_width)
    for start in range(0, len(shorter), batch_size):
        bits = np.packbits(
            bands[start : start + batch_size]
            == shorter[start : start + batch_size, None],
            axis=1,
            bitorder="little",
        )
        yield from (
            int.from_bytes(row, "little")
            for row in bits.view(f"V{bits.shape[1]}").ravel().tolist()
        )
