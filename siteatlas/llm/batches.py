"""Vectorised operations on text batches within a task, avoiding per-word Python overhead."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

ALNUM_TABLE = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
_NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# UTF-8 prefix and encoded length in bytes for Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
_PUNCTUATION_LEAD_TABLE = bytes(
    any(prefix[0] == byte for prefix, _ in _PUNCTUATION_BLOCKS) for byte in range(256)
)

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a chunk of non-null texts to one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group texts into chunks of about `max_bytes`, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // max_bytes)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each record batch into chunks with about `max_bytes` of `text`."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], max_bytes):
            yield batch[chunk_slice]
    release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_extra_blocks)
    block_offsets = concat_ranges(1, n_extra_blocks) * 8
    np.add.at(
        hashes,
        range_idx,
        hash_blocks(
            starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
        ),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(hashes)]
    return mix64(combined)


class Words(NamedTuple):
    """Tokenised texts, with words stored as byte ranges of `data`. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def text_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's start and end offsets in `data`, excluding the padding space on either side."""
        return self.text_offsets[:-1] + 1, self.text_offsets[1:] - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        n_windows = np.maximum(self.counts() - width + 1, 0)
        return parent_indices(n_windows), concat_ranges(self.offsets[:-1], n_windows)


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace, without normalisation."""
    data, offsets = get_bytes_and_offsets(wrap_texts(texts, " ", " "))
    return _words_from_mask(data, offsets, byte_mask(data, _NON_SPACE_TABLE))


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Non-ASCII characters count as letters, except common symbols."""
    data, offsets = get_bytes_and_offsets(wrap_texts(pc.utf8_lower(texts), " ", " "))
    word_mask = byte_mask(data, ALNUM_TABLE).copy()
    lead_idx = np.flatnonzero(byte_mask(data, _PUNCTUATION_LEAD_TABLE))
    for prefix, n_bytes in _PUNCTUATION_BLOCKS:
        punct_starts = lead_idx[
            np.all(
                [data[lead_idx + index] == byte for index, byte in enumerate(prefix)],
                axis=0,
            )
        ]
        word_mask[punct_starts[:, None] + np.arange(n_bytes)] = False
    return _words_from_mask(data, offsets, word_mask)


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)
