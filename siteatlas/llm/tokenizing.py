"""Tokenize texts with a `tokenizers` vocabulary, caching the token ids of each distinct piece.

A tokenizer first splits a text into pre-tokens and never merges across them. A text can therefore be split into
pieces at guaranteed pre-token boundaries, and its ids are the concatenation of the pieces' ids. Most pieces in a
corpus are frequent words, which a worker can read from its cache instead of encoding them again.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from siteatlas.llm.batches import (
    byte_mask,
    lengths_to_offsets,
    hash_byte_ranges,
    get_bytes_and_offsets,
)

ENCODE_CHUNK_BYTES = 1 << 21
CACHE_BYTES = 48 << 20
CACHE_SLOT_BITS = 22
PIECES_PER_CALL = 64

# Characters of context needed on each side of a character to decide whether to split before it.
CUT_CONTEXT = 1

_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_VISIBLE_ASCII = bytes(0x20 < byte < 0x7F for byte in range(256))
_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_OPENS_VISIBLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

# A rare word that encodes to a single token, used to delimit pieces batched into one tokenizer call.
_SEPARATOR = " quartz"
_PROBE = "It's 12,345.6 km,  or so...\n\n  Ünï ΟΔΟΣ.Α é ́x   y!? 日本 語 a.b\r\n'tis (ok):\n\tend \n"


class EncodedBatch(NamedTuple):
    """A batch of texts split into pieces, with the token ids of each piece.

    Text `i` spans pieces `text_offsets[i]` to `text_offsets[i + 1]`. Likewise, `byte_offsets` gives each
    piece's byte range in `data`, and `id_offsets` gives its token range in `ids`.
    """

    data: np.ndarray
    ids: np.ndarray
    text_offsets: np.ndarray
    byte_offsets: np.ndarray
    id_offsets: np.ndarray


class _BinaryBuffer:
    """A growable, contiguous buffer of binary values. The value at index 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(16)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    def n_bytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def take(self, rows: np.ndarray) -> pa.Array:
        return _to_binary_array(
            self._data, np.frombuffer(self._offsets, np.int64)
        ).take(rows)

    def extend(self, values: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(values)
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def truncate(self, n_values: int) -> None:
        del self._offsets[8 * (n_values + 1) :]
        del self._data[np.frombuffer(self._offsets[-8:], np.int64)[0] :]


class PieceEncoder:
    """A caching encoder that returns the same ids as tokenizing each full text, without adding special tokens.

    Splitting is safe for byte-level and word-level vocabularies. If splitting changes the ids of a probe text,
    the encoder falls back to encoding full texts, which is slower.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        # Direct-mapped cache: a piece's hash selects a slot, which holds the row index of its latest entry.
        self._slots = np.zeros(1 << CACHE_SLOT_BITS, np.int32)
        self._pieces = _BinaryBuffer()
        self._ids = _BinaryBuffer()
        self._may_cut = True
        probe = " ".join(
            [
                _PROBE,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([probe])).ids.tolist() == expected_ids
        self._forget_from(1)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Split and encode `texts`, which must not contain nulls."""
        data, offsets = get_bytes_and_offsets(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = _to_binary_array(data, split_points).dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._ids.take(self._cached_rows(pieces.dictionary)).take(pieces.indices)
        )
        # Frequent pieces tend to be cached early, so evict the newest entries first.
        while self._pieces.n_bytes() + self._ids.n_bytes() > CACHE_BYTES:
            self._forget_from(max(len(self._pieces) * 3 // 4, 1))
        return EncodedBatch(
            data,
            id_bytes.view(np.int32),
            np.searchsorted(split_points, offsets),
            split_points,
            id_offsets // 4,
        )

    def _cached_rows(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(pieces)
        slots = (
            hash_byte_ranges(data, offsets[:-1], offsets[1:])
            >> np.uint64(64 - CACHE_SLOT_BITS)
        ).view(np.int64)
        rows = self._slots[slots]
        is_cache_miss = pc.not_equal(self._pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )
        # A piece can follow the separator only if there would be a safe split point between them.
        first_byte = data[offsets[:-1]]
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_join = (first_byte == ord("\n")) | (
            (first_byte == ord(" ")) & byte_mask(second_byte, _OPENS_VISIBLE)
        )
        can_join &= self._may_cut and len(self._separator_ids) == 1
        for mask, encode in (
            (is_cache_miss & can_join, self._encode_joined),
            (is_cache_miss & ~can_join, self._encode_apart),
        ):
            if len(new_pieces := pieces.filter(mask)):
                self._slots[slots[mask]] = rows[mask] = len(self._pieces) + np.arange(
                    len(new_pieces)
                )
                self._ids.extend(encode(new_pieces))
                self._pieces.extend(new_pieces)
        return rows

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in separator-joined batches to amortise the tokenizer's per-call overhead.

        If a piece contains the separator token, its batch is encoded one piece at a time instead.
        """
        batch_offsets = np.append(
            np.arange(0, len(pieces), PIECES_PER_CALL), len(pieces)
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, pieces),
            pa.scalar(_SEPARATOR, pieces.type),
        )
        encoded_batches = []
        for start, end, packed_ids in zip(
            batch_offsets, batch_offsets[1:], self._encode_apart(texts)
        ):
            ids = np.frombuffer(packed_ids.as_buffer(), np.int32)
            is_content = ids != self._separator_ids[0]
            lengths = (
                np.diff(np.flatnonzero(~is_content), prepend=-1, append=len(ids)) - 1
            )
            if len(lengths) == end - start:
                encoded_batches.append(
                    _to_binary_array(ids[is_content], 4 * lengths_to_offsets(lengths))
                )
            else:
                encoded_batches.append(self._encode_apart(pieces[start:end]))
        return pa.concat_arrays(encoded_batches)

    def _encode_apart(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece individually and return its ids packed as 32-bit integers."""
        texts = pieces.cast(pa.large_string()).to_pylist()
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return _to_binary_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            4 * lengths_to_offsets(list(map(len, ids))),
        )

    def _forget_from(self, start_row: int) -> None:
        self._pieces.truncate(start_row)
        self._ids.truncate(start_row)
        self._slots[self._slots >= start_row] = 0


def _to_binary_array(data: np.ndarray | bytearray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: a space before a word, a newline after one, or punctuation after a letter."""
    is_split_point = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_split_point[:-2] = (prev_bytes == ord(" ")) & byte_mask(
        next_bytes, _OPENS_VISIBLE
    )
    is_split_point[1:-1] |= byte_mask(prev_bytes, _VISIBLE_ASCII) & (
        next_bytes == ord("\n")
    )
    is_split_point[1:-1] |= byte_mask(prev_bytes, _ASCII_LETTER) & byte_mask(
        next_bytes, _PUNCTUATION
    )
    return is_split_point


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, vocabulary: str
) -> Callable[[], PieceEncoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get their worker's encoder."""
    # Workers retain broadcast values across tasks, so the encoder and its cache are reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> PieceEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = PieceEncoder(state["definition"])
        return state["encoder"]

    return get_worker_encoder
