"""Update token counts incrementally after edits, without re-encoding the whole text.

Each document stores a segment tree. Its leaves are runs of pre-tokens, and every node holds the character and token
counts of its subtree. Edits are located using the character counts. Only the affected leaves are re-encoded, with
enough context to keep their outer edges on pre-token boundaries, and only their ancestors' sums are recomputed.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.llm.batches import chunk_slices, parent_indices, concat_ranges
from siteatlas.llm.documents import regex_spans, to_result_df, to_working_df
from siteatlas.llm.tokenizing import (
    CUT_CONTEXT,
    ENCODE_CHUNK_BYTES,
    PieceEncoder,
    broadcast_encoder,
)
from siteatlas.operators.frames import with_columns_no_pushdown

PIECES_PER_LEAF = 16

_CHARS, _TOKENS = 0, 1
_COUNT_COLUMNS = ("n_tokens_before", "n_tokens", "n_edits", "n_reencoded_chars")
_RESULT_SCHEMA = ", ".join(
    ["text string", "count_tree binary", *(f"{name} long" for name in _COUNT_COLUMNS)]
)


class CountTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, node `i` has children `2i` and `2i + 1`, and the leaves occupy the second half of the array.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def from_leaves(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from rows of (character count, token count)."""
        tree = cls(np.zeros((2 << max(len(leaves) - 1, 0).bit_length(), 2), "<i4"))
        tree.replace(0, tree.n_leaves, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes | None, n_chars: int) -> "CountTree | None":
        """Deserialize a tree, or return None if it is missing, malformed or does not cover exactly `n_chars`."""
        if not data or len(data) < 16 or len(data).bit_count() != 1:
            return None
        sums = np.frombuffer(data, "<i4").reshape(-1, 2)
        return cls(sums.copy()) if sums[1, _CHARS] == n_chars else None

    @property
    def n_leaves(self) -> int:
        return len(self.sums) // 2

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, _TOKENS])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing `position`, clamped to the text."""
        char_counts = self.sums[:, _CHARS]
        position = max(min(position, char_counts[1] - 1), 0)
        node = 1
        start = 0
        while node < self.n_leaves:
            node *= 2
            if position >= start + char_counts[node]:
                start += int(char_counts[node])
                node += 1
        return node - self.n_leaves, start, start + int(char_counts[node])

    def replace(self, start: int, end: int, leaves: np.ndarray) -> None:
        """Replace the leaves in [`start`, `end`), rebuilding the tree only if the new `leaves` far outnumber them."""
        capacity = end - start
        low = self.n_leaves + start
        high = self.n_leaves + end
        if len(leaves) > 4 * capacity:
            all_leaves = np.concatenate(
                [self.sums[self.n_leaves : low], leaves, self.sums[high:]]
            )
            self.sums = self.from_leaves(all_leaves).sums
            return
        if len(leaves) > capacity:
            leaves = np.add.reduceat(
                leaves, np.arange(capacity) * len(leaves) // capacity
            )
        self.sums[low:high] = 0
        self.sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            np.add(
                self.sums[2 * low : 2 * high : 2],
                self.sums[2 * low + 1 : 2 * high : 2],
                out=self.sums[low:high],
            )


@dataclass
class _EditRegion:
    """Consecutive leaves affected by edits. `parts` holds their new text up to offset `done` in the original text."""

    first_leaf: int
    end_leaf: int
    done: int
    end: int
    parts: list[str] = field(default_factory=list)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, excluding special tokens, and the `count_tree` used by `apply_edits`.

    `tokenizer_path` points to a `tokenizers` file. Null or empty text has no tokens.
    """
    working_df = to_working_df(docs)
    return to_result_df(
        apply_edits(working_df, F.lit(None), tokenizer_path),
        docs,
        "n_tokens",
        "count_tree",
    )


def apply_edits(docs: DataFrame, edits: Column, tokenizer_path: str) -> DataFrame:
    """Apply `edits` to each `text` and update its `count_tree` and `n_tokens`.

    `edits` is an array of (`start`, `end`, `replacement`), with code point offsets into the original text. Offsets
    are clamped to the text, an edit that overlaps an earlier one starts where that one ends, a null replacement
    deletes the span, and an edit with a null offset is ignored. Also adds `n_tokens_before`, `n_edits` and
    `n_reencoded_chars`.

    The tree must come from the same text and tokenizer. Rows without a usable tree are fully tokenized first.
    Null text is treated as empty, and stays null if it has no edits.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        rows = []
        for chunk in chunk_slices(texts, ENCODE_CHUNK_BYTES):
            rows += _edit_texts(
                get_encoder(),
                *(values[chunk].to_pylist() for values in (texts, trees, edit_lists)),
            )
        fields = {
            "text": pa.string(),
            "count_tree": pa.binary(),
            **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        }
        return pa.array(rows, pa.struct(fields))

    stored_tree = (
        F.col("count_tree")
        if ("count_tree", "binary") in docs.dtypes
        else F.lit(None).cast("binary")
    )
    typed_edits = edits.cast(
        "array<struct<start: long, end: long, replacement: string>>"
    )
    working_df = to_working_df(
        docs, given_text=F.col("text"), stored=stored_tree, edits=typed_edits
    )
    # Spark fails to plan a Python UDF whose argument contains nested lambdas, so compute the edits first.
    edited_df = with_columns_no_pushdown(working_df, edits=F.col("edits")).withColumn(
        "new", F.arrow_udf(edit_batch, _RESULT_SCHEMA)("text", "stored", "edits")
    )
    result_columns = {
        name: F.col("new")[name] for name in ("count_tree", *_COUNT_COLUMNS)
    }
    return to_result_df(
        edited_df, docs, text=F.coalesce("new.text", "given_text"), **result_columns
    )


def build_replacement_edits(
    text: Column | str, pattern: str, replacement: str
) -> Column:
    """Build the edits that replace each match of `pattern` with `replacement`."""
    return F.transform(
        regex_spans(text, pattern),
        lambda match: F.struct(match["start"], match["end"], F.lit(replacement)),
    )


def _edit_texts(
    encoder: PieceEncoder, texts: list[str], stored_trees: list, edit_lists: list
) -> Iterable[tuple]:
    trees = [
        CountTree.from_bytes(tree, len(text)) for tree, text in zip(stored_trees, texts)
    ]
    rows_without_tree = [row for row, tree in enumerate(trees) if tree is None]
    for row, leaves in zip(
        rows_without_tree,
        _compute_leaf_counts(encoder, [texts[row] for row in rows_without_tree]),
    ):
        trees[row] = CountTree.from_leaves(leaves)

    edits = [
        _sort_and_validate_edits(raw_edits or [], len(text))
        for raw_edits, text in zip(edit_lists, texts)
    ]
    regions = list(map(_find_affected_regions, texts, trees, edits))
    new_leaves = iter(
        _compute_leaf_counts(
            encoder,
            [
                "".join(region.parts)
                for text_regions in regions
                for region in text_regions
            ],
        )
    )
    for text, tree, text_edits, text_regions in zip(texts, trees, edits, regions):
        n_tokens_before = tree.n_tokens
        n_reencoded_chars = 0
        # Update regions in reverse order, because a region that grows shifts the indices of later leaves.
        for region, leaves in reversed(list(zip(text_regions, new_leaves))):
            tree.replace(region.first_leaf, region.end_leaf, leaves)
            n_reencoded_chars += int(leaves[:, _CHARS].sum())
        new_text = _apply_edits(text, text_edits) if text_edits else None
        yield new_text, tree.sums.tobytes(), n_tokens_before, tree.n_tokens, len(
            text_edits
        ), n_reencoded_chars


def _compute_leaf_counts(encoder: PieceEncoder, texts: list[str]) -> list[np.ndarray]:
    """For each text, return the (character count, token count) of every `PIECES_PER_LEAF` pre-tokens."""
    encoded = encoder.encode(pa.array(texts, pa.large_string()))
    n_leaves = -(-np.diff(encoded.text_offsets) // PIECES_PER_LEAF)
    leaf_starts = (
        encoded.text_offsets[parent_indices(n_leaves)]
        + concat_ranges(0, n_leaves) * PIECES_PER_LEAF
    )
    bounds = np.append(leaf_starts, encoded.text_offsets[-1])
    byte_offsets = encoded.byte_offsets[bounds]
    char_offsets = byte_offsets - np.flatnonzero(
        encoded.data & 0xC0 == 0x80
    ).searchsorted(byte_offsets)
    return np.split(
        np.diff([char_offsets, encoded.id_offsets[bounds]]).T, np.cumsum(n_leaves)
    )[:-1]


def _sort_and_validate_edits(
    raw_edits: list[dict | None], n_chars: int
) -> list[tuple[int, int, str]]:
    valid_edits = [
        edit
        for edit in raw_edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    edits, cursor = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], cursor), n_chars)
        cursor = min(max(edit["end"], start), n_chars)
        edits.append((start, cursor, edit["replacement"] or ""))
    return edits


def _find_affected_regions(
    text: str, tree: CountTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for start, end, replacement in edits:
        first_leaf, region_start, _ = tree.leaf_at(start - CUT_CONTEXT - 1)
        last_leaf, _, region_end = tree.leaf_at(end + CUT_CONTEXT - 1)
        if not regions or regions[-1].end_leaf <= first_leaf:
            regions.append(
                _EditRegion(first_leaf, first_leaf, region_start, region_start)
            )
        region = regions[-1]
        region.parts += [text[region.done : start], replacement]
        region.end_leaf, region.done, region.end = last_leaf + 1, end, region_end
    for region in regions:
        region.parts.append(text[region.done : region.end])
    return regions


def _apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in edits:
        parts += [text[cursor:start], replacement]
        cursor = end
    return "".join([*parts, text[cursor:]])
