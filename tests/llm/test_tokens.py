import glob
import json
import random
import struct
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteatlas.llm import queries, tokenizing
from siteatlas.llm.token_counts import CountTree, apply_edits, count_tokens
from siteatlas.llm.token_files import (
    TokenFileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from siteatlas.llm.tokenizing import PieceEncoder, vocabulary_path
from siteatlas.session import scoped_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_stored_df

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"a B é 's ' . , ! 1 日 Σ ́     \x85 😀 quartz <|endoftext|>".split(" "),
    " ",
    " ",
    "\n",
    "\t",
    "\r",
]
EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return PieceEncoder(Path(vocabulary_path(name)).read_text())


def encode_text(text, name=VOCABULARIES[0]):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_by_pieces(piece_encoder, texts):
    encoded = piece_encoder.encode(pa.array(texts, pa.string()))
    return [
        ids.tolist()
        for ids in np.split(encoded.ids, encoded.id_offsets[encoded.text_offsets])[1:-1]
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    assert encode_by_pieces(encoder(name), texts) == [
        encode_text(text, name) for text in texts
    ]


def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2_000)
    monkeypatch.setattr(tokenizing, "CACHE_SLOT_BITS", 5)
    small_cache_encoder = PieceEncoder(tokenizer(VOCABULARIES[0]).to_str())
    generator = TextGenerator()
    for text in [generator.text(200) for _ in range(5)] + [
        "y" * 9_000,
        generator.text(200),
    ]:
        assert encode_by_pieces(small_cache_encoder, [text]) == [encode_text(text)]


def test_falls_back_to_full_text_encoding_when_splitting_is_unsupported():
    tokenizer_config = json.loads(tokenizer(VOCABULARIES[1]).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    expected = (
        Tokenizer.from_str(json.dumps(tokenizer_config))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_by_pieces(PieceEncoder(json.dumps(tokenizer_config)), [text]) == [
        expected
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_id_order(spark, output, encoding, stored_as):
    generator = TextGenerator()
    texts = EDGE_CASE_TEXTS + [
        generator.text(generator.random.randrange(400)) for _ in range(300)
    ]
    rows = list(zip(generator.random.sample(range(-50, 5_000), len(texts)), texts))
    layout = TokenFileLayout(encoding, row_group_bytes=16_000, page_bytes=2_000)
    output_dir = write_tokens(
        create_stored_df(spark, rows),
        output,
        vocabulary_path(VOCABULARIES[0]),
        1,
        layout,
    )

    expected = [(doc_id, [*encode_text(text), 1]) for doc_id, text in sorted(rows)]
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    stored_rows = sorted(map(tuple, read_tokens(spark, output).collect()))
    assert stored_rows == [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(expected, start_offsets)
    ]

    files = [
        pq.ParquetFile(path)
        for path in sorted(glob.glob(f"{output_dir}/tokens/*.parquet"))
    ]
    assert [
        value for file in files for value in file.read(["doc_id"])[0].to_pylist()
    ] == [row[0] for row in expected]
    assert max(file.num_row_groups for file in files) > 1
    first_column, *_, ids_column = (
        files[0].metadata.row_group(0).column(index) for index in range(5)
    )
    assert (
        "DELTA_BINARY_PACKED" in first_column.encodings
        and first_column.has_column_index
    )
    assert stored_as in ids_column.encodings and ids_column.has_offset_index

    token_stream = [token for _, ids in expected for token in ids]
    for start, end in [
        (0, 3),
        (20_000, 61_000),
        (len(token_stream) - 5, len(token_stream) + 9),
        (7, 7),
    ]:
        chunks = sorted(
            read_token_range(spark, output, start, end).select("start", "ids").collect()
        )
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:end
        ]


def test_export_sorts_null_ids_first_and_keeps_duplicate_rows(spark):
    rows = [(2, "b"), (None, "z"), (2, "b"), (1, None)]
    stored_rows = sorted(
        queries.export_tokens(create_stored_df(spark, rows)).collect(),
        key=lambda row: row.start,
    )
    assert [tuple(row)[:3] for row in stored_rows] == [
        (None, 0, 2),
        (1, 2, 1),
        (2, 3, 2),
        (2, 5, 2),
    ]
    assert stored_rows[0].ids_crc32 == zlib.crc32(
        struct.pack("<2I", *encode_text("z"), 1)
    )


def test_skewed_doc_id_is_split_across_shards(spark, output):
    docs = spark.range(1_600, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 801, id) AS doc_id", "'b' AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        output_dir = write_tokens(docs, output, vocabulary_path(VOCABULARIES[0]), 1)
    assert max(pq.read_table(f"{output_dir}/shards")["n_docs"].to_pylist()) < 400
    stored_rows = sorted(read_tokens(spark, output).select("start", "doc_id").collect())
    assert stored_rows == list(
        zip(range(0, 3_200, 2), sorted([*range(1, 1_600, 2), *[801] * 800]))
    )


def test_empty_input_produces_empty_token_export(spark):
    assert queries.export_tokens(create_stored_df(spark, [])).collect() == []


def test_count_tree_finds_leaves_and_updates_totals():
    tree = CountTree.from_leaves(np.array([[4, 1], [0, 0], [6, 2], [5, 3], [2, 1]]))
    assert [tree.leaf_at(position) for position in (-3, 3, 4, 10, 99)] == [
        (0, 0, 4),
        (0, 0, 4),
        (2, 4, 10),
        (3, 10, 15),
        (4, 15, 17),
    ]
    tree.replace(2, 4, np.array([[1, 9]]))
    assert (tree.n_tokens, tree.leaf_at(5)) == (11, (4, 5, 7))
    tree.replace(0, 1, np.ones((40, 2), int))
    assert (tree.n_tokens, tree.leaf_at(39)) == (50, (39, 39, 40))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_stay_correct_after_successive_edits(spark, name):
    rng, generator = random.Random(1), TextGenerator()

    def generate_random_text(fragment_limit):
        return "".join(
            rng.choices(
                [*FRAGMENTS, " word", " other"], k=rng.randrange(fragment_limit)
            )
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(400) for _ in range(300)),
        *(generator.text(150) for _ in range(50)),
    ]
    history = [[text or "" for text in texts]]
    rows = [[*row] for row in enumerate(texts)]
    for _ in range(3):
        history.append([])
        for row, text in zip(rows, history[-2]):
            starts = sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randrange(12))}
            )
            ends = [
                min(start + rng.choice([0, 1, 2, 90]), limit)
                for start, limit in zip(starts, [*starts[1:], len(text)])
            ]
            row.append(
                [
                    (start, end, generate_random_text(rng.choice([1, 3, 3, 3, 500])))
                    for start, end in zip(starts, ends)
                ]
            )
            for start, end, replacement in reversed(row[-1]):
                text = text[:start] + replacement + text[end:]
            history[-1].append(text)

    docs = create_stored_df(
        spark,
        rows,
        f"doc_id long, text string, first {EDITS_SCHEMA}, second {EDITS_SCHEMA}, third {EDITS_SCHEMA}",
    )
    docs = count_tokens(docs, vocabulary_path(name))
    for edits_column in ("first", "second", "third"):
        docs = apply_edits(docs, F.col(edits_column), vocabulary_path(name))
    result = sorted(
        docs.select("doc_id", "text", "n_tokens_before", "n_tokens").collect()
    )
    assert [row.text or "" for row in result] == history[-1]
    assert [row.n_tokens_before for row in result] == [
        len(encode_text(text, name)) for text in history[-2]
    ]
    assert [row.n_tokens for row in result] == [
        len(encode_text(text, name)) for text in history[-1]
    ]


def test_apply_edits_handles_malformed_edits_and_count_trees(spark):
    long_text = TextGenerator().text(100_000)
    rows = [
        (
            0,
            "abcdef",
            [(4, 99, "Z"), (-5, 1, None), (2, 5, "-"), (None, 3, "?"), None],
            None,
        ),
        (1, None, None, b"not a tree"),
        (2, None, [(0, 0, "new")], None),
        (3, long_text, [(300_000, 300_004, " x ")], bytes(32)),
    ]
    docs = create_stored_df(
        spark,
        rows,
        f"doc_id long, text string, edits {EDITS_SCHEMA}, count_tree binary",
    )
    result = sorted(
        apply_edits(docs, F.col("edits"), vocabulary_path(VOCABULARIES[1])).collect(),
        key=lambda row: row.doc_id,
    )
    assert [(row.text, row.n_edits) for row in result[:3]] == [
        ("b-Z", 3),
        (None, 0),
        ("new", 1),
    ]
    assert [row.n_tokens for row in result] == [
        len(encode_text(row.text, VOCABULARIES[1])) for row in result
    ]
    assert 0 < result[3].n_reencoded_chars < 300
