import hashlib

import numpy as np
import pyarrow as pa
import pytest

from siteatlas.llm import queries, regrouping, repeats, suffix_trees
from siteatlas.llm.batches import split_words
from siteatlas.llm.documents import normalise_whitespace
from siteatlas.llm.repeats import remove_repeats
from siteatlas.llm.suffix_trees import find_deep_nodes, plan_prefixes
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_stored_df, words_of


def brute_force_remove_repeats(rows, ngram_size):
    """Yield each row's ID, word count and remaining words, computed by enumerating every n-gram."""
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in docs:
        for ngram in zip(*(words[offset:] for offset in range(ngram_size))):
            first_seen[ngram] = min(sort_key, first_seen.get(ngram, sort_key))
    for doc_id, sort_key, words in docs:
        repeat_starts = [
            start
            for start in range(len(words) - ngram_size + 1)
            if first_seen[tuple(words[start : start + ngram_size])] < sort_key
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(ngram_size)
        }
        yield doc_id, len(words), [
            word for index, word in enumerate(words) if index not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, ngram_size, **options):
    result = remove_repeats(
        create_stored_df(spark, rows), ngram_size, **options
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.kept_text))
            for row in result
        ],
        [
            (doc_id, n_words, n_words - len(kept_words), kept_words)
            for doc_id, n_words, kept_words in brute_force_remove_repeats(
                rows, ngram_size
            )
        ],
    )


def test_remove_repeats_preserves_whitespace(spark):
    rows = [
        (1, "a b c d  a b c"),
        (2, "x\ta b\nc d y\n\nz b c d"),
        (3, "a b"),
        (None, "x a b q"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeats(create_stored_df(spark, rows), min_words=3).collect()
    }
    assert {doc_id: row.kept_text for doc_id, row in rows_by_id.items()} == {
        1: rows[0][1],
        2: "x\ty\n\nz ",
        3: "a b",
        None: "q",
    }
    assert list(map(tuple, rows_by_id[2].repeats)) == [(1, 5), (7, 10)]


def test_matches_brute_force_with_edge_cases_and_frequent_passage(spark):
    generator = TextGenerator()
    passage = generator.text(60)
    long_text = generator.text(30_000)
    texts = [
        generator.text(20) + f" {passage} " * (index % 3 == 0) + generator.text(20)
        for index in range(300)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                long_text,
                generator.edited(long_text, 5),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    duplicate_text = generator.text(30)
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (-1, duplicate_text),
            (-1, duplicate_text),
            (-1, f"{duplicate_text} more"),
            (None, duplicate_text),
            (None, generator.text(30)),
        ],
        13,
    )


def test_matches_brute_force_with_small_groups_and_multi_pass_regrouping(
    spark, monkeypatch
):
    monkeypatch.setattr(regrouping, "FAN_OUT", 5)
    monkeypatch.setattr(repeats, "FINGERPRINT_CHUNK_BYTES", 2_000)
    monkeypatch.setattr(repeats, "MAX_STRETCH_SUFFIXES", 16)
    monkeypatch.setattr(suffix_trees, "SUFFIX_CHUNK_BYTES", 2_000)
    rng = TextGenerator().random
    texts = [
        " ".join(rng.choices(["the", "of", "a", "cat", "dog"], [8, 4, 2, 1, 1], k=60))
        for _ in range(200)
    ]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(999), 200), texts)), 8, group_size=100
    )


def test_repeated_passages_query_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force_remove_repeats(rows, 13)
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result_df.drop("n_repeats"), expected)
    assert_matches_sql(result_df, queries.REPEATED_PASSAGES_SQL, sample_dir)


def test_normalise_whitespace_leaves_single_space_between_words(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "a \tb\n c  d\ne \r"]
    normalised_df = create_stored_df(spark, list(enumerate(texts))).select(
        "doc_id", normalise_whitespace("text")
    )
    assert_same_rows(
        normalised_df,
        [(doc_id, " ".join(words_of(text))) for doc_id, text in enumerate(texts)],
    )


def test_suffixes_share_deep_node_only_when_equal_to_full_depth():
    suffixes, nodes = find_deep_nodes(
        pa.array(["a b c", "a b d", "x b c", "a b c", "ab c c", "x b c"]), 3
    )
    assert (
        suffixes.tolist() == [0, 2, 3, 5]
        and nodes[0] == nodes[2] != nodes[1] == nodes[3]
    )


@pytest.mark.parametrize("room", [10_000, 2])
def test_skewed_prefixes_are_extended_until_subtrees_fit_size_limit(
    spark, monkeypatch, room
):
    monkeypatch.setattr(suffix_trees, "MAX_CROWDED_PREFIXES", room)
    generator = TextGenerator()
    texts = [f"it was the {generator.text(3)}" for _ in range(3_000)]
    prefixes = plan_prefixes(
        create_stored_df(spark, list(enumerate(texts))), depth=6, max_suffixes=200
    )
    words = split_words(pa.array(texts))
    subtree_sizes = np.unique(
        prefixes.of_suffixes(words.hashes(), words.windows(6)[1], 6), return_counts=True
    )[1]
    assert subtree_sizes.max() <= 200 and len(prefixes.crowded) <= room
