from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteatlas.llm import near_duplicates, queries
from siteatlas.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from siteatlas.llm.sketches import (
    are_similar,
    banded_distance,
    compute_order_minhash,
    hash_shingles,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import TextGenerator, create_stored_df, words_of

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=90)


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    right = np.array(right)
    row = offsets
    for item in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_duplicate_classes(rows):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    class_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            class_ids[left_id] != class_ids[right_id]
            and shingle_sets[left_id] & shingle_sets[right_id]
        ):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                min_id, max_id = sorted([class_ids[left_id], class_ids[right_id]])
                class_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in class_ids.items()
                }
    return list(class_ids.items())


@settings(max_examples=300, deadline=None, database=None)
@given(
    SEQUENCES, SEQUENCES, st.integers(0, 50), st.sampled_from([0.1, 0.5, 0.6, 0.8, 1.0])
)
def test_banded_distance_is_exact_within_band(left, right, slack, threshold):
    shorter, longer = (
        np.array(items, np.uint64) for items in sorted((left, right), key=len)
    )
    exact = edit_distance(left, right)
    banded = banded_distance(longer, shorter, slack)
    assert (
        banded == exact
        if exact <= len(longer) - len(shorter) + 2 * slack + 1
        else banded >= exact
    )
    assert are_similar(shorter, longer, threshold) == (
        1 - exact / len(longer) >= threshold - 1e-12
    )


def test_order_minhash_is_sensitive_to_order_and_repetition():
    generator = TextGenerator()
    parts = [generator.text(100) for _ in range(12)]
    text = " ".join(parts)
    variants = [
        text,
        generator.edited(text, 6),
        " ".join(reversed(parts)),
        text + f" {parts[0]}" * 24,
    ]
    sketches = compute_order_minhash(hash_shingles(pa.array(variants), 5), 400, 3)
    edited_similarity, reordered_similarity, padded_similarity = (
        sketches[1:] == sketches[0]
    ).mean(axis=1)
    assert (
        edited_similarity > 0.75
        and reordered_similarity < 0.05
        and padded_similarity < 0.1
    )


@pytest.mark.parametrize(("crowded", "block_texts"), [(8, 256), (10_000, 4)])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, crowded, block_texts):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    generator = TextGenerator()
    original = generator.text(120)
    passage = generator.text(80)
    edit_chain = [generator.text(100)]
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    shared_prefix_texts = [f"{passage} {generator.text(30)}" for _ in range(15)]
    halves = generator.text(100), generator.text(100)
    texts = [
        *(
            generator.edited(original, generator.random.randint(2, 6))
            for _ in range(50)
        ),
        *edit_chain,
        *shared_prefix_texts,
        *(generator.edited(text, 1) for text in shared_prefix_texts[:8] * 2),
        " ".join(halves),
        " ".join(reversed(halves)),
        *[generator.text(50)] * 60,
    ]
    rows = list(zip(generator.random.sample(range(1_000), len(texts)), texts))
    assert_same_rows(
        find_near_duplicates(create_stored_df(spark, rows)).select(
            "doc_id", "class_id"
        ),
        brute_force_duplicate_classes(rows),
    )


def test_duplicate_classes_query_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    result = queries.duplicate_classes(spark, sample_dir).collect()
    assert_same_rows([row[:2] for row in result], brute_force_duplicate_classes(rows))
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in result)
    assert all(
        row.class_size == sum(other.class_id == row.class_id for other in result)
        for row in result
    )


def test_deduplication_keeps_one_row_per_class_for_edge_cases(spark):
    generator = TextGenerator()
    text = generator.text(60)
    long_text = generator.text(100_000)
    null_id_text = generator.text(60)
    expected_rows = [
        (1, None),
        (4, "two words"),
        (6, "two Words"),
        (7, text),
        (7, generator.text(60)),
        (8, long_text),
        (None, null_id_text),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two\twords "),
        (7, text),
        (None, text),
        (9, generator.edited(long_text, 400)),
        (None, null_id_text),
    ]
    assert_same_rows(
        drop_near_duplicates(create_stored_df(spark, duplicate_rows + expected_rows)),
        expected_rows,
    )
