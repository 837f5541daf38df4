import math
from collections import Counter

import numpy as np
import pytest

from siteatlas.llm import bm25, queries
from siteatlas.llm.batches import parent_indices
from siteatlas.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_stored_df

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("min_score", [0.15, 0.4, 0.8])
def test_wand_search_matches_exhaustive_scoring(monkeypatch, min_score):
    monkeypatch.setattr(bm25, "FREQUENT_TERMS", 5)
    monkeypatch.setattr(bm25, "MAX_BOUNDS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    entries, passages = (
        [rng.zipf(1.3, rng.integers(1, size)) % 400 for _ in range(150)]
        for size in (14, 90)
    )
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def compute_bm25(terms, entry):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in Counter(entry).items()
            if term in terms
        )

    expected_scores = np.array(
        [
            [
                compute_bm25(set(passage), entry) / compute_bm25(entry, entry)
                for entry in entries
            ]
            for passage in passages
        ]
    )
    index = bm25.build_index(
        np.concatenate(entries).astype(np.uint64), np.array(list(map(len, entries)))
    )
    term_ids = index.term_numbers(np.concatenate(passages).astype(np.uint64))
    hits = index.search(
        parent_indices(np.array(list(map(len, passages)))), term_ids, min_score
    )
    hit_pairs = list(zip(hits.query, hits.entry))
    assert len(set(hit_pairs)) == len(hit_pairs) > 100
    assert set(zip(*np.nonzero(expected_scores >= min_score))) <= set(hit_pairs)
    assert (
        hits.score == pytest.approx(expected_scores[hits.query, hits.entry], abs=3e-4)
        and hits.score.min() >= min_score
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(max_index_bytes=6_000)])
def test_detects_benchmark_items_at_any_offset(spark, rules):
    generator = TextGenerator()
    items = [generator.text(n_words) for n_words in [8, 15, 32, 33, 70, 400] * 5]
    verbatim_texts = [
        f"{generator.text(offset)} {items[offset % 30]} {generator.text(offset % 7)}"
        for offset in range(130)
    ]
    words = items[4].split()
    obfuscated_texts = [
        "“" + ",\n".join(words).upper() + "”",
        generator.edited(items[4], 3),
        " ".join(words[:45]),
        f"{generator.text(150_000)} {items[4]}",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(sorted(words)),
        " ".join(words[-18:]),
        *(generator.text(300) for _ in range(100)),
    ]
    docs_df = create_stored_df(
        spark, list(enumerate(verbatim_texts + obfuscated_texts + clean_texts))
    )
    benchmark_df = create_stored_df(
        spark,
        [
            *enumerate(items),
            (4, items[4]),
            (50, None),
            (51, ""),
            (52, "one"),
            (None, "?"),
        ],
        ITEM_SCHEMA,
    )

    result = sorted(
        find_leaks(docs_df, benchmark_df, rules)
        .select("doc_id", "leaks.item_id", "contaminated")
        .collect()
    )
    assert [row.item_id for row in result] == [
        [doc_id % 30] for doc_id in range(130)
    ] + [[4]] * 4 + [[]] * len(clean_texts)
    assert all(row.contaminated == bool(row.item_id) for row in result)


def test_question_and_answer_overlap_are_measured_separately(spark):
    # A synthetic question and answer created for this test.
    question = "Which river runs through the old town of Velmora in spring?"
    answer = "The slow green Ansa river"
    texts = [
        f"Q: {question} A: {answer}",
        question,
        answer,
        f"the old town of Velmora in spring: {answer}",
    ]
    benchmark_df = create_stored_df(
        spark,
        [(7, question, answer), (8, None, None)],
        "item_id long, question string, answer string",
    )
    docs_df = create_stored_df(spark, list(enumerate(texts)))
    leaks_df = (
        find_leaks(docs_df, benchmark_df)
        .selectExpr("doc_id", "inline(leaks)")
        .drop("score")
    )
    assert_same_rows(
        leaks_df, [(0, 7, 1.0, 1.0), (1, 7, 1.0, 0.0), (3, 7, 7 / 11, 1.0)]
    )
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), [(2, answer)])


def test_empty_benchmark_drops_no_documents(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(
        drop_contaminated(
            create_stored_df(spark, rows), create_stored_df(spark, [], ITEM_SCHEMA)
        ),
        rows,
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark, larger_dir):
    docs, items = (
        queries.read_corpus_table(spark, larger_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, larger_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
