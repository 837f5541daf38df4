"""Contract tests for every operator: empty tables, nulls, duplicate rows and extra columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siteatlas.llm.decontamination import drop_contaminated, find_leaks
from siteatlas.llm.language import identify_languages, train_language_model
from siteatlas.llm.mixing import mix_sources, plan_mix
from siteatlas.llm.near_duplicates import find_near_duplicates
from siteatlas.llm.quality import judge_quality
from siteatlas.llm.queries import COUNTING_VOCABULARY, export_tokens
from siteatlas.llm.repeats import remove_repeats
from siteatlas.llm.secrets import find_secrets
from siteatlas.llm.token_counts import count_tokens
from siteatlas.llm.tokenizing import vocabulary_path
from siteatlas.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_stored_df,
)


def create_unrelated_items(docs):
    return create_stored_df(
        docs.sparkSession,
        [(1, "an item that no document has")],
        "item_id long, text string",
    )


def create_parity_labels(docs):
    return docs.select(
        "doc_id",
        (F.col("doc_id") % 2).alias("toxic"),
        F.lit("x").alias("label"),
        "text",
    )


OPERATORS = {
    "repeats": remove_repeats,
    "quality": judge_quality,
    "mix_plan": lambda docs: plan_mix(docs, [1, 2, 3]),
    "mix": lambda docs: mix_sources(docs, [1], budget_share=9, max_copies=1),
    "leaks": lambda docs: find_leaks(docs, create_unrelated_items(docs)),
    "without_leaks": lambda docs: drop_contaminated(docs, create_unrelated_items(docs)),
    "near_duplicates": find_near_duplicates,
    "secrets": find_secrets,
    "token_counts": lambda docs: count_tokens(
        docs, vocabulary_path(COUNTING_VOCABULARY)
    ),
    "language": lambda docs: identify_languages(
        docs, train_language_model(docs, n_steps=5)
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, create_parity_labels(docs))
    ),
}

# Names that collide with the operators' internal or output columns (some only case-insensitively), or need quoting.
INTERNAL_COLUMN_NAMES = "row_key _input_0 _route label words lines doc content digest node host preference draw edits new".split()
RESULT_COLUMN_NAMES = [
    "N_WORDS",
    "Score",
    "size",
    "leaks",
    "class_id",
    "secrets",
    "count_tree",
    "kept",
]
SPECIAL_CHAR_COLUMN_NAMES = ["a.b", "c `d`"]


@pytest.fixture(scope="module")
def docs(spark):
    text = TextGenerator().text(40)
    rows = [
        (doc_id, edge_case, ["aa", "bb", None][doc_id % 3], ["s", None][doc_id % 2])
        for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, text, "aa", "s")] * 2 + [
        (50, text[9:], "bb", "t"),
        (None, text, None, None),
        (None,) * 4,
    ]
    return create_stored_df(spark, rows, DOCUMENT_SCHEMA).select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in INTERNAL_COLUMN_NAMES
            + RESULT_COLUMN_NAMES
            + SPECIAL_CHAR_COLUMN_NAMES
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_extra_columns(docs, name):
    result_df = OPERATORS[name](docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    passthrough_columns = [
        column for column in docs.columns if column not in RESULT_COLUMN_NAMES
    ]
    result_rows = result_df.collect()
    assert_same_rows(
        *(
            [tuple(row[column] for column in passthrough_columns) for row in rows]
            for rows in (result_rows, docs.collect())
        )
    )
    first, second = (row for row in result_rows if (row.doc_id, row.lang) == (50, "aa"))
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](create_stored_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("stage", "n_rows"), [("language_id", 10), ("near_duplicates", 9)]
)
def test_filter_stage_returns_edge_case_rows_unchanged(spark, docs, stage, n_rows):
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    rows = filtered_df.collect()
    assert (
        filtered_df.dtypes == docs.dtypes
        and len(rows) == n_rows
        and set(rows) <= set(docs.collect())
    )


def test_token_export_includes_all_edge_case_rows(docs):
    assert export_tokens(docs).count() == docs.count()
