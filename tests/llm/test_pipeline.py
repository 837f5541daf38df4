from collections import Counter

import corpus_pipeline
from siteatlas.llm.queries import read_corpus_table
from siteatlas.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_stored_df,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "sch ung ei ß ch en ver ich"),
    }
    clean_rows = [
        (doc_id, generators[lang].text(80), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(list(generators) * 30)
    ]
    benchmark_text = generators["aa"].text(30)
    bad_rows = [
        (100, None, None, None),
        (101, "12 34 !!", "aa", "s0"),
        (102, clean_rows[0][1], "aa", "s1"),
        (103, generators["bb"].edited(clean_rows[1][1], 1), None, "s1"),
        (104, f"{generators['aa'].text(70)} {benchmark_text}", "aa", "s2"),
    ]
    create_stored_df(
        spark, clean_rows + bad_rows + clean_rows[:2], DOCUMENT_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_stored_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    outputs = [read_corpus_table(spark, str(tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])
    _, identified_df, deduplicated_df, decontaminated_df, mixed_df, exported_df = (
        outputs
    )
    assert_same_rows(identified_df, clean_rows + bad_rows[2:] + clean_rows[:2])
    assert_same_rows(deduplicated_df, clean_rows + bad_rows[4:])
    assert_same_rows(decontaminated_df, clean_rows)
    assert Counter(row.source for row in mixed_df.collect()) == {
        "s0": 10,
        "s1": 20,
        "s2": 30,
    }
    assert_same_rows(exported_df.select("doc_id"), mixed_df.select("doc_id"))
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), exported_df)


def test_unlabelled_corpus_produces_empty_output(spark, tmp_path):
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    create_stored_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_stored_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
