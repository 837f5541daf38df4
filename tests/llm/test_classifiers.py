import zlib
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siteatlas.llm import language, queries
from siteatlas.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from siteatlas.llm.toxicity import score_toxicity, train_toxicity_model
from siteatlas.llm.training import collect_sample, softmax, stratified_sample
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_stored_df

LABEL_SCHEMA = "doc_id long, toxic int"


def test_language_accuracy_on_held_out_documents(spark, larger_dir):
    true_labels = dict(
        queries.read_corpus_table(spark, larger_dir).select("doc_id", "lang").collect()
    )
    result = queries.languages(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        >= 0.98
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, larger_dir):
    true_labels = dict(
        queries.read_corpus_table(spark, larger_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    result = queries.toxicity_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    y_pred, y_true = np.array(
        [
            (row.predicted, true_labels[row.doc_id])
            for row in result
            if row.held_out and row.doc_id in true_labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.85 and y_pred[y_true == 1].mean() >= 0.7


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    overrides = {
        "lang": F.expr("IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang)"),
        "source": F.lit("elsewhere"),
    }
    docs_df.withColumns(overrides).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.languages, queries.toxicity_scores):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    languages, *params = astuple(
        fit_language_model(
            pa.array(["ab", "cd", "ef"]), ["x", "y", "z"], n_steps=2, seed=0
        )
    )
    params = [param.astype(float) for param in params]
    model = LanguageModel(languages, *params)
    targets = np.array([0, 2, 1, 2])
    windows = rng.integers(
        256, size=(4, language.WINDOW_BYTES + max(language.FILTER_WIDTHS) - 1)
    )

    def compute_loss():
        hidden = np.maximum(model.responses(windows).max(axis=0) + model.filter_bias, 0)
        return -np.log(
            softmax(hidden @ model.output + model.output_bias)[np.arange(4), targets]
        ).mean()

    for param, gradient in zip(
        params, language.compute_gradients(model, windows, targets), strict=True
    ):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-8, param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_language_identification_uses_full_text(spark):
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "sch ung ei ß ch en"),
        "cc": TextGenerator(3, "の は に を た 日 本"),
    }
    labels = list(generators) * 30
    model = fit_language_model(
        pa.array([generators[label].text(30) for label in labels]),
        labels,
        n_steps=150,
        seed=0,
    )
    texts = [
        generators["aa"].text(3_000) + " " + generators["bb"].text(100_000),
        generators["aa"].text(20).upper(),
        generators["cc"].text(2),
        " ".join(generator.text(200) for generator in generators.values()),
        *(None, "", " 12 + 3! 😀"),
    ]
    docs_df = create_stored_df(spark, list(enumerate(texts)))
    result = sorted(identify_languages(docs_df, model).drop("text").collect())
    assert [row.lang_pred for row in result[:3]] == ["bb", "aa", "cc"]
    assert [row[1:] for row in result[4:]] == [("und", 0.0)] * 3
    assert sorted(
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ) == [0, 1, 2]


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_language_model_handles_zero_or_one_language(spark, label, expected):
    docs_df = create_stored_df(
        spark,
        [(1, "some text", label), (2, None, "other")],
        "doc_id long, text string, lang string",
    )
    result_df = identify_languages(docs_df, language.train_language_model(docs_df))
    assert_same_rows(result_df.select("lang_pred", "score"), [expected, ("und", 0.0)])


def test_misspelled_insults_are_classified_as_toxic(spark):
    # The insults are synthetic words created for this test.
    generator = TextGenerator()
    insults = ["blargwhift", "drofflechy"]
    misspellings = ["BLARGWHIFTT!", "ddrofflechy", "blargwhif"]

    def generate_toxic_text(toxic_words, n_sentences=4):
        return " ".join(
            f"{generator.text(25)} {generator.random.choice(toxic_words)}"
            for _ in range(n_sentences)
        )

    training_rows = [
        (
            doc_id,
            generate_toxic_text(insults) if doc_id % 5 == 0 else generator.text(100),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (2, 7),
    ]
    model = train_toxicity_model(
        create_stored_df(spark, training_rows),
        create_stored_df(spark, labels, LABEL_SCHEMA),
    )
    toxic_texts = [
        *(generate_toxic_text([word]) for word in misspellings),
        generator.text(5_000) + generate_toxic_text(insults, 3_000),
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *(generator.text(100) for _ in range(30))]
    result = sorted(
        score_toxicity(
            create_stored_df(spark, list(enumerate(toxic_texts + clean_texts))), model
        )
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in result] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_toxicity_score_defaults_to_half_without_both_classes(spark, labels):
    docs_df = create_stored_df(
        spark, [(0, "some text"), (1, "some more text"), (2, None)]
    )
    model = train_toxicity_model(docs_df, create_stored_df(spark, labels, LABEL_SCHEMA))
    assert_same_rows(
        score_toxicity(docs_df, model).select("score", "predicted"), [(0.5, 0)] * 3
    )


def test_stratified_sample_is_bounded_and_retains_rare_labels(spark):
    rows = [
        (doc_id, f"text {doc_id:05}", "rare" if doc_id < 30 else "common")
        for doc_id in range(5_000)
    ]
    sample_df = stratified_sample(
        create_stored_df(spark, rows, "doc_id long, text string, label string"),
        "doc_id",
        100,
        seed=0,
    )
    labels = collect_sample(sample_df, 100, 10_000)["label"].to_pylist()
    assert labels.count("rare") == 30 and 30 <= labels.count("common") <= 70
    assert len(collect_sample(sample_df, 100, 200)) == 20
