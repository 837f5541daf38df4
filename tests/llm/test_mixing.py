from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siteatlas.llm import queries
from siteatlas.llm.mixing import mix_sources, plan_mix
from tests.comparing import assert_same_rows
from tests.llm.corpus import TextGenerator, create_stored_df, words_of

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sources if source not in capped
        ]
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.size == len(words_of(row.text))
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 and row.copies <= 3
            for row in rows
        )


def test_mix_plan_approximates_source_targets_on_sample_data(spark, sample_dir):
    assert_near_targets(
        plan_mix(
            queries.read_corpus_table(spark, sample_dir), queries.SOURCE_WEIGHTS
        ).collect()
    )


def test_mix_handles_skewed_capped_null_and_empty_sources(spark, many_ranges):
    generator = TextGenerator()
    doc_counts = {
        "hot": 900,
        "B": 3,
        "a": 60,
        "": 30,
        "é": 200,
        "😀": 1,
        "￮": 100,
        None: 40,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generator.text(generator.random.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, None, "no words"), (None, "two words", "a")]
    plan = plan_mix(
        create_stored_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), [1, 2, 3]
    ).collect()
    assert_near_targets(plan)

    mixed_df = mix_sources(
        create_stored_df(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA), [1, 2, 3]
    )
    assert_same_rows(mixed_df, [row[:3] for row in plan for _ in range(row.copies)])


def test_sampling_respects_per_document_inclusion_probabilities(spark):
    rows = [(doc_id, "four words of text", "ab"[doc_id % 2]) for doc_id in range(8_000)]
    preference = (F.col("doc_id") % 4 == 0).cast("double")
    plan = plan_mix(
        create_stored_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        {"a": 1},
        budget_share=0.7,
        preference=preference,
        seed=3,
    ).collect()
    mean_copies = Counter()
    for row in plan:
        mean_copies[row.doc_id % 4] += row.copies / 2_000
    assert [mean_copies[bucket] for bucket in range(4)] == pytest.approx(
        [1.6, 0, 1.2, 0], abs=0.03
    )
    assert sum(row.copies for row in plan) == 5_600


def test_rejects_empty_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(create_stored_df(spark, [], SOURCE_DOCUMENT_SCHEMA), [])
