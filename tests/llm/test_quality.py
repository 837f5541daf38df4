from collections import Counter

from siteatlas.llm import queries
from siteatlas.llm.quality import QUALITY_METRICS, judge_quality
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_stored_df, words_of

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_for_edge_case_texts(spark):
    generator = TextGenerator()
    ngram = generator.text(8)
    long_text = generator.text(60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <b> #c\n\n \na <b> #c\na <b> #c \r\n \na <b> #c",
        f"{ngram} {generator.text(40)}\n{ngram.replace(' ', chr(9))}",
        f"{long_text} {long_text[:1_000]}",
        *(
            " ".join(generator.random.choices("ab", k=n_words))
            for n_words in range(6, 70)
        ),
    ]
    result_df = judge_quality(
        create_stored_df(
            spark, [(*row, None) for row in enumerate(texts)], SOURCE_DOCUMENT_SCHEMA
        )
    )
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", *QUALITY_METRICS, "base_failed"), expected
    )


def test_quality_verdicts_query_on_sample_documents(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir).collect()
    result = queries.quality_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in result],
        [(doc.doc_id, *compute_expected_metrics(doc.text)) for doc in docs],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_quality_verdicts_query_matches_sql(spark, larger_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, larger_dir),
        queries.QUALITY_VERDICTS_SQL,
        larger_dir,
    )


def test_removes_frequent_boilerplate_lines_per_host(spark):
    generator = TextGenerator()
    menu = generator.text(30)
    duplicate_text = generator.text(40)
    bodies = [generator.text(30) for _ in range(500)]
    footers = [
        (
            f"\n\n© {2000 + index}, ALL rights reserved!"
            if index % 2
            else "\n\n1999 all Rights-reserved"
        )
        for index in range(21)
    ]
    rows = [
        (index, body + "".join(footers[index : index + 1]), "large")
        for index, body in enumerate(bodies)
    ]
    rows += [
        (600 + index, f"{generator.text(30)}\nRead more", "large")
        for index in range(20)
    ]
    rows += [
        (700 + index, f"{menu}\n{generator.text(n_body_words)}", None)
        for index, n_body_words in enumerate([0, 9, 12, 13, 50])
    ]
    rows += [(800 + index, duplicate_text, "copies") for index in range(50)]
    rows += [(900, f"{menu}{footers[0]}", "other")] * 2
    result = judge_quality(
        create_stored_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    ).collect()
    rows_by_id = {row.doc_id: row for row in result}

    assert len(result) == len(rows)
    assert sorted(
        doc_id for doc_id, row in rows_by_id.items() if row.n_removed_lines
    ) == [*range(21), *range(700, 705)]
    assert (rows_by_id[1].clean_text, rows_by_id[1].n_removed_words) == (
        bodies[1] + "\n",
        5,
    )
    assert all(row.clean_text == row.text for row in result if not row.n_removed_lines)
    assert sorted(row.doc_id for row in result if not row.kept) == [700, 701, 702]
