import hashlib
import random
import re

import pytest

from siteatlas.llm import queries
from siteatlas.llm.randomness import (
    ENCODING_ALPHABETS,
    with_randomness_stats,
    drop_non_random_tokens,
)
from siteatlas.llm.secrets import find_secrets
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_stored_df

# All credentials in this file are synthetic test data.
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["abc", "AKIA", "Q7" * 4, "0f" * 6]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=abcdef " * 20_000,
        *("".join(rng.choices(fragments, k=120)) for _ in range(400)),
    ]
    result = sorted(
        find_secrets(create_stored_df(spark, list(enumerate(texts))))
        .select("doc_id", "secrets")
        .collect()
    )
    detected_spans = [
        [tuple(span) for span in row.secrets if span.kind != "random"] for row in result
    ]
    assert detected_spans == list(map(pattern_spans, texts))
    assert {span[0] for spans in detected_spans for span in spans} == set(PATTERNS)


def test_secret_spans_query_on_sample_documents(spark, larger_dir):
    expected = []
    for doc in queries.read_corpus_table(spark, larger_dir).collect():
        spans = pattern_spans(doc.text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
                0,
            )
        )
    assert_same_rows(queries.secret_spans(spark, larger_dir), expected)


def test_detects_random_keys_but_not_identifiers(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(ENCODING_ALPHABETS[encoding], k=length))
        for encoding in list(ENCODING_ALPHABETS)[1:]
        for length in (24, 40, 64) * 20
    ]
    non_secrets = [
        "internationalizationandlocalization",
        "AbstractSingletonProxyFactoryBean",
        "convertHTMLEntitiesToUTF8Characters",
        "src/main/java/org/example/v2alpha/Handler",
        "release-2024-01-15-build-000123-x86_64",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz",
        "a1a1a1a1a1a1a1z1a1a1a1a1a1a1a1z1",
        "AAAAAAAAAAAAAAAAAAAA7AAAAAAAAAAAAAAA",
    ]
    texts = [f"é {token} is here" for token in keys + non_secrets]
    result = sorted(
        find_secrets(create_stored_df(spark, list(enumerate(texts))))
        .select("doc_id", "secrets")
        .collect()
    )
    is_detected = [
        ("random", 2, 2 + len(token)) in row.secrets
        for token, row in zip(keys + non_secrets, result)
    ]
    assert sum(is_detected[: len(keys)]) >= 0.97 * len(keys)
    assert [
        token
        for token, detected in zip(non_secrets, is_detected[len(keys) :])
        if detected
    ] == []


def test_random_token_p_values_are_approximately_uniform(spark):
    rng = random.Random(1)
    tokens = [
        ("".join(rng.choices(alphabet, k=48)),)
        for alphabet in ENCODING_ALPHABETS.values()
        for _ in range(250)
    ]
    token_stats = with_randomness_stats(
        create_stored_df(spark, [*tokens, ("no encoding has spaces",)], "token string")
    ).collect()
    assert len(token_stats) == len(tokens) and {
        row.encoding for row in token_stats
    } == set(ENCODING_ALPHABETS)
    for alpha in (0.05, 0.5, 0.9):
        assert sum(row.p_value <= alpha for row in token_stats) / len(
            token_stats
        ) == pytest.approx(alpha, abs=0.05)


def test_step_up_threshold_is_computed_per_token_length(spark):
    p_values_by_length = {
        20: [0.015, 0.3, 0.5, 0.7, 0.9],
        70: [0.0, 0.021, 0.025, 0.03, 0.9],
    }
    rows = [
        (str(index) * length, p)
        for length, p_values in p_values_by_length.items()
        for index, p in enumerate(p_values)
    ]
    filtered_df = drop_non_random_tokens(
        create_stored_df(spark, rows, "token string, p_value double"), 0.05
    )
    assert_same_rows(filtered_df, [*rows[:5], rows[-1]])
