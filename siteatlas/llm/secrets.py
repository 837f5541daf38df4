"""Detect credentials in text using known patterns and statistical randomness tests.

Uses only built-in Spark functions, and only candidate tokens are tested and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.llm.documents import regex_spans, to_result_df, to_working_df
from siteatlas.llm.randomness import with_randomness_stats, drop_non_random_tokens
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import hot_keys, lookup
from siteatlas.storage.scratch import materialize

SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = r"[0-9a-f]{24,}"

# A maximal run of base64 or base64url characters, with optional padding.
CANDIDATE_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Unlike words, plain identifiers and numbers, keys alternate between letters and digits or between cases.
MIXED_CHARS_PATTERN = (
    r"[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]|[a-z][A-Z]{2}|[A-Z][a-z][A-Z]"
)


def find_secrets(
    docs: DataFrame, min_bits: float = 80, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) spans sorted by start and then in `SECRET_KINDS` order.

    Offsets are in code points, end exclusive. The kinds are:

    - `assign`: a name such as `password` and its assigned value; `access`: a cloud access key id; `hex`: a long
      hexadecimal string. These patterns are always reported, and spans of different kinds may overlap.
    - `random`: a token that can encode at least `min_bits` and is not rejected by the `randomness` tests, with
      `false_discovery_rate` applied across the corpus's distinct candidates. Omitted if a pattern matched exactly
      the same span.

    Null or empty text has no spans. Duplicate rows get the same spans, and duplicate tokens are counted once.
    """
    working_df = to_working_df(docs)
    random_spans_df = _find_high_entropy_spans(
        working_df, min_bits, false_discovery_rate
    )
    spans_df = lookup(
        with_columns_no_pushdown(working_df, known=_find_pattern_spans("text")),
        random_spans_df,
        "row_key",
    )
    random_only_spans = F.array_except(
        F.coalesce("random", F.array()), _label_spans("random", F.col("known"))
    )

    def decode_kind(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return to_result_df(
        spans_df,
        docs,
        secrets=F.transform(
            F.sort_array(F.concat("known", random_only_spans)), decode_kind
        ),
    )


def _make_span(kind: str, match: Column) -> Column:
    """Build a span struct with its fields in sort key order."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(SECRET_KINDS.index(kind)).alias("kind"),
        match["end"].alias("end"),
    )


def _label_spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda match: _make_span(kind, match))


def _find_pattern_spans(text_col: str) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    return F.concat(
        _label_spans(
            "assign",
            F.filter(regex_spans(text_col, ASSIGNMENT_PATTERN), has_long_value),
        ),
        _label_spans("access", regex_spans(text_col, ACCESS_KEY_PATTERN)),
        _label_spans("hex", regex_spans(text_col, LONG_HEX_PATTERN)),
    )


def _find_high_entropy_spans(
    working_df: DataFrame, min_bits: float, false_discovery_rate: float
) -> DataFrame:
    mixed_char_matches = F.filter(
        regex_spans("text", CANDIDATE_TOKEN_PATTERN),
        lambda match: match["value"].rlike(MIXED_CHARS_PATTERN),
    )
    matches_df = working_df.select(
        "row_key", F.explode(mixed_char_matches).alias("match")
    )
    token = F.btrim("match.value", F.lit("="))
    span = _make_span("random", F.col("match"))
    candidates_df = materialize(
        matches_df.select("row_key", span.alias("span"), token.alias("token"))
    )
    token_stats_df = materialize(
        with_randomness_stats(candidates_df.select("token").distinct()).filter(
            F.col("bits") >= min_bits
        )
    )
    random_tokens_df = drop_non_random_tokens(
        token_stats_df, false_discovery_rate
    ).select("token")
    spans_df = lookup(
        candidates_df,
        random_tokens_df,
        "token",
        "semi",
        hot=hot_keys(candidates_df, "token"),
    )
    return spans_df.groupBy("row_key").agg(F.collect_set("span").alias("random"))
