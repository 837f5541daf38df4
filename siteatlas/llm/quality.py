"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Menus, footers and licence notices appear as lines that recur across a host's documents. These lines are removed,
and documents that were mostly boilerplate are rejected. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import column
from siteatlas.llm.documents import (
    WORD_PATTERN,
    to_result_df,
    word_count,
    words,
    to_working_df,
)
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import hot_keys, lookup
from siteatlas.storage.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `judge_quality`.

    A text fails the base rules if it has fewer than `min_words` words, or if over `max_repeat_percent` of them
    are in repeated n-grams of `repeat_window` words.

    A line is boilerplate on a host if it appears in over `max_line_docs` of the host's documents. On a small host,
    it is enough to appear in over `max_line_share` of the documents, with a minimum of `min_line_docs`.

    A document is depleted if removing boilerplate leaves under `min_kept_words` or `min_kept_share` of its words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_docs: int = 20
    max_line_share: float = 0.05
    min_line_docs: int = 4
    min_kept_words: int = 10
    min_kept_share: float = 0.3


def judge_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines and flag the documents to keep. Adds:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
      `n_repeat_words`, all computed on the original text, and `base_failed`;
    - `clean_text`, `n_removed_lines`, `n_removed_words` and `depleted`;
    - `kept`: neither failed nor depleted.

    Line matching ignores case, punctuation and numeric values; blank lines are never removed. Identical texts
    count as one document, so duplication alone cannot deplete a text. Null hosts are treated as one host.
    Null or empty text scores 0 on every metric and fails the base rules. Duplicate rows get the same result.
    """
    working_df = to_working_df(docs, host=F.xxhash64(column(host).cast("string")))
    quality_df = lookup(
        _with_quality_metrics(working_df, rules),
        _find_boilerplate_lines(working_df, rules),
        "row_key",
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    min_remaining_words = F.greatest(
        F.lit(rules.min_kept_words), rules.min_kept_share * n_words
    )
    is_depleted = (n_removed > 0) & (n_words - n_removed < min_remaining_words)
    return to_result_df(
        quality_df,
        docs,
        *QUALITY_METRICS,
        base_failed=base_failed,
        clean_text=F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
            _remove_lines("text", "removed_lines")
        ),
        n_removed_lines=F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast(
            "long"
        ),
        n_removed_words=n_removed,
        depleted=is_depleted,
        kept=~base_failed & ~is_depleted,
    )


def normalise_line(line: Column | str) -> Column:
    """Lowercase a line, replace each number with 0 and collapse each run of other non-letters to one space."""
    numbers_masked = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    # The pattern skips single spaces between words, which avoids nearly all replacements.
    return F.trim(
        F.regexp_replace(numbers_masked, r"(?! [\p{L}0])[^\p{L}\p{M}0]+", " ")
    )


def _with_quality_metrics(working_df: DataFrame, rules: QualityRules) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = with_columns_no_pushdown(working_df, words=words("text"), lines=lines)
    # Hash n-grams by repeatedly doubling their width. N-gram strings are only built for texts with a duplicate hash.
    hashed = tokenized.withColumn("hashes", F.col("words"))
    width = 1
    while width < rules.repeat_window:
        step = min(width, rules.repeat_window - width)
        shifted = F.slice("hashes", step + 1, F.size("words"))
        hashed = with_columns_no_pushdown(
            hashed, hashes=F.zip_with("hashes", shifted, lambda a, b: F.xxhash64(a, b))
        )
        width = width + step
    may_repeat = F.size(F.array_distinct("hashes")) < F.size("hashes")
    flagged = with_columns_no_pushdown(
        hashed, may_repeat=may_repeat, word_chars=F.length(F.concat_ws("", "words"))
    )
    n_repeat_words = _count_repeated_words(
        _word_ngrams(F.col("words"), rules.repeat_window), rules.repeat_window
    )
    with_metrics = flagged.withColumns(
        {
            "n_words": F.size("words"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": F.when(F.col("may_repeat"), n_repeat_words).otherwise(0),
        }
    )
    return with_metrics.select(
        *working_df.columns, *(F.col(name).cast("long") for name in QUALITY_METRICS)
    )


def _word_ngrams(all_words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(all_words) - width)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(all_words[start + offset] for offset in range(width))
        ),
    )
    return F.when(F.size(all_words) >= width, ngrams).otherwise(F.array())


def _count_repeated_words(ngrams: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return item["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                F.lit(width), start - F.get(starts, index - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, index: F.struct(ngram.alias("window"), index.alias("start")),
    )
    # Apply each step to a single-element array so its input is evaluated once rather than once per reference.
    return F.transform(
        F.transform(F.array(F.sort_array(indexed_ngrams)), find_duplicate_starts),
        count_covered_words,
    )[0]


def _find_boilerplate_lines(working_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `removed_lines` (indices) and `n_removed_words` per `row_key` with boilerplate. No text is shuffled."""
    hashed = working_df.select(
        "row_key", "host", "text", F.xxhash64("text").alias("content")
    )
    exploded = hashed.select(
        "row_key",
        "host",
        "content",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines = materialize(
        exploded.filter(F.col("line").rlike(WORD_PATTERN)).withColumns(
            {"n_words": word_count("line"), "line": F.xxhash64(normalise_line("line"))}
        )
    )
    host_sizes = materialize(
        lines.groupBy("host").agg(F.count_distinct("content").alias("host_docs"))
    )
    doc_frequencies = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("n_docs")
    )
    n_docs = F.col("n_docs")
    frequent_lines = doc_frequencies.filter(
        n_docs >= min(rules.min_line_docs, rules.max_line_docs + 1)
    )
    is_boilerplate = (n_docs > rules.max_line_docs) | (
        n_docs > rules.max_line_share * F.col("host_docs")
    )
    join_keys = ["host", "line"]
    boilerplate = materialize(
        lookup(frequent_lines, host_sizes, "host", "inner")
        .filter(is_boilerplate)
        .select(*join_keys)
    )

    removed_lines = lookup(
        lines, boilerplate, join_keys, "semi", hot=hot_keys(lines, join_keys)
    )
    per_document = removed_lines.groupBy("row_key").agg(
        F.collect_set(F.struct("number", "n_words")).alias("lines")
    )
    n_words = F.aggregate(
        "lines.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return per_document.select(
        "row_key",
        F.col("lines.number").alias("removed_lines"),
        n_words.alias("n_removed_words"),
    )


def _remove_lines(text_col: str, indices_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), indices_col
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.transform(F.array(F.split(text_col, "\n")), join_remaining_lines)[0]
