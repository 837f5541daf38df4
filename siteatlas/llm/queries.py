"""Queries that run each operator on a data directory with production settings. Each takes `(spark, data_dir)`.

The results are per-document summaries that are cheap to store and to compare between runs. Queries that can be
expressed in SQL are followed by the equivalent DuckDB statement.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.llm.decontamination import find_leaks
from siteatlas.llm.documents import (
    WORD_PATTERN,
    materialize_with_cleanup,
    normalise_whitespace,
)
from siteatlas.llm.language import identify_languages, train_language_model
from siteatlas.llm.mixing import plan_mix
from siteatlas.llm.near_duplicates import find_near_duplicates
from siteatlas.llm.quality import QUALITY_METRICS, SYMBOL_PATTERN, judge_quality
from siteatlas.llm.repeats import remove_repeats
from siteatlas.llm.secrets import find_secrets
from siteatlas.llm.token_counts import apply_edits, build_replacement_edits
from siteatlas.llm.token_files import read_tokens, write_tokens
from siteatlas.llm.tokenizing import vocabulary_path
from siteatlas.llm.toxicity import score_toxicity, train_toxicity_model
from siteatlas.llm.training import fold_id
from siteatlas.sources.tables import table_location
from siteatlas.storage.scratch import new_location

OUTPUT_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_VOCABULARY = "byte_bpe_50k.json"
# Words that are masked before a corpus is released: those with an @ inside, or with a number of four digits or more.
MASKED_WORD = r"(?<!\S)(?=\S*?(?:\S@\S|[0-9]{4}))\S++"
MASK = "[masked]"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(table_location(data_dir, name))


def export_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files (to shared scratch by default) and read back each document's offset, length and checksum."""
    output = output or new_location(docs.sparkSession, "tokens")
    write_tokens(docs, output, vocabulary_path(OUTPUT_VOCABULARY), END_OF_DOCUMENT_ID)
    checksum = F.arrow_udf(_ids_crc32, "long")("ids").alias("ids_crc32")
    return materialize_with_cleanup(
        read_tokens(docs.sparkSession, output).select(
            "doc_id", "start", "n_tokens", checksum
        )
    )


def _ids_crc32(ids: pa.Array) -> pa.Array:
    values = np.asarray(ids.values, "<i4")
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def _windows_sql(width: int) -> str:
    """Build the `windows` CTE: each `word`, its position (`place`) and any `width`-gram starting there (`run`)."""
    return f"""windows AS (
    SELECT *, if(count(*) OVER ahead = {width}, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents))
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING))"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the written token stream and the CRC-32 of its stored token ids."""
    return export_tokens(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier passages, and hash the remaining text."""
    digest = F.sha2(normalise_whitespace("kept_text"), 256).alias("kept_sha256")
    n_repeats = F.size("repeats").cast("long").alias("n_repeats")
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, n_repeats)


REPEATED_PASSAGES_SQL = f"""
WITH {_windows_sql(13)},
marked AS (SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_doc ROWS 12 PRECEDING) AS removed,
        bool_or(is_repeat) OVER (in_doc ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM marked WINDOW in_doc AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_repeats
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and counts of removed boilerplate lines and words."""
    quality_df = judge_quality(read_corpus_table(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH {_windows_sql(8)},
marked AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS is_repeat FROM windows),
per_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0) AS word_chars,
        count(*) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated FROM marked
    ) USING (doc_id) GROUP BY doc_id),
lines AS (
    SELECT *, len(regexp_extract_all(line, '{WORD_PATTERN}')) AS n_words,
        trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\pL\pM0]+', ' ', 'g')) AS form
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '{WORD_PATTERN}')),
per_line AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(n_words) FILTER (removed), 0) AS n_removed_words
    FROM documents LEFT JOIN (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, form) AS n_docs,
            n_docs > 20 OR n_docs >= 4 AND n_docs > 0.05 * count(DISTINCT content) OVER (PARTITION BY source) AS removed
        FROM lines
    ) USING (doc_id) GROUP BY doc_id)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(coalesce(text, ''), '{SYMBOL_PATTERN}')) AS n_symbols, n_dup_lines,
    n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.3 * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM documents JOIN per_word USING (doc_id) JOIN per_line USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with the sorted sources weighted 1, 2, 3, 1 and so on."""
    plan = plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, count and ids of leaked items, and maximum score and overlaps."""
    with_leaks = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    return with_leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_leaks"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "leaked_items"
        ),
        *(
            F.coalesce(F.array_max(F.col("leaks")[name]), F.lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, identified by its lowest `doc_id`."""
    clustered = find_near_duplicates(read_corpus_table(spark, data_dir))
    return clustered.select("doc_id", "class_id", "class_size", "is_duplicate")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of the pattern-matched spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after masking email addresses and long numbers."""
    edits = build_replacement_edits("text", MASKED_WORD, MASK)
    masked = apply_edits(
        read_corpus_table(spark, data_dir), edits, vocabulary_path(COUNTING_VOCABULARY)
    )
    count_exprs = ("n_tokens_before AS n_tokens", "n_tokens AS n_tokens_masked")
    return masked.selectExpr("doc_id", *count_exprs, "n_edits", "n_reencoded_chars")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are `held_out` from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", fold_id(5) == 0)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of the documents are `held_out` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = fold_id(3) == 1
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
