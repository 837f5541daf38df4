"""Conversions to and from the operators' working DataFrame, and column expressions for text."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.functions.names import column
from siteatlas.operators.frames import require_columns
from siteatlas.session import scoped_settings
from siteatlas.storage.scratch import materialize

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


def to_working_df(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text`, `row_key` and `extra_cols`, keeping input columns under internal aliases.

    The aliases let operators add columns without name collisions. `row_key`, the join key for results, is a 96-bit
    hash of the id, text and extra columns. Unlike `doc_id`, it is never null and distinguishes rows that reuse an id.
    """
    require_columns(docs, ["doc_id", "text"], "The table of documents")
    working_cols = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))),
        **extra_cols,
    }
    return docs.select(
        *(
            column(name).alias(_input_alias(index))
            for index, name in enumerate(docs.columns)
        ),
        *(value.alias(name) for name, value in working_cols.items()),
        F.concat_ws(
            "-",
            F.hex(F.xxhash64(*working_cols.values())),
            F.hex(F.hash(*working_cols.values())),
        ).alias("row_key"),
    )


def to_result_df(
    working_df: DataFrame, docs: DataFrame, *names: str, **values: Column
) -> DataFrame:
    """Restore the `docs` columns aliased by `to_working_df`, then append the result columns `names` and `values`."""
    result_cols: Mapping[str, Column] = {
        **{name: F.col(name) for name in names},
        **values,
    }
    passthrough_cols = [
        (index, name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    ]
    return working_df.select(
        *(F.col(_input_alias(index)).alias(name) for index, name in passthrough_cols),
        *(value.alias(name) for name, value in result_cols.items()),
    )


def _input_alias(index: int) -> str:
    return f"_input_{index}"


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small Arrow batches and clean up shuffle files, which would otherwise accumulate on disk."""
    return scoped_settings(spark, _LOW_FOOTPRINT_CONF)


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame under `low_footprint_conf`."""
    with low_footprint_conf(df.sparkSession):
        return materialize(df)


def words(text: Column | str) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. The regex skips lone spaces, which avoids most replacements."""
    return F.trim(
        F.regexp_replace(
            text, rf"{SPACE_PATTERN}(?:(?<! )|{SPACE_PATTERN}){SPACE_PATTERN}*+", " "
        )
    )


def text_digest(text: Column | str) -> Column:
    """Return a text's SHA-256 digest truncated to 128 bits, for equality comparisons."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("long")


def regex_spans(text: Column | str, pattern: str) -> Column:
    """Return the leftmost matches as (`start`, `end`, `value`) structs. `pattern` must not match the empty string.

    Offsets are zero-based code point positions, and `end` is exclusive. They are computed as prefix sums of the match
    and gap lengths, since searching for each match would be quadratic in the text length.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    # Wrap the matches in a one-element array to evaluate them once, and skip the second regex scan if there are none.
    wrapped_matches = F.filter(
        F.array(F.regexp_extract_all(text, F.lit(pattern), 0)),
        lambda matches: F.size(matches) > 0,
    )
    return F.flatten(F.transform(wrapped_matches, build_spans))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by adding the array to itself at doubling strides (Hillis-Steele scan)."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(
        F.array(*(F.lit(2**bit) for bit in range(31))), values, scan_step
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52
