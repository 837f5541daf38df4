"""Decode bytes in any charset supported by the JVM."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.session import scoped_settings

UTF8 = "UTF-8"
REPLACEMENT_CHARACTER = "\ufffd"

# Without this setting, Spark accepts only Unicode, ASCII and Latin-1.
ALLOW_ALL_CHARSETS = "spark.sql.legacy.javaCharsets"
# Without this setting, `decode` fails the whole job on a single invalid byte.
REPLACE_INVALID_BYTES = "spark.sql.legacy.codingErrorAction"

# On the JVM, "cp932" is an IBM code page that silently corrupts characters such as U+9AD9, U+2460 and U+FF5E.
_JAVA_NAMES = {"cp932": "windows-31j", "utf-8": UTF8, "utf-8-sig": UTF8}


def java_charset(encoding: str) -> str:
    """Return the JVM charset name for a Python encoding name."""
    try:
        return _JAVA_NAMES.get(codecs.lookup(encoding).name, encoding)
    except LookupError:
        return encoding


def with_decoded_text(
    df: DataFrame, source_col: str, encoding: str, starts_file: Column
) -> DataFrame:
    """Add `text`: the bytes in `source` decoded, without a file's byte-order mark; null if they aren't valid."""
    charset = java_charset(encoding)
    if charset == UTF8:
        validated_text = F.try_validate_utf8(F.col(source_col).cast("string"))
        return df.withColumn(
            "text",
            F.when(
                starts_file, F.regexp_replace(validated_text, r"\A\ufeff", "")
            ).otherwise(validated_text),
        )
    # `decode` captures these settings at analysis time, so they can be restored before execution.
    with scoped_settings(
        df.sparkSession, {ALLOW_ALL_CHARSETS: "true", REPLACE_INVALID_BYTES: "true"}
    ):
        decoded_df = df.withColumn("text", F.decode(source_col, charset))
    return decoded_df.withColumn(
        "text", F.when(~F.col("text").contains(REPLACEMENT_CHARACTER), F.col("text"))
    )
