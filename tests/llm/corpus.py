"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteatlas.storage.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Edge cases for tokenization, encoding and offset handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break em　wide\x85next\x1fsign\x00nul",
    "😀 𝔘nicode é İstanbul ΟΔΟΣ ß 日本語の文章、句読点。",
    "12345 67890 !!! ???",
    "  leading and trailing  \n\n\n",
    "x" * 5_000,
    "again " * 300,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generates synthetic text from random syllables."""

    def __init__(self, seed: int = 0, syllables: str = "ka lo mi nu pe ra so tu vi zé"):
        self.random = random.Random(seed)
        self.syllables = syllables.split()

    def words(self, n_words: int) -> list[str]:
        return [
            "".join(self.random.choices(self.syllables, k=self.random.randint(1, 4)))
            for _ in range(n_words)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with `n_edits` random word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            n_deleted, n_inserted = self.random.choice([(1, 1), (0, 1), (1, 0)])
            words[pos : pos + n_deleted] = self.words(n_inserted)
        return " ".join(words)


def create_stored_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows and materialize it in at most three files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return materialize(spark.createDataFrame(arrow_table).coalesce(3))
