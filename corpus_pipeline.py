"""Pipeline that converts raw documents into token files for training.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains `documents.parquet` and `benchmark.parquet`, and the environment variable TOKENIZER_DIR points to
the vocabulary directory. Each stage reads a materialized table, so losing an executor recomputes at most part of
one stage.

Every stage processes texts without truncation and returns an empty result for empty input. All stages except the
last leave the rows they return unmodified, passing through any extra columns regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from siteatlas import get_session
from siteatlas.llm.decontamination import drop_contaminated
from siteatlas.llm.documents import materialize_with_cleanup
from siteatlas.llm.language import filter_by_language_score, train_language_model
from siteatlas.llm.mixing import mix_sources
from siteatlas.llm.near_duplicates import drop_near_duplicates
from siteatlas.llm.queries import SOURCE_WEIGHTS, export_tokens, read_corpus_table
from siteatlas.storage.scratch import scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    Drops null texts and texts without letters, or all rows if no text is labelled. Duplicate rows are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates.

    Identical rows are reduced to one, and all null and blank texts count as a single cluster. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null texts, empty texts and duplicate rows are preserved."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of the word count.

    Null sources are grouped as one source, null texts count as zero words, and duplicate rows are sampled equally
    often.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def token_output(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each row's position in them.

    Duplicate rows are all written, null ids sort first, and a null text is encoded as just the end-of-text token.
    """
    return export_tokens(docs, output)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing token files to `output` (default: the shared folder)."""
    docs = read_corpus_table(spark, data_dir)
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize_with_cleanup(stage(spark, docs, data_dir))
    return write_stage(spark, docs, data_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args, spark = parser.parse_args(), get_session()
    with scratch_scope(spark):
        token_index = run(spark, args.data_dir, args.output)
        token_index.selectExpr("count(*) AS n_docs", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
