"""Tests that multi-shuffle operators return the same results when shuffle output is repeatedly lost."""

import pytest

from siteatlas.llm import queries
from tests.comparing import assert_same_rows
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["token_files", "repeated_passages", "source_mix", "duplicate_classes"]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, name):
    query = getattr(queries, name)
    expected_rows = query(spark, sample_dir).collect()
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, sample_dir), expected_rows)
