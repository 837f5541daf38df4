"""Shared training utilities for the classifiers: size-limited sampling and numerical optimisation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.errors import InputError
from siteatlas.functions.constants import map_values
from siteatlas.llm.documents import deterministic_uniform

MAX_LABELS = 1_000


def fold_id(n_folds: int) -> Column:
    """Assign a document to a fold based only on its id: the CRC-32 of `doc_id` as a string, modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def stratified_sample(
    examples: DataFrame, key_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample about `max_rows` rows, with an equal quota for each non-null `label`.

    Adds a pseudorandom `draw` column, derived deterministically from `key_col` and `seed`.
    """
    labelled_df = examples.filter(F.isnotnull("label"))
    label_counts = dict(labelled_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise InputError(f"There are more than {MAX_LABELS} different labels")
    downsample_factors = {
        label: count * len(label_counts) / max_rows
        for label, count in label_counts.items()
    }
    draw = deterministic_uniform(seed, key_col) * (
        map_values(F.col("label"), downsample_factors) if label_counts else F.lit(1.0)
    )
    return labelled_df.withColumn("draw", draw).filter("draw <= 1")


def collect_sample(sampled_df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect the distinct (`text`, `label`) pairs with the lowest `draw`, up to `max_rows` and `max_bytes` of text.

    The sample and its order are deterministic regardless of partitioning. Empty texts and texts larger than a
    tenth of `max_bytes` are excluded.
    """
    sort_cols = ("draw", "label", "text")
    n_bytes = F.octet_length("text")
    deduped_df = (
        sampled_df.filter(n_bytes.between(1, max_bytes / 10))
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    cumulative_df = (
        deduped_df.orderBy(*sort_cols)
        .limit(max_rows)
        .withColumn("so_far", F.sum(n_bytes).over(Window.orderBy(*sort_cols)))
    )
    return (
        cumulative_df.filter(F.col("so_far") <= max_bytes)
        .toArrow()
        .sort_by("so_far")
        .select(["text", "label"])
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._n_steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one gradient update to each parameter."""
        self._n_steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
