"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's vector is the sum of its character n-gram embeddings and its whole-word embedding, so a misspelling
unseen in training still shares most of its features. A text's vector is the mean of its word vectors, and a
linear layer with softmax produces the score. The embeddings and the output layer are trained jointly.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import column
from siteatlas.llm.batches import (
    GOLDEN_GAMMA,
    chunk_slices,
    factorize,
    split_normalised_words,
    lengths_to_offsets,
    parent_indices,
    make_text_udf,
    concat_ranges,
)
from siteatlas.llm.documents import to_result_df, to_working_df
from siteatlas.llm.training import Adam, collect_sample, softmax, stratified_sample

NGRAM_CHARS = range(3, 7)
BUCKET_BITS = 22
EMBEDDING_SIZE = 8
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5
# G-test critical value at p = 0.01. Subwords below it keep a zero embedding.
MIN_G_STATISTIC = 6.63
# Smooth each text's mean with this many neutral words so that a single word can't dominate a very short text.
PRIOR_WORDS = 20
# Toxic words are sparse even in toxic texts, so means are scaled to a rate per this many words to be near 1.
PER_WORDS = 100


class SubwordCounts(NamedTuple):
    """Sparse (`text`, `subword`, `count`) entries, plus the word count of each text."""

    text: np.ndarray
    subword: np.ndarray
    count: np.ndarray
    n_words: np.ndarray

    def shares(self) -> np.ndarray:
        """Return each entry's weight in the mean embedding of its text."""
        return self.count * PER_WORDS / (self.n_words[self.text] + PRIOR_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `embeddings` has one row per hash bucket in `buckets`; other subwords embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = count_subwords(texts, self.buckets)
        hidden = _sparse_matmul(
            self.embeddings,
            features.subword,
            features.shares(),
            features.text,
            len(texts),
        )
        return softmax(hidden @ self.output + self.output_bias)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_docs: int = 10_000,
    max_bytes: int = 20 << 20,
    n_steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a text-only classifier to predict the 0/1 `label_col` of `labels`, which is keyed by `doc_id`.

    Training uses at most `max_docs` full texts and `max_bytes` in total, with an equal quota per class. Null and
    non-binary labels are ignored, and a document with both labels counts as toxic. If either class has no
    examples, every text scores 0.5.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), column(label_col).cast("int").alias("label")
    )
    deduped_labels = (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Sample the labels first so that at most `max_docs` rows are broadcast and the join doesn't shuffle the documents.
    sampled_labels = (
        stratified_sample(deduped_labels, "doc_id", max_docs, seed)
        .orderBy("draw", "doc_id")
        .limit(max_docs)
    )
    sample = collect_sample(
        to_working_df(docs).join(F.broadcast(sampled_labels), "doc_id"),
        max_docs,
        max_bytes,
    )
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_steps, seed
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`: 1 if `score` >= `threshold`, else 0.

    A null or empty text gets the same score as a text with no known subwords.
    """
    score_udf = make_text_udf(lambda texts: pa.array(model.scores(texts)), "double")
    scored_df = to_working_df(docs).withColumn("score", score_udf("text"))
    return to_result_df(
        scored_df, docs, "score", predicted=(F.col("score") >= threshold).cast("int")
    )


def fit_toxicity_model(
    texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int
) -> ToxicityModel:
    """Fit the model by minimising class-balanced cross-entropy with full-batch updates.

    Subwords far outnumber examples, so an unconstrained model would overfit. Each embedding is therefore a
    trainable vector scaled by its subword's G statistic, which measures association with toxic texts.
    """
    buckets, g_stats = _select_toxic_subwords(texts, labels)
    scale = g_stats[:, None] / g_stats.max(initial=1)
    raw_embeddings = np.zeros((len(buckets), EMBEDDING_SIZE))
    bias = np.zeros(2)
    output_weights = np.random.default_rng(seed).normal(0, 0.3, (EMBEDDING_SIZE, 2))
    if len(buckets):
        chunk_counts = [
            (chunk.start, count_subwords(texts[chunk], buckets))
            for chunk in chunk_slices(texts)
        ]
        features = SubwordCounts(
            *map(
                np.concatenate,
                zip(
                    *(
                        counts._replace(text=counts.text + offset)
                        for offset, counts in chunk_counts
                    )
                ),
            )
        )
        feature_weights = features.shares()
        sample_weights = 0.5 / np.bincount(labels)[labels, None]
        optimiser = Adam(raw_embeddings, output_weights, bias)
        for step in range(n_steps):
            # The model is linear, so embeddings can be projected before averaging, which is cheaper.
            logits = (
                _sparse_matmul(
                    raw_embeddings * scale @ output_weights,
                    features.subword,
                    feature_weights,
                    features.text,
                    len(texts),
                )
                + bias
            )
            d_logits = (softmax(logits) - np.eye(2)[labels]) * sample_weights
            d_projected = (
                _sparse_matmul(
                    d_logits,
                    features.text,
                    feature_weights,
                    features.subword,
                    len(buckets),
                )
                * scale
            )
            d_raw_embeddings = (
                d_projected @ output_weights.T + WEIGHT_DECAY * raw_embeddings
            )
            d_output_weights = (
                raw_embeddings.T @ d_projected + WEIGHT_DECAY * output_weights
            )
            optimiser.step(
                LEARNING_RATE * (1 - step / n_steps),
                d_raw_embeddings,
                d_output_weights,
                d_logits.sum(axis=0),
            )
    return ToxicityModel(buckets, raw_embeddings * scale, output_weights, bias)


def count_subwords(
    texts: pa.Array, known_buckets: np.ndarray | None = None
) -> SubwordCounts:
    """Count each text's subwords by hash bucket, or by index into `known_buckets` if given, dropping unknown ones."""
    words = split_normalised_words(texts)
    hashes = words.hashes()
    word_ids = factorize(hashes)
    unique_indices = np.empty(word_ids.max(initial=-1) + 1, np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    parent_word_ids, subword_ids = _hash_subwords(
        words.data,
        words.starts[unique_indices],
        words.ends[unique_indices],
        hashes[unique_indices],
    )
    if known_buckets is not None:
        subword_ids = (
            pc.index_in(subword_ids, pa.array(known_buckets)).fill_null(-1).to_numpy()
        )
        parent_word_ids = parent_word_ids[subword_ids >= 0]
        subword_ids = subword_ids[subword_ids >= 0]

    n_subwords = np.bincount(parent_word_ids, minlength=len(unique_indices))
    subword_occurrences = subword_ids[np.argsort(parent_word_ids, kind="stable")][
        concat_ranges(lengths_to_offsets(n_subwords)[word_ids], n_subwords[word_ids])
    ]
    text_indices = np.repeat(parent_indices(words.counts()), n_subwords[word_ids])
    pairs, counts = np.unique(
        text_indices << BUCKET_BITS | subword_occurrences, return_counts=True
    )
    return SubwordCounts(
        pairs >> BUCKET_BITS, pairs % (1 << BUCKET_BITS), counts, words.counts()
    )


def _hash_subwords(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each whole word and of each n-gram of the word wrapped in < and >."""
    padded_words = data[concat_ranges(starts - 1, ends - starts + 2)]
    offsets = lengths_to_offsets(ends - starts + 2)
    padded_words[offsets[:-1]], padded_words[offsets[1:] - 1] = ord("<"), ord(">")
    chars = np.frombuffer(
        padded_words.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids = np.cumsum(chars == ord("<")) - 1
    parent_word_ids = [np.arange(len(hashes))]
    subword_hashes = [hashes]
    ngram_hashes = chars * GOLDEN_GAMMA
    for length in range(2, NGRAM_CHARS.stop):
        ngram_hashes = (ngram_hashes[:-1] + chars[length - 1 :]) * GOLDEN_GAMMA
        if length in NGRAM_CHARS:
            valid_starts = np.flatnonzero(
                word_ids[: len(ngram_hashes)] == word_ids[length - 1 :]
            )
            parent_word_ids.append(word_ids[valid_starts])
            subword_hashes.append(ngram_hashes[valid_starts])
    return np.concatenate(parent_word_ids), (
        np.concatenate(subword_hashes) >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)


def _select_toxic_subwords(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are significantly overrepresented in toxic texts, with their G statistics."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for chunk in chunk_slices(texts):
        features = count_subwords(texts[chunk])
        np.add.at(
            doc_freqs.ravel(),
            labels[chunk][features.text] << BUCKET_BITS | features.subword,
            np.int32(1),
        )
    buckets = np.flatnonzero(doc_freqs[1] > 1)
    observed = doc_freqs[:, buckets]
    totals = doc_freqs.sum(axis=1, keepdims=True)
    expected = observed.sum(axis=0) * totals / max(totals.sum(), 1)
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    is_significant = (g_stats > MIN_G_STATISTIC) & (observed[1] > expected[1])
    return buckets[is_significant], g_stats[is_significant]


def _sparse_matmul(
    dense: np.ndarray,
    col_indices: np.ndarray,
    weights: np.ndarray,
    row_indices: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in COO format (`row_indices`, `col_indices`, `weights`) by `dense`."""
    return np.stack(
        [
            np.bincount(row_indices, weights * values[col_indices], n_rows)
            for values in dense.T
        ],
        axis=1,
    )
