"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into fixed-size windows of UTF-8 bytes. Each window passes through a byte
embedding, convolution filters of several widths, global max pooling and a softmax over languages. A text's
probabilities are averaged over all its windows, so mixed-language text gets a low score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import column
from siteatlas.llm.batches import (
    ALNUM_TABLE,
    byte_mask,
    lengths_to_offsets,
    parent_indices,
    make_text_udf,
    concat_ranges,
    get_bytes_and_offsets,
    wrap_texts,
)
from siteatlas.llm.documents import to_result_df, deterministic_uniform, to_working_df
from siteatlas.llm.training import Adam, collect_sample, softmax, stratified_sample

UNDETERMINED = "und"

WINDOW_BYTES = 64
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
BATCH_WINDOWS = 64
LEARNING_RATE = 0.02
# Fraction of training windows to truncate, so the model learns to classify texts of only one or two words.
SHORT_WINDOW_FRACTION = 0.4

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. `filters` has shape (offset, embedding, filter), zero-padded beyond each filter's width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Embed and convolve the windows, returning feature maps of shape (position, window, filter)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )[:, ::EMBEDDING_SIZE]
        stacked = patches.transpose(1, 0, 2).reshape(
            -1, _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )
        return (
            stacked @ self.filters.reshape(_MAX_FILTER_WIDTH * EMBEDDING_SIZE, -1)
        ).reshape(WINDOW_BYTES, len(windows), -1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over windows weighted by alphanumeric byte count."""
        data, offsets = _encode_texts(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = parent_indices(n_windows)
        starts = offsets[text_idx] + concat_ranges(0, n_windows) * WINDOW_BYTES
        windows = _extract_windows(data, starts, offsets[text_idx + 1] - starts)
        batches = (
            windows[start : start + BATCH_WINDOWS]
            for start in range(0, len(windows), BATCH_WINDOWS)
        )
        pooled = np.concatenate(
            [self.responses(batch).max(axis=0) for batch in batches], dtype=float
        )
        window_probs = softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )
        weights = (
            byte_mask(windows, ALNUM_TABLE)
            .reshape(windows.shape)
            .sum(axis=1, keepdims=True)
            + 1e-6
        )
        totals = np.add.reduceat(
            window_probs * weights, lengths_to_offsets(n_windows)[:-1]
        )
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    *,
    max_docs: int = 8_000,
    excerpt_chars: int = 512,
    n_steps: int = 1_500,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict `label_col` from the text alone, ignoring rows with a null label.

    Training uses a random excerpt of `excerpt_chars` from each of at most `max_docs` documents, with an equal quota
    per language. If no labelled text contains a letter, the model's `languages` is empty.
    """
    sampled_df = stratified_sample(
        to_working_df(docs, label=column(label_col).cast("string")),
        "row_key",
        max_docs,
        seed,
    )
    start = deterministic_uniform(seed + 1, "row_key") * F.greatest(
        F.length("text") - excerpt_chars, F.lit(0)
    )
    excerpts = sampled_df.withColumn(
        "text", F.substr("text", start.cast("int") + 1, F.lit(excerpt_chars))
    )
    sample = collect_sample(
        excerpts.filter(F.col("text").rlike(_LETTER_PATTERN)),
        max_docs,
        max_docs * excerpt_chars * 4,
    )
    return fit_language_model(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), n_steps, seed
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the whole text, and its probability as `score`.

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the model has no
    languages. Ties resolve to the first language in code point order.
    """
    working_df = to_working_df(docs)
    if not model.languages:
        return to_result_df(
            working_df, docs, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0)
        )

    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probabilities.max(axis=1))], ["language", "score"]
        )

    scored_df = working_df.withColumn(
        "best", make_text_udf(predict_language, "language string, score double")("text")
    )
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    return to_result_df(
        scored_df,
        docs,
        lang_pred=F.when(has_letter, F.col("best.language")).otherwise(UNDETERMINED),
        score=F.when(has_letter, F.col("best.score")).otherwise(0.0),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`."""
    scored_df = identify_languages(to_working_df(docs), model)
    return to_result_df(
        scored_df.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        ),
        docs,
    )


def fit_language_model(
    texts: pa.Array, labels: list[str], n_steps: int, seed: int
) -> LanguageModel:
    """Fit the model by minimising cross-entropy on random windows, with class-balanced sampling."""
    rng = np.random.default_rng(seed)
    languages, targets, class_counts = np.unique(
        np.array(labels, object), return_inverse=True, return_counts=True
    )
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH)[:, None]
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    )[:, None, :]
    n_filters = filter_mask.shape[2]

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    parameters = (
        init_weights(0.5, 256, EMBEDDING_SIZE),
        init_weights(0.2, _MAX_FILTER_WIDTH, EMBEDDING_SIZE, n_filters) * filter_mask,
        init_weights(0, n_filters),
        init_weights(0.1, n_filters, len(languages)),
        init_weights(0, len(languages)),
    )
    model = LanguageModel(languages.tolist(), *parameters)
    optimiser = Adam(*parameters)
    if len(languages) < 2:
        return model
    data, offsets = _encode_texts(texts)
    batches = rng.choice(
        len(texts),
        (n_steps, BATCH_WINDOWS),
        p=1 / class_counts[targets] / len(languages),
    )
    for step, text_idx in enumerate(batches):
        starts = rng.integers(
            offsets[text_idx],
            np.maximum(offsets[text_idx + 1] - WINDOW_BYTES, offsets[text_idx]) + 1,
        )
        lengths = np.where(
            rng.random(len(text_idx)) < SHORT_WINDOW_FRACTION,
            rng.integers(6, 32, len(text_idx)),
            len(data),
        )
        windows = _extract_windows(
            data, starts, np.minimum(lengths, offsets[text_idx + 1] - starts)
        )
        d_embedding, d_filters, *d_others = compute_gradients(
            model, windows, targets[text_idx]
        )
        optimiser.step(
            LEARNING_RATE * (1 - step / n_steps),
            d_embedding,
            d_filters * filter_mask,
            *d_others,
        )
    return model


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradient of the mean cross-entropy loss with respect to each model parameter, in field order."""
    feature_maps = model.responses(windows)
    hidden = np.maximum(feature_maps.max(axis=0) + model.filter_bias, 0)
    n_windows, n_filters = hidden.shape
    d_logits = softmax(hidden @ model.output + model.output_bias) / n_windows
    d_logits[np.arange(n_windows), targets] -= 1 / n_windows
    d_hidden = (d_logits @ model.output.T) * (hidden > 0)

    # Max pooling only backpropagates to the bytes at each filter's argmax. Sum gradients by (offset, byte, filter).
    offset = np.arange(_MAX_FILTER_WIDTH)[:, None, None]
    argmax_bytes = windows[
        np.arange(n_windows)[:, None], feature_maps.argmax(axis=0) + offset
    ]
    flat_idx = (offset * 256 + argmax_bytes) * n_filters + np.arange(n_filters)
    byte_grads = np.bincount(
        flat_idx.ravel(),
        np.tile(d_hidden.ravel(), _MAX_FILTER_WIDTH),
        _MAX_FILTER_WIDTH * 256 * n_filters,
    )
    byte_grads = byte_grads.astype(model.filters.dtype).reshape(
        _MAX_FILTER_WIDTH, 256, n_filters
    )
    d_embedding = (byte_grads @ model.filters.transpose(0, 2, 1)).sum(axis=0)
    return (
        d_embedding,
        model.embedding.T @ byte_grads,
        d_hidden.sum(axis=0),
        hidden.T @ d_logits,
        d_logits.sum(axis=0),
    )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return get_bytes_and_offsets(wrap_texts(pc.utf8_lower(texts), " ", " "))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size convolution input window at each start offset, zero-padded beyond `lengths`."""
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return windows * (np.arange(width) < lengths[:, None])
