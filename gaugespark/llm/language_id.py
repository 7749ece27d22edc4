"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents and vectorises a bounded sample of them. The weights
are fitted to that sample with FTRL-Proximal and an elastic-net penalty (McMahan et al., "Ad Click Prediction: a View
from the Trenches", KDD 2013). Probabilities are calibrated by temperature scaling on a held-out split of the sample
(Guo et al., "On Calibration of Modern Neural Networks", ICML 2017). Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from gaugespark.llm.batches import (
    apply_batch_udf,
    share,
    slices,
    limit_arrow_batch_size,
)
from gaugespark.llm.corpus import bounded_sample, sanitise_text, expand_struct

UNDETERMINED_LANGUAGE = "und"

# N-grams of one to three characters are hashed to 2 ** 18 features.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(0.02, 20, 121)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPARSE_VECTOR_TYPE = pa.struct(
    [("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: learning rate scale (``alpha``), smoothing (``beta``) and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 3
    batch_rows: int = 16


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per language and one column per active feature; ``columns`` maps feature ids to those
    columns. Features zeroed out by regularisation all map to the last column, which is all zeros.
    """

    languages: Sequence[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float


class _SparseVectors(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> _SparseVectors:
        sizes = np.diff(self.offsets)[rows]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], sizes
        )
        return _SparseVectors(offsets, self.features[indices], self.values[indices])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.add.reduceat(row[self.features] * self.values, self.offsets[:-1])
                for row in weights
            ],
            1,
        )


def fit_language_model(
    docs: DataFrame, max_rows: int = 8_000, ftrl: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. The weights and temperature are fitted to a sample of at
    most ``max_rows``, balanced across languages; ``doc_id`` is used only for sampling. If there are no rows, the model
    has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("doc_id", "lang", sanitise_text().alias("text"))
    idf = _inverse_document_frequencies(labelled)

    def vectorise(texts: pa.Array) -> pa.Array:
        offsets, *arrays = _tf_idf(texts, idf)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, array) for array in arrays],
            type=_SPARSE_VECTOR_TYPE,
        )

    sample = bounded_sample(labelled, max_rows, balance="lang").select(
        "lang",
        xxhash64("text").alias("order"),
        apply_batch_udf(vectorise, _SPARSE_VECTOR_TYPE, col("text")).alias("vector"),
    )
    table = sample.toArrow().sort_by([("lang", "ascending"), ("order", "ascending")])
    if not table.num_rows:
        return LanguageModel(
            [], idf, np.zeros(NUM_FEATURES, np.int32), np.zeros((0, 1), np.float32), 1.0
        )
    languages, first_rows, labels = np.unique(
        table["lang"].to_pylist(), return_index=True, return_inverse=True
    )
    features, values = table["vector"].combine_chunks().flatten()
    seen_features = np.unique(features.values.to_numpy())
    vectors = _SparseVectors(
        features.offsets.to_numpy(),
        _build_feature_index(seen_features)[features.values],
        values.values.to_numpy(),
    )

    is_held_out = (
        np.arange(len(labels)) - first_rows[labels] + 1
    ) % _CALIBRATION_STRIDE == 0
    weights = _fit_weights(
        vectors,
        labels,
        np.flatnonzero(~is_held_out),
        (len(languages), len(seen_features)),
        ftrl,
    )
    temperature = _fit_temperature(
        vectors.take(np.flatnonzero(is_held_out)).logits(weights), labels[is_held_out]
    )
    is_active = weights.any(axis=0)
    pruned_weights = np.pad(weights[:, is_active], ((0, 0), (0, 1)))
    return LanguageModel(
        languages.tolist(),
        idf,
        _build_feature_index(seen_features[is_active]),
        pruned_weights,
        temperature,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its calibrated probability.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the first language by name. All rows and columns are kept, except that existing ``lang_pred`` and
    ``score`` columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )
    broadcast_model = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        vectors = _tf_idf(texts, local_model.idf)
        logits = vectors._replace(
            features=local_model.columns[vectors.features]
        ).logits(local_model.weights)
        probabilities = _softmax(logits / local_model.temperature)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pc.if_else(
            has_letter,
            pa.array(local_model.languages).take(probabilities.argmax(axis=1)),
            UNDETERMINED_LANGUAGE,
        )
        return pa.StructArray.from_arrays(
            [predictions, pc.if_else(has_letter, probabilities.max(axis=1), 0.0)],
            type=_PREDICTION_TYPE,
        )

    return expand_struct(
        docs, apply_batch_udf(predict, _PREDICTION_TYPE, sanitise_text())
    )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the hashed n-grams in each lower-cased text of a batch slice, with one sort of (row, feature) keys."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(row_keys[:-1], [len(text) for text in padded])
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for end_offset in range(MAX_NGRAM_LENGTH):
        num_ngrams = len(code_points) - end_offset
        hashes = (
            (hashes ^ hashes >> 15)[:num_ngrams] + code_points[end_offset:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (rows[:num_ngrams] | hashes >> 32 - FEATURE_BITS)[
                rows[:num_ngrams] == rows[end_offset:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(unique_keys, row_keys).astype(np.int32)
    return _SparseVectors(
        offsets, (unique_keys % NUM_FEATURES).astype(np.int32), counts
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    offsets, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return _SparseVectors(
        offsets, features, values / np.repeat(norms, np.diff(offsets))
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task counts into a fixed-size vector whose extra last entry is its document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[NUM_FEATURES] += batch.num_rows
            for texts in slices(batch["text"]):
                np.add.at(doc_freqs, _count_ngrams(texts).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map every feature id to its index in ``features``, or to ``len(features)`` if it is absent."""
    columns = np.full(NUM_FEATURES, len(features), np.int32)
    columns[features] = np.arange(len(features))
    return columns


def _fit_weights(
    vectors: _SparseVectors,
    labels: np.ndarray,
    train_rows: np.ndarray,
    shape: tuple,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Fit weights with mini-batch FTRL-Proximal. Each batch updates only the weights of the features it contains."""
    linear_terms = np.zeros(shape, np.float32)
    squared_grads = np.zeros(shape, np.float32)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = np.sign(linear_terms[:, columns]) * np.maximum(
            np.abs(linear_terms[:, columns]) - ftrl.l1, 0
        )
        return -soft_thresholded / (
            (ftrl.beta + np.sqrt(squared_grads[:, columns])) / ftrl.alpha + ftrl.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for batch in np.array_split(
            rng.permutation(train_rows), -(-len(train_rows) // ftrl.batch_rows)
        ):
            offsets, features, values = vectors.take(batch)
            batch_features, column_indices = np.unique(features, return_inverse=True)
            dense = np.zeros((len(batch), len(batch_features)), np.float32)
            dense[
                np.repeat(np.arange(len(batch)), np.diff(offsets)), column_indices
            ] = values
            weights = compute_weights(batch_features)
            errors = _softmax(dense @ weights.T)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradient = errors.T @ dense
            prev_squared_grads = squared_grads[:, batch_features]
            squared_grads[:, batch_features] = prev_squared_grads + gradient**2
            linear_terms[:, batch_features] += (
                gradient
                - (
                    np.sqrt(prev_squared_grads + gradient**2)
                    - np.sqrt(prev_squared_grads)
                )
                / ftrl.alpha
                * weights
            )
    return compute_weights(slice(None))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy. Label smoothing prevents overconfidence on small samples."""
    num_rows, num_languages = logits.shape
    if not num_rows:
        return 1.0
    targets = (np.eye(num_languages)[labels] * num_rows + 1 / num_languages) / (
        num_rows + 1
    )
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda temperature: -(
                targets * np.log(_softmax(logits / temperature) + 1e-300)
            ).sum(),
        )
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
