"""Toxicity scoring based on compression distance.

The model uses two Zstandard dictionaries, one trained on non-toxic text and one on toxic text. Each window of a
document is compressed with both, and is flagged if the toxic dictionary saves at least a calibrated number of bytes.
Logistic regression converts the flagged window count into a probability. Scoring requires no shuffle.

A toxic document is mostly ordinary prose, so two design choices keep that prose from masking the signal:

- Words are replaced with eight-byte hashes before compression, so matches are always whole words, never substrings.
- The dictionaries differ only where the training texts differ significantly. Zstandard's built-in trainer selects
  segments for each class independently, and the resulting noise outweighs a few toxic words.

Each inflected form of a toxic word may be too rare to learn. An out-of-vocabulary word is therefore replaced with its
stem, if that stem is discriminative for the toxic texts that contain no discriminative whole word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_digest

from gaugespark.llm.batches import apply_row_udf, apply_batch_udf
from gaugespark.llm.corpus import bounded_sample, sanitise_text
from gaugespark.llm.shingles import (
    combine_hashes,
    compute_minhash_signature,
    make_permutation_multipliers,
    hash_shingles,
)
from gaugespark.scaling.joins import join_lookup
from gaugespark.scaling.lineage import materialize_as_table

# Word separators: any non-alphanumeric ASCII character, plus these Unicode punctuation and emoji blocks.
_ASCII_SEPARATOR_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
)
_UNICODE_SEPARATOR_PATTERN = re.compile(
    "[\u00a0-\u00bf\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
)
_WORD_HASH_BYTES = 8

# Minimum and maximum length, in bytes, of a word prefix that can be used as a stem.
_SHORTEST_STEM, _LONGEST_STEM = 4, 8

# Candidate thresholds for flagging a window, in bytes saved. Calibration selects one.
_THRESHOLDS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 28])

# A word is discriminative for a class if it is this many times more likely there, and significant enough that even
# one false discovery is unlikely.
_LIKELIER, _FALSE_DISCOVERY = 4, 0.2
_MIN_DOC_FREQUENCY = 3

_MINHASH_BANDS = 12
_RIDGE_PENALTY = 0.3
_CALIBRATION_INTERVAL = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """The vocabularies of both dictionaries, the toxic dictionary's extra stems, and the window size in words."""

    ordinary: Sequence[bytes]
    toxic: Sequence[bytes]
    stems: Sequence[bytes]
    window_words: int

    def count_windows(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the number of windows reaching each threshold, then the total window count."""
        compress_ordinary, compress_toxic = (
            _make_compressor(_hash_words(terms)).compress
            for terms in (self.ordinary, [*self.stems, *self.toxic])
        )
        stem_words = _make_stemmer(set(self.stems), {*self.ordinary, *self.toxic})
        window_bytes = self.window_words * _WORD_HASH_BYTES
        counts = np.empty((len(texts), len(_THRESHOLDS) + 1))
        for row, text in zip(counts, texts.to_pylist()):
            hashes = _hash_words(stem_words(_tokenize(text)))
            # Pad with zeros: Zstandard stores barely compressible input raw, which would hide any saving.
            windows = (
                bytes(32) + hashes[start : start + window_bytes] + bytes(16)
                for start in range(0, len(hashes), window_bytes)
            )
            savings = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            row[:-1], row[-1] = (savings[:, None] >= _THRESHOLDS).sum(axis=0), len(
                savings
            )
        return counts


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the threshold in bytes saved for flagging a window, and the logistic regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    def score(self, text: str = "text") -> Column:
        """Return the document-level toxicity probability for the given text column."""
        threshold_index = _THRESHOLDS.tolist().index(self.threshold)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _build_features(
                        self.dictionaries.count_windows(texts), threshold_index
                    )
                    @ self.weights
                )
            )

        return apply_batch_udf(score_batch, pa.float64(), sanitise_text(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    dictionary_words: int = 2_000,
    window_words: int = 24,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Near-duplicates are removed,
    as their rare words would otherwise look discriminative. Each dictionary holds up to ``dictionary_words`` common
    words, and the same limit applies to discriminative words and to stems. With too little training data, the model
    predicts the toxic base rate for every text, or about 0 if there are no labels.

    The threshold and regression weights are calibrated on a 25% holdout set, using dictionaries trained on the
    remaining rows. The final dictionaries are trained on the full sample.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = bounded_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_rows
    )
    labelled = join_lookup(
        docs.select("doc_id", sanitise_text().alias("text")), sampled_labels, ["doc_id"]
    )
    sample = _drop_near_duplicates(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    dictionaries = _train_dictionaries(sample, dictionary_words, window_words)

    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_INTERVAL)) == 0
    calibration_dicts = _train_dictionaries(
        sample.filter(~is_holdout), dictionary_words, window_words
    )
    window_counts = apply_batch_udf(
        lambda texts: pa.array(list(calibration_dicts.count_windows(texts))),
        pa.list_(pa.float64()),
        col("text"),
    )
    holdout_rows = sorted(
        sample.filter(is_holdout)
        .select("toxic", window_counts.alias("counts"))
        .collect()
    )
    if len({row.toxic for row in holdout_rows}) < 2:
        class_counts = _count_by_class(sample)
        prior_log_odds = (
            math.log((class_counts[1] + 0.5) / (class_counts[0] + 0.5))
            if any(class_counts.values())
            else -10.0
        )
        return ToxicityModel(
            dictionaries, int(_THRESHOLDS[0]), (prior_log_odds, 0.0, 0.0, 0.0)
        )
    targets, counts = (np.array(values) for values in zip(*holdout_rows))
    fits = [
        _fit_logistic(_build_features(counts, index), targets)
        for index in range(len(_THRESHOLDS))
    ]
    best_index = min(range(len(fits)), key=lambda index: fits[index][0])
    return ToxicityModel(
        dictionaries, int(_THRESHOLDS[best_index]), tuple(fits[best_index][1].tolist())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Null and empty texts score the same as any text with no flagged windows. Long texts are supported and only take
    longer to score. All rows are preserved, including duplicates and rows without an id. Existing columns with those
    two names are overwritten, and all others are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the schema unchanged."""
    return docs.filter(model.score() < 0.5)


def _tokenize(text: str) -> list[bytes]:
    normalized = text if text.isascii() else _UNICODE_SEPARATOR_PATTERN.sub(" ", text)
    return normalized.lower().encode().translate(_ASCII_SEPARATOR_TABLE).split()


def _candidate_stems(word: bytes) -> list[bytes]:
    """Return the proper prefixes of a word, each with a trailing hyphen to distinguish it from a whole word."""
    return [
        word[:length] + b"-"
        for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM + 1))
    ]


def _make_stemmer(
    stems: set[bytes], vocabulary: set[bytes]
) -> Callable[[list[bytes]], Iterable[bytes]]:
    """Return a function that replaces each word not in ``vocabulary`` with its match in ``stems``, if any."""
    prefixes = {stem[:_SHORTEST_STEM] for stem in stems}

    def stem_words(words: list[bytes]) -> Iterable[bytes]:
        candidates = (
            word
            for word in set(words) - vocabulary
            if word[:_SHORTEST_STEM] in prefixes
        )
        stem_by_word = {
            word: stem
            for word in candidates
            for stem in _candidate_stems(word)
            if stem in stems
        }
        return map(stem_by_word.get, words, words) if stem_by_word else words

    return stem_words if stems else iter


def _hash_words(words: Iterable[bytes]) -> bytes:
    return b"".join(map(xxh3_64_digest, words))


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that checks every offset for roughly hash-length matches. Faster strategies skip offsets."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=14,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        b"\xff" * 8 + content + b"\xff" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep only the documents that have the lowest id in all of their MinHash LSH buckets."""
    multipliers = make_permutation_multipliers(2 * _MINHASH_BANDS)

    def hash_bands(text: str) -> np.ndarray:
        shingles = hash_shingles(f"{text} .".encode(), 5)
        return combine_hashes(
            compute_minhash_signature(shingles, multipliers).reshape(2, -1)
        ).view(np.int64)

    banded = materialize_as_table(
        sample.withColumn(
            "bands", apply_row_udf(hash_bands, pa.list_(pa.int64()), col("text"))
        )
    )
    bucket_min_ids = (
        banded.select("doc_id", posexplode("bands"))
        .groupBy("pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(col("count") == _MINHASH_BANDS)
    )
    return join_lookup(banded.drop("bands"), canonical_ids, ["doc_id"], "left_semi")


def _train_dictionaries(
    sample: DataFrame, max_terms: int, window_words: int
) -> CompressionDictionaries:
    """Build each class's dictionary from its discriminative words, followed by the words common to both classes.

    Stems are learned from the documents that contain no discriminative toxic word.
    """

    def top_terms(term_stats: DataFrame, condition: str, rank_col: str) -> list[bytes]:
        ranked = term_stats.filter(condition).orderBy(
            desc(rank_col), F.length("term").desc(), "term"
        )
        return [bytes(row.term) for row in ranked.take(max_terms)]

    word_stats = _score_terms_by_g_test(
        sample, _count_by_class(sample), lambda text: set(_tokenize(text))
    )
    common = top_terms(word_stats, "typical_of IS NULL", "holders")
    # Put the common words last so that their match offsets are the same in both dictionaries.
    ordinary, toxic = (
        (common + top_terms(word_stats, f"typical_of = {label}", "evidence"))[::-1]
        for label in (0, 1)
    )

    vocabulary = {*ordinary, *toxic}
    toxic_words = set(toxic) - set(common)
    has_no_toxic_word = apply_row_udf(
        lambda text: toxic_words.isdisjoint(_tokenize(text)), pa.bool_(), col("text")
    )
    unmatched_docs = materialize_as_table(sample.filter(has_no_toxic_word))
    class_counts = _count_by_class(unmatched_docs)
    if class_counts[1] < _MIN_DOC_FREQUENCY:
        return CompressionDictionaries(ordinary, toxic, [], window_words)
    stem_stats = _score_terms_by_g_test(
        unmatched_docs,
        class_counts,
        lambda text: set().union(
            *map(_candidate_stems, set(_tokenize(text)) - vocabulary)
        ),
    )
    return CompressionDictionaries(
        ordinary,
        toxic,
        _drop_overlapping_stems(top_terms(stem_stats, "typical_of = 1", "evidence")),
        window_words,
    )


def _count_by_class(sample: DataFrame) -> dict[int, int]:
    return {0: 0, 1: 0, **dict(sample.groupBy("toxic").count().collect())}


def _score_terms_by_g_test(
    sample: DataFrame,
    class_counts: dict[int, int],
    extract_terms: Callable[[str], set[bytes]],
) -> DataFrame:
    """Run a G-test on each ``term`` that meets the minimum document frequency.

    Returns its document frequency (``holders``), its log-likelihood ratio (``evidence``) and the label it is
    discriminative for, if any (``typical_of``).
    """
    terms = apply_row_udf(
        lambda text: list(extract_terms(text)), pa.list_(pa.binary()), col("text")
    )
    occurrences = sample.select("toxic", terms.alias("terms")).select(
        "toxic", explode("terms").alias("term")
    )
    counts = occurrences.groupBy("term").agg(
        F.sum(1 - col("toxic")).alias("in_0"), F.sum("toxic").alias("in_1")
    )
    counts = materialize_as_table(counts.filter(f"in_0 + in_1 >= {_MIN_DOC_FREQUENCY}"))

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        return sum(
            zeroifnull(count * log(count / max(num_docs, 1)))
            for count in (doc_freq, num_docs - doc_freq)
        )

    doc_freqs = {label: col(f"in_{label}") for label in class_counts}
    per_class_log_likelihood = sum(
        log_likelihood(doc_freqs[label], class_counts[label]) for label in class_counts
    )
    log_likelihood_ratio = per_class_log_likelihood - log_likelihood(
        doc_freqs[0] + doc_freqs[1], class_counts[0] + class_counts[1]
    )
    is_significant = log_likelihood_ratio >= math.log(
        max(counts.count(), 1) / _FALSE_DISCOVERY
    )
    is_discriminative = {
        label: is_significant
        & (
            doc_freqs[label] * class_counts[1 - label]
            >= _LIKELIER * doc_freqs[1 - label] * class_counts[label]
        )
        for label in class_counts
    }
    return counts.select(
        "term",
        (doc_freqs[0] + doc_freqs[1]).alias("holders"),
        log_likelihood_ratio.alias("evidence"),
        when(is_discriminative[0], 0).when(is_discriminative[1], 1).alias("typical_of"),
    )


def _drop_overlapping_stems(stems: Sequence[bytes]) -> list[bytes]:
    """Where one stem is a prefix of another, keep only the one listed first."""
    selected: list[bytes] = []
    for stem in stems:
        if not any(
            stem.startswith(other[:-1]) or other.startswith(stem[:-1])
            for other in selected
        ):
            selected.append(stem)
    return selected


def _build_features(counts: np.ndarray, threshold_index: int) -> np.ndarray:
    """Build the feature matrix: an intercept, then the presence, log count and square-root rate of flagged windows."""
    num_flagged = counts[:, threshold_index]
    num_windows = np.maximum(counts[:, -1], 1)
    return np.column_stack(
        [
            np.ones(len(counts)),
            num_flagged > 0,
            np.log1p(num_flagged),
            np.sqrt(num_flagged / num_windows),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with damped Newton steps and return the penalised loss and the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * weights
        )
    logits = features @ weights
    return (
        float(
            (np.logaddexp(0, logits) - labels * logits).sum()
            + _RIDGE_PENALTY / 2 * weights @ weights
        ),
        weights,
    )
