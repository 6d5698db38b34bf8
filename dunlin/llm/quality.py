"""Document quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dunlin.llm.texts import to_utf8_bytes, make_text_udf
from dunlin.operators.arrays import from_matrix, to_matrix

STATISTICS = (
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "mean_word_length",
    "short_words",
    "stuttered_words",
    "repeated_pairs",
)
THRESHOLD = 0.3

# Statistics of short texts are noisy, so they are smoothed with these pseudo-counts of typical prose.
_PRIOR_CHARACTERS = 60
_PRIOR_WORDS = 10
# Approximate rates in typical prose: per character class, then for short words, repeated words and repeated bigrams.
_PRIOR_CHARACTER_RATES = np.array([0.02, 0.0, 0.025, 0.0])
_PRIOR_WORD_RATES = np.array([0.35, 0.0, 0.0])
_PRIOR_WORD_LENGTH = 5.5
# Prevents a feature that is nearly constant in the training data from dominating the others.
_MIN_VARIANCE = 0.01

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "".join(set(string.punctuation) - set(".,")),
)
_OTHER, _SPACE, _CONTINUATION = range(
    len(_CHARACTER_CLASSES), len(_CHARACTER_CLASSES) + 3
)


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian and its log prior. ``whitening`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted class densities for low-quality (``poor``) and high-quality (``good``) documents."""

    poor: ClassDensity
    good: ClassDensity

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each feature row, or 0 if its text has no words."""
        log_odds = self.good.log_joint(features) - self.poor.log_joint(features)
        return np.where(features.any(axis=1), np.exp(-np.logaddexp(0, -log_odds)), 0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null, empty and blank texts score 0."""
        return make_text_udf(
            lambda texts: self.probabilities(compute_text_statistics(texts)), "double"
        )(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.02, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``. Only aggregates are collected.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal matrix of
    overall variances by ``shrinkage``. Null ids and labels are ignored and labels are deduplicated; a document with
    both labels counts in both classes. If either class is missing, the model scores every non-blank text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    features_udf = make_text_udf(
        lambda texts: from_matrix(compute_text_statistics(texts)), "array<double>"
    )
    # Computing features for every text is cheaper than shuffling the texts to join them with the labels.
    training_df = docs.select("doc_id", features_udf("text").alias("statistics")).join(
        valid_labels, "doc_id"
    )
    moments_df = (
        training_df.mapInArrow(_compute_partial_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, total in moments_df.collect():
        moments.flat[flat_index] = total
    return _build_model_from_moments(moments, pooling, shrinkage)


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores at least ``threshold``, without modifying them."""
    return docs.filter(model.score("text") >= threshold)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: the log of the mean word length and the square root of each rate.

    The features are vocabulary-independent and normalised by text length. A text without words yields all zeros.
    """
    byte_classes = _build_byte_class_table()
    features = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(features, to_utf8_bytes(texts)):
        if words := text.lower().split():
            counts = np.bincount(
                np.frombuffer(text.translate(byte_classes), np.uint8),
                minlength=_CONTINUATION + 1,
            )
            n_non_space = counts[:_SPACE].sum()
            row[:4] = np.sqrt(
                (counts[:_OTHER] + _PRIOR_CHARACTERS * _PRIOR_CHARACTER_RATES)
                / (n_non_space + _PRIOR_CHARACTERS)
            )
            row[4] = np.log(
                (n_non_space + _PRIOR_WORDS * _PRIOR_WORD_LENGTH)
                / (len(words) + _PRIOR_WORDS)
            )
            row[5:] = np.sqrt(
                (_word_counts(words) + _PRIOR_WORDS * _PRIOR_WORD_RATES)
                / (len(words) + _PRIOR_WORDS)
            )
    return features


def _word_counts(words: list[bytes]) -> np.ndarray:
    """Count short words (at most three bytes), consecutive duplicate words and repeated bigrams."""
    word_to_id = {word: i for i, word in enumerate(words)}
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int64, len(words))
    bigrams = np.sort(word_ids[:-1] * len(words) + word_ids[1:])
    is_short = np.fromiter(map(len, words), np.int64, len(words)) <= 3
    return np.array(
        [
            is_short.sum(),
            (word_ids[1:] == word_ids[:-1]).sum(),
            (bigrams[1:] == bigrams[:-1]).sum(),
        ]
    )


def _build_byte_class_table() -> bytes:
    table = bytearray([_OTHER] * 0x80 + [_CONTINUATION] * 0x40 + [_OTHER] * 0x40)
    for class_id, chars in (
        *enumerate(_CHARACTER_CLASSES),
        (_SPACE, string.whitespace),
    ):
        for byte in chars.encode():
            table[byte] = class_id
    return bytes(table)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate per-class counts, sums and second moments as the Gram matrix of the features plus a ones column."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        design_matrix = np.insert(to_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _build_model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    if not counts.all():
        default_density = ClassDensity(
            np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), 0.0
        )
        return QualityModel(default_density, default_density)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    diagonal_cov = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
    )
    densities = []
    for count, mean, covariance in zip(counts, means, covariances):
        regularised_cov = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        densities.append(
            ClassDensity(
                mean,
                np.linalg.inv(np.linalg.cholesky(regularised_cov)),
                np.log(count / counts.sum()),
            )
        )
    return QualityModel(*densities)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
