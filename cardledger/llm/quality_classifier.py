"""Classify documents as good or junk with regularized quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed document statistics. Its covariance is shrunk
towards the pooled covariance and towards the diagonal, as in Friedman, "Regularized Discriminant
Analysis" (1989). Spark sums the feature moments of the labelled texts, and only those sums are
collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import counts, run_start_mask, sigmoid
from cardledger.llm.batches import with_arrow_columns, split_batches, sanitized_text
from cardledger.llm.examples import sample_labelled_texts
from cardledger.llm.text_statistics import compute_base_counts, salt_hashes_by_text
from cardledger.llm.texts import Texts

N_FEATURES = 10
# Smoothing term added to every denominator so that very short texts don't produce extreme ratios.
PRIOR_WORDS = 5
# Added to every variance so that a feature that was constant in training does not dominate.
MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class ClassGaussian:
    """Parameters of one class: mean, inverse Cholesky factor of the covariance, and log weight."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, with one Gaussian per class."""

    junk: ClassGaussian
    good: ClassGaussian


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
    max_examples: int = 1_000_000,
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` rows of ``labels``, where 1 means good.

    ``pooling`` and ``shrinkage`` are the weights of the pooled covariance and of its diagonal in
    each class's covariance. If either class has no examples, every text is scored with the smoothed
    fraction of good examples. See ``sample_labelled_texts`` for how null, duplicate and conflicting
    labels are handled.
    """
    examples = sample_labelled_texts(docs, labels, max_examples).withColumn(
        "text", sanitized_text()
    )
    partial_moments = examples.mapInArrow(_sum_moments, "cell long, value double")
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for flat_index, value in (
        partial_moments.groupBy("cell").agg(F.sum("value")).collect()
    ):
        moments.flat[flat_index] = value
    return _fit_from_moments(moments, pooling, shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the document as a whole is good.

    Null text is treated as empty. Rows are scored independently, including duplicates.
    """

    def score_batch(texts: pa.Array) -> dict:
        features = extract_document_features(texts)
        log_odds = model.good.log_density(features) - model.junk.log_density(features)
        return {"score": sigmoid(log_odds)}

    return with_arrow_columns(docs, score_batch, "score double")


def extract_document_features(column: pa.Array) -> np.ndarray:
    """Return per-text features: log word count, log word length and variance-stabilized ratios."""
    texts = Texts.of(column)
    words = texts.words()
    hashes = words.hashes()
    base_counts = compute_base_counts(texts, words, hashes)
    n_words = base_counts["n_words"] + PRIOR_WORDS
    n_chars = base_counts["word_chars"] + 5 * PRIOR_WORDS
    n_lines = counts(texts.among("\n"), texts.offsets) + PRIOR_WORDS
    ratios = [
        base_counts["n_symbols"] / n_chars,
        counts(texts.between("A", "Z"), texts.offsets) / n_chars,
        counts(texts.between("0", "9"), texts.offsets) / n_chars,
        counts(texts.among("!?"), texts.offsets) / n_chars,
        counts(words.ends - words.starts <= 3, words.offsets) / n_words,
        counts(
            ~run_start_mask(salt_hashes_by_text(hashes, words.offsets)), words.offsets
        )
        / n_words,
        base_counts["n_repeat_words"] / n_words,
        base_counts["n_dup_lines"] / n_lines,
    ]
    return np.column_stack(
        [*np.log([n_words, n_chars / n_words]), *np.arcsin(np.sqrt(ratios))]
    )


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pairwise feature products per class, with a constant 1 as the first feature."""
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for batch in split_batches(batches):
        features = np.insert(extract_document_features(batch["text"]), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    class_sizes = moments[:, 0, 0]
    if not class_sizes.all():
        standard_normal = np.zeros(N_FEATURES), np.eye(N_FEATURES)
        return QualityModel(
            *(ClassGaussian(*standard_normal, np.log1p(size)) for size in class_sizes)
        )
    means = moments[:, 0, 1:] / class_sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / class_sizes[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    # Weight the classes equally so that class imbalance doesn't affect the pooled covariance.
    pooled = covariances.mean(axis=0)
    gaussians = []
    for size, mean, covariance in zip(class_sizes, means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(pooled) + MIN_VARIANCE
        )
        gaussians.append(
            ClassGaussian(
                mean, np.linalg.inv(np.linalg.cholesky(shrunk)), np.log1p(size)
            )
        )
    return QualityModel(*gaussians)
