"""Toxicity scoring with two Kneser-Ney bigram models, fitted on toxic and on non-toxic texts.

Full-vocabulary models would differ mostly by sampling noise, so the vocabulary is limited to the
expressions (words and stems) that are significantly more frequent in toxic texts. Words with a
selected stem share its counts, which covers their rare and unseen forms. All other words map to one
out-of-vocabulary (OOV) symbol, within which both models have the same counts, so those cancel out.
Each model backs off from its bigrams to its own continuation counts, and then to the continuation
counts pooled over both classes.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.arrays import (
    SortedHashIndex,
    chain,
    mix64,
    sigmoid,
    rolling_reduce,
    sums,
)
from cardledger.llm.batches import with_arrow_columns, to_hashes, sanitized_text
from cardledger.llm.counting import count_keys, count_keys_partial
from cardledger.llm.examples import sample_labelled_texts
from cardledger.llm.text_statistics import salt_hashes_by_text
from cardledger.llm.texts import Tokens, tokenize_normalized, build_padded_ngrams
from cardledger.workspace import staged

STEM_BYTES = (7, 5)
DISCOUNT = 0.75
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
# Language or topic imbalance makes many words somewhat more frequent in one class.
MIN_RATE_RATIO = 4.0
# Log-ratios above roughly this magnitude are compressed so that outliers don't flatten the
# calibration curve.
LOG_RATIO_SCALE = 0.05
SLOPE_PENALTY = 1e-2


@dataclass(frozen=True)
class BigramModel:
    """One class's discounted bigram probabilities, backoff weights and continuation probabilities.

    A bigram id is its flat index in the symbol-by-symbol matrix. ``shares`` ends with a sentinel 0
    for unseen bigrams.
    """

    seen: SortedHashIndex
    shares: np.ndarray
    backoffs: np.ndarray
    continuations: np.ndarray

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each bigram's second symbol given its first."""
        previous, current = np.divmod(bigrams, len(self.backoffs))
        discounted_probs = self.shares.take(self.seen.find(mix64(bigrams)))
        return discounted_probs + self.backoffs.take(
            previous
        ) * self.continuations.take(current)


@dataclass(frozen=True)
class ToxicityModel:
    """Both bigram models, and the Platt scaling that maps their log-likelihood ratio to a score.

    The vocabulary consists of the ``expressions``, a text boundary symbol and an OOV symbol.
    """

    expressions: SortedHashIndex
    ordinary: BigramModel
    toxic: BigramModel
    slope: float = 1.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit both models on at most ``max_examples`` rows of ``labels``, where 1 means toxic.

    Exact duplicates and most near-duplicates count once. Unless both classes have examples, every
    text scores the smoothed fraction of toxic examples. See ``sample_labelled_texts`` for how
    invalid labels are handled.
    """
    sample = sample_labelled_texts(docs, labels, max_examples).withColumn(
        "text", sanitized_text()
    )
    with staged(_drop_near_duplicates(sample), "examples") as examples:
        expressions = _select_toxic_expressions(examples)
        class_models = fit_kneser_ney(
            *_count_bigrams(examples, expressions), len(expressions) + 2
        )
        model = ToxicityModel(expressions, *class_models)
        ratio_counts = (
            score_toxicity(examples, model)
            .groupBy(F.round("log_ratio", 3), "label")
            .count()
        )
        slope, intercept = _fit_platt_scaling(
            *np.array(sorted(ratio_counts.collect())).reshape(-1, 3).T
        )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``log_ratio`` and ``score`` columns, computed over each full text.

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood, per token. It is 0 for a text
    that is null or has no words. Rows are scored independently, including duplicates.
    """

    def score_batch(texts: pa.Array) -> dict:
        bigrams, offsets = _encode_bigrams(texts, model.expressions)
        likelihood_ratios = model.toxic.probabilities(
            bigrams
        ) / model.ordinary.probabilities(bigrams)
        n_tokens = np.diff(offsets)
        log_ratio = np.where(
            n_tokens > 1, sums(np.log(likelihood_ratios), offsets) / n_tokens, 0
        )
        return {
            "log_ratio": log_ratio,
            "score": sigmoid(
                model.slope * _compress_log_ratios(log_ratio) + model.intercept
            ),
        }

    return with_arrow_columns(docs, score_batch, "log_ratio double, score double")


def fit_kneser_ney(
    keys: np.ndarray, counts: np.ndarray, n_symbols: int
) -> list[BigramModel]:
    """Fit the non-toxic and toxic models from bigram counts. Each key's lowest bit is the label."""
    bigrams, is_toxic = keys >> 1, keys & 1 == 1

    def compute_continuation_probs(
        distinct_bigrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        n_contexts = np.bincount(distinct_bigrams % n_symbols, minlength=n_symbols)
        discounted_probs = np.maximum(n_contexts - DISCOUNT, 0) / max(
            n_contexts.sum(), 1
        )
        return discounted_probs + (1 - discounted_probs.sum()) * lower_order_probs

    def fit_class_model(
        class_bigrams: np.ndarray, class_counts: np.ndarray
    ) -> BigramModel:
        previous = class_bigrams // n_symbols
        discounted_probs = (class_counts - DISCOUNT) / np.bincount(
            previous, class_counts
        )[previous]
        backoffs = 1 - np.bincount(previous, discounted_probs, n_symbols)
        continuation_probs = compute_continuation_probs(class_bigrams, pooled_probs)
        return BigramModel(
            SortedHashIndex(mix64(class_bigrams)),
            np.append(discounted_probs, 0),
            backoffs,
            continuation_probs,
        )

    pooled_probs = compute_continuation_probs(np.unique(bigrams), 1 / n_symbols)
    return [
        fit_class_model(bigrams[mask], counts[mask]) for mask in (~is_toxic, is_toxic)
    ]


def _hash_word_forms(words: Tokens) -> list[np.ndarray]:
    """Return the hashes of each word and of its stems, longest form first."""
    stems = (
        replace(words, ends=np.minimum(words.ends, words.starts + n))
        for n in STEM_BYTES
    )
    return [
        tokens.hashes() + np.uint64(form_index << 1)
        for form_index, tokens in enumerate([words, *stems])
    ]


def _encode_bigrams(
    texts: pa.Array, expressions: SortedHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram id of each token, and the offsets that delimit each text."""
    words = tokenize_normalized(texts)
    boundary_id = len(expressions)
    oov_id = len(expressions) + 1
    symbol_ids = np.full(len(words.starts), oov_id)
    for form_hashes in _hash_word_forms(words):
        expression_ids = expressions.find(form_hashes | np.uint64(1))
        symbol_ids = np.where(expression_ids >= 0, expression_ids, symbol_ids)
    (previous, current), offsets = build_padded_ngrams(
        symbol_ids, words.offsets, 2, boundary_id
    )
    return previous * (oov_id + 1) + current, offsets


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate texts by label and by their minimum and maximum shingle hashes."""

    def compute_fingerprints(texts: pa.Array) -> dict:
        words = tokenize_normalized(texts)
        ngrams, offsets = build_padded_ngrams(words.hashes(), words.offsets, 5, 0)
        shingles = rolling_reduce(ngrams, 5)[0]
        min_hash, max_hash = (
            ufunc.reduceat(shingles, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        return {"family": chain(min_hash, max_hash).view(np.int64)}

    rank = F.row_number().over(
        Window.partitionBy("family", "label").orderBy("doc_id", "text")
    )
    ranked = with_arrow_columns(
        examples, compute_fingerprints, "family long"
    ).withColumn("rank", rank)
    return ranked.filter(F.col("rank") == 1).select("label", "text")


def _select_toxic_expressions(examples: DataFrame) -> SortedHashIndex:
    """Select the words and stems that are significantly more frequent in toxic texts.

    Each word counts at most once per text.
    """

    def extract_form_keys(batch: pa.RecordBatch) -> np.ndarray:
        words = tokenize_normalized(batch["text"])
        word_labels = np.repeat(
            batch["label"].to_numpy().astype(np.uint64), np.diff(words.offsets)
        )
        form_hashes = np.array(_hash_word_forms(words))
        _, first_indices = np.unique(
            salt_hashes_by_text(form_hashes[0], words.offsets), return_index=True
        )
        return (form_hashes >> 1 << 1 | word_labels)[:, first_indices].ravel()

    # The lowest bit of each key is the label.
    key, n, n_toxic, n_ordinary = map(F.col, ("key", "n", "toxic", "ordinary"))
    form_counts = (
        count_keys_partial(examples, extract_form_keys)
        .groupBy(key.bitwiseOR(1).alias("form"))
        .agg(F.sum(n).alias("n"), F.sum(key.bitwiseAND(1) * n).alias("toxic"))
        .withColumn("ordinary", n - n_toxic)
    )
    with staged(form_counts, "usage") as form_counts:
        total_toxic, total_ordinary = form_counts.agg(
            F.sum(n_toxic), F.sum(n_ordinary)
        ).first()
        if not (total_toxic and total_ordinary):
            return SortedHashIndex(np.zeros(0, np.uint64))
        per_class_log_likelihood = _log_likelihood(
            n_toxic, total_toxic
        ) + _log_likelihood(n_ordinary, total_ordinary)
        g_statistic = 2 * (
            per_class_log_likelihood - _log_likelihood(n, total_toxic + total_ordinary)
        )
        # Correct for multiple testing: more texts mean more candidates and more false positives.
        is_significant = g_statistic >= max(
            MIN_G_STATISTIC, 3 * math.log(examples.count())
        )
        is_overrepresented = (
            n_toxic / total_toxic >= MIN_RATE_RATIO * n_ordinary / total_ordinary
        )
        selected = (
            form_counts.filter(is_overrepresented & is_significant)
            .select("form")
            .toArrow()
        )
        return SortedHashIndex(np.sort(to_hashes(selected["form"])))


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of the trials at the maximum-likelihood success rate."""
    return sum(
        F.when(k > 0, k * F.log(k / trials)).otherwise(0)
        for k in (successes, trials - successes)
    )


def _count_bigrams(
    examples: DataFrame, expressions: SortedHashIndex
) -> list[np.ndarray]:
    """Return the bigram keys and counts for ``fit_kneser_ney``.

    Both are empty if there are no expressions, which makes the two models identical.
    """

    def extract_bigram_keys(batch: pa.RecordBatch) -> np.ndarray:
        bigrams, offsets = _encode_bigrams(batch["text"], expressions)
        return bigrams << 1 | np.repeat(batch["label"].to_numpy(), np.diff(offsets))

    bigram_counts = count_keys(
        examples if expressions else examples.limit(0), extract_bigram_keys
    )
    return [
        column.to_numpy() for column in bigram_counts.toArrow().sort_by("key").columns
    ]


def _compress_log_ratios(log_ratios: np.ndarray) -> np.ndarray:
    return np.arcsinh(log_ratios / LOG_RATIO_SCALE)


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit slope and intercept to Platt's smoothed targets by Newton's method with line search."""
    n_toxic = weights @ labels
    n_ordinary = weights @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    design_matrix = np.column_stack(
        [_compress_log_ratios(log_ratios), np.ones(len(log_ratios))]
    )

    def loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + SLOPE_PENALTY * params @ params / 2
        )

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ params)
        gradient = (
            design_matrix.T @ (weights * (probs - targets)) + SLOPE_PENALTY * params
        )
        hessian = design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix
        step = np.linalg.solve(hessian + SLOPE_PENALTY * np.eye(2), gradient)
        params = min((params - step / 2**halvings for halvings in range(10)), key=loss)
    return params
