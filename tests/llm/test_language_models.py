"""Tests for the n-gram and log-bilinear language models, document scoring and quality rules."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm import kneser_ney, ngram_counts
from cardledger.llm.arrays import SortedHashIndex
from cardledger.llm.batches import to_hashes
from cardledger.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    UNKNOWN_WORDS,
    WEIGHT_UNIT,
    fit_ngram_model,
    language_key,
)
from cardledger.llm.lm_scoring import fit_corpus_model, score_documents
from cardledger.llm.log_bilinear import NOISE_SAMPLES, LogBilinear
from cardledger.llm.ngram_counts import END, START, suffix_keys
from cardledger.llm.quality_rules import apply_rules, with_quality_metrics
from cardledger.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df, measure_shuffle_write


def trigrams(text):
    tokens = ["", "", *words_of(text), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_kneser_ney(texts):
    """Return a function computing P(last token | context) by the Kneser-Ney recursion."""
    counts_by_order = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
    for order in (2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts_by_order[1]) + 1)
        counts = counts_by_order[len(ngram)]
        n, discounts = Counter(counts.values()), DEFAULT_DISCOUNTS
        if all(n[k] for k in range(1, 5)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        backoff_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            successor_counts
        )

    return probability


def test_perplexity_matches_reference_implementation(spark):
    texts = [generate_text(seed, 150, "a b c") for seed in range(12)] + [None]
    rows = [(n, text, "xx") for n, text in enumerate(texts)]
    docs = documents(spark, rows, ", lang string")
    model = fit_ngram_model(docs, min_count=1)
    probability = reference_kneser_ney(texts)
    vocabulary = {"", *words_of(" ".join(texts[:-1]))}

    def log_perplexity(text):
        oov_penalty = sum(
            math.log(UNKNOWN_WORDS) for word in words_of(text) if word not in vocabulary
        )
        ngrams = trigrams(text)
        return (
            oov_penalty - sum(math.log(probability(ngram)) for ngram in ngrams)
        ) / len(ngrams)

    eval_docs = [None, texts[0], generate_text(99, 40, "a b c"), "a unseen b"]
    eval_docs = with_conflicting_columns(
        documents(spark, [(1, t, "xx") for t in eval_docs], ", lang string")
    )
    for row in with_quality_metrics(eval_docs, model).collect():
        assert row.log_perplexity == pytest.approx(log_perplexity(row.text))


def test_pruned_model_is_normalised_per_language(spark):
    rows = [
        (n, generate_text(n, 200, "a b c d"), ["xx", None][n % 2]) for n in range(40)
    ]
    docs = documents(spark, rows, ", lang string")
    model = fit_ngram_model(docs, 3, min_count=2, common_ngrams=1000)
    weights = model.weights.toArrow()
    assert 0 < len(model.common) <= 1000 < len(weights)
    key_index = SortedHashIndex(to_hashes(weights["key"]))

    def sum_weights(column, ngrams):
        values = np.append(weights[column].to_numpy(), 0) * WEIGHT_UNIT
        return sum(values[key_index.find(keys)] for keys in suffix_keys(ngrams)[1:])

    languages = docs.select("lang", language_key().alias("key")).distinct().toArrow()
    for lang, key in zip(languages["lang"].to_pylist(), to_hashes(languages["key"])):
        word_counts = Counter(
            word
            for _, text, doc_lang in rows
            if doc_lang == lang
            for word in text.split()
        )
        words = (
            Texts.of(pa.array(["unseen", *dict(word_counts.most_common())]))
            .words()
            .hashes()
        )
        history = [START, *words[:25], *words[-3:]]
        targets = [*words, END]
        ngrams = np.array(list(itertools.product([key], history, history, targets))).T
        oov_log_probs = model.unseen[model.languages.find(ngrams[0])]
        probabilities = np.exp(
            oov_log_probs
            + sum_weights("gain", ngrams)
            + sum_weights("backoff", ngrams[:-1])
        )
        probabilities = probabilities.reshape(-1, len(targets))
        probabilities[:, 0] *= UNKNOWN_WORDS
        assert probabilities.sum(axis=1) == pytest.approx(1)


def compute_log_perplexities(spark, model, texts):
    eval_df = documents(
        spark, [(n, text, "xx") for n, text in enumerate(texts)], ", lang string"
    )
    return [
        row.log_perplexity
        for row in sorted(with_quality_metrics(eval_df, model).collect())
    ]


def test_rare_word_perplexity_decreases_with_word_count(spark):
    rare_words = ["scarce"] * 9 + ["scarcer"] * 5
    texts = [
        generate_text(0, 100_000),
        *(f"v{n} {word} w{n}" for n, word in enumerate(rare_words)),
    ]
    model = fit_ngram_model(
        documents(spark, [(0, text, "xx") for text in texts], ", lang string")
    )
    rare, rarer, unseen = compute_log_perplexities(
        spark, model, ["scarce", "scarcer", "never"]
    )
    assert rare < rarer < unseen


def test_language_skew_does_not_prune_minority_language_ngrams(spark):
    rows = [(0, "one two three four", "xx")] * 5 + [(1, "a " * 100_000, "yy")] * 70
    model = fit_ngram_model(documents(spark, rows, ", lang string"))
    ordered, shuffled = compute_log_perplexities(
        spark, model, ["one two three four", "four three two one"]
    )
    assert ordered < shuffled - 1


def test_scores_are_independent_of_sharding_and_lookup_strategy(spark, monkeypatch):
    texts = [*(generate_text(seed % 25, 200, "a b c d") for seed in range(30)), None]
    docs = documents(spark, [(0, text, "xx") for text in texts], ", lang string")
    from_memory = compute_log_perplexities(spark, fit_ngram_model(docs), texts)
    monkeypatch.setattr(ngram_counts, "SHARD_BYTES", 1000)
    monkeypatch.setattr(ngram_counts, "PASS_BYTES", 8000)
    monkeypatch.setattr(kneser_ney, "PASS_LOOKUPS", 3000)
    from_table = compute_log_perplexities(
        spark, fit_ngram_model(docs, common_ngrams=10), texts
    )
    assert from_table == pytest.approx(from_memory, rel=1e-9)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_weights_are_independent_of_shard_balancing(spark, monkeypatch, order):
    rows = [
        (n, generate_text(n % 9, 150, "a b c d"), ["xx", None][n % 2])
        for n in range(30)
    ]
    docs = documents(spark, [*rows, (30, None, "xx")], ", lang string")
    single_shard = (
        fit_ngram_model(docs, order, min_count=2).weights.toPandas().set_index("key")
    )
    monkeypatch.setattr(ngram_counts, "SHARD_BYTES", 1000)
    monkeypatch.setattr(ngram_counts, "PASS_BYTES", 8000)
    monkeypatch.setattr(ngram_counts, "BALANCING_SHARE", 1.0)
    multi_shard = (
        fit_ngram_model(docs, order, min_count=2).weights.toPandas().set_index("key")
    )
    assert sorted(multi_shard.index) == sorted(single_shard.index)
    max_diffs = (multi_shard - single_shard).abs().max()
    assert max_diffs.seen == 0
    assert max(max_diffs.gain, max_diffs.backoff) <= 1


def test_table_lookups_are_shuffled_in_batches(spark, as_if_large):
    texts = [generate_text(seed, 2000) for seed in range(10)]
    docs = documents(spark, [(0, text, "xx") for text in texts], ", lang string")
    model = fit_ngram_model(docs, common_ngrams=10)
    n_rows, _ = measure_shuffle_write(
        spark, lambda: kneser_ney.score_texts(docs, model)
    )
    assert n_rows < 1000


def test_perplexity_bounds_are_computed_per_language(spark):
    inliers = [
        (band, 5.0 * band + step / 10, 50, 25)
        for band in (1, 2)
        for step in range(-5, 6)
    ]
    outliers = [(1, 10.0, 50, 0), *[(2, 5.0, 50, 0)] * 9]
    outliers += [(1, 5.0, 49, 0), (1, 5.0, 50, 26), (3, 1.0, 0, 0)]
    schema = "band long, log_perplexity double, n_words long, n_repeat_words long"
    expected_flags = (
        [(False, True)] * len(inliers) + [(False, False)] * 10 + [(True, False)] * 3
    )
    expected = [row + flags for row, flags in zip(inliers + outliers, expected_flags)]
    assert_rows_equal(
        apply_rules(create_df(spark, schema, inliers + outliers)), expected
    )


def build_random_network():
    network = LogBilinear.untrained(np.arange(40, 0, -1) ** 2, context=2, width=4)
    network.parameters[:] = np.random.default_rng(0).normal(
        0, 0.5, len(network.parameters)
    )
    return network


def test_log_bilinear_probabilities_sum_to_one():
    ngrams = np.indices((40, 40, 40)).reshape(3, -1)
    probabilities = np.exp(build_random_network().log_probabilities(ngrams)).reshape(
        -1, 40
    )
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences():
    network = build_random_network()
    history = np.array([[1, 1, 5], [2, 7, 1]])
    targets = np.array([[3, 3, 9], [40, 40, 41]])
    noise = np.array([0, 3, 3, 42])

    def objective(parameters):
        input_embeddings, position_weights, output_embeddings, biases = network.unpack(
            parameters
        )
        predicted = input_embeddings[history.T].reshape(3, -1) @ position_weights
        logits = predicted @ output_embeddings.T + biases - math.log(NOISE_SAMPLES)
        target_logits = logits[np.arange(3), targets]
        return (
            -np.logaddexp(0, -target_logits).sum()
            - np.logaddexp(0, logits[:, noise]).sum()
        )

    theta = network.parameters.astype(float)
    numerical_gradient = [
        (objective(theta + h) - objective(theta - h)) / 2e-5
        for h in 1e-5 * np.eye(len(theta))
    ]
    assert network.gradient(history, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_learns_word_order_and_table_lookups_match_in_memory_scores(spark):
    rng = random.Random(0)
    cycle = [f"w{i % 20}" for i in range(200)]
    texts = [
        " ".join([*cycle[rng.randrange(20) :], f"rare{n % 50}"]) for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    eval_docs = [
        texts[0],
        " ".join(rng.sample(texts[0].split(), len(texts[0].split()))),
        None,
        "new",
    ]
    eval_docs = with_conflicting_columns(
        documents(spark, [*enumerate(eval_docs), (0, texts[0])])
    )
    scored_dfs = [
        score_documents(
            eval_docs, fit_corpus_model(docs, vocabulary=21, common_tokens=n_common)
        )
        for n_common in (21, 1000)
    ]
    from_table, from_memory = (np.array(sorted(df.collect())) for df in scored_dfs)
    assert from_table == pytest.approx(from_memory, rel=1e-5)
    ordered, duplicate, shuffled, empty, unseen = sorted(scored_dfs[0].collect())
    assert ordered == pytest.approx(duplicate)
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score / 3 > shuffled.score
    assert (empty[1:3], unseen[1:3]) == ((1, 1), (2, 1))
