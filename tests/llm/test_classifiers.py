"""Tests for the toxicity, quality and language ID classifiers. ``zork`` words simulate insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm.examples import sample_labelled_texts, sample_per_class
from cardledger.llm.language_id import fit_language_id_model, identify_language
from cardledger.llm.quality_classifier import (
    MIN_VARIANCE,
    extract_document_features,
    fit_quality,
    score_quality,
)
from cardledger.llm.toxicity import fit_toxicity, fit_kneser_ney, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

SYLLABLES = {
    "de": "sch ung keit ver ge en",
    "nl": "sch ij oo ver ge en",
    "sv": "å sk ör ver ge en",
    "es": "ción ado os la ue",
    "it": "zio ato gli la ue",
    "ja": "の に は を た 東",
}


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def collect_scores(scored_df):
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def generate_toxic_text(seed, suffixes):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(3):
        words.insert(rng.randrange(100), "zorkl" + rng.choice(suffixes))
    return " ".join(words)


def test_detects_toxic_words_and_unseen_variants(spark):
    texts = [
        generate_toxic_text(n, "abcdef") if n % 5 == 0 else generate_text(n, 100)
        for n in range(300)
    ]
    labels = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    toxic = [
        generate_toxic_text(500, "abc").upper(),
        generate_toxic_text(501, ["ish!", "oid"]),
        texts[0] * 500,
    ]
    non_toxic = [
        *EDGE_CASE_TEXTS,
        generate_text(502, 100),
        f"{generate_text(503, 20_000)} zorkla",
    ]
    eval_df = with_conflicting_columns(documents(spark, enumerate(toxic + non_toxic)))
    predictions = [
        score >= 0.7 for score in collect_scores(score_toxicity(eval_df, model))
    ]
    assert predictions == [True] * len(toxic) + [False] * len(non_toxic)


def test_bigram_models_are_normalised_and_share_backoff_distribution():
    models = fit_kneser_ney(np.array([1, 2, 7]) << 1, np.array([3, 1, 2]), n_symbols=3)
    probabilities = np.array(
        [model.probabilities(np.arange(9)).reshape(3, 3) for model in models]
    )
    assert probabilities.sum(axis=2) == pytest.approx(1)
    shared_backoff = np.array([0.5, 1.75, 0.75]) / 3
    class_backoff = (np.array([0, 1.25, 0.25]) + 1.5 * shared_backoff) / 3
    assert probabilities[1, 0] == pytest.approx(shared_backoff)
    assert probabilities[0, 0] == pytest.approx(
        (np.array([0, 2.25, 0.25]) + 1.5 * class_backoff) / 4
    )


def test_quality_scores_match_gaussian_posterior(spark):
    texts = [generate_text(n, 20 + n % 37 + 9 * (n % 2)) for n in range(80)]
    docs = documents(spark, enumerate(texts))
    labels = [(n, n % 2) for n in range(80)]
    model = fit_quality(docs, create_labels_df(spark, labels), pooling=0, shrinkage=0)
    features = extract_document_features(pa.array(texts))
    densities = []
    for class_features in (features[0::2], features[1::2]):
        covariance = np.cov(class_features.T, bias=True) + MIN_VARIANCE * np.eye(
            class_features.shape[1]
        )
        centered = features - class_features.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance)))
    actual = collect_scores(score_quality(with_conflicting_columns(docs), model))
    assert actual == pytest.approx(densities[1] / sum(densities), abs=1e-6)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_single_class_model_returns_smoothed_prior(spark, fit, score):
    docs = documents(spark, enumerate([generate_text(1, 9), generate_text(2, 9), None]))
    model = fit(docs, create_labels_df(spark, [(0, 1), (1, 1)]))
    assert collect_scores(score(docs, model)) == pytest.approx([0.75] * 3, abs=0.01)


def test_sampling_ignores_invalid_labels_and_caps_sample_size(spark):
    docs = documents(spark, [(n, "text") for n in range(500)])
    dirty_labels = create_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (999, 0)]
    )
    assert_rows_equal(sample_labelled_texts(docs, dirty_labels, 10), [(0, "text", 1)])
    labels = create_labels_df(spark, [(n, int(n < 3)) for n in range(500)])
    assert sample_labelled_texts(docs, labels, 10).count() == 10
    sample = sample_per_class(labels, 10)
    assert_rows_equal(sample.groupBy("label").count(), [(0, 10), (1, 3)])
    assert_rows_equal(sample_per_class(labels.repartition(5), 10), sample.collect())


def test_distinguishes_languages_within_same_family(spark):
    def build_corpus(seeds):
        rows = [
            (n, generate_text(n, 40, syllables), lang)
            for n in seeds
            for lang, syllables in SYLLABLES.items()
        ]
        return documents(
            spark, [*rows, (0, None, "fi"), (1, "1 2 !", None)], ", lang string"
        )

    model = fit_language_id_model(build_corpus(range(30)), max_per_class=20)
    langs_by_family = {
        family: classifier.classes for family, classifier in model.languages.items()
    }
    assert langs_by_family == {
        "germanic": ["de", "nl", "sv"],
        "romance": ["es", "it"],
        "ja": ["ja"],
    }
    for row in identify_language(
        with_conflicting_columns(build_corpus(range(100, 110))), model
    ).collect():
        if row.lang in SYLLABLES:
            assert row.lang_pred == row.lang and 0.5 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("de", ("de", 1.0))]
)
def test_language_id_handles_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, [(0, "Wort", lang)], ", lang string")
    assert_rows_equal(
        identify_language(docs, fit_language_id_model(docs))["lang_pred", "score"],
        [expected],
    )
