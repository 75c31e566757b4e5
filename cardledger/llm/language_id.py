"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. Each SVM is trained in a single task, on a bounded sample of its two classes.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import sigmoid
from cardledger.llm.batches import (
    with_arrow_columns,
    matrix_to_list_array,
    list_array_to_matrix,
    sanitized_text,
)
from cardledger.llm.examples import sample_per_class
from cardledger.llm.texts import Texts, build_padded_ngrams
from cardledger.workspace import staged

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. An unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

FEATURE_BITS = 12
# Each example is augmented with an excerpt of this length, to improve accuracy on short texts.
EXCERPT_CHARS = 40
SVM_COST = 10.0
EPOCHS = 12
# Sigmoid slope: a text on an SVM's margin boundary gets a confidence of 0.98.
MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``, in order; a positive margin favours the first."""

    classes: Sequence[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and a confidence based on its minimum margin."""
        n = len(self.classes)
        margins = features @ self.machines.T
        votes = np.zeros((len(features), n))
        min_margins = np.full((len(features), n), np.inf)
        for margin, pair in zip(margins.T, itertools.combinations(range(n), 2)):
            for class_index, signed_margin in zip(pair, (margin, -margin)):
                votes[:, class_index] += signed_margin > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], signed_margin
                )
        confidence = sigmoid(MARGIN_SLOPE * min_margins)
        best = (votes + confidence).argmax(axis=1)
        return (
            np.array(self.classes, object)[best],
            confidence[np.arange(len(best)), best],
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """A family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]


def fit_language_id_model(
    docs: DataFrame,
    max_per_class: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdModel:
    """Train on documents that have a ``doc_id``, a ``lang`` and at least one letter in ``text``.

    Each SVM uses at most ``max_per_class`` documents from each of its two languages or families.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").alias("label"), sanitized_text().alias("text")
    )
    sample = sample_per_class(labelled.filter(_has_letter()), max_per_class)
    with staged(sample, "examples") as examples:
        family_by_code = {
            code: family for family, codes in families.items() for code in codes
        }
        codes_by_family = {}
        for (code,) in sorted(examples.select("label").distinct().collect()):
            codes_by_family.setdefault(family_by_code.get(code, code), []).append(code)
        class_sets = [
            list(codes_by_family.values()),
            *([[c] for c in codes] for codes in codes_by_family.values()),
        ]
        class_pairs = [
            pair
            for classes in class_sets
            for pair in itertools.combinations(classes, 2)
        ]
        svm_weights = iter(_train_pairwise_svms(examples, class_pairs, max_per_class))

    def build_next_classifier(classes: list[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in itertools.combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, 1 << FEATURE_BITS)
        )

    family_classifier = build_next_classifier(list(codes_by_family))
    return LanguageIdModel(
        family_classifier,
        {
            family: build_next_classifier(codes)
            for family, codes in codes_by_family.items()
        },
    )


def identify_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``score``, replacing any existing such columns.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by confidence, then alphabetically. Each row is classified
    independently, including duplicates.
    """

    def identify_slice(texts: pa.Array, has_letter: pa.Array) -> dict:
        language, family = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if model.languages:
            features = ngram_features(texts)
            family[rows], score[rows] = model.families.decide(features[rows])
            for family_name, classifier in model.languages.items():
                family_rows = rows[family[rows] == family_name]
                language[family_rows], confidence = classifier.decide(
                    features[family_rows]
                )
                score[family_rows] *= confidence
        return {"lang_pred": language, "lang_family": family, "score": score}

    schema = "lang_pred string, lang_family string, score double"
    return with_arrow_columns(
        docs, identify_slice, schema, [sanitized_text(), _has_letter()]
    )


def ngram_features(column: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of its hashed byte 2- and 3-gram frequencies."""
    texts = Texts.of(pc.utf8_lower(column))
    (first, second, third), offsets = build_padded_ngrams(
        texts.data, texts.offsets, 3, ord(" ")
    )
    bigrams = second.astype(np.uint32) << 8 | third
    trigrams = (first.astype(np.uint32) + 1) << 16 | bigrams
    row_offsets = np.repeat(
        np.arange(len(column), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    buckets = (
        ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        for ngrams in (bigrams, trigrams)
    )
    counts = sum(
        np.bincount(row_offsets | bucket, minlength=len(column) << FEATURE_BITS)
        for bucket in buckets
    )
    frequencies = counts.astype(np.float32).reshape(len(column), -1)
    frequencies /= 2 * np.diff(offsets).astype(np.float32)[:, None]
    return np.sqrt(frequencies, out=frequencies)


def train_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights by dual coordinate descent on the squared hinge loss.

    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    hessian_diag = np.einsum("ij,ij->i", features, features) + 0.5 / SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[row] * (features[row] @ weights)
                - 1
                + duals[row] * 0.5 / SVM_COST
            )
            delta = max(-gradient / hessian_diag[row], -duals[row])
            if delta:
                duals[row] += delta
                weights += float(delta * labels[row]) * features[row]
    return weights


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _train_pairwise_svms(
    examples: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    max_per_class: int,
) -> list[list[float]]:
    """Train one SVM per pair of language groups and return their weights."""

    def extract_features(texts: pa.Array) -> dict:
        excerpts = pc.utf8_slice_codeunits(
            texts, -4 * EXCERPT_CHARS, -3 * EXCERPT_CHARS
        )
        return {
            "features": matrix_to_list_array(
                np.hstack([*map(ngram_features, (texts, excerpts))])
            )
        }

    def train_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
        features = list_array_to_matrix(rows["features"]).reshape(-1, 1 << FEATURE_BITS)
        weights = train_svm(features, np.repeat(rows["sign"].to_numpy(), 2))
        return pa.table(
            {
                "machine": rows["machine"][:1],
                "weights": matrix_to_list_array(weights[None]),
            }
        )

    if not class_pairs:
        return []
    assignments = [
        {
            "machine": svm_id,
            "label": code,
            "sign": sign,
            "quota": -(-max_per_class // len(codes)),
        }
        for svm_id, pair in enumerate(class_pairs)
        for sign, codes in zip((1, -1), pair)
        for code in codes
    ]
    assignments = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    training_df = (
        with_arrow_columns(examples, extract_features, "features array<float>")
        .join(F.broadcast(assignments), "label")
        .filter(F.col("rank") <= F.col("quota"))
        .select("machine", "label", "rank", "sign", "features")
    )
    weights_df = training_df.groupBy("machine").applyInArrow(
        train_group, "machine long, weights array<float>"
    )
    return [weights for _, weights in sorted(weights_df.collect())]
