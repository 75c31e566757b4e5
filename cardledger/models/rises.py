"""Logistic regression on price signals for the probability that a card costs more in a week."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import total
from cardledger.models.features import SIGNALS, is_label_known_by

MAX_LOG_ODDS = 30.0

# Number of equal-width probability bins used to approximate the AUC.
PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class RiseModel:
    """The log odds of a price rise, as a linear function of the features named in ``weights``."""

    intercept: float
    weights: dict[str, float]

    def predict(self, signals: DataFrame) -> DataFrame:
        """Add ``rise_probability``, and the label ``rose`` where the outcome is known."""
        features = _feature_columns()
        terms = [features[name] * weight for name, weight in self.weights.items()]
        probability = 1 / (1 + F.exp(-total([F.lit(self.intercept), *terms])))
        return signals.withColumns(
            {"rose": _rise_label(), "rise_probability": probability}
        )


def train_rise_model(signals: DataFrame, as_of: date) -> RiseModel:
    """Fit using only prices through ``as_of``. With no labelled rows, the model predicts 0.5."""
    features = _feature_columns()
    training_data = signals.filter(is_label_known_by(as_of)).select(
        array_to_vector(F.array(*features.values())).alias("features"),
        _rise_label().cast("double").alias("label"),
    )
    if training_data.isEmpty():
        return RiseModel(0.0, {})
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        training_data
    )
    # Clamp the intercept, which is infinite if all labels are the same.
    intercept = max(-MAX_LOG_ODDS, min(MAX_LOG_ODDS, model.intercept))
    return RiseModel(
        intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def evaluate_rise_predictions(predictions: DataFrame) -> dict:
    """Return the number of labelled rows, the share of rises, and the area under the ROC curve."""
    positives = F.col("rises")
    negatives = F.col("others")
    # The unpartitioned window is safe because it holds only one row per bin.
    bins = (
        predictions.groupBy(
            F.floor(F.col("rise_probability") * PROBABILITY_BINS).alias("bin")
        )
        .agg(
            F.count_if("rose").alias("rises"),
            F.count_if(~F.col("rose")).alias("others"),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
        )
    )
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = bins.agg(
        F.sum(positives + negatives).alias("n_cases"),
        F.try_divide(F.sum(positives), F.sum(positives + negatives)).alias(
            "rise_share"
        ),
        F.try_divide(F.sum(positives * F.col("outranked")), n_pairs).alias("auc"),
    )
    return metrics.first().asDict()


def _feature_columns() -> dict[str, Column]:
    """Return the forecast signals, plus features for whether the price will move by even a cent."""
    return {
        **{name: F.col(name) for name in (*SIGNALS, "turbulence")},
        "glitch": F.signum(F.log("usd") - F.col("level")),
        "cent_size": F.least(0.01 / F.col("usd"), F.lit(0.2)),
    }


def _rise_label() -> Column:
    return F.col("actual_usd") > F.col("usd")
