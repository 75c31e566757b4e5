"""The week-ahead price forecaster: a ridge regression of the forward log return on signals."""

import dataclasses
import itertools
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import clip, total
from cardledger.functions.prices import from_log
from cardledger.models.features import HORIZON_DAYS, SIGNALS, is_label_known_by

# Training log returns are clipped to this bound so that outliers and jumps don't dominate the fit.
MAX_TRAINING_MOVE = 0.3
RIDGE_PENALTY = 1.0
COVERAGE = 0.8

# A flat price can still move, so its prediction interval must not collapse to zero width.
MIN_VOLATILITY = 0.02


@dataclass(frozen=True)
class Forecaster:
    """A linear model of the log return from a card's ``level``. The default predicts no change.

    ``low`` and ``high`` are the prediction interval bounds, in units of the card's volatility.
    """

    intercept: float = 0.0
    weights: dict[str, float] = dataclasses.field(default_factory=dict)
    low: float = -2.0
    high: float = 2.0

    def forecast(self, signals: DataFrame) -> DataFrame:
        """Add ``predicted_usd`` and its prediction interval bounds ``low_usd`` and ``high_usd``."""
        offsets = {"predicted_usd": 0.0, "low_usd": self.low, "high_usd": self.high}
        log_price = self._log_price()
        return signals.withColumns(
            {
                name: from_log(log_price + offset * _volatility_scale())
                for name, offset in offsets.items()
            }
        )

    def mean_error(self) -> Column:
        """Return an aggregate expression for the mean absolute log error over signal rows."""
        return F.avg(F.abs(self._miss()))

    def range_ends(self) -> Column:
        """Return an aggregate expression for the bounds that cover ``COVERAGE`` of signal rows."""
        quantiles = [(1 - COVERAGE) / 2, (1 + COVERAGE) / 2]
        return F.percentile_approx(self._miss() / _volatility_scale(), quantiles, 1000)

    def with_range(self, bounds: list[float] | None) -> "Forecaster":
        """Return this model with the ``range_ends`` bounds, widened to include the forecast."""
        if bounds is None:
            return self
        return dataclasses.replace(
            self, low=min(bounds[0], 0.0), high=max(bounds[1], 0.0)
        )

    def _log_price(self) -> Column:
        weighted_signals = [
            F.col(name) * weight for name, weight in self.weights.items()
        ]
        return total([F.col("level") + self.intercept, *weighted_signals])

    def _miss(self) -> Column:
        return F.log("actual_usd") - self._log_price()


@dataclass(frozen=True)
class Trainer:
    """Fits the forecaster as of any day, from a single pass over the signals.

    Least squares needs only the Gram matrix of the features and target. Spark aggregates it by day,
    so the matrix for any date range is the sum of a few small daily matrices.
    """

    sums_by_day: dict[str, list[float]]

    @classmethod
    def of(cls, signals: DataFrame) -> "Trainer":
        """Aggregate the upper triangle of the Gram matrix for each labelled day of ``signals``."""
        log_return = clip(
            F.log("actual_usd") - F.col("level"), -MAX_TRAINING_MOVE, MAX_TRAINING_MOVE
        )
        columns = [F.lit(1.0), *map(F.col, SIGNALS), F.col("move")]
        product_sums = [
            F.sum(a * b) for a, b in itertools.combinations_with_replacement(columns, 2)
        ]
        labelled = signals.filter(F.col("actual_usd").isNotNull()).withColumn(
            "move", log_return
        )
        daily_sums = labelled.groupBy(F.col("day").cast("string")).agg(
            F.array(*product_sums)
        )
        return cls(dict(daily_sums.collect()))

    def fit(self, as_of: date) -> Forecaster:
        """Fit on the labels known on ``as_of``. If there are none, the model predicts no change."""
        size = len(SIGNALS) + 2
        gram_matrix = np.zeros((size, size))
        upper_indices = np.triu_indices(size)
        for day, product_sums in sorted(self.sums_by_day.items()):
            if day <= str(as_of - timedelta(days=HORIZON_DAYS)):
                gram_matrix[upper_indices] += product_sums
        gram_matrix += np.triu(gram_matrix, 1).T
        penalty = RIDGE_PENALTY * np.eye(size - 1)
        coefficients = np.linalg.solve(
            gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
        )
        intercept, *weights = coefficients.tolist()
        return Forecaster(intercept, dict(zip(SIGNALS, weights)))


def train_forecaster(signals: DataFrame, as_of: date) -> Forecaster:
    """Fit the forecaster and its prediction interval using only prices through ``as_of``."""
    training_data = signals.filter(is_label_known_by(as_of))
    model = Trainer.of(training_data).fit(as_of)
    return model.with_range(training_data.agg(model.range_ends()).first()[0])


def naive_baseline_error() -> Column:
    """Return an aggregate expression for the mean absolute log error of a no-change forecast."""
    return F.avg(F.abs(F.log("usd") - F.log("actual_usd")))


def evaluate_forecasts(forecasts: DataFrame) -> dict:
    """Return the forecast error, the no-change baseline error and the interval coverage."""
    in_interval = F.col("actual_usd").between(F.col("low_usd"), F.col("high_usd"))
    metrics = forecasts.agg(
        F.count("actual_usd").alias("n_cases"),
        F.avg(F.abs(F.log("predicted_usd") - F.log("actual_usd"))).alias("log_mae"),
        naive_baseline_error().alias("no_change_log_mae"),
        F.avg(in_interval.cast("int")).alias("coverage"),
    )
    return metrics.first().asDict()


def _volatility_scale() -> Column:
    return F.col("turbulence") + MIN_VOLATILITY
