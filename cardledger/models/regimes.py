"""Changepoint detection that segments each card's history into price regimes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import array_sum
from cardledger.models.shipping import register_pickle_by_value
from cardledger.operators.series import log_price_arrays

register_pickle_by_value(__name__)

# Segmentations whose costs differ by no more than this are treated as tied.
TIE_TOLERANCE = 1e-9
CARDS_PER_BATCH = 256


def detect_price_regimes(daily_prices: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Return one row per segment of each card's exact minimum-cost segmentation.

    The cost is ``penalty`` per segment plus the squared deviations of log prices from their
    segment's mean. Ties are broken by fewer segments, then by earlier changepoints.
    """

    @F.pandas_udf("array<int>")
    def find_boundaries(series: pd.Series) -> pd.Series:
        results = np.empty(len(series), dtype=object)
        length_order = np.argsort(series.map(len).to_numpy())
        for start in range(0, len(series), CARDS_PER_BATCH):
            batch_rows = length_order[start : start + CARDS_PER_BATCH]
            for row, boundaries in zip(
                batch_rows,
                _find_optimal_changepoints(list(series.iloc[batch_rows]), penalty),
            ):
                results[row] = boundaries
        return pd.Series(results)

    bounds = F.col("bounds")
    start = bounds[F.col("segment") - 1]
    end = bounds[F.col("segment")]
    mean_log_price = array_sum(F.slice("log_prices", start + 1, end - start)) / (
        end - start
    )
    return (
        log_price_arrays(daily_prices)
        .withColumn("bounds", find_boundaries("log_prices"))
        .withColumn("segment", F.explode(F.sequence(F.lit(1), F.size(bounds) - 1)))
        .select(
            "card_id",
            F.col("days")[start].alias("from_day"),
            F.col("days")[end - 1].alias("to_day"),
            (end - start).cast("bigint").alias("n_days"),
            F.exp(mean_log_price).alias("level_usd"),
        )
    )


def _find_optimal_changepoints(
    series: list[np.ndarray], penalty: float
) -> list[list[int]]:
    """Return the segment boundaries of each series, from 0 to its length.

    This is the optimal partitioning of Jackson et al. (2005), run backwards from the last price.
    The series are right-aligned so that each step is vectorized across all of them.
    """
    max_length = max(map(len, series))
    values = np.zeros((len(series), max_length + 1))
    for row, prices in enumerate(series):
        values[row, -len(prices) :] = prices - prices.mean()
    cum_sums = values.cumsum(axis=1)
    cum_squares = np.square(values).cumsum(axis=1)

    rows = np.arange(len(series))
    min_cost = np.zeros_like(values)
    n_segments = np.zeros(values.shape, dtype=np.int32)
    next_boundary = np.zeros(values.shape, dtype=np.int32)
    for start in reversed(range(max_length)):
        ends = slice(start + 1, None)
        lengths = np.arange(1, max_length - start + 1)
        squared_error = cum_squares[:, ends] - cum_squares[:, [start]]
        squared_error -= np.square(cum_sums[:, ends] - cum_sums[:, [start]]) / lengths
        cost = penalty + squared_error + min_cost[:, ends]
        min_cost[:, start] = cost.min(axis=1)
        is_tied = cost <= min_cost[:, [start]] + TIE_TOLERANCE
        end = (
            start
            + 1
            + np.where(is_tied, n_segments[:, ends], max_length).argmin(axis=1)
        )
        next_boundary[:, start], n_segments[:, start] = end, n_segments[rows, end] + 1

    segmentations = []
    for row, prices in enumerate(series):
        bounds = [max_length - len(prices)]
        while bounds[-1] < max_length:
            bounds.append(int(next_boundary[row, bounds[-1]]))
        segmentations.append([bound - bounds[0] for bound in bounds])
    return segmentations
