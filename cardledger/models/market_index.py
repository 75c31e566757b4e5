"""A market price index that controls for changes in which cards are priced.

Log price follows a two-way fixed effects model: a card effect plus a day effect. Demeaning each
card's log prices removes the card effects and leaves normal equations with one unknown per day.
All work that scales with the number of cards runs in Spark; only aggregates per day, or per pair
of days, are collected to the driver.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import array_sum, evaluate_once
from cardledger.models.shipping import register_pickle_by_value
from cardledger.operators.series import log_price_arrays
from cardledger.workspace import materialize

register_pickle_by_value(__name__)

# Up to this many days, the dense overlap matrix is built in one pass; it takes 32 MB at the limit.
MAX_MATRIX_DAYS = 2048
CARDS_PER_BATCH = 1024
TOLERANCE = 1e-13

# Takes a value per day, averages it over each card's days, and sums those averages by day.
OverlapOperator = Callable[[np.ndarray], np.ndarray]


def market_index(
    daily_prices: DataFrame, max_matrix_days: int = MAX_MATRIX_DAYS
) -> DataFrame:
    """Compute the daily ``market_index``, with a base of 100 on the first day.

    The index is null for days that are not connected to the first day by a chain of shared cards.
    """
    card_series = log_price_arrays(daily_prices).withColumn(
        "mean", evaluate_once(array_sum(F.col("log_prices")) / F.size("log_prices"))
    )
    card_series = materialize(
        card_series.withColumn("days", F.transform("days", F.unix_date)), "card_series"
    )
    prices = card_series.select(
        "mean", F.inline(F.arrays_zip("days", "log_prices")).alias("day", "log")
    )
    aggregates = F.count("*").alias("n_cards"), F.sum(
        F.col("log") - F.col("mean")
    ).alias("excess")
    daily_stats = prices.groupBy("day").agg(*aggregates).toArrow().sort_by("day")
    calendar, n_cards, demeaned_sums = (
        column.to_numpy() for column in daily_stats.columns
    )
    if len(calendar) <= max_matrix_days:
        apply_overlap = _build_overlap_matrix(card_series, calendar).dot
    else:
        apply_overlap = _build_distributed_overlap_operator(card_series, calendar)
    index = 100 * np.exp(_solve_day_effects(apply_overlap, n_cards, demeaned_sums))
    daily_stats = daily_stats.append_column(
        "market_index", pa.array(index, from_pandas=True)
    )
    return daily_prices.sparkSession.createDataFrame(daily_stats).select(
        F.date_from_unix_date("day").alias("day"), "n_cards", "market_index"
    )


def _build_overlap_matrix(card_series: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """For each pair of days, sum 1 / (the card's priced days) over the cards priced on both."""
    n_days = len(calendar)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix = np.zeros((n_days, n_days))
        for batch in batches:
            for chunk in itertools.batched(batch["days"], CARDS_PER_BATCH):
                incidence = np.zeros((len(chunk), n_days))
                for row, days in enumerate(chunk):
                    incidence[row, calendar.searchsorted(days)] = len(days) ** -0.5
                matrix += incidence.T @ incidence
        flat_indices = np.flatnonzero(matrix)
        yield pd.DataFrame({"cell": flat_indices, "weight": matrix.flat[flat_indices]})

    partial_sums = card_series.select("days").mapInPandas(
        aggregate_partition, "cell bigint, weight double"
    )
    flat_indices, weights = partial_sums.groupBy("cell").sum("weight").toArrow().columns
    matrix = np.zeros((n_days, n_days))
    matrix.flat[flat_indices.to_numpy()] = weights.to_numpy()
    return matrix


def _build_distributed_overlap_operator(
    card_series: DataFrame, calendar: np.ndarray
) -> OverlapOperator:
    """Build a matrix-free overlap operator, for when the matrix is too large to hold in memory.

    Each call to the operator runs one Spark job.
    """

    def apply_overlap(values: np.ndarray) -> np.ndarray:
        values_by_offset = np.zeros(calendar[-1] - calendar[0] + 1)
        values_by_offset[calendar - calendar[0]] = values
        card_values = F.transform(
            "days", lambda day: F.lit(values_by_offset)[day - int(calendar[0])]
        )
        daily_sums = (
            card_series.withColumn(
                "average", evaluate_once(array_sum(card_values) / F.size("days"))
            )
            .select(F.explode("days").alias("day"), "average")
            .groupBy("day")
            .agg(F.sum("average").alias("total"))
        )
        return daily_sums.toArrow().sort_by("day")["total"].to_numpy()

    return apply_overlap


def _solve_day_effects(
    apply_overlap: OverlapOperator, n_cards: np.ndarray, demeaned_sums: np.ndarray
) -> np.ndarray:
    """Solve for the day effects by conjugate gradients, with the first day's fixed at zero."""
    is_base_day = np.arange(len(n_cards)) == 0
    is_connected = is_base_day
    while (
        is_reachable := apply_overlap(is_connected.astype(float)) > 0
    ).sum() > is_connected.sum():
        is_connected = is_reachable
    is_free = is_connected & ~is_base_day

    effects = np.zeros(len(n_cards))
    residual = demeaned_sums * is_free
    direction = residual / n_cards
    sq_norm = residual @ direction
    threshold = sq_norm * TOLERANCE**2
    while sq_norm > threshold:
        matvec = (n_cards * direction - apply_overlap(direction)) * is_free
        step_size = sq_norm / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / n_cards)
        direction = residual / n_cards + sq_norm / prev_sq_norm * direction
    return np.where(is_connected, effects, np.nan)
