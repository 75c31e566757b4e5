"""Holt's exponential smoothing of each card's log price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.series import log_price_arrays


def smoothed_forecast(
    daily_prices: DataFrame,
    level_weight: float = 0.5,
    trend_weight: float = 0.1,
    steps: int = 7,
) -> DataFrame:
    """Return each card's smoothed level and its forecast ``steps`` observations ahead.

    Each daily price counts as one step; gaps are ignored.
    """

    def update_state(state: Column, log_price: Column) -> Column:
        level = level_weight * log_price + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return F.struct(level.alias("level"), trend.alias("trend"))

    prices = F.col("log_prices")
    final_state = F.col("final")
    initial_state = F.struct(prices[0].alias("level"), F.lit(0.0).alias("trend"))
    return (
        log_price_arrays(daily_prices)
        .withColumn(
            "final",
            F.aggregate(
                F.slice(prices, 2, F.size(prices)), initial_state, update_state
            ),
        )
        .select(
            "card_id",
            F.element_at("days", -1).alias("last_day"),
            F.size("days").cast("bigint").alias("n_days"),
            F.exp(final_state["level"]).alias("level_usd"),
            F.exp(final_state["level"] + steps * final_state["trend"]).alias(
                "forecast_usd"
            ),
        )
    )
