"""Point-in-time feature tables. Only the labels use data from after a row's own day."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import clip
from cardledger.operators.series import card_day_window, price_at_offset
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize

HORIZON_DAYS = 7

RATIO_FEATURES_SCHEMA = """
    set_code string, card_id string, day date, usd double, ratio_1 double, ratio_7 double,
    ratio_28 double, ratio_to_mean double, set_ratio_7 double, target_usd double"""

MOMENTUM_STEPS = (3, 7, 14, 28)
# Number of preceding prices that a card's signals depend on, in addition to its first price.
LOOKBACK_PRICES = max(MOMENTUM_STEPS) + 2
SIGNALS = (
    *(f"momentum_{steps}" for steps in MOMENTUM_STEPS),
    "wobble",
    "spike",
    "novelty",
)

# All in units of natural log price.
OUTLIER_THRESHOLD = 1.5
SPIKE_THRESHOLD = 0.25
TYPICAL_DAILY_MOVE = 0.06

NOVELTY_DAYS = 14


def compute_ratio_features(daily_by_set: DataFrame) -> DataFrame:
    """Add the card's trailing price ratios, its set's weekly ratio and next week's price."""
    usd = F.col("usd")
    ratios = {
        f"ratio_{days}": usd / price_at_offset(-days, "set_code") for days in (1, 7, 28)
    }
    card_ratios = daily_by_set.withColumns(
        {
            **ratios,
            "ratio_to_mean": usd
            / F.avg(usd).over(card_day_window("set_code").rangeBetween(-27, 0)),
            "target_usd": price_at_offset(HORIZON_DAYS, "set_code"),
        }
    )
    card_ratios = materialize(card_ratios, "card_ratios")
    set_ratios = card_ratios.groupBy("set_code", "day").agg(
        F.exp(F.avg(F.log("ratio_7"))).alias("set_ratio_7")
    )
    return lookup_join(
        card_ratios, materialize(set_ratios, "set_ratios"), ["set_code", "day"]
    )


def compute_price_signals(daily_prices: DataFrame, first_day: date) -> DataFrame:
    """Add point-in-time signals and the ``actual_usd`` label to each daily price.

    * ``level``: the log price, or the median of the last three if this one is an outlier.
    * ``momentum_n``: the log return over the last n prices, clipped so that jumps are not mistaken
      for drift.
    * ``wobble``: the deviation of ``level`` from that median. This noise tends to mean-revert.
    * ``spike``: a steep rise above the rolling minimum. Spikes tend to decay.
    * ``novelty``: 1 on the day a card is first listed, decaying with age; 0 if it was listed on the
      price log's ``first_day``. New cards tend to fall in price.
    * ``turbulence``: volatility, measured as the rolling mean of absolute daily log returns.
    """
    return with_novelty(compute_card_signals(daily_prices), first_day)


def with_novelty(signals: DataFrame, first_day: date) -> DataFrame:
    """Replace the first listing date, ``listed``, with the ``novelty`` signal derived from it."""
    novelty = F.exp(-F.datediff("day", "listed") / NOVELTY_DAYS)
    is_new = F.col("listed") > first_day
    return signals.withColumn("novelty", F.when(is_new, novelty).otherwise(0.0)).drop(
        "listed"
    )


def compute_card_signals(daily_prices: DataFrame) -> DataFrame:
    """Compute the signals that need only the card's own prices, and its first ``listed`` date.

    See ``compute_price_signals`` for the signal definitions.
    """
    card_window = card_day_window()
    trailing_window = card_window.rowsBetween(-13, 0)
    log_price = F.col("log_price")
    median = F.col("median")
    level = F.col("level")

    def lag_or_first(value: Column, steps: int) -> Column:
        return F.coalesce(
            F.lag(value, steps).over(card_window), F.first(value).over(card_window)
        )

    def momentum(steps: int) -> Column:
        limit = TYPICAL_DAILY_MOVE * math.sqrt(steps)
        return clip(level - lag_or_first(level, steps), -limit, limit)

    previous_two = lag_or_first(log_price, 1), lag_or_first(log_price, 2)
    median_of_three = F.greatest(
        F.least(*previous_two), F.least(F.greatest(*previous_two), log_price)
    )
    is_outlier = F.abs(log_price - median) >= OUTLIER_THRESHOLD
    abs_return = F.least(
        F.abs(level - lag_or_first(level, 1)), F.lit(2 * TYPICAL_DAILY_MOVE)
    )
    return (
        daily_prices.withColumn("log_price", F.log("usd"))
        .withColumn("median", median_of_three)
        .withColumn("level", F.when(is_outlier, median).otherwise(log_price))
        .select(
            *daily_prices.columns,
            price_at_offset(HORIZON_DAYS).alias("actual_usd"),
            level,
            *[momentum(steps).alias(f"momentum_{steps}") for steps in MOMENTUM_STEPS],
            clip(level - median, -2 * TYPICAL_DAILY_MOVE, 2 * TYPICAL_DAILY_MOVE).alias(
                "wobble"
            ),
            clip(
                level - F.min(level).over(trailing_window) - SPIKE_THRESHOLD,
                0.0,
                OUTLIER_THRESHOLD,
            ).alias("spike"),
            F.first("day").over(card_window).alias("listed"),
            abs_return.alias("move"),
        )
        .withColumn("turbulence", F.avg("move").over(trailing_window))
        .drop("move")
    )


def is_label_known_by(as_of: date) -> Column:
    """Return whether a row's label was known on ``as_of``, so training on it causes no leakage."""
    return F.col("actual_usd").isNotNull() & (
        F.col("day") <= as_of - timedelta(days=HORIZON_DAYS)
    )
