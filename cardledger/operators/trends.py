"""Time series statistics over each card's daily prices."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.series import card_day_window

# Standard deviations below this threshold are treated as floating-point error.
NOISE_FLOOR = 1e-9


def summarize_prices(daily: DataFrame) -> DataFrame:
    """Return each card's date range, latest price, price range, first peak day and max drawdown."""
    running_max = F.max("usd").over(
        card_day_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    prev_max = F.max("usd").over(
        card_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_high = F.coalesce(F.col("usd") > prev_max, F.lit(True))
    return (
        daily.withColumns(
            {"drawdown": 1 - F.col("usd") / running_max, "sets_record": is_new_high}
        )
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max_by("usd", "day").alias("last_usd"),
            F.min("usd").alias("low_usd"),
            F.max("usd").alias("high_usd"),
            F.max(F.when(F.col("sets_record"), F.col("day"))).alias("high_day"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def with_price_changes(daily: DataFrame) -> DataFrame:
    """Add the change from each card's previous price, regardless of any gap between the dates."""
    prev_usd = F.lag("usd").over(card_day_window())
    return daily.withColumns(
        {
            "prev_usd": prev_usd,
            "gap_days": F.datediff("day", F.lag("day").over(card_day_window())),
            "change_usd": F.col("usd") - prev_usd,
            "ratio": F.col("usd") / prev_usd,
        }
    )


def forward_fill_prices(daily: DataFrame, last_day: date) -> DataFrame:
    """Forward-fill each price until the card's next price, or through ``last_day`` if none."""
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(card_day_window()), 1), F.lit(last_day)
    )
    return (
        daily.withColumn("oldest", F.datediff(fill_end_date, "day"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "card_id", F.date_add("day", "age_days").alias("day"), "usd", "age_days"
        )
    )


def rolling_stats(daily: DataFrame) -> DataFrame:
    """Compute moving averages, range and volatility over the trailing 7 and 30 calendar days."""
    window_7d = card_day_window().rangeBetween(-6, 0)
    window_30d = card_day_window().rangeBetween(-29, 0)
    is_consecutive_day = F.datediff("day", F.lag("day").over(card_day_window())) == 1
    log_return = F.when(
        is_consecutive_day, F.log(F.col("usd") / F.lag("usd").over(card_day_window()))
    )
    volatility = F.col("volatility_30")
    return (
        daily.withColumn("log_return", log_return)
        .select(
            "card_id",
            "day",
            F.avg("usd").over(window_7d).alias("mean_7"),
            F.count("*").over(window_30d).alias("n_30"),
            F.avg("usd").over(window_30d).alias("mean_30"),
            F.min("usd").over(window_30d).alias("low_30"),
            F.max("usd").over(window_30d).alias("high_30"),
            F.stddev_samp("log_return").over(window_30d).alias("volatility_30"),
        )
        .withColumn(
            "volatility_30", F.when(volatility < NOISE_FLOOR, 0.0).otherwise(volatility)
        )
    )
