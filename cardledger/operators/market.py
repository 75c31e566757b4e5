"""Market-level price reports: rankings, set indexes, distributions and reprint impact.

The top-k reports filter on ``row_number``. Spark then keeps only k rows per group in each task
before the shuffle, so a large group is never sent to a single task in full.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.quantiles import exact_quantiles
from cardledger.operators.series import card_day_window, price_at_offset
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize


def weekly_movers(
    daily: DataFrame, top: int = 20, min_old_usd: float = 1.0
) -> DataFrame:
    """Rank each day's ``top`` 7-day gainers and losers that started at ``min_old_usd`` or more."""
    ratio = F.col("ratio")
    largest_change_first = F.when(ratio > 1, -ratio).otherwise(ratio)
    rank_window = Window.partitionBy("day", "direction").orderBy(
        largest_change_first, "card_id"
    )
    return (
        daily.withColumn("old_usd", price_at_offset(-7))
        .withColumn("ratio", F.col("usd") / F.col("old_usd"))
        .filter((F.col("old_usd") >= min_old_usd) & (ratio != 1))
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .select("day", "direction", "rank", "card_id", "old_usd", "usd", "ratio")
    )


def top_cards(current_by_set: DataFrame, top: int = 10) -> DataFrame:
    """Return each set's ``top`` cards by price, with their cumulative share of the set's value."""
    rank_window = Window.partitionBy("set_code").orderBy(F.desc("usd"), "card_id")
    ranked = current_by_set.withColumn("rank", F.row_number().over(rank_window))
    set_totals = current_by_set.groupBy("set_code").agg(F.sum("usd").alias("set_usd"))
    share = F.sum("usd").over(rank_window) / F.col("set_usd")
    return (
        ranked.filter(F.col("rank") <= top)
        .join(set_totals, "set_code")
        .select("set_code", "rank", "card_id", "usd", share.alias("cumulative_share"))
    )


def cheapest_printings(daily_by_name: DataFrame) -> DataFrame:
    """Return the cheapest printing and the min, median and max price per card name and day."""
    keys = ["card_name", "day"]
    extra_aggs = [
        F.count("*").alias("n_printings"),
        F.min(F.struct("usd", "card_id"))["card_id"].alias("cheapest_id"),
        F.min("usd").alias("low_usd"),
        F.max("usd").alias("high_usd"),
    ]
    printings = daily_by_name.withColumn("n", F.lit(1))
    price_stats = exact_quantiles(
        printings, keys, "usd", {"median_usd": 0.5}, extra_aggs
    )
    return price_stats.select(
        *keys, "n_printings", "cheapest_id", "low_usd", "median_usd", "high_usd"
    )


def rarity_distribution(daily_by_rarity: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of prices per rarity and day."""
    keys = ["rarity", "day"]
    histogram = daily_by_rarity.groupBy(*keys, "usd").agg(F.count("*").alias("n"))
    mean = F.sum(F.col("usd") * F.col("n")) / F.sum("n")
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    extra_aggs = [F.sum("n").alias("n_cards"), mean.alias("mean_usd")]
    return exact_quantiles(histogram, keys, "usd", probabilities, extra_aggs)


def set_index(daily_by_set: DataFrame) -> DataFrame:
    """Compute each set's daily total value and chain-linked price index.

    Each link uses the cards priced on both the current day and the set's previous priced day.
    Cards are grouped by the day they were last priced. Only the latest of those days can be the
    set's previous day, so no join with the set's calendar is needed.
    """
    card_window = card_day_window("set_code")
    cohorts = (
        daily_by_set.withColumns(
            {
                "prev_day": F.lag("day").over(card_window),
                "prev_usd": F.lag("usd").over(card_window),
            }
        )
        .groupBy("set_code", "day", "prev_day")
        .agg(
            F.count("*").alias("n_cards"),
            F.sum("usd").alias("total_usd"),
            (F.sum("usd") / F.sum("prev_usd")).alias("growth"),
        )
    )
    daily_totals = cohorts.groupBy("set_code", "day").agg(
        F.sum("n_cards").alias("n_cards"),
        F.sum("total_usd").alias("total_usd"),
        F.max("prev_day").alias("linked_day"),
        F.max_by("growth", "prev_day").alias("growth"),
    )
    set_window = Window.partitionBy("set_code").orderBy("day")
    has_common_cards = F.col("linked_day") == F.lag("day").over(set_window)
    link_ratio = F.when(has_common_cards, F.col("growth")).otherwise(1.0)
    index = 100 * F.product("link").over(set_window)
    return daily_totals.withColumn("link", link_ratio).select(
        "set_code", "day", "n_cards", "total_usd", index.alias("price_index")
    )


def reprint_impact(daily_by_name: DataFrame, days: int = 7) -> DataFrame:
    """Measure the price change of older printings from ``days`` before to ``days`` after a reprint.

    To avoid a self-join, each printing's first appearance is keyed by its own day and each log
    return by the midpoint of its period. One aggregation per name and day then combines the two.
    """
    is_first_day = F.row_number().over(card_day_window("card_name")) == 1
    log_return = F.log(F.col("usd") / price_at_offset(-2 * days, "card_name"))
    event_day = F.when(F.col("debut"), F.col("day")).otherwise(F.date_sub("day", days))
    return (
        daily_by_name.withColumns({"debut": is_first_day, "move": log_return})
        .groupBy("card_name", event_day.alias("day"))
        .agg(
            F.count_if("debut").alias("n_new"),
            F.count("move").alias("n_older"),
            F.exp(F.avg("move")).alias("mean_ratio"),
        )
        .filter((F.col("n_new") > 0) & (F.col("n_older") > 0))
    )


def new_card_curve(
    daily_by_rarity: DataFrame, first_day: date, warm_up_days: int = 7
) -> DataFrame:
    """Compute the median price of new cards relative to their first price, by rarity and age.

    Cards first seen within ``warm_up_days`` of the log's ``first_day`` are not considered new.
    """
    card_window = card_day_window("rarity")
    starts_after_warm_up = F.col("start") > first_day + timedelta(days=warm_up_days)
    relative_prices = daily_by_rarity.withColumns(
        {
            "start": F.first("day").over(card_window),
            "ratio": F.col("usd") / F.first("usd").over(card_window),
        }
    )
    # For a series that starts during warm-up, the first row is enough to mark the card as not new.
    relative_prices = materialize(
        relative_prices.filter(starts_after_warm_up | (F.col("day") == F.col("start"))),
        "new_series",
    )
    new_cards = (
        relative_prices.groupBy("card_id")
        .agg(F.min("start").alias("start"))
        .filter(starts_after_warm_up)
    )
    keys = ["rarity", "age_days"]
    histogram = (
        lookup_join(relative_prices, new_cards, ["card_id", "start"], "left_semi")
        .withColumn("age_days", F.datediff("day", "start"))
        .groupBy(*keys, "ratio")
        .agg(F.count("*").alias("n"))
    )
    n_cards = F.sum("n").alias("n_cards")
    return exact_quantiles(histogram, keys, "ratio", {"median_ratio": 0.5}, [n_cards])
