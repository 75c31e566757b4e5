"""One-week value at risk of card collections, by historical simulation."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import array_sum
from cardledger.operators.series import price_at_offset
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize


def value_at_risk(
    entries: DataFrame, daily_prices: DataFrame, one_in: int = 20
) -> DataFrame:
    """Value each list at the latest prices and under the worst ``1 / one_in`` of historical weeks.

    A scenario is a day on which some card has both a price and a price seven days earlier. It
    scales each card by the ratio of the two, and leaves cards missing either unchanged.
    ``bad_week_usd`` is the highest of a list's tail totals and ``tail_usd`` is their mean; both
    are null if there are no scenarios.

    Each holding is shuffled with its card's factors as a single array, and is exploded into
    scenarios only just before aggregation. A large list is aggregated across many tasks.
    """
    card_factors = materialize(_weekly_price_factors(daily_prices), "moves")
    scenario_days = (
        card_factors.select(F.inline("moves")).agg(F.collect_set("day")).first()[0]
    )
    card_factors = card_factors.select(
        "card_id", "last_usd", _scenario_factors(scenario_days).alias("factors")
    )
    holdings = entries.filter(F.col("quantity") > 0).select(
        "list_id", "card_id", "quantity"
    )
    scenario_totals = (
        lookup_join(holdings, card_factors, ["card_id"])
        .select(
            "list_id", (F.col("quantity") * F.col("last_usd")).alias("value"), "factors"
        )
        .hint("rebalance", "list_id")
        .select("list_id", "value", F.posexplode("factors").alias("scenario", "factor"))
        .groupBy("list_id", "scenario")
        .agg(F.sum(F.col("value") * F.col("factor")).alias("total"))
    )
    total = F.col("total")
    is_baseline = F.col("scenario") == 0
    sorted_totals = F.sort_array(F.collect_list(F.when(~is_baseline, total)))
    tail_totals = F.slice(sorted_totals, 1, math.ceil(len(scenario_days) / one_in))
    return scenario_totals.groupBy("list_id").agg(
        F.max(F.when(is_baseline, total)).alias("value_usd"),
        F.array_max(tail_totals).alias("bad_week_usd"),
        F.try_divide(array_sum(tail_totals), F.size(tail_totals)).alias("tail_usd"),
    )


def _weekly_price_factors(daily_prices: DataFrame) -> DataFrame:
    """Return each card's latest price and its week-over-week price ``factor`` for each ``day``."""
    with_factor = daily_prices.withColumn("factor", F.col("usd") / price_at_offset(-7))
    day_factor = F.when(F.col("factor").isNotNull(), F.struct("day", "factor"))
    last_usd = F.max_by("usd", "day").alias("last_usd")
    return with_factor.groupBy("card_id").agg(
        last_usd, F.collect_list(day_factor).alias("moves")
    )


def _scenario_factors(days: list[date]) -> Column:
    """Build an array of the baseline factor 1, then the card's factor for each day in date order."""
    missing_days = F.array_except(F.lit(days).cast("array<date>"), F.col("moves.day"))
    defaults = F.transform(
        missing_days, lambda day: F.struct(day.alias("day"), F.lit(1.0).alias("factor"))
    )
    return F.array_prepend(F.sort_array(F.concat("moves", defaults))["factor"], 1.0)
