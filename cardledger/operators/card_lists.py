"""Valuation of card collections."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.as_of import with_price_as_of
from cardledger.operators.series import closing_prices, get_priced_date_range
from cardledger.operators.skew import lookup_join


def value_when_added(entries: DataFrame, price_log: DataFrame) -> DataFrame:
    """Return each entry's unit price and total value as of the time it was added."""
    priced = with_price_as_of(entries, "added_at", price_log)
    value = F.col("usd") * F.col("quantity")
    return priced.select("entry_id", "priced_at", "usd", value.alias("value_usd"))


def value_by_week(entries: DataFrame, price_log: DataFrame) -> DataFrame:
    """Value each list on every Sunday in the log's date range, at the latest prices known then.

    Each entry is joined once to an array of its card's Sunday prices. It is exploded into weeks
    only just before aggregation, which avoids shuffling one row per entry and week.
    """
    first_day, last_day = get_priced_date_range(price_log)
    first_sunday = first_day + timedelta(days=6 - first_day.weekday())
    last_week = (last_day - first_sunday).days // 7

    def week_index(day: Column) -> Column:
        return F.greatest(
            F.ceil(F.datediff(day, F.lit(first_sunday)) / 7), F.lit(0)
        ).cast("int")

    closes = closing_prices(price_log, week_index(F.col("day")).alias("week"))
    closes = closes.filter(F.col("week") <= last_week)
    holdings = (
        entries.filter((F.col("quantity") > 0) & F.col("added_at").isNotNull())
        .withColumn("held_from", week_index(F.col("added_at").cast("date")))
        .filter(F.col("held_from") <= last_week)
    )
    usd = F.get("sunday_prices", F.col("week") - F.col("priced_from"))
    return (
        lookup_join(
            holdings,
            _forward_fill_weekly_prices(closes, last_week),
            ["card_id"],
            "left",
        )
        .withColumn("week", F.explode(F.sequence("held_from", F.lit(last_week))))
        .groupBy(
            "list_id", F.date_add(F.lit(first_sunday), 7 * F.col("week")).alias("day")
        )
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(usd.isNull()).alias("n_unpriced"),
            F.coalesce(F.sum(usd * F.col("quantity")), F.lit(0.0)).alias("value_usd"),
        )
    )


def _forward_fill_weekly_prices(closes: DataFrame, last_week: int) -> DataFrame:
    """Build each card's array of weekly prices from ``priced_from`` on, forward-filling gaps."""
    week_window = Window.partitionBy("card_id").orderBy("week")
    n_weeks = F.lead("week", default=last_week + 1).over(week_window) - F.col("week")
    segments = F.sort_array(F.collect_list(F.struct("week", "prices")))
    return (
        closes.withColumn("prices", F.array_repeat("usd", n_weeks))
        .groupBy("card_id")
        .agg(
            F.min("week").alias("priced_from"),
            F.flatten(segments["prices"]).alias("sunday_prices"),
        )
    )
