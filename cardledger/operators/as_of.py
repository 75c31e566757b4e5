"""As-of join that looks up a card's price at a given timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import all_not_null
from cardledger.operators.series import observations
from cardledger.operators.skew import lookup_join


def with_price_as_of(
    df: DataFrame, timestamp_col: str, price_log: DataFrame
) -> DataFrame:
    """Add ``priced_at`` and ``usd``: the card's latest logged price at or before ``timestamp_col``.

    Input rows can be heavily skewed by card, so they are kept out of the per-card window. Only
    their distinct days enter it, and are forward-filled with the price at the start of the day.
    Each row then joins on card and day, and matches either that price or one from that day's runs.
    """
    lookups = df.withColumn("_asked_day", F.col(timestamp_col).cast("date"))
    lookup_days = (
        lookups.filter(all_not_null("card_id", timestamp_col))
        .select("card_id", "_asked_day", F.col("_asked_day").alias("day"))
        .distinct()
    )
    timeline = observations(price_log).unionByName(
        lookup_days, allowMissingColumns=True
    )
    time_window = Window.partitionBy("card_id").orderBy(
        "day", F.col("snapshot_ts").asc_nulls_first()
    )
    fill_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals = timeline.select(
        "card_id",
        "day",
        F.last("_asked_day", ignorenulls=True).over(fill_window).alias("_asked_day"),
        F.last("snapshot_ts", ignorenulls=True).over(fill_window).alias("priced_at"),
        F.last("usd", ignorenulls=True).over(fill_window).alias("usd"),
        F.lead("snapshot_ts").over(time_window).alias("_until"),
    ).filter(F.col("_asked_day") == F.col("day"))
    lookup_ts = F.col(timestamp_col)
    valid_until = F.col("_until")
    in_interval = (F.col("priced_at") <= lookup_ts) & (
        valid_until.isNull() | (lookup_ts < valid_until)
    )
    priced = lookup_join(
        lookups, intervals.drop("day"), ["card_id", "_asked_day"], "left", in_interval
    )
    return priced.drop("_asked_day", "_until")
