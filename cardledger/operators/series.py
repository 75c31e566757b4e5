"""Build one clean price time series per card from raw log rows.

The log may hold any number of rows for one card. ``observations`` and ``daily_prices`` reduce
them to one row per run or per day, with partial aggregation before the first shuffle. Every
per-card window and array in this library is built on that output, so its size is bounded by the
number of runs or days, even for a hot key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardledger.functions.columns import all_not_null, evaluate_once
from cardledger.functions.prices import is_finite, is_positive
from cardledger.functions.stamps import parse_run_id_date, parse_stamp
from cardledger.operators.skew import mitigate_skew


def time_columns(df: DataFrame) -> list[str]:
    """Return the names of the ledger's typed time columns if present, otherwise ``["stamp"]``."""
    typed_cols = ["snapshot_ts", "run_id"]
    return typed_cols if set(typed_cols) <= set(df.columns) else ["stamp"]


def with_time_columns(df: DataFrame) -> DataFrame:
    """Add ``snapshot_ts`` and ``day`` parsed from ``stamp``; both are null if it is invalid.

    In a ledger, ``day`` derives from the partition column, so filters on it prune partitions.
    """
    if "run_id" in time_columns(df):
        return df.withColumn("day", parse_run_id_date(F.col("run_id")))
    parsed = df.withColumn("snapshot_ts", evaluate_once(parse_stamp(F.col("stamp"))))
    return parsed.withColumn("day", F.col("snapshot_ts").cast("date"))


def filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Keep the rows with a valid timestamp, adding ``snapshot_ts`` and ``day``."""
    return with_time_columns(df).filter(F.col("snapshot_ts").isNotNull())


def parse_distinct_timestamps(log: DataFrame) -> DataFrame:
    """Deduplicate the log's timestamps and parse them, avoiding per-row parsing."""
    return with_time_columns(log.select(*time_columns(log)).distinct())


def filter_complete_rows(log: DataFrame, *required_cols: str) -> DataFrame:
    """Keep the log rows in which all ``required_cols`` are non-null."""
    return log.filter(all_not_null(*required_cols))


def filter_positive_prices(log: DataFrame) -> DataFrame:
    """Keep the log rows with a finite, positive price."""
    return log.filter(is_positive(F.col("usd")))


def repartition_by_card(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition by card so that per-card aggregations and windows need no further shuffle.

    For hot keys, rows that differ only in ``usd`` are pre-aggregated to the maximum price.
    Invalid prices must therefore be filtered out first.
    """
    keys = [*by, "card_id"]
    group_cols = [name for name in prices.columns if name != "usd"]

    def keep_max_price(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(F.max("usd").alias("usd"))

    df, partition_args = mitigate_skew(
        filter_complete_rows(prices, *keys), keys, keep_max_price
    )
    return df.repartition(*partition_args, *keys)


def observations(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest finite price logged for each card and run.

    ``by`` lists additional grouping columns, such as the set. Rows with nulls in them are dropped.
    """
    keys = [*by, "card_id"]
    valid_rows = filter_complete_rows(log, *keys).filter(is_finite(F.col("usd")))
    max_prices = valid_rows.groupBy(*keys, *time_columns(log)).agg(
        F.max("usd").alias("usd")
    )
    return filter_valid_timestamps(max_prices).select(
        *keys, "snapshot_ts", "day", "usd"
    )


def daily_prices(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per card and day, with the highest positive price of that day's latest run."""
    return closing_prices(log, F.col("day"), by)


def closing_prices(log: DataFrame, period: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return each card's last daily price per ``period``, an expression derived from ``day``."""
    valid_rows = filter_valid_timestamps(
        filter_positive_prices(filter_complete_rows(log, *by, "card_id"))
    )
    closing_price = F.max(F.struct("snapshot_ts", "usd"))["usd"]
    return valid_rows.groupBy("card_id", *by, period).agg(closing_price.alias("usd"))


def latest_prices(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each card's latest finite price as ``usd``, with its ``priced_at`` timestamp."""
    keys = [*by, "card_id"]
    valid_rows = filter_valid_timestamps(
        filter_complete_rows(log, *keys).filter(is_finite(F.col("usd")))
    )
    return keep_latest_per_key(
        valid_rows.withColumnRenamed("snapshot_ts", "priced_at"), keys
    )


def keep_latest_per_key(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate prices to the latest ``priced_at`` per key, breaking ties by highest ``usd``."""
    latest = prices.groupBy(*keys).agg(
        F.max(F.struct("priced_at", "usd")).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def logged_days(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct days with at least one observation."""
    valid_rows = log.filter(all_not_null(*by, "card_id") & is_finite(F.col("usd")))
    return parse_distinct_timestamps(valid_rows).select("day").dropna().distinct()


def get_priced_date_range(log: DataFrame, by: Sequence[str] = ()) -> tuple[date, date]:
    """Return the first and last day with a daily price, parsing each distinct timestamp once."""
    return get_date_range(logged_days(filter_positive_prices(log), by))


def get_date_range(df: DataFrame) -> tuple[date, date]:
    """Return the minimum and maximum ``day``, or a placeholder date for both if there is none."""
    first_day, last_day = df.agg(F.min("day"), F.max("day")).first()
    return (first_day, last_day) if first_day else (date(1970, 1, 1), date(1970, 1, 1))


def log_price_arrays(daily: DataFrame) -> DataFrame:
    """Collect each card's ``days`` and natural ``log_prices`` into arrays sorted by day."""
    points = F.sort_array(
        F.collect_list(F.struct("day", F.log("usd").alias("log_price")))
    )
    return daily.groupBy("card_id").agg(
        points["day"].alias("days"), points["log_price"].alias("log_prices")
    )


def card_day_window(*by: str) -> WindowSpec:
    """Return a per-card window ordered by day, with ``rangeBetween`` offsets in calendar days."""
    return Window.partitionBy(*by, "card_id").orderBy(F.unix_date("day"))


def price_at_offset(days: int, *by: str) -> Column:
    """Return the card's daily price exactly ``days`` later (earlier if negative), or null."""
    return F.max("usd").over(card_day_window(*by).rangeBetween(days, days))
