"""Compaction of the price history to one row per day, week or validity interval."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardledger.functions.columns import whole
from cardledger.functions.prices import is_finite
from cardledger.functions.stamps import week_start
from cardledger.operators.series import (
    filter_valid_timestamps,
    filter_complete_rows,
    observations,
    time_columns,
)
from cardledger.operators.skew import mitigate_skew
from cardledger.schemas import CARD_ATTRIBUTES


def latest_row_per_day(log: DataFrame) -> DataFrame:
    """Return the latest row with a finite price per card and day, with the group's ``n_rows``.

    Ties are broken by highest price, then by greatest attributes, so the result is deterministic.
    The log is shuffled once, range-partitioned by day, so each output partition covers few days.
    """

    def aggregate_latest(
        df: DataFrame, keys: Sequence[str], *order_by: str
    ) -> DataFrame:
        latest = F.max(F.struct(*order_by, "usd", *CARD_ATTRIBUTES)).alias("last")
        aggregated = df.groupBy(*keys).agg(latest, F.sum("n_rows").alias("n_rows"))
        return aggregated.select(*keys, "last.*", "n_rows")

    run_keys = ["card_id", *time_columns(log)]
    day_keys = ["day", "card_id"]
    rows = filter_complete_rows(log, "card_id").filter(is_finite(F.col("usd")))
    rows = rows.select(*run_keys, "usd", *CARD_ATTRIBUTES, F.lit(1).alias("n_rows"))
    rows, partition_args = mitigate_skew(
        rows, ["card_id"], lambda hot_rows: aggregate_latest(hot_rows, run_keys)
    )
    daily = aggregate_latest(
        filter_valid_timestamps(rows).repartitionByRange(*partition_args, *day_keys),
        day_keys,
        "snapshot_ts",
    )
    return daily.select(
        "card_id", "day", "snapshot_ts", "usd", *CARD_ATTRIBUTES, "n_rows"
    )


def price_intervals(log: DataFrame) -> DataFrame:
    """Collapse each card's consecutive equal prices into intervals. The latest is open-ended."""
    window = _card_history_window()
    position_columns = {
        "place": F.row_number().over(window),
        "end": F.count("*").over(whole(window)) + 1,
    }
    interval_starts = (
        observations(log)
        .withColumns({**position_columns, "starts": _has_changed(["usd"])})
        .filter("starts")
    )
    next_position = F.coalesce(F.lead("place").over(window), "end")
    return interval_starts.select(
        "card_id",
        *_validity_columns(),
        "usd",
        (next_position - F.col("place")).alias("n_observations")
    )


def attribute_versions(log: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each card's name, collector number, set and rarity."""
    rows = filter_complete_rows(log, "card_id", *CARD_ATTRIBUTES)
    per_run = rows.groupBy("card_id", "stamp").agg(
        F.max(F.struct(*CARD_ATTRIBUTES)).alias("card")
    )
    version_starts = (
        filter_valid_timestamps(per_run.select("card_id", "stamp", "card.*"))
        .withColumn("starts", _has_changed(CARD_ATTRIBUTES))
        .filter("starts")
    )
    version = F.row_number().over(_card_history_window()).alias("version")
    return version_starts.select(
        "card_id", version, *CARD_ATTRIBUTES, *_validity_columns()
    )


def daily_grain_cutoff(last_day: date, keep_days: int) -> date:
    """Return the first date kept at daily grain, rounded down to Monday so no week is split."""
    retention_start = last_day - timedelta(days=keep_days)
    return retention_start - timedelta(days=retention_start.weekday())


def price_bars(daily: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate prices into OHLC bars per card: weekly before ``cutoff``, daily from then on."""
    is_before_cutoff = F.col("day") < cutoff
    return daily.groupBy(
        "card_id",
        F.when(is_before_cutoff, week_start(F.col("day")))
        .otherwise(F.col("day"))
        .alias("period_start"),
        F.when(is_before_cutoff, "week").otherwise("day").alias("grain"),
    ).agg(
        F.min_by("usd", "day").alias("open_usd"),
        F.max("usd").alias("high_usd"),
        F.min("usd").alias("low_usd"),
        F.max_by("usd", "day").alias("close_usd"),
        F.count("*").alias("n_days"),
    )


def _card_history_window() -> WindowSpec:
    return Window.partitionBy("card_id").orderBy("snapshot_ts")


def _has_changed(columns: Sequence[str]) -> Column:
    values = F.struct(*columns)
    return ~values.eqNullSafe(F.lag(values).over(_card_history_window()))


def _validity_columns() -> list[Column]:
    return [
        F.col("snapshot_ts").alias("valid_from"),
        F.lead("snapshot_ts").over(_card_history_window()).alias("valid_to"),
    ]
