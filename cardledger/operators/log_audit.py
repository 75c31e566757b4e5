"""Data quality checks on the price log written by the daily job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import whole
from cardledger.functions.prices import is_finite
from cardledger.operators.series import (
    card_day_window,
    filter_valid_timestamps,
    filter_complete_rows,
    logged_days,
    observations,
)
from cardledger.schemas import CARD_ATTRIBUTES


def compute_run_counts(log: DataFrame) -> DataFrame:
    """Count rows and distinct cards per run, with the ``row_change`` from the previous run."""
    counts = log.groupBy("stamp").agg(
        F.count("*").alias("n_rows"), F.count_distinct("card_id").alias("n_cards")
    )
    # The unpartitioned window is safe: it holds one row per run, regardless of card count.
    prev_row_count = F.lag("n_rows").over(Window.orderBy("snapshot_ts"))
    return filter_valid_timestamps(counts).select(
        "snapshot_ts",
        "n_rows",
        "n_cards",
        (F.col("n_rows") - prev_row_count).alias("row_change"),
    )


def find_incomplete_runs(
    run_counts: DataFrame, min_share: float = 0.9, lookback_days: int = 7
) -> DataFrame:
    """Return runs whose card count is below ``min_share`` of the prior ``lookback_days`` maximum.

    ``made_up`` is true if another run on the same day met the threshold. ``run_counts`` is the
    output of ``compute_run_counts``, so the windows hold one row per run.
    """
    day_window = Window.orderBy(F.unix_date(F.col("snapshot_ts").cast("date")))
    baseline_count = F.max("n_cards").over(day_window.rangeBetween(-lookback_days, -1))
    same_day_max = F.max("n_cards").over(day_window.rangeBetween(0, 0))
    return run_counts.select(
        "snapshot_ts",
        "n_cards",
        baseline_count.alias("usual_cards"),
        F.try_divide("n_cards", baseline_count).alias("share"),
        (F.try_divide(same_day_max, baseline_count) >= min_share).alias("made_up"),
    ).filter(F.col("share") < min_share)


def find_duplicate_ids(log: DataFrame) -> DataFrame:
    """Return cards logged more than once in a run. ``n_variants`` is 1 for exact duplicates."""
    finite_usd = F.when(is_finite(F.col("usd")), F.col("usd"))
    duplicates = (
        filter_complete_rows(log, "card_id")
        .groupBy("stamp", "card_id", *CARD_ATTRIBUTES, "usd")
        .count()
        .groupBy("stamp", "card_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.min(finite_usd).alias("low_usd"),
            F.max(finite_usd).alias("high_usd"),
        )
        .filter(F.col("n_rows") > 1)
    )
    return filter_valid_timestamps(duplicates).select(
        "snapshot_ts", *duplicates.drop("stamp").columns
    )


def audit_schedule(fetch_runs: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each scheduled day as ``logged``, ``missed`` or ``not_logged``."""
    run_counts = fetch_runs.groupBy(F.col("run_ts").cast("date").alias("day")).agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("run_kind") == "retry").alias("n_retries"),
    )
    calendar = run_counts.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    snapshot_counts = (
        filter_valid_timestamps(log.groupBy("stamp").count())
        .groupBy("day")
        .agg(F.count("*").alias("n_snapshots"), F.sum("count").alias("n_rows"))
    )
    card_counts = (
        filter_valid_timestamps(log)
        .groupBy("day")
        .agg(F.count_distinct("card_id").alias("n_cards"))
    )
    state = (
        F.when(F.col("n_rows") > 0, "logged")
        .when(F.col("n_runs") == 0, "missed")
        .otherwise("not_logged")
    )
    return (
        calendar.join(run_counts, "day", "left")
        .join(snapshot_counts, "day", "left")
        .join(card_counts, "day", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def find_price_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of logged days on which a previously logged card is missing.

    Gaps are detected as jumps in the calendar row number between a card's consecutive
    observations, which avoids generating a row for every missing card-day.
    """
    # The calendar has one row per logged day, which bounds both its window and its broadcast.
    day_window = Window.orderBy("day")
    calendar = logged_days(log).select(
        "day",
        F.row_number().over(day_window).alias("number"),
        F.lag("day").over(day_window).alias("day_before"),
        F.lead("day").over(day_window).alias("day_after"),
        F.count("*").over(whole(day_window)).alias("last_number"),
        F.max("day").over(whole(day_window)).alias("last_day"),
    )
    next_day_number = F.lead("number").over(card_day_window())
    return (
        observations(log)
        .select("card_id", "day")
        .repartition("card_id")
        .join(F.broadcast(calendar), "day")
        .select(
            "card_id",
            F.col("day_after").alias("from_day"),
            F.coalesce(F.lead("day_before").over(card_day_window()), "last_day").alias(
                "to_day"
            ),
            (F.coalesce(next_day_number - 1, "last_number") - F.col("number")).alias(
                "n_days"
            ),
            next_day_number.isNull().alias("still_open"),
        )
        .filter(F.col("n_days") > 0)
    )


def find_price_outliers(daily: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return daily prices at least ``factor`` times above, or below, both adjacent prices."""
    usd = F.col("usd")
    prev_usd = F.col("prev_usd")
    next_usd = F.col("next_usd")
    too_high = (usd >= prev_usd * factor) & (usd >= next_usd * factor)
    too_low = (usd <= prev_usd / factor) & (usd <= next_usd / factor)
    return (
        daily.withColumns(
            {
                "prev_usd": F.lag("usd").over(card_day_window()),
                "next_usd": F.lead("usd").over(card_day_window()),
            }
        )
        .filter(too_high | too_low)
        .withColumn("kind", F.when(too_high, "high").otherwise("low"))
        .withColumn("repaired_usd", (prev_usd + next_usd) / 2)
    )
