"""Resolve the feed for each run and determine the run's outcome."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.stamps import timestamp_literal
from cardledger.functions.status import passes_no_error
from cardledger.operators.manifests import DEFAULT_DATASET, resolve_dataset
from cardledger.operators.skew import lookup_join
from cardledger.operators.validation import UNPRICED, is_kept, is_rejected

OK = "ok"
NO_FEED = "no_feed"
NO_PRICES = "no_prices"
REJECTED = "rejected"


def filter_by_run(df: DataFrame, run_ts: datetime | None) -> DataFrame:
    """Return the rows of the run at ``run_ts``, or all rows if ``run_ts`` is None."""
    return (
        df
        if run_ts is None
        else df.filter(F.col("run_ts") == timestamp_literal(run_ts))
    )


def plan_runs(fetch_runs: DataFrame, dataset_type: str = DEFAULT_DATASET) -> DataFrame:
    """Return each run's ``download_uri`` and any ``failure`` that prevents reading its feed."""
    has_manifest = passes_no_error(F.col("manifest_status"))
    failure = (
        F.when(~has_manifest, "manifest_failed")
        .when(F.col("download_uri").isNull(), "no_dataset")
        .when(~passes_no_error(F.col("feed_status")), "feed_failed")
    )
    return resolve_dataset(fetch_runs, dataset_type).select(
        "run_ts",
        F.when(has_manifest, F.col("download_uri")).alias("download_uri"),
        failure.alias("failure"),
    )


def get_planned_feeds(planned_runs: DataFrame) -> DataFrame:
    """Return the run timestamp and feed URI of each planned run that has no failure."""
    return planned_runs.filter(F.col("failure").isNull()).select(
        "run_ts", "download_uri"
    )


def filter_planned_records(planned_runs: DataFrame, records: DataFrame) -> DataFrame:
    """Keep the landed records that belong to a planned feed, dropping those from other files."""
    return lookup_join(
        records,
        get_planned_feeds(planned_runs),
        ["run_ts", "download_uri"],
        "left_semi",
    )


def compute_run_outcomes(
    planned_runs: DataFrame, validated_records: DataFrame, strict: bool
) -> DataFrame:
    """Return each run's ``outcome``, record counts by validation result, and ``n_rows`` to log.

    A run with invalid records is ``rejected`` if no cards are kept or if ``strict`` is set.
    """
    counts = validated_records.groupBy("run_ts").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_kept()).alias("n_kept"),
        F.count_if(F.col("verdict") == UNPRICED).alias("n_unpriced"),
        F.count_if(is_rejected()).alias("n_rejected"),
    )
    none_kept = F.col("n_kept") == 0
    outcome = (
        F.when(F.col("failure").isNotNull(), F.col("failure"))
        .when(F.col("n_records") == 0, NO_FEED)
        .when((F.col("n_rejected") > 0) & (F.lit(strict) | none_kept), REJECTED)
        .when(none_kept, NO_PRICES)
        .otherwise(OK)
    )
    return (
        planned_runs.join(counts, "run_ts", "left")
        .fillna(0)
        .withColumn("outcome", outcome)
        .withColumn(
            "n_rows", F.when(F.col("outcome") == OK, F.col("n_kept")).otherwise(0)
        )
        .drop("failure")
    )
