"""Approximate aggregations over the raw log, using fixed memory per group."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.prices import is_finite
from cardledger.functions.stamps import week_start
from cardledger.operators.series import filter_valid_timestamps, filter_complete_rows


def estimate_distinct_cards(log: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate the distinct cards and names by set and week, with all subtotals.

    HyperLogLog sketches are built once per set and week, then merged for the subtotals. The
    relative standard error is 1.04 / sqrt(number of buckets): 0.8% by default.
    """

    def build_sketch(col_name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, log2_buckets).alias(col_name)

    weekly_sketches = (
        filter_valid_timestamps(filter_complete_rows(log, "set_code"))
        .groupBy("set_code", week_start(F.col("day")).alias("week"))
        .agg(
            F.count("*").alias("n_rows"),
            build_sketch("card_id"),
            build_sketch("card_name"),
        )
    )
    totals = weekly_sketches.cube("set_code", "week").agg(
        F.lit(["set_week", "set", "week", "total"])[F.grouping_id()].alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("card_id")).alias("n_cards"),
        F.hll_sketch_estimate(F.hll_union_agg("card_name")).alias("n_names"),
    )
    return totals.select("level", "set_code", "week", "n_rows", "n_cards", "n_names")


def estimate_monthly_quantiles(log: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 prices per set and month, within a relative ``rank_error``."""
    quantiles = F.percentile_approx("usd", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        filter_valid_timestamps(
            filter_complete_rows(log, "set_code").filter(is_finite(F.col("usd")))
        )
        .groupBy("set_code", F.trunc("day", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )
