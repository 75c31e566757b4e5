"""Queries that model, compare and forecast prices."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.stamps import week_start
from cardledger.jobs import training
from cardledger.jobs.ingest import ingest_to_ledger
from cardledger.jobs.retraining import retrain_on_ledger
from cardledger.models import features, paths
from cardledger.models.appraisal import evaluate_price_estimates, estimate_prices
from cardledger.models.backtest import backtest
from cardledger.models.market_index import market_index
from cardledger.models.neighbors import find_nearest_neighbors
from cardledger.models.regimes import detect_price_regimes
from cardledger.models.risk import value_at_risk
from cardledger.models.smoothing import smoothed_forecast
from cardledger.models.trading import simulate_trades
from cardledger.operators.runs import plan_runs, filter_planned_records
from cardledger.operators.series import (
    daily_prices,
    repartition_by_card,
    filter_positive_prices,
)
from cardledger.sources.ledger import Ledger
from cardledger.sources.partitioned import PartitionedTable
from cardledger.sources.tables import read_table
from cardledger.sources.versioned import VersionedTable
from cardledger.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)


def like_for_like_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market index using card and day fixed effects.

    A simple average jumps when expensive cards are added or a run is incomplete. This index avoids
    that composition bias by using only within-card price changes.
    """
    return market_index(daily_prices(read_table(spark, data_dir, "price_log")))


def smoothed_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each card's price seven observations ahead using exponential smoothing with trend.

    Requires no training and uses only the card's own price series.
    """
    return smoothed_forecast(daily_prices(read_table(spark, data_dir, "price_log")))


def price_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points where a card's price shifted to a new level.

    Returns one row per segment between change points, with its geometric mean price.
    """
    return detect_price_regimes(daily_prices(read_table(spark, data_dir, "price_log")))


def similar_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's five nearest neighbors by weekly price correlation over twelve weeks.

    Neighbors can come from any set and can serve as comparables. The search is approximate: each
    neighbor's correlation is less than 0.01 below that of the true fifth-nearest neighbor, at worst.
    """
    return find_nearest_neighbors(
        paths.compute_weekly_paths(read_table(spark, data_dir, "price_log"))
    )


def cluster_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into eight clusters by the shape of their recent price paths.

    Clustering ignores the price level. Each cluster's centroid and size are persisted, and
    ``distance`` measures how well a card fits its cluster.
    """
    clusters_table = VersionedTable(
        spark, scratch_path(spark, "clusters"), paths.CLUSTERS_SCHEMA
    )
    weekly_paths = paths.compute_weekly_paths(read_table(spark, data_dir, "price_log"))
    return paths.cluster_paths(weekly_paths, clusters_table)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table for external models, with one row per set, card and day.

    The ratio features use no future data. The label is ``target_usd``, the price one week later.
    """
    price_log = read_table(spark, data_dir, "price_log").select(
        "set_code", "card_id", "stamp", "usd"
    )
    daily = daily_prices(
        repartition_by_card(filter_positive_prices(price_log), by=["set_code"]),
        by=["set_code"],
    )
    path = scratch_path(spark, "features")
    table = PartitionedTable(spark, path, features.RATIO_FEATURES_SCHEMA, ["day"])
    # Rebalancing by week keeps a card's rows adjacent, so repeated IDs compress well in the shuffle.
    feature_rows = features.compute_ratio_features(daily).withColumn(
        "week", week_start(F.col("day"))
    )
    table.append(feature_rows.hint("rebalance", "week"), clustered=True)
    return table.read()


def backtest_simple_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baseline forecasts at horizons of 1, 7 and 28 days.

    The baselines are the last price, a two-week mean and a two-week trend extrapolation. A trained
    model is only useful if it outperforms them.
    """
    return backtest(daily_prices(read_table(spark, data_dir, "price_log")))


def forecast_week_ahead_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast week-ahead prices with prediction intervals, holding out the last 28 days.

    The intervals target 80% coverage. ``actual_usd`` contains the observed price where available.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return training.train_and_forecast(price_log, scratch_path(spark, "forecaster"))


def predict_price_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher price next week, holding out the last 28 days.

    ``rose`` contains the observed outcome where available.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return training.train_and_predict_rises(
        price_log, scratch_path(spark, "rise_model")
    )


def estimate_unpriced_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every catalog card from its rarity, type, age, set and name.

    This imputes prices for cards missing from the log. Priced cards also get an estimate, computed
    without their own price, and the error on those cards is logged.
    """
    estimates = materialize(
        estimate_prices(read_table(spark, data_dir, "card_catalog")), "estimates"
    )
    logger.info("Appraised the catalog: %s", evaluate_price_estimates(estimates))
    return estimates


def retrain_and_score_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds and replay the retraining and scoring cycle for each in arrival order.

    Returns one row per card and day with the week-ahead forecast, its model's promotion date, the
    error metrics that decided whether the cycle's challenger was promoted, and the cycle's data
    cutoff date.
    """
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    fetch_runs = read_table(spark, data_dir, "fetch_runs")
    records = read_table(spark, data_dir, "feed_records")
    ingest_to_ledger(fetch_runs, records, ledger)
    arrival_times = (
        filter_planned_records(plan_runs(fetch_runs), records)
        .groupBy("run_ts")
        .agg(F.max("landed_at"))
    )
    price_log = read_table(spark, data_dir, "price_log")
    path = scratch_path(spark, "forecast_desk")
    return retrain_on_ledger(
        ledger, path, price_log, dict(arrival_times.collect())
    ).forecasts.read()


def simulate_card_trades(
    spark: SparkSession, data_dir: str, rise: float = 1.2, fall: float = 0.9
) -> DataFrame:
    """Simulate a momentum strategy that buys after a weekly rise and sells on a trailing stop.

    Returns one row per purchase. A ``ratio`` above 1 is a gain, before fees.
    """
    return simulate_trades(
        daily_prices(read_table(spark, data_dir, "price_log")), rise, fall
    )


def collection_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each collection's value at risk from the worst 5% of historical weeks.

    Each scenario applies the same week's returns to all cards, preserving their correlations.
    """
    daily = daily_prices(read_table(spark, data_dir, "price_log"))
    return value_at_risk(read_table(spark, data_dir, "card_lists"), daily)
