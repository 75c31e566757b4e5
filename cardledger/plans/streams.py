"""Streaming queries that process all available input and return the resulting table."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.snapshot import card_columns_with_feed_names
from cardledger.sources.landing import (
    FeedLayout,
    land_manifests,
    land_statuses,
    land_single_file_feeds,
)
from cardledger.sources.ledger import Ledger
from cardledger.sources.tables import read_table, stream_table
from cardledger.streaming.feed_arrivals import FeedArrivals
from cardledger.streaming.ingest import ingest_landing_stream, ingest_stream
from cardledger.streaming.latest_prices import PriceBoard
from cardledger.streaming.live_table import LiveTable
from cardledger.streaming.price_alerts import PriceAlerts
from cardledger.streaming.runner import start_stream
from cardledger.streaming.search_errors import SearchErrorRates
from cardledger.streaming.search_hits import SavedSearchHits
from cardledger.streaming.set_stats import DailySetStats
from cardledger.workspace import scratch_path


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of landed records into the ledger and return its price history.

    Records are stored under their run's timestamp no matter how late they arrive. Invalid records
    are quarantined.
    """
    path = scratch_path(spark, "ledger")
    ledger = Ledger(spark, path)
    records = stream_table(spark, data_dir, "feed_records")
    fetch_runs = read_table(spark, data_dir, "fetch_runs")
    ingest_stream(records, fetch_runs, ledger, f"{path}/checkpoint").awaitTermination()
    timestamp = F.col("stamp").alias("timestamp")
    return ledger.history.read().select(
        "record_id", timestamp, *card_columns_with_feed_names(), "usd"
    )


def ingest_runs_as_they_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict ingestion on the landing directory after manifests land, and again after feeds.

    Each run has a ``state``: failed, pending, rejected, no_prices or ingested. An ingested run
    yields one row per priced record, with its feed position in ``pos``. Other runs yield one row.
    """
    landing_dir = scratch_path(spark, "landing")
    path = scratch_path(spark, "ledger")
    ledger = Ledger(spark, path)

    def land_runs(runs: DataFrame) -> None:
        land_statuses(runs, f"{landing_dir}/statuses")
        land_manifests(runs, f"{landing_dir}/manifests")

    def land_records(records: DataFrame) -> None:
        land_single_file_feeds(records, f"{landing_dir}/feeds")

    for table, write_batch in (
        ("fetch_runs", land_runs),
        ("feed_records", land_records),
    ):
        # Each feed must land as one complete file, so don't split a backlog into micro-batches.
        stream_df = stream_table(spark, data_dir, table, max_batch_bytes=sys.maxsize)
        start_stream(
            stream_df, f"{path}/checkpoints/{table}", write_batch
        ).awaitTermination()
        sink_args = ledger, f"{path}/checkpoints/landing"
        ingest_landing_stream(
            spark, landing_dir, FeedLayout.ARRAY, *sink_args, strict=True
        ).awaitTermination()
    history = ledger.history.read().select("snapshot_ts", "record_id", "card_id", "usd")
    runs = ledger.run_states.read().join(
        history.toDF("run_ts", "pos", "id", "usd"), "run_ts", "left"
    )
    return runs.select("run_ts", "pos", "state", "id", "usd")


def stream_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's size and the delay between its run and the arrival of its last record.

    This exposes incomplete and late feeds before any parsing.
    """
    arrivals = FeedArrivals(spark, scratch_path(spark, "feed_arrivals"))
    return _await_and_read(arrivals, stream_table(spark, data_dir, "feed_records"))


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each card's two latest prices and all-time high from the price log stream.

    Rows are ordered by run timestamp, so a late-arriving row never overwrites a newer price.
    """
    latest_prices = PriceBoard(spark, scratch_path(spark, "price_board"))
    return _await_and_read(latest_prices, stream_table(spark, data_dir, "price_log"))


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes by a factor of two or more between a card's consecutive runs.

    Alerts are written as log rows arrive, and updated if a late row falls between two runs.
    """
    alerts = PriceAlerts(spark, scratch_path(spark, "price_alerts"))
    return _await_and_read(alerts, stream_table(spark, data_dir, "price_log"))


def stream_daily_set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running count, min, max and sum of price quotes per set and day.

    Duplicate quotes are counted once, no matter how late they arrive.
    """
    stats = DailySetStats(spark, scratch_path(spark, "set_stats"))
    return _await_and_read(stats, stream_table(spark, data_dir, "price_log"))


def stream_search_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of searches without HTTP 200 over 24-hour windows sliding every 6 hours.

    Service outages appear as spikes. Late-arriving responses update the windows they belong to.
    """
    rates = SearchErrorRates(spark, scratch_path(spark, "search_errors"))
    return _await_and_read(rates, stream_table(spark, data_dir, "search_responses"))


def stream_saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every card that each saved search has matched in the feed stream.

    ``first_run_ts`` identifies new hits, and ``last_run_ts`` identifies those still listed.
    """
    queries = read_table(spark, data_dir, "search_queries")
    hits = SavedSearchHits(spark, scratch_path(spark, "search_hits"), queries)
    return _await_and_read(hits, stream_table(spark, data_dir, "feed_records"))


def _await_and_read(table: LiveTable, stream_df: DataFrame) -> DataFrame:
    table.follow(stream_df).awaitTermination()
    return table.read()
