"""Queries that build and maintain the stored price history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.jobs import compaction, history
from cardledger.jobs.archive import FeedArchive
from cardledger.jobs.current_prices import CurrentPrices
from cardledger.jobs.merge import MergedHistory
from cardledger.operators.csv_lines import OK
from cardledger.plans.ingestion import CATALOG_RUN
from cardledger.schemas import CARD_COLUMNS
from cardledger.sources.ledger import Ledger
from cardledger.sources.tables import read_table
from cardledger.workspace import scratch_path

_TYPED_ROW = ("snapshot_ts", *CARD_COLUMNS, "usd")


def append_snapshot_to_history(
    spark: SparkSession, data_dir: str, run_ts: datetime = CATALOG_RUN
) -> DataFrame:
    """Migrate the legacy log to a ledger, append the catalog as a new run, and return the history.

    Rows with an invalid timestamp or price are quarantined. No other rows are merged or dropped.
    """
    ledger = _create_scratch_ledger(spark)
    history.migrate_log(read_table(spark, data_dir, "price_log"), ledger)
    history.append_snapshot(read_table(spark, data_dir, "card_catalog"), run_ts, ledger)
    return ledger.history.read().select(*_TYPED_ROW)


def replay_failed_run(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Replay the latest stored run from the catalog and return the history.

    All of the run's existing rows are overwritten. The replay is idempotent: any number of
    ``attempts`` gives the same result, so scheduler retries are safe.
    """
    ledger = _create_scratch_ledger(spark)
    history.migrate_log(read_table(spark, data_dir, "price_log"), ledger)
    if runs := ledger.runs():
        for _ in range(attempts):
            history.replay_run(
                read_table(spark, data_dir, "card_catalog"), runs[-1], ledger
            )
    return ledger.history.read().select(*_TYPED_ROW)


def import_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw CSV lines into a ledger and report the outcome for each line.

    Returns one row per line, with either its parsed values or the reason it was quarantined.
    Truncated or concatenated lines are never repaired, as that could produce an incorrect price.
    """
    ledger = _create_scratch_ledger(spark)
    history.import_log_lines(
        read_table(spark, data_dir, "csv_log_lines"), "csv_log", ledger
    )
    valid_rows = ledger.history.read().withColumn("verdict", F.lit(OK))
    quarantined_rows = ledger.quarantine.read().withColumnRenamed(
        "reject_reason", "verdict"
    )
    all_rows = valid_rows.unionByName(quarantined_rows, allowMissingColumns=True)
    return all_rows.select(F.col("record_id").alias("line_id"), "verdict", *_TYPED_ROW)


def merge_price_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs from two machines into one price per run and card.

    Each row records its source log. If the logs have different prices, the main log takes
    precedence and the row is flagged as a conflict.
    """
    merged = MergedHistory(spark, scratch_path(spark, "merged_history"))
    merged.store_main(read_table(spark, data_dir, "price_log"))
    merged.merge(read_table(spark, data_dir, "csv_log_lines"))
    return merged.read()


def compact_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row per card and day to a table partitioned by day.

    Retries and manual runs can log a card several times a day. ``n_rows`` is the number of log rows
    compacted into each output row.
    """
    log = read_table(spark, data_dir, "price_log")
    path = scratch_path(spark, "daily_history")
    return compaction.compact_by_day(
        log, path, _create_scratch_ledger(spark).quarantine
    ).read()


def upsert_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each card's current price from the log, then upsert the feeds batch by batch.

    The latest price is determined by run time, not arrival time. Returns one row per card,
    indicating whether it was inserted, updated or unchanged.
    """
    prices = CurrentPrices(spark, scratch_path(spark, "current_prices"))
    prices.seed(read_table(spark, data_dir, "price_log"))
    prices.catch_up(read_table(spark, data_dir, "feed_records"))
    return prices.read()


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each card's prices into validity intervals.

    Most prices are unchanged for days, so the result is much smaller than the log and still
    supports point-in-time lookups. Each card's current row has a null ``valid_to``.
    """
    log = read_table(spark, data_dir, "price_log")
    return compaction.store_price_intervals(
        log, scratch_path(spark, "price_intervals")
    ).read()


def card_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each card's name, collector number, set and rarity as numbered versions.

    This is a Type 2 slowly changing dimension: join on the id and the validity range to get a
    card's attributes at a point in time.
    """
    log = read_table(spark, data_dir, "price_log")
    return compaction.store_card_versions(
        log, scratch_path(spark, "card_versions")
    ).read()


def roll_up_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the history into daily bars for recent weeks and weekly bars for older data.

    Each bar has the open, high, low and close of its daily prices. The daily tier starts on a
    Monday and covers at least 28 days.
    """
    log = read_table(spark, data_dir, "price_log")
    return compaction.roll_up_history(log, scratch_path(spark, "price_bars")).read()


def _create_scratch_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark, scratch_path(spark, "ledger"))


def archive_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every download with record-level deduplication and return per-feed size statistics.

    ``n_new`` and ``new_bytes`` measure the records not present in any feed that arrived earlier. If
    a feed duplicates an earlier one, ``same_as_run`` identifies the earlier feed's run.
    """
    archive = FeedArchive(spark, scratch_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "feed_records"))
    return archive.summary()
