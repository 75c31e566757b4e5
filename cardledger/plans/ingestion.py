"""Ingestion queries for manifests and card feeds."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.stamps import timestamp_literal
from cardledger.jobs.feed_files import FeedScan, read_feed_files
from cardledger.jobs.ingest import ingest_snapshot, ingest_to_ledger
from cardledger.operators import manifests
from cardledger.operators.catalog import build_catalog
from cardledger.operators.runs import (
    plan_runs,
    filter_planned_records,
    compute_run_outcomes,
)
from cardledger.operators.snapshot import project_snapshot, split_by_price_validity
from cardledger.operators.validation import validate_cards
from cardledger.reporting import write_warning_report
from cardledger.sources import landing
from cardledger.sources.csv_log import read_csv_log
from cardledger.sources.landing import FeedLayout
from cardledger.sources.ledger import Ledger
from cardledger.sources.tables import read_table
from cardledger.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)

# Default run timestamp for catalog snapshots, since the catalog has no timestamp of its own.
CATALOG_RUN = datetime(2025, 8, 31, 8, 0, 0)


def ingest_to_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the priced cards from each fully valid feed to a CSV log and return the log.

    A failed download or a single invalid record rejects the entire run, so the log never contains
    a partial run. Duplicate cards and zero or negative prices are retained.
    """
    log_path = scratch_path(spark, "csv_log")
    records = read_table(spark, data_dir, "feed_records")
    ingest_snapshot(read_table(spark, data_dir, "fetch_runs"), records, log_path)
    return read_csv_log(spark, log_path, missing_ok=True)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds into a ledger and return the union of its history and quarantine tables.

    Unlike in the strict job, an invalid record is quarantined without rejecting its run. History
    rows have an ID and a price; quarantined rows have a reject reason and the raw text.
    """
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    records = read_table(spark, data_dir, "feed_records")
    ingest_to_ledger(read_table(spark, data_dir, "fetch_runs"), records, ledger)
    accepted = ledger.history.read().withColumnsRenamed(
        {"snapshot_ts": "run_ts", "card_id": "id"}
    )
    rejected = ledger.quarantine.read().withColumnRenamed("raw_text", "card_json")
    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    return combined.select(
        "record_id", "run_ts", "reject_reason", "id", "usd", "card_json"
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the strict ingestion job and report the outcome of each run.

    Returns one row per run with the download URI from its manifest, the first failure (or ``ok``),
    and the number of rows it would write.
    """
    planned = plan_runs(read_table(spark, data_dir, "fetch_runs"))
    validated = validate_cards(
        filter_planned_records(planned, read_table(spark, data_dir, "feed_records"))
    )
    outcomes = compute_run_outcomes(planned, validated, strict=True)
    return outcomes.select("run_ts", "download_uri", "outcome", "n_rows")


def scan_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each manifest as a file and parse the datasets it lists for that run.

    Returns one row per entry with its position in the manifest. Unreadable manifests produce no
    rows and are written to a warning report.
    """
    path = scratch_path(spark, "manifests")
    landing.land_manifests(read_table(spark, data_dir, "fetch_runs"), path)
    raw_manifests = landing.scan_manifest(spark, path)
    write_warning_report(
        logger,
        manifests.find_unreadable_manifests(raw_manifests),
        "Unreadable manifest",
    )
    return manifests.parse_manifest_entries(raw_manifests)


def resolve_default_dataset(
    spark: SparkSession, data_dir: str, kind: str = manifests.DEFAULT_DATASET
) -> DataFrame:
    """Resolve the card dataset's download URI, if any, from each run's manifest.

    Uses the first entry whose type exactly matches ``kind``, even if it has no URI.
    """
    resolved = manifests.resolve_dataset(
        read_table(spark, data_dir, "fetch_runs"), kind
    )
    return resolved.select("run_ts", "found", "download_uri")


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all feeds through JSON array and JSON Lines files and return the parsed cards.

    Both layouts must produce the same cards. A feed with any malformed record is reported as broken
    and produces no rows. Values keep their original text representation.
    """
    records = read_table(spark, data_dir, "feed_records")
    feeds = materialize(landing.describe_feeds(records), "feeds")

    def round_trip_feeds(layout: FeedLayout) -> FeedScan:
        path = scratch_path(spark, layout)
        landing.land_feeds(records, feeds, path, layout)
        return read_feed_files(
            feeds, path, layout, store_cards=layout == FeedLayout.LINES
        )

    jsonl_scan = round_trip_feeds(FeedLayout.LINES)
    write_warning_report(logger, jsonl_scan.broken(), "Broken feed")
    if not jsonl_scan.agrees_with(round_trip_feeds(FeedLayout.ARRAY)):
        raise RuntimeError("The two layouts of the landed feeds hold different cards.")
    return jsonl_scan.cards.select(
        "run_ts",
        "download_uri",
        "id",
        "name",
        "collector_number",
        "set",
        "rarity",
        "usd_text",
    )


def validate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw record as ``kept``, ``unpriced`` or a specific validation error.

    Covers every landed file, including those no run would read, which helps debug rejected runs.
    """
    validated = validate_cards(read_table(spark, data_dir, "feed_records"))
    return validated.select("record_id", "run_ts", "verdict", "absent_key")


def catalog_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed card catalog from the runs' feeds, keeping the latest record for each card.

    The result has the same columns as ``card_catalog``, so it can be used for search and price
    estimation.
    """
    planned = plan_runs(read_table(spark, data_dir, "fetch_runs"))
    return build_catalog(
        filter_planned_records(planned, read_table(spark, data_dir, "feed_records"))
    )


def catalog_price_snapshot(
    spark: SparkSession, data_dir: str, run_ts: datetime = CATALOG_RUN
) -> DataFrame:
    """Return a price snapshot of the catalog at ``run_ts`` in the log's seven-column schema.

    Cards without a USD price are skipped. Cards with a non-numeric price are also skipped and are
    written to a warning report.
    """
    cards, rejected = split_by_price_validity(
        read_table(spark, data_dir, "card_catalog")
    )
    write_warning_report(
        logger, rejected.select("card_id", F.col("prices.usd")), "Price is not a number"
    )
    return project_snapshot(cards, timestamp_literal(run_ts))
