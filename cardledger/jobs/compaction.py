"""Idempotent jobs that compact the price history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.prices import is_finite
from cardledger.operators import versions
from cardledger.operators.series import (
    daily_prices,
    get_priced_date_range,
    parse_distinct_timestamps,
)
from cardledger.operators.skew import lookup_join
from cardledger.sources.ledger import to_quarantine_rows, row_as_json
from cardledger.sources.partitioned import PartitionedTable
from cardledger.sources.versioned import VersionedTable
from cardledger.workspace import materialize

logger = logging.getLogger(__name__)

DAILY_HISTORY_SCHEMA = """
    card_id string, day date, snapshot_ts timestamp_ntz, card_name string,
    collector_number string, set_code string, rarity string, usd double, n_rows bigint"""
PRICE_INTERVALS_SCHEMA = """
    card_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, usd double,
    n_observations bigint"""
CARD_VERSIONS_SCHEMA = """
    card_id string, version int, card_name string, collector_number string, set_code string,
    rarity string, valid_from timestamp_ntz, valid_to timestamp_ntz"""
PRICE_BARS_SCHEMA = """
    card_id string, period_start date, grain string, open_usd double, high_usd double,
    low_usd double, close_usd double, n_days bigint"""


def compact_by_day(
    log: DataFrame, path: str, quarantine: PartitionedTable
) -> PartitionedTable:
    """Store the latest row per card and day, partitioned by day, and quarantine invalid rows."""
    reason = (
        F.when(F.col("snapshot_ts").isNull(), "bad_stamp")
        .when(F.col("card_id").isNull(), "missing_id")
        .when(F.col("usd").isNull() | ~is_finite(F.col("usd")), "bad_price")
    )
    timestamps = materialize(parse_distinct_timestamps(log), "stamps")
    invalid_rows = lookup_join(log, timestamps, ["stamp"], "left").filter(
        reason.isNotNull()
    )
    null_run_ts = F.lit(None).cast("timestamp_ntz")
    n_rejected = quarantine.replace_partitions(
        to_quarantine_rows(
            invalid_rows, null_run_ts, "compaction", reason, row_as_json(log)
        )
    )
    table = PartitionedTable(log.sparkSession, path, DAILY_HISTORY_SCHEMA, ["day"])
    n_rows = table.replace_partitions(versions.latest_row_per_day(log), clustered=True)
    logger.info("Compacted the log to %d rows and quarantined %d", n_rows, n_rejected)
    return table


def store_price_intervals(log: DataFrame, path: str) -> VersionedTable:
    """Store the validity intervals during which each card's price was unchanged."""
    table = VersionedTable(log.sparkSession, path, PRICE_INTERVALS_SCHEMA)
    table.publish(versions.price_intervals(log))
    return table


def store_card_versions(log: DataFrame, path: str) -> VersionedTable:
    """Store the card dimension as SCD Type 2, with a new version for every attribute change."""
    table = VersionedTable(log.sparkSession, path, CARD_VERSIONS_SCHEMA)
    table.publish(versions.attribute_versions(log))
    return table


def roll_up_history(log: DataFrame, path: str, keep_days: int = 28) -> VersionedTable:
    """Store at least the last ``keep_days`` days at daily grain and older data at weekly grain.

    Each tier is a separate Parquet table, under ``grain=day`` and ``grain=week``. They are
    published atomically, so readers always see each price in exactly one tier.
    """
    _, last_day = get_priced_date_range(log)
    cutoff = versions.daily_grain_cutoff(last_day, keep_days)
    tiers = VersionedTable(
        log.sparkSession, path, PRICE_BARS_SCHEMA, partition_by=["grain"]
    )
    tiers.publish(
        versions.price_bars(daily_prices(log), cutoff), cutoff=cutoff.isoformat()
    )
    return tiers
