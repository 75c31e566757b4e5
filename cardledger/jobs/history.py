"""Load the ledger from sources other than raw feeds: legacy logs, catalogs and CSV lines."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import checksum
from cardledger.functions.stamps import format_run_id, timestamp_literal
from cardledger.operators.csv_lines import OK, parse_log_lines
from cardledger.operators.series import with_time_columns
from cardledger.operators.skew import is_clustered, lookup_join
from cardledger.operators.snapshot import skip_empty_batch, split_by_price_validity
from cardledger.operators.validation import BAD_PRICE
from cardledger.schemas import CARD_COLUMNS
from cardledger.sources.ledger import (
    RECORD_KEY,
    UNKNOWN_RUN,
    Ledger,
    to_history_rows,
    to_quarantine_rows,
    row_as_json,
)
from cardledger.sources.partitioned import PartitionedTable
from cardledger.workspace import staged

logger = logging.getLogger(__name__)

LOG_SOURCE = "price_log"
CATALOG_SOURCE = "catalog"


def migrate_log(log: DataFrame, ledger: Ledger, source: str = LOG_SOURCE) -> int:
    """Copy a price log into the history unchanged, and quarantine rows with an invalid timestamp.

    Only rows not yet loaded from this ``source`` are appended, counting duplicates, and existing
    rows are never overwritten. The job can therefore be rerun on a log that has grown, and several
    logs may share a run. If a run was replayed after its migration, its later rows are quarantined.
    Returns the number of rows added to the history.
    """
    run_ts = F.col("snapshot_ts")
    reason = F.col("reason")
    content_checksum = checksum(*CARD_COLUMNS, "usd").alias("checksum")
    partition_checksums = log.groupBy(
        F.spark_partition_id().alias("task"), "stamp"
    ).agg(content_checksum)
    with (
        staged(partition_checksums, "pieces") as partition_checksums,
        staged(
            _find_unmigrated_timestamps(partition_checksums, ledger, source), "stamps"
        ) as timestamps,
    ):
        invalid_timestamps = timestamps.filter(reason.isNotNull())
        valid_timestamps = timestamps.filter(reason.isNull())
        rejected_rows = lookup_join(log, invalid_timestamps, ["stamp"])
        rejected_rows = to_quarantine_rows(
            rejected_rows, run_ts, source, reason, row_as_json(log)
        )
        n_rejected = _append_missing_rows(
            ledger.quarantine,
            rejected_rows,
            invalid_timestamps,
            source,
            clustered=False,
        )
        rows = to_history_rows(
            lookup_join(log, valid_timestamps, ["stamp"]), run_ts, source
        )
        clustered = is_clustered(partition_checksums, "stamp", F.col("task"))
        n_rows = _append_missing_rows(
            ledger.history, rows, valid_timestamps, source, clustered
        )
        ledger.migrations.append(timestamps, clustered=True)
    logger.info("Migrated %d log rows and quarantined %d", n_rows, n_rejected)
    return n_rows


def append_snapshot(catalog: DataFrame, run_ts: datetime, ledger: Ledger) -> int:
    """Append a catalog's priced cards to the history as run ``run_ts``; return the row count."""
    rows = _validate_catalog_prices(catalog, run_ts, ledger)
    n_rows = (
        0 if skip_empty_batch(rows) else ledger.history.append(rows, clustered=True)
    )
    logger.info("Run %s: appended %d rows", run_ts, n_rows)
    return n_rows


def replay_run(catalog: DataFrame, run_ts: datetime, ledger: Ledger) -> int:
    """Overwrite the run at ``run_ts`` with a catalog's priced cards; return the row count.

    No other run is read or written, and a catalog without prices leaves the history unchanged.
    The new rows don't depend on the old ones, so an interrupted replay is safe to retry.
    """
    rows = _validate_catalog_prices(catalog, run_ts, ledger)
    is_empty = skip_empty_batch(rows)
    n_rows = 0 if is_empty else ledger.history.replace_partitions(rows, clustered=True)
    logger.info("Run %s: replayed with %d rows", run_ts, n_rows)
    return n_rows


def import_log_lines(lines: DataFrame, source: str, ledger: Ledger) -> int:
    """Append the valid lines of a raw CSV log to the history and quarantine the rest.

    Lines are keyed by ``source`` (the log's name) and ``line_id``, so reimporting a log appends
    only new lines. Returns the number of rows added to the history.
    """
    verdict = F.col("verdict")
    null_run_ts = F.lit(None).cast("timestamp_ntz")
    parsed = parse_log_lines(lines).withColumnRenamed("line_id", "record_id")
    parsed = parsed.withColumn("line_text", F.when(verdict != OK, F.col("line_text")))
    with staged(parsed, "lines") as parsed:
        valid_lines = parsed.filter(verdict == OK)
        invalid_lines = parsed.filter(verdict != OK)
        rejected_rows = to_quarantine_rows(
            invalid_lines, null_run_ts, source, verdict, F.col("line_text")
        )
        n_rejected = ledger.quarantine.append_missing(rejected_rows, RECORD_KEY)
        rows = to_history_rows(valid_lines, F.col("snapshot_ts"), source)
        n_rows = ledger.history.append_missing(rows, RECORD_KEY)
    logger.info(
        "Imported %d lines of %s and quarantined %d", n_rows, source, n_rejected
    )
    return n_rows


def _find_unmigrated_timestamps(
    partition_checksums: DataFrame, ledger: Ledger, source: str
) -> DataFrame:
    """Return timestamps whose current checksum is not yet migrated, with any rejection ``reason``."""
    source_filter = F.col("source") == source
    run_ts = F.col("snapshot_ts")
    migrated = ledger.migrations.read().filter(source_filter)
    run_id = F.coalesce(format_run_id(run_ts), F.lit(UNKNOWN_RUN))
    timestamps = (
        with_time_columns(
            partition_checksums.groupBy("stamp").agg(
                F.sum("checksum").alias("checksum")
            )
        )
        .withColumns({"run_id": run_id, "source": F.lit(source)})
        .join(migrated, ["stamp", "checksum"], "anti")
    )
    existing_timestamps = (
        ledger.history.read_partitions_of(timestamps)
        .filter(source_filter)
        .select("stamp")
        .distinct()
    )
    replaced = migrated.select("stamp", F.lit(True).alias("replaced")).join(
        existing_timestamps, "stamp", "anti"
    )
    reason = F.when(run_ts.isNull(), "bad_stamp").when(
        F.col("replaced"), "run_replaced"
    )
    return timestamps.join(replaced.distinct(), "stamp", "left").withColumn(
        "reason", reason
    )


def _append_missing_rows(
    table: PartitionedTable,
    rows: DataFrame,
    timestamps: DataFrame,
    source: str,
    clustered: bool,
) -> int:
    """Append the rows for these timestamps, excluding those already loaded from ``source``."""
    existing_rows = table.read_partitions_of(timestamps).filter(
        F.col("source") == source
    )
    if not table.exists() or existing_rows.isEmpty():
        return table.append(rows, clustered)
    return table.append(rows.exceptAll(existing_rows))


def _validate_catalog_prices(
    catalog: DataFrame, run_ts: datetime, ledger: Ledger
) -> DataFrame:
    """Quarantine cards with a non-numeric price and return history rows for the valid ones."""
    run_ts_literal = timestamp_literal(run_ts)
    valid_cards, invalid_cards = split_by_price_validity(catalog)
    n_rejected = ledger.quarantine.replace_partitions(
        to_quarantine_rows(
            invalid_cards,
            run_ts_literal,
            CATALOG_SOURCE,
            F.lit(BAD_PRICE),
            row_as_json(invalid_cards),
        )
    )
    if n_rejected:
        logger.warning(
            "Run %s: quarantined %d cards whose price is no number", run_ts, n_rejected
        )
    return to_history_rows(valid_cards, run_ts_literal, CATALOG_SOURCE)
