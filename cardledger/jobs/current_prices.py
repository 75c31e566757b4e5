"""A table of each card's current price, updated incrementally as feeds land."""

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.columns import checksum
from cardledger.functions.stamps import timestamp_literal
from cardledger.operators.series import latest_prices
from cardledger.operators.validation import parse_cards_leniently
from cardledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_PRICE_TYPE = "struct<priced_at: timestamp_ntz, usd: double>"


class CurrentPrices:
    """Each card's latest price, stored alongside its seed price.

    An upsert keeps the greatest (run timestamp, price) pair. Late-arriving feeds therefore never
    overwrite a newer price, and upserts are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, f"card_id string, seed {_PRICE_TYPE}, newest {_PRICE_TYPE}"
        )

    def seed(self, log: DataFrame) -> None:
        """Initialize the table from a price log, unless it is already initialized."""
        if self._table.notes() is None:
            price = F.struct("priced_at", "usd")
            self._table.publish(
                latest_prices(log).withColumns({"seed": price, "newest": price})
            )

    def catch_up(self, records: DataFrame, days_per_batch: int = 3) -> int:
        """Upsert unprocessed records in landing order and return the number of batches.

        Records are grouped by run and landing day and tracked by checksum, so a late-arriving group
        is still applied, and a group that has grown is reapplied. Each batch is committed together
        with its checksums, so an interrupted job resumes at the next batch.
        """
        applied_checksums = set((self._table.notes() or {}).get("applied", []))
        landing_day = F.col("landed_at").cast("date")
        content_checksum = (
            checksum("run_ts", "record_id", "card_json")
            .cast("string")
            .alias("checksum")
        )
        groups = (
            records.groupBy(landing_day.alias("day"), "run_ts")
            .agg(content_checksum)
            .collect()
        )
        pending = [group for group in groups if group.checksum not in applied_checksums]
        batches = list(
            itertools.batched(sorted({row.day for row in pending}), days_per_batch)
        )
        for days in batches:
            batch_groups = [group for group in pending if group.day in days]
            run_filter = F.col("run_ts").isin(
                [timestamp_literal(group.run_ts) for group in batch_groups]
            )
            applied_checksums.update(group.checksum for group in batch_groups)
            self._upsert(
                records.filter(run_filter & landing_day.isin(*days)),
                sorted(applied_checksums),
            )
            logger.info(
                "Applied the feeds that landed from %s to %s", days[0], days[-1]
            )
        return len(batches)

    def read(self) -> DataFrame:
        """Return current prices with an ``action``: inserted, updated or unchanged since seeding."""
        action = (
            F.when(F.col("seed").isNull(), "inserted")
            .when(F.col("seed") == F.col("newest"), "unchanged")
            .otherwise("updated")
        )
        return self._table.read().select("card_id", "newest.*", action.alias("action"))

    def _upsert(self, records: DataFrame, applied_checksums: list[str]) -> None:
        price = F.struct(F.col("run_ts").alias("priced_at"), "usd").alias("newest")
        updates = (
            parse_cards_leniently(records)
            .filter(F.col("usd").isNotNull())
            .select("card_id", price)
        )
        merged = (
            self._table.read()
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("card_id")
            .agg(F.max("seed").alias("seed"), F.max("newest").alias("newest"))
        )
        self._table.publish(merged, applied=applied_checksums)
