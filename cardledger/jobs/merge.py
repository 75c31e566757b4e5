"""Merge a second machine's log into the main history."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.stamps import format_run_id
from cardledger.operators.csv_lines import OK, parse_log_lines
from cardledger.operators.series import observations
from cardledger.sources.partitioned import PartitionedTable
from cardledger.workspace import staged

logger = logging.getLogger(__name__)

_MERGE_KEY = ["run_id", "snapshot_ts", "card_id"]
_MERGED_SCHEMA = """
    snapshot_ts timestamp_ntz, card_id string, main_usd double, second_usd double, run_id string"""


@dataclass(frozen=True)
class MergeReport:
    """Counts of the second log's lines that had a new key, matched a stored key, or were invalid."""

    n_inserted: int
    n_matched: int
    n_unusable: int


class MergedHistory:
    """Table with one row per run and card. Both machines' prices are kept, so merges are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _MERGED_SCHEMA, ["run_id"])

    def store_main(self, log_df: DataFrame) -> None:
        """Write the main log's runs. Call this before merging, as it overwrites their partitions."""
        self._table.replace_partitions(
            observations(log_df).select(
                format_run_id(F.col("snapshot_ts")).alias("run_id"),
                "snapshot_ts",
                "card_id",
                F.col("usd").alias("main_usd"),
                F.lit(None).cast("double").alias("second_usd"),
            )
        )

    def merge(self, lines_df: DataFrame) -> MergeReport:
        """Upsert raw CSV lines. Only the affected run partitions are read and rewritten."""
        prices_df = (
            parse_log_lines(lines_df)
            .filter((F.col("verdict") == OK) & F.col("card_id").isNotNull())
            .withColumn("run_id", format_run_id(F.col("snapshot_ts")))
            .groupBy(*_MERGE_KEY)
            .agg(F.max("usd").alias("usd"), F.count("*").alias("n_lines"))
        )
        with staged(prices_df, "second_log") as source_df:
            target_df = self._table.read_partitions_of(source_df).withColumn(
                "known", F.lit(True)
            )
            with staged(
                target_df.join(source_df, _MERGE_KEY, "full"), "both_logs"
            ) as joined_df:
                merged_df = joined_df.withColumn(
                    "second_usd", F.greatest("second_usd", "usd")
                )
                self._table.replace_partitions(merged_df)
                line_counts = dict(
                    joined_df.groupBy(F.col("known").isNotNull())
                    .sum("n_lines")
                    .collect()
                )
        n_inserted = line_counts.get(False) or 0
        n_matched = line_counts.get(True) or 0
        report = MergeReport(
            n_inserted, n_matched, lines_df.count() - n_inserted - n_matched
        )
        logger.info("Merged a second log: %s", report)
        return report

    def read(self) -> DataFrame:
        """Return the merged prices with their ``origin``. On ``conflict``, use the main log's price."""
        main_usd = F.col("main_usd")
        second_usd = F.col("second_usd")
        origin = (
            F.when(second_usd.isNull(), "main")
            .when(main_usd.isNull(), "second")
            .otherwise("both")
        )
        return self._table.read().select(
            "snapshot_ts",
            "card_id",
            F.coalesce(main_usd, second_usd).alias("usd"),
            origin.alias("origin"),
            F.coalesce(main_usd != second_usd, F.lit(False)).alias("conflict"),
        )
