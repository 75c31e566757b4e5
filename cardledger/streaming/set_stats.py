"""Daily price statistics per set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.prices import is_finite
from cardledger.operators.series import filter_valid_timestamps, filter_complete_rows
from cardledger.streaming.journal import Journal
from cardledger.streaming.live_table import LiveTable

_QUOTE_SCHEMA = "snapshot_ts timestamp_ntz, set_code string, card_id string, usd double"


class DailySetStats(LiveTable):
    """One row per set and day. Quotes are deduplicated, and late data triggers a recompute of its day."""

    inputs = ("stamp", "set_code", "card_id", "usd")
    schema = """
        set_code string, day date, n_quotes bigint, low_usd double, high_usd double,
        total_usd double"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._journal = Journal(spark, f"{path}/journal", _QUOTE_SCHEMA)

    def absorb(self, batch_df: DataFrame) -> None:
        """Append valid price log rows to the journal and recompute the affected days."""
        valid_df = filter_complete_rows(batch_df, "set_code", "card_id").filter(
            is_finite(F.col("usd"))
        )
        days = self._journal.add(filter_valid_timestamps(valid_df))
        if not days:
            return
        recomputed_df = (
            self._journal.on_days(days)
            .distinct()
            .groupBy("set_code", "day")
            .agg(
                F.count("*").alias("n_quotes"),
                F.min("usd").alias("low_usd"),
                F.max("usd").alias("high_usd"),
                F.sum(F.greatest("usd", F.lit(0.0))).alias("total_usd"),
            )
        )
        self._table.publish(
            self.read().filter(~F.col("day").isin(days)).unionByName(recomputed_df)
        )
