"""Record counts and arrival delays per feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.streaming.live_table import LiveTable

_FEED_KEY = ["run_ts", "download_uri"]


class FeedArrivals(LiveTable):
    """One row per feed. The streaming state is no larger than the table, so no watermark is needed."""

    inputs = (*_FEED_KEY, "landed_at")
    schema = """
        run_ts timestamp_ntz, download_uri string, n_records bigint, first_landed_at timestamp_ntz,
        last_landed_at timestamp_ntz, delay_seconds bigint"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate running totals per feed."""
        totals_df = stream_df.groupBy(*_FEED_KEY).agg(
            F.count("*").alias("n_records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        delay = F.col("last_landed_at") - F.col("run_ts")
        return totals_df.withColumn("delay_seconds", delay.cast("bigint"))

    def absorb(self, batch_df: DataFrame) -> None:
        """Upsert the changed totals. Totals only grow, so the maximum per feed is the latest."""
        totals = F.struct(*batch_df.drop(*_FEED_KEY).columns)
        latest_df = (
            self.read()
            .unionByName(batch_df)
            .groupBy(*_FEED_KEY)
            .agg(F.max(totals).alias("totals"))
        )
        self._table.publish(latest_df.select(*_FEED_KEY, "totals.*"))
