"""A live table of each card's latest, previous and highest price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.series import observations
from cardledger.streaming.live_table import LiveTable


class PriceBoard(LiveTable):
    """One row per card, updated incrementally from a stream of price log rows.

    The table is the only state required: an observation older than a card's latest two can only
    affect the highest price.
    """

    inputs = ("stamp", "card_id", "usd")
    schema = """
        card_id string, priced_at timestamp_ntz, usd double, prev_at timestamp_ntz,
        prev_usd double, high_usd double"""

    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a batch of price log rows into the table."""
        last_two_prices = F.stack(F.lit(2), "priced_at", "usd", "prev_at", "prev_usd")
        existing_df = self.read().select(
            "card_id", last_two_prices.alias("priced_at", "usd"), "high_usd"
        )
        incoming_df = observations(batch_df).withColumnRenamed(
            "snapshot_ts", "priced_at"
        )
        incoming_df = incoming_df.withColumn("high_usd", F.col("usd")).drop("day")
        card_window = Window.partitionBy("card_id").orderBy("priced_at")
        self._table.publish(
            existing_df.filter(F.col("priced_at").isNotNull())
            .unionByName(incoming_df)
            .repartition("card_id")
            .groupBy("card_id", "priced_at")
            .agg(F.max("usd").alias("usd"), F.max("high_usd").alias("high_usd"))
            .withColumns(
                {
                    "prev_at": F.lag("priced_at").over(card_window),
                    "prev_usd": F.lag("usd").over(card_window),
                    "high_usd": F.max("high_usd").over(card_window),
                    "next_at": F.lead("priced_at").over(card_window),
                }
            )
            .filter(F.col("next_at").isNull())
        )
