"""Alerts for prices that double or halve between consecutive runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.series import (
    repartition_by_card,
    keep_latest_per_key,
    observations,
    filter_positive_prices,
    time_columns,
)
from cardledger.sources.partitioned import PartitionedTable
from cardledger.streaming.live_table import LiveTable
from cardledger.workspace import staged

NUM_CARD_BUCKETS = 8

_PRICE_SCHEMA = "card_id string, priced_at timestamp_ntz, usd double"
_CARD_MONTH_KEY = ["card_id", "month"]
_MONTHLY_PRICE_COLUMNS = [*_CARD_MONTH_KEY, "priced_at", "usd"]


class PriceAlerts(LiveTable):
    """One row per large price change. Late data can add, update or retract an alert.

    Each batch processes only the cards it contains. An in-order price is compared with the card's
    stored closing price. For a late price, the card's prices for that month and its next month with
    data are read back from a journal, which is partitioned by month and card hash bucket.
    """

    inputs = ("stamp", "card_id", "usd")
    schema = f"{_PRICE_SCHEMA}, prev_usd double, direction string"

    def __init__(self, spark: SparkSession, path: str, change_factor: float = 2.0):
        super().__init__(spark, path)
        self._factor = change_factor
        self._journal = PartitionedTable(
            spark,
            f"{path}/journal",
            f"{_PRICE_SCHEMA}, month date, bucket int",
            ["month", "bucket"],
        )
        self._closes = PartitionedTable(
            spark, f"{path}/closes", f"{_PRICE_SCHEMA}, month date", ["month"]
        )

    def absorb(self, batch_df: DataFrame) -> None:
        """Append the batch's prices to the journal and recompute the alerts they may affect."""
        log_df = repartition_by_card(
            filter_positive_prices(batch_df).select(
                "card_id", *time_columns(batch_df), "usd"
            )
        )
        prices_df = observations(log_df).withColumnRenamed("snapshot_ts", "priced_at")
        # Sort by card so that card_id compresses well in downstream files and shuffles.
        prices_df = prices_df.sortWithinPartitions("card_id", "priced_at")
        partition_columns = {"month": F.trunc("day", "month"), "bucket": _card_bucket()}
        with (
            staged(prices_df.withColumns(partition_columns), "arrived") as incoming_df,
            staged(self._affected(incoming_df), "affected") as affected_df,
        ):
            self._journal.append(incoming_df)
            late_df = affected_df.filter("late")
            history_df = self._journal.read_partitions_of(late_df).join(
                late_df, _CARD_MONTH_KEY, "semi"
            )
            openings_df = affected_df.select(*_CARD_MONTH_KEY, "opening.*").dropna()
            series_df = openings_df.union(incoming_df.select(_MONTHLY_PRICE_COLUMNS))
            recomputed_df = self._alerts(
                series_df.union(history_df.select(_MONTHLY_PRICE_COLUMNS))
            )
            self._table.publish(
                self._unaffected_alerts(affected_df).unionByName(recomputed_df)
            )
            closes_df = self._closes.read_partitions_of(incoming_df)
            closes_df = closes_df.unionByName(
                incoming_df.select(_MONTHLY_PRICE_COLUMNS)
            )
            self._closes.replace_partitions(
                keep_latest_per_key(closes_df, _CARD_MONTH_KEY)
            )

    def _affected(self, incoming_df: DataFrame) -> DataFrame:
        """Return the (card, month) pairs to recompute, each from just after its ``opening`` price.

        A month is flagged ``late`` if that range includes previously stored prices.
        """
        price = F.struct("priced_at", "usd")
        close = F.col("close")
        first_new_ts = F.col("first")
        closes_df = self._closes.read_settled().join(incoming_df, "card_id", "semi")
        months_df = (
            incoming_df.groupBy(*_CARD_MONTH_KEY)
            .agg(F.min("priced_at").alias("first"), F.max(price).alias("last"))
            .join(
                closes_df.select(*_CARD_MONTH_KEY, price.alias("close")),
                _CARD_MONTH_KEY,
                "full",
            )
        )
        card_window = Window.partitionBy("card_id").orderBy("month")
        prev_month_updated = F.lag(first_new_ts).over(card_window).isNotNull()
        is_late = close.isNotNull() & (
            prev_month_updated | (first_new_ts <= close["priced_at"])
        )
        prev_month_close = F.lag(F.greatest(close, "last")).over(card_window)
        opening = F.when(is_late | close.isNull(), prev_month_close).otherwise(close)
        flagged_df = months_df.withColumns(
            {"late": is_late, "opening": opening, "bucket": _card_bucket()}
        )
        return flagged_df.filter(first_new_ts.isNotNull() | F.col("late"))

    def _unaffected_alerts(self, affected_df: DataFrame) -> DataFrame:
        ranges_df = affected_df.select(
            F.col("card_id").alias("card"), "month", "opening"
        )
        priced_at = F.col("priced_at")
        opening = F.col("opening")
        join_conditions = [
            F.col("card_id") == F.col("card"),
            F.trunc(priced_at.cast("date"), "month") == F.col("month"),
            opening.isNull() | (priced_at > opening["priced_at"]),
        ]
        return self.read().join(ranges_df, join_conditions, "anti")

    def _alerts(self, prices_df: DataFrame) -> DataFrame:
        usd, prev_usd = F.col("usd"), F.col("prev_usd")
        card_month_window = Window.partitionBy(*_CARD_MONTH_KEY).orderBy("priced_at")
        is_spike = usd >= prev_usd * self._factor
        is_drop = usd <= prev_usd / self._factor
        return (
            prices_df.repartition(*_CARD_MONTH_KEY)
            .groupBy(*_CARD_MONTH_KEY, "priced_at")
            .agg(F.max(usd).alias("usd"))
            .withColumn("prev_usd", F.lag(usd).over(card_month_window))
            .filter(is_spike | is_drop)
            .withColumn("direction", F.when(is_spike, "up").otherwise("down"))
            .drop("month")
        )


def _card_bucket() -> Column:
    return F.pmod(F.hash("card_id"), NUM_CARD_BUCKETS)
