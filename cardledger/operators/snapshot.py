"""Flatten typed cards into the price snapshot. None of these transformations shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.prices import cast_price, extract_usd
from cardledger.functions.stamps import format_snapshot_timestamp
from cardledger.schemas import CARD_KEY_TO_COLUMN


def filter_priced(cards: DataFrame) -> DataFrame:
    """Keep the cards with a non-null USD price, numeric or not. Other currencies are ignored."""
    return cards.filter(extract_usd(F.col("prices")).isNotNull())


def split_by_price_validity(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the priced cards into those with a numeric price, added as ``usd``, and the rest."""
    priced = filter_priced(cards).withColumn(
        "usd", evaluate_once(cast_price(extract_usd(F.col("prices"))))
    )
    is_numeric = F.col("usd").isNotNull()
    return priced.filter(is_numeric), priced.filter(~is_numeric).drop("usd")


def card_columns_with_feed_names() -> list[Column]:
    """Return the five card columns aliased to the names used by feeds and the CSV header."""
    return [F.col(column).alias(key) for key, column in CARD_KEY_TO_COLUMN.items()]


def project_snapshot(cards: DataFrame, run_ts: Column) -> DataFrame:
    """Project cards that have a numeric ``usd`` to the seven columns of the log."""
    return cards.select(
        format_snapshot_timestamp(run_ts).alias("timestamp"),
        *card_columns_with_feed_names(),
        "usd"
    )


def snapshot_to_log_rows(snapshot: DataFrame) -> DataFrame:
    """Rename snapshot columns to match the price log schema."""
    return snapshot.withColumnsRenamed({"timestamp": "stamp", **CARD_KEY_TO_COLUMN})


def append_history(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Append a snapshot or another log to a price log, keeping duplicates and unchanged prices."""
    return log.unionByName(snapshot_to_log_rows(snapshot).select(*log.columns))


def skip_empty_batch(df: DataFrame) -> bool:
    """Return True if the batch is empty. Writing it would leave a directory or header-only file."""
    return df.isEmpty()
