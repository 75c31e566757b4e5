"""Read landed feed files as raw records for ingestion or as typed card rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import checksum
from cardledger.operators.manifests import DEFAULT_DATASET
from cardledger.operators.runs import plan_runs, get_planned_feeds
from cardledger.operators.skew import lookup_join
from cardledger.operators.snapshot import card_columns_with_feed_names
from cardledger.operators.validation import MALFORMED_JSON, validate_cards
from cardledger.sources.landing import (
    FEED_KEY,
    FeedLayout,
    scan_card_feed,
    with_statuses,
)
from cardledger.workspace import materialize


@dataclass(frozen=True)
class FeedScan:
    """The ``cards`` of all valid feeds, priced or not, and a ``summary`` with one row per feed.

    Valid feeds have an order-independent ``checksum`` of their cards; invalid ones have a ``reason``.
    """

    cards: DataFrame
    summary: DataFrame

    def broken(self) -> DataFrame:
        """Return the invalid feeds with their failure reasons."""
        return self.summary.drop("checksum").dropna()

    def agrees_with(self, other: "FeedScan") -> bool:
        """Return whether two scans of the same feeds produced the same cards."""
        return (
            self.summary.drop("reason")
            .exceptAll(other.summary.drop("reason"))
            .isEmpty()
        )


def read_landed_runs(
    manifests: DataFrame, path: str, layout: FeedLayout, dataset: str = DEFAULT_DATASET
) -> tuple[DataFrame, DataFrame]:
    """Return the runs in ``manifests`` and their records from a landing directory, for ingestion."""
    fetch_runs = with_statuses(manifests, f"{path}/statuses")
    feeds = get_planned_feeds(plan_runs(fetch_runs, dataset))
    records = scan_card_feed(manifests.sparkSession, f"{path}/feeds", layout, feeds)
    return fetch_runs, records.withColumn("record_id", F.lit(None).cast("bigint"))


def read_feed_files(
    feeds: DataFrame, path: str, layout: FeedLayout, store_cards: bool = True
) -> FeedScan:
    """Read and validate the files of ``feeds`` (``run_ts``, ``download_uri``, ``n_records``).

    A feed is invalid if any file or record is malformed, or if its record count differs from the
    expected count, for example because a file is missing. ``store_cards`` materializes the cards to
    avoid parsing them twice, which is unnecessary if only the summary is used.
    """
    records = scan_card_feed(feeds.sparkSession, path, layout, feeds.select(*FEED_KEY))
    is_malformed = (F.col("verdict") == MALFORMED_JSON).alias("malformed")
    cards = validate_cards(records).select(
        *FEED_KEY, *card_columns_with_feed_names(), "usd_text", is_malformed
    )
    if store_cards:
        cards = materialize(cards, "cards")
    feed_stats = cards.groupBy(*FEED_KEY).agg(
        F.count("*").alias("n_found"),
        F.bool_or("malformed").alias("malformed"),
        checksum(*cards.columns).alias("checksum"),
    )
    count_mismatch = F.coalesce("n_found", F.lit(0)) != F.col("n_records")
    reason = F.when(F.col("malformed"), MALFORMED_JSON).when(
        count_mismatch, "wrong_record_count"
    )
    checksum_if_valid = F.when(reason.isNull(), F.col("checksum"))
    summary = feeds.join(feed_stats, list(FEED_KEY), "left").select(
        *FEED_KEY, reason.alias("reason"), checksum_if_valid.alias("checksum")
    )
    summary = materialize(summary, "feed_summary")
    valid_feeds = summary.filter(F.col("reason").isNull())
    return FeedScan(
        lookup_join(cards.drop("malformed"), valid_feeds, FEED_KEY, "left_semi"),
        summary,
    )
