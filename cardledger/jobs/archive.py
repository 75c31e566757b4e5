"""Content-addressed feed archive that deduplicates records and can restore any download."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import checksum
from cardledger.operators.runs import filter_by_run
from cardledger.operators.skew import lookup_join, running_total
from cardledger.sources.landing import FEED_KEY
from cardledger.sources.partitioned import PartitionedTable
from cardledger.workspace import staged

logger = logging.getLogger(__name__)

_FEEDS_SCHEMA = (
    "run_ts timestamp_ntz, download_uri string, n_landed bigint, feed int, batch string"
)
_TEXTS_SCHEMA = "digest binary, card_json string, feed int, batch string"
_ENTRIES_SCHEMA = "position bigint, digest binary, batch string, feed int"


class FeedArchive:
    """Three append-only tables in one directory. Concurrent writers are not supported.

    ``texts`` stores each distinct payload by SHA-256 digest, with the first feed that contained it.
    ``entries`` lists each feed's digests in order, and ``feeds`` assigns sequential feed IDs. A batch
    is committed once it is in ``feeds``, which is written last, so interrupted jobs can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._feeds = PartitionedTable(spark, f"{path}/feeds", _FEEDS_SCHEMA, ["batch"])
        self._texts = PartitionedTable(spark, f"{path}/texts", _TEXTS_SCHEMA, ["batch"])
        self._entries = PartitionedTable(
            spark, f"{path}/entries", _ENTRIES_SCHEMA, ["batch", "feed"]
        )

    def add(self, records: DataFrame) -> int:
        """Archive new feeds in landing order and return the number archived.

        A feed that has gained records is archived again, and ``restore`` returns its latest version.
        """
        batch_id = F.lit(uuid.uuid4().hex)
        with staged(self._new_feeds(records), "feeds") as feeds:
            if feeds.isEmpty():
                return 0
            records = lookup_join(records, feeds, FEED_KEY)
            texts = (
                records.groupBy("card_json").agg(F.min("feed").alias("feed")).dropna()
            )
            existing_digests = self._archived(self._texts).select("digest")
            texts = texts.select("*", _card_json_digest()).join(
                existing_digests, "digest", "anti"
            )
            n_texts = self._texts.append(
                texts.withColumn("batch", batch_id), clustered=True
            )
            entries = records.select("feed", "record_id", _card_json_digest())
            entries = running_total(entries, ["feed"], ["record_id"], F.lit(1))
            entries = entries.withColumns(
                {"position": F.col("before"), "batch": batch_id}
            )
            self._entries.append(entries, clustered=True)
            n_feeds = self._feeds.append(feeds.withColumn("batch", batch_id))
        logger.info("Archived %d feeds with %d new texts", n_feeds, n_texts)
        return n_feeds

    def restore(self, run_ts: datetime, download_uri: str) -> DataFrame:
        """Return a feed's ``card_json`` ordered by 0-based ``position``, with nulls and duplicates."""
        matching_feeds = filter_by_run(self._feeds.read(), run_ts).filter(
            F.col("download_uri") == download_uri
        )
        feed_id = matching_feeds.agg(F.max("feed")).first()[0]
        if feed_id is None:
            raise LookupError(f"No feed of {download_uri} at {run_ts} is archived.")
        entries = self._archived(self._entries).filter(F.col("feed") == feed_id)
        texts = self._archived(self._texts).filter(F.col("feed") <= feed_id)
        restored = lookup_join(
            entries, texts.select("digest", "card_json"), ["digest"], "left"
        )
        return restored.select("position", "card_json").orderBy("position")

    def summary(self) -> DataFrame:
        """Return each feed's restored size, newly stored data, and first earlier run it duplicates.

        Feeds are considered identical if two 64-bit checksums of their positions and digests match.
        """
        feeds = self._feeds.read()
        n_bytes = F.octet_length("card_json").alias("n_bytes")
        texts = self._archived(self._texts).select("digest", "feed", n_bytes)
        new_text_stats = lookup_join(texts, feeds, ["feed"]).groupBy(*FEED_KEY)
        new_text_stats = new_text_stats.agg(
            F.count("*").alias("n_new"), F.sum("n_bytes").alias("new_bytes")
        )
        entries = lookup_join(
            self._archived(self._entries), texts.drop("feed"), ["digest"], "left"
        )
        fingerprint = F.array(
            checksum("position", "digest"), checksum("digest", "position")
        )
        feed_stats = entries.groupBy("feed").agg(
            F.count("*").alias("n_records"),
            F.sum("n_bytes").alias("raw_bytes"),
            fingerprint.alias("content"),
        )
        content_window = Window.partitionBy("n_records", "content").orderBy("feed")
        original_run_ts = F.first("run_ts").over(
            content_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        size_columns = ["n_records", "raw_bytes", "n_new", "new_bytes"]
        return (
            feeds.groupBy(*FEED_KEY)
            .agg(F.max("feed").alias("feed"))
            .join(feed_stats, "feed")
            .join(new_text_stats, list(FEED_KEY), "left")
            .select(*FEED_KEY, *size_columns, original_run_ts.alias("same_as_run"))
            .fillna(0, size_columns)
        )

    def _new_feeds(self, records: DataFrame) -> DataFrame:
        """Return the feeds to archive, with IDs continuing from the last archived feed.

        The unpartitioned window is safe because it has only one row per feed.
        """
        archived = self._feeds.read()
        last_feed_id = archived.agg(F.max("feed")).first()[0] or 0
        archived_counts = archived.select(
            *FEED_KEY, F.col("n_landed").alias("n_archived")
        )
        landed = records.groupBy(*FEED_KEY).agg(
            F.count("*").alias("n_landed"), F.max("landed_at").alias("landed_at")
        )
        new_feeds = lookup_join(
            landed,
            archived_counts,
            FEED_KEY,
            "anti",
            F.col("n_archived") >= F.col("n_landed"),
        )
        rank = F.row_number().over(Window.orderBy("landed_at", *FEED_KEY))
        return new_feeds.select(
            *FEED_KEY, "n_landed", (last_feed_id + rank).alias("feed")
        )

    def _archived(self, table: PartitionedTable) -> DataFrame:
        """Return the rows of ``table`` that belong to committed batches."""
        committed_batches = self._feeds.read().agg(F.collect_set("batch")).first()[0]
        return table.read().filter(F.col("batch").isin(committed_batches))


def _card_json_digest() -> Column:
    return F.unhex(F.sha2("card_json", 256)).alias("digest")
