"""The typed card catalog, built from raw feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.json_text import variant_to_raw_text, decode_json
from cardledger.operators.skew import lookup_join
from cardledger.operators.validation import parse_cards_leniently
from cardledger.schemas import CARD_KEY_TO_COLUMN, CURRENCIES, TABLE_SCHEMAS
from cardledger.sources.frames import conform_to_schema

_DETAIL_COLUMN_TYPES = {
    "released_at": "date",
    "type_line": "string",
    "colors": "array<string>",
    "rules_text": "string",
}


def build_catalog(records: DataFrame) -> DataFrame:
    """Return one row per card, from the latest run that lists it, in the ``card_catalog`` schema.

    A truncated feed therefore removes no cards. Duplicates within a run resolve to the last record,
    ordered by ``position`` for records read from files and by ``record_id`` otherwise. Values of
    the wrong type become null.
    """
    order_col = "position" if "position" in records.columns else "record_id"
    latest_json = F.max(F.struct("run_ts", order_col, "card_json"))["card_json"].alias(
        "card_json"
    )
    card = F.col("card")
    card_json = F.col("card_json")

    def extract_text(*path: str) -> Column:
        value = F.try_variant_get(card, ".".join(["$", *path]), "variant")
        return variant_to_raw_text(value, card_json, *path)

    cards = (
        parse_cards_leniently(records)
        .groupBy("card_id")
        .agg(latest_json)
        .withColumn("card", evaluate_once(decode_json(card_json, "variant")))
        .withColumns(
            {
                column: extract_text(key)
                for key, column in CARD_KEY_TO_COLUMN.items()
                if key != "id"
            }
        )
        .withColumn(
            "prices",
            F.struct(
                *[extract_text("prices", name).alias(name) for name in CURRENCIES]
            ),
        )
        .withColumns(
            {
                key: F.try_variant_get(card, f"$.{key}", dtype)
                for key, dtype in _DETAIL_COLUMN_TYPES.items()
            }
        )
    )
    return conform_to_schema(cards, TABLE_SCHEMAS["card_catalog"])


def feed_positions(records: DataFrame) -> DataFrame:
    """Return each card's relative ``feed_position``, from 0 to 1, in the longest feed that lists it.

    Feeds list cards in a stable order, so positions are roughly comparable across feeds.
    """
    feed_keys = ["run_ts", "download_uri"]
    feed_stats = records.groupBy(*feed_keys).agg(
        F.count("*").alias("n_records"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
    )
    position = (F.col("record_id") - F.col("first_id")) / (
        F.col("last_id") - F.col("first_id") + 1
    )
    longest_feed = F.min(
        F.struct(-F.col("n_records"), *feed_keys, position.alias("feed_position"))
    )
    listings = lookup_join(
        parse_cards_leniently(records), F.broadcast(feed_stats), feed_keys
    )
    return listings.groupBy("card_id").agg(
        longest_feed["feed_position"].alias("feed_position")
    )
