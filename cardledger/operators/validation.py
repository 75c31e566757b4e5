"""Parsing and validation of raw feed records. Each record is parsed once, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.json_text import (
    variant_to_raw_text,
    decode_json,
    extract_json_string,
)
from cardledger.functions.prices import cast_price, extract_usd, is_finite
from cardledger.schemas import CARD_JSON_SCHEMA, CARD_KEY_TO_COLUMN, PRICES_JSON_SCHEMA

KEPT = "kept"
UNPRICED = "unpriced"
MALFORMED_JSON = "malformed_json"
NULL_PRICES = "null_prices"
MISSING_KEY = "missing_key"
BAD_PRICE = "bad_price"


def validate_cards(records: DataFrame) -> DataFrame:
    """Add the card columns, ``usd_text``, ``usd``, ``verdict`` and ``absent_key`` to each record.

    ``verdict`` is the validation status, set by the first matching rule:

    * ``malformed_json``: ``card_json``, or its non-null ``prices``, is not a JSON object.
    * ``null_prices``: ``prices`` is present but null.
    * ``unpriced``: there is no USD price. The card is skipped, even if other fields are missing.
    * ``missing_key``: a required key is absent (null is allowed); ``absent_key`` holds its name.
    * ``bad_price``: the USD price is not numeric.
    * ``kept``: the record passed all checks.
    """
    card, raw_json = F.col("card"), F.col("card_json")
    prices = _typed_prices(card)
    usd = extract_usd(prices)
    first_missing_key = F.coalesce(
        *[F.when(card[key].isNull(), key) for key in CARD_KEY_TO_COLUMN]
    )
    status = (
        F.when(card.isNull(), MALFORMED_JSON)
        .when(F.is_variant_null(card["prices"]), NULL_PRICES)
        .when(card["prices"].isNotNull() & prices.isNull(), MALFORMED_JSON)
        .when(usd.cast("string").isNull(), UNPRICED)
        .when(first_missing_key.isNotNull(), MISSING_KEY)
        .when(F.col("usd").isNull(), BAD_PRICE)
        .otherwise(KEPT)
    )
    card_columns = {
        column: variant_to_raw_text(card[key], raw_json, key)
        for key, column in CARD_KEY_TO_COLUMN.items()
    }
    return (
        _with_parsed_card(records)
        .withColumns(
            {
                **card_columns,
                "usd_text": variant_to_raw_text(usd, raw_json, "prices", "usd"),
            }
        )
        .withColumn("usd", cast_price(usd.cast("string")))
        .withColumn("verdict", status)
        .withColumn(
            "absent_key", F.when(F.col("verdict") == MISSING_KEY, first_missing_key)
        )
        .drop("card")
    )


def is_kept() -> Column:
    """Return a predicate for validated records that belong in the price history."""
    return F.col("verdict") == KEPT


def is_rejected() -> Column:
    """Return a predicate for records that failed validation. Unpriced records are not rejected."""
    return ~F.col("verdict").isin(KEPT, UNPRICED)


def parse_cards_leniently(records: DataFrame) -> DataFrame:
    """Parse records, keeping every JSON object with a string id even if other fields are missing.

    Adds ``card_id``, ``card_name`` (null unless it is a string) and ``usd`` (null unless finite).
    """
    card = F.col("card")
    usd = cast_price(extract_usd(_typed_prices(card)).cast("string"))
    columns = {
        "card_id": extract_json_string(card["id"]),
        "card_name": extract_json_string(card["name"]),
        "usd": F.when(is_finite(F.col("usd")), F.col("usd")),
    }
    parsed = _with_parsed_card(records).withColumn("usd", usd).withColumns(columns)
    return parsed.filter(F.col("card_id").isNotNull()).drop("card")


def _with_parsed_card(records: DataFrame) -> DataFrame:
    # Like ``evaluate_once``, but parses in a separate projection. Spark lowers its size estimate
    # when the wide card column is dropped, so the plan must also show the column being added.
    # Otherwise Spark underestimates the size and broadcasts arbitrarily large feeds.
    parsed = records.withColumn(
        "card", F.array(decode_json(F.col("card_json"), CARD_JSON_SCHEMA))
    )
    return parsed.withColumn("card", F.explode_outer("card"))


def _typed_prices(card: Column) -> Column:
    return F.try_variant_get(card["prices"], "$", PRICES_JSON_SCHEMA)
