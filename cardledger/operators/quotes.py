"""Extract and convert feed quotes other than the plain USD price, such as foil and euro prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.json_text import (
    DUPLICATE_KEY_MARKER,
    decode_json,
    extract_json_string,
)
from cardledger.functions.prices import cast_price, is_positive
from cardledger.operators.quantiles import exact_quantiles
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize

_MARKET_KEYS = ["day", "kind"]


def extract_other_quotes(records: DataFrame) -> DataFrame:
    """Return the ``amount`` and its ``ratio`` to USD per ``day``, card and quote ``kind``.

    Uses each card's latest record of the day, even if it has no quotes. Kinds are taken from the
    keys of its prices object. Records are projected to their quotes and partially aggregated
    before the only shuffle.
    """
    card = evaluate_once(
        decode_json(F.col("card_json"), "struct<id: variant, prices: variant>")
    )
    latest_quotes = F.max_by(
        _parse_quotes(F.col("card.prices")), F.struct("run_ts", "record_id")
    )
    return (
        records.withColumn("card", card)
        .withColumn("card_id", extract_json_string(F.col("card.id")))
        .filter(F.col("card_id").isNotNull())
        .groupBy(F.col("run_ts").cast("date").alias("day"), "card_id")
        .agg(latest_quotes.alias("quotes"))
        .select("*", F.explode("quotes").alias("kind", "amount"))
        .filter(F.col("kind") != "usd")
        .withColumn("ratio", F.col("amount") / F.col("quotes")["usd"])
        .drop("quotes")
    )


def convert_to_usd(quotes: DataFrame) -> DataFrame:
    """Add ``usual_ratio``, the exact median per day and kind, and the resulting ``implied_usd``.

    Both are null if no card has both that kind of quote and a USD price on that day.
    """
    quotes = materialize(quotes, "quotes")
    histogram = (
        quotes.dropna(subset="ratio")
        .groupBy(*_MARKET_KEYS, "ratio")
        .agg(F.count("*").alias("n"))
    )
    median_ratios = exact_quantiles(
        histogram, _MARKET_KEYS, "ratio", {"usual_ratio": 0.5}
    )
    joined = lookup_join(quotes, median_ratios, _MARKET_KEYS, "left")
    return joined.withColumn("implied_usd", F.try_divide("amount", "usual_ratio"))


def _parse_quotes(prices: Column) -> Column:
    """Parse a decoded JSON object into a map of finite, positive amounts; null for non-objects."""
    raw_amounts = F.try_variant_get(prices, "$", "map<string, string>")
    amounts = F.transform_values(raw_amounts, lambda _, text: cast_price(text))
    return F.map_filter(
        amounts,
        lambda key, amount: is_positive(amount) & ~key.startswith(DUPLICATE_KEY_MARKER),
    )
