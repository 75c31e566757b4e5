"""Data quality checks on the source feed: daily changes, schema drift and price coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.json_text import DUPLICATE_KEY_MARKER, decode_json, json_type
from cardledger.functions.prices import extract_usd
from cardledger.operators.series import card_day_window
from cardledger.operators.skew import lookup_join
from cardledger.operators.validation import parse_cards_leniently
from cardledger.workspace import materialize


def diff_daily_feeds(records: DataFrame) -> DataFrame:
    """Return the cards added, removed, priced, unpriced or repriced between consecutive feed days."""
    latest_record = F.max(F.struct("run_ts", "record_id", "usd"))
    listings = parse_cards_leniently(records).groupBy(
        "card_id", F.col("run_ts").cast("date").alias("day")
    )
    listings = materialize(
        listings.agg(latest_record["usd"].alias("usd")), "listed_cards"
    )
    # The calendar has one row per feed day, so the unpartitioned window and broadcast stay small.
    day_window = Window.orderBy("day")
    adjacent_days = {"day_before": F.lag("day"), "day_after": F.lead("day")}
    calendar = listings.select("day").distinct()
    calendar = calendar.withColumns(
        {name: day.over(day_window) for name, day in adjacent_days.items()}
    )

    was_listed = F.lag("day").over(card_day_window()).eqNullSafe(F.col("day_before"))
    compared = listings.join(F.broadcast(calendar), "day").withColumns(
        {
            "was_listed": was_listed,
            "stays_listed": F.lead("day")
            .over(card_day_window())
            .eqNullSafe(F.col("day_after")),
            "old_usd": F.when(was_listed, F.lag("usd").over(card_day_window())),
        }
    )
    old_usd, new_usd = F.col("old_usd"), F.col("usd")
    change_type = (
        F.when(F.col("day_before").isNull(), None)
        .when(~F.col("was_listed"), "added")
        .when(old_usd.isNull() & new_usd.isNotNull(), "priced")
        .when(old_usd.isNotNull() & new_usd.isNull(), "unpriced")
        .when(old_usd != new_usd, "repriced")
    )
    removal = F.when(~F.col("stays_listed"), "removed")
    changes = F.array(
        _change_struct(F.col("day"), change_type, old_usd, new_usd),
        _change_struct(F.col("day_after"), removal, new_usd, F.lit(None)),
    )
    return compared.select(F.inline(changes)).filter(F.col("change").isNotNull())


def profile_feed_schema(records: DataFrame) -> DataFrame:
    """Count each run's records by JSON path and type, flagging the first run with each pair."""
    card = F.col("card")
    prices = F.try_variant_get(card["prices"], "$", "map<string, variant>")
    # Append a null sentinel field to each record to count the run's records in the same pass.
    fields = F.concat(
        _typed_paths(card, ""), _typed_paths(prices, "prices."), F.array(F.lit(None))
    )
    counts = materialize(
        records.withColumn(
            "card",
            evaluate_once(decode_json(F.col("card_json"), "map<string, variant>")),
        )
        .filter(card.isNotNull())
        .select("run_ts", F.inline(F.array_distinct(fields)))
        .groupBy("run_ts", "path", "json_type")
        .agg(F.count("*").alias("n_records")),
        "field_counts",
    )
    run_sizes = counts.filter(F.col("path").isNull()).select(
        "run_ts", F.col("n_records").alias("n")
    )
    field_counts = counts.filter(F.col("path").isNotNull())
    first_seen = field_counts.groupBy("path", "json_type").agg(
        F.min("run_ts").alias("first_run_ts")
    )
    profile = lookup_join(
        lookup_join(field_counts, run_sizes, ["run_ts"]),
        first_seen,
        ["path", "json_type"],
    )
    return profile.select(
        *field_counts.columns,
        (F.col("n_records") / F.col("n")).alias("share"),
        (F.col("run_ts") == F.col("first_run_ts")).alias("is_new"),
    )


def price_coverage(catalog: DataFrame) -> DataFrame:
    """Count the catalog rows with a USD price by set and rarity, including all subtotals."""
    has_usd = extract_usd(F.col("prices")).isNotNull()
    has_other_price_only = (
        ~has_usd & F.coalesce("prices.usd_foil", "prices.eur").isNotNull()
    )
    base_counts = catalog.groupBy("set_code", "rarity").agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_usd).alias("n_priced"),
        F.count_if(has_other_price_only).alias("n_other_only"),
    )
    level = F.lit(["set_rarity", "set", "rarity", "total"])[F.grouping_id()]
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_priced", "n_other_only")]
    share = F.col("n_priced") / F.col("n_rows")
    totals = base_counts.cube("set_code", "rarity").agg(level.alias("level"), *sums)
    return totals.select("level", *base_counts.columns, share.alias("priced_share"))


def _change_struct(
    day: Column, change: Column, old_usd: Column, new_usd: Column
) -> Column:
    return F.struct(
        day.alias("day"),
        "card_id",
        change.alias("change"),
        old_usd.alias("old_usd"),
        new_usd.alias("new_usd"),
    )


def _typed_paths(json_object: Column, prefix: str) -> Column:
    typed_paths = F.transform(
        F.filter(
            F.map_entries(json_object),
            lambda entry: ~entry["key"].startswith(DUPLICATE_KEY_MARKER),
        ),
        lambda entry: F.struct(
            F.concat(F.lit(prefix), entry["key"]).alias("path"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    return F.coalesce(typed_paths, F.array())
