"""Price analytics queries by card, name, set, rarity and collection."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import card_lists, identity, market, quotes, sketches, trends
from cardledger.operators.series import (
    daily_prices,
    latest_prices,
    filter_positive_prices,
    get_priced_date_range,
)
from cardledger.sources.tables import read_table


def card_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into one summary row per card.

    Includes the date coverage, the latest, minimum and maximum prices, and the maximum drawdown as
    a measure of risk.
    """
    return trends.summarize_prices(
        daily_prices(read_table(spark, data_dir, "price_log"))
    )


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from each card's previous daily price, in USD and as a ratio.

    ``gap_days`` distinguishes day-over-day changes from changes across missing days.
    """
    return trends.with_price_changes(
        daily_prices(read_table(spark, data_dir, "price_log"))
    )


def fill_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each card's price for every calendar day since its first observation.

    Charts and date joins then need no special handling for missing days. ``age_days`` is the number
    of days since the price was observed.
    """
    price_log = read_table(spark, data_dir, "price_log")
    _, last_day = get_priced_date_range(price_log)
    return trends.forward_fill_prices(daily_prices(price_log), last_day)


def stitched_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single daily price series for each printing across card ID changes.

    Returns one row per identity group and day, with the card ID that supplied the price.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return identity.stitch_series(
        daily_prices(price_log), identity.identity_groups(price_log)
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day statistics for each daily price.

    Windows are measured in calendar days, and missing days are not filled. Volatility is the
    standard deviation of the log returns between consecutive days.
    """
    return trends.rolling_stats(daily_prices(read_table(spark, data_dir, "price_log")))


def top_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 week-over-week gainers and losers for each day.

    Cards priced under $1 a week earlier are excluded, since a one-cent change would skew the ratio.
    """
    return market.weekly_movers(daily_prices(read_table(spark, data_dir, "price_log")))


def top_cards_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive cards in each set by latest price.

    The cumulative share of the set's total shows how concentrated its value is.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return market.top_cards(
        latest_prices(filter_positive_prices(price_log), by=["set_code"])
    )


def cheapest_printing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest printing of each card name on each day.

    Returns one row per exact name and day, with the minimum, median and maximum printing price.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return market.cheapest_printings(daily_prices(price_log, by=["card_name"]))


def set_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked price index for each set, with a base of 100.

    Unlike the set's total, the index is unaffected by cards being added or removed, since each link
    compares only cards priced on both days.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return market.set_index(daily_prices(price_log, by=["set_code"]))


def rarity_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact 10th, 50th, 90th and 99th percentile prices per rarity and day.

    Prices are long-tailed, so the percentiles describe a typical card better than the mean.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return market.rarity_distribution(daily_prices(price_log, by=["rarity"]))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 50th, 90th and 99th percentile prices per set and month.

    Makes a single pass over the log without deduplicating. Each estimate is an observed price with
    a rank error of at most 0.1% of the row count.
    """
    return sketches.estimate_monthly_quantiles(read_table(spark, data_dir, "price_log"))


def reprint_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of how each reprint affects existing printings of the same name.

    ``mean_ratio`` is the geometric mean of their prices one week after the reprint divided by their
    prices one week before. A value below 1 means they became cheaper.
    """
    price_log = read_table(spark, data_dir, "price_log")
    return market.reprint_impact(daily_prices(price_log, by=["card_name"]))


def new_card_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price curve of newly listed cards by rarity and days since listing.

    Each point is the median ratio to the card's initial price, which shows how long it is worth
    waiting to buy.
    """
    price_log = read_table(spark, data_dir, "price_log")
    first_day, _ = get_priced_date_range(price_log, by=["rarity"])
    return market.new_card_curve(daily_prices(price_log, by=["rarity"]), first_day)


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each collection entry at the latest logged price as of the time it was added.

    This is the entry's cost basis, so later prices never affect it. Entries with no matching price
    are retained with nulls.
    """
    entries = read_table(spark, data_dir, "card_lists")
    return card_lists.value_when_added(
        entries, read_table(spark, data_dir, "price_log")
    )


def list_value_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each collection every Sunday using point-in-time holdings and prices.

    Entries with no price yet are counted separately to distinguish a low valuation from an
    incomplete one.
    """
    entries = read_table(spark, data_dir, "card_lists")
    return card_lists.value_by_week(entries, read_table(spark, data_dir, "price_log"))


def convert_other_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the foil, EUR and other quotes omitted from the log to implied regular USD prices.

    The conversion rate is the daily median ratio across cards that have both quotes, so cards
    without a USD price also get an implied price.
    """
    return quotes.convert_to_usd(
        quotes.extract_other_quotes(read_table(spark, data_dir, "feed_records"))
    )
