"""Data quality queries for the price log, the feeds and the job schedule."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import feed_audit, log_audit, sketches
from cardledger.operators.identity import identity_groups
from cardledger.operators.series import daily_prices
from cardledger.sources.tables import read_table


def count_rows_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct cards in each logged run.

    A large ``row_change`` from the previous run suggests that a run was incomplete or was written
    twice.
    """
    return log_audit.compute_run_counts(read_table(spark, data_dir, "price_log"))


def broken_off_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete runs that logged far fewer cards than usual.

    A run needs to be replayed unless ``made_up`` shows that another run covered the same day.
    """
    return log_audit.find_incomplete_runs(count_rows_per_run(spark, data_dir))


def duplicate_ids_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card ids that were logged more than once in the same run.

    Ingestion intentionally keeps duplicates. One variant means harmless exact duplicates; multiple
    variants mean conflicting rows, and the price range shows how far their prices differ.
    """
    return log_audit.find_duplicate_ids(read_table(spark, data_dir, "price_log"))


def daily_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily job's attempts and logged rows for each calendar day.

    A day with no rows is ``missed`` if the job never ran, or ``not_logged`` if it ran without
    logging anything.
    """
    fetch_runs = read_table(spark, data_dir, "fetch_runs")
    return log_audit.audit_schedule(
        fetch_runs, read_table(spark, data_dir, "price_log")
    )


def card_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each card's price history, including ongoing gaps.

    Only days on which other cards were logged count, so job outages are not reported as gaps.
    """
    return log_audit.find_price_gaps(read_table(spark, data_dir, "price_log"))


def price_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier daily prices at least a factor of four above or below both adjacent prices.

    Most are misplaced decimal points. Sustained price changes are not flagged. Each row includes
    the mean of the adjacent prices as a suggested correction.
    """
    return log_audit.find_price_outliers(
        daily_prices(read_table(spark, data_dir, "price_log"))
    )


def card_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the card ids that refer to the same printing.

    Groups are connected components of ids that ever shared a set and collector number. Returns one
    row per id, with its group's smallest id and size.
    """
    return identity_groups(read_table(spark, data_dir, "price_log"))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards and names in the log by set, by week and overall.

    Row counts are exact. Distinct counts are estimates, typically within one percent.
    """
    return sketches.estimate_distinct_cards(read_table(spark, data_dir, "price_log"))


def feed_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day changes in the source feeds for each card.

    Each row marks a card as added, removed, priced, unpriced or repriced, with its old and new
    price. Only the latest record per card and day is compared.
    """
    return feed_audit.diff_daily_feeds(read_table(spark, data_dir, "feed_records"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON key and type in each run.

    Ingestion ignores unknown keys, so schema drift would otherwise go unnoticed. A key and type
    combination not seen in any earlier run is flagged as new.
    """
    return feed_audit.profile_feed_schema(read_table(spark, data_dir, "feed_records"))


def price_coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog rows with a USD price by set and rarity, including totals.

    Only rows with a USD price are logged. ``n_other_only`` counts the remaining rows that have a
    foil or EUR price.
    """
    return feed_audit.price_coverage(read_table(spark, data_dir, "card_catalog"))
