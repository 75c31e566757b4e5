"""Queries that search the catalog or analyze responses from the live search API."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.prices import extract_usd
from cardledger.operators import responses, search
from cardledger.operators.catalog import feed_positions
from cardledger.operators.series import latest_prices
from cardledger.operators.service_search import search_pages
from cardledger.operators.spelling import match_names
from cardledger.reporting import write_warning_report
from cardledger.schemas import CARD_ATTRIBUTES
from cardledger.sources.tables import read_table

logger = logging.getLogger(__name__)


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog rows whose name contains all terms of a saved search.

    Terms match as case-insensitive substrings, in any order. Blank queries produce no rows and are
    written to a warning report.
    """
    queries = read_table(spark, data_dir, "search_queries")
    write_warning_report(
        logger, search.find_blank_queries(queries), "Rejected blank search"
    )
    matches = search.search_cards(read_table(spark, data_dir, "card_catalog"), queries)
    usd_text = extract_usd(F.col("prices")).alias("usd_text")
    return matches.select("query_id", "card_id", *CARD_ATTRIBUTES, usd_text)


def search_like_the_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emulate the live search API, returning filtered pages of printings in feed order with totals.

    This avoids one API request per search. The service's matching rules are undocumented, so the
    results only approximate its responses.
    """
    queries = read_table(spark, data_dir, "search_queries")
    positions = feed_positions(read_table(spark, data_dir, "feed_records"))
    return search_pages(
        read_table(spark, data_dir, "card_catalog"), queries, positions=positions
    )


def search_with_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards for each saved search, ranked by latest logged price.

    Cards with no logged price sort last. ``n_matches`` is the total match count for the search.
    """
    return search.top_matches_by_price(
        read_table(spark, data_dir, "card_catalog"),
        read_table(spark, data_dir, "search_queries"),
        latest_prices(read_table(spark, data_dir, "price_log")),
    )


def match_typed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match user-entered card names against the catalog.

    Each entry gets the closest catalog name within an edit distance of 2, ignoring case and
    spacing, or null if there is no match.
    """
    entries = read_table(spark, data_dir, "card_lists")
    matched = match_names(entries, read_table(spark, data_dir, "card_catalog"))
    return matched.select("entry_id", "matched_name", "distance")


def gate_http_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each response passes the download status check and the stricter search check.

    The checks differ on statuses such as 206 and 304, which are neither errors nor full responses.
    """
    return responses.validate_responses(read_table(spark, data_dir, "search_responses"))


def decode_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse live search responses into one row per card.

    A failed request, unparseable body or empty result produces a single row with that outcome.
    """
    return responses.parse_search_responses(
        read_table(spark, data_dir, "search_responses")
    )


def reconcile_search_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prices returned by the live search API with the price log.

    Each quote is compared with the latest logged price as of the request time. Frequent mismatches
    indicate that one snapshot per day is not enough.
    """
    search_responses = read_table(spark, data_dir, "search_responses")
    return responses.reconcile_prices(
        search_responses, read_table(spark, data_dir, "price_log")
    )


def frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that occur in at least 0.5% of searches.

    Counts are exact, and duplicate deliveries of a request are counted once.
    """
    return responses.frequent_terms(read_table(spark, data_dir, "search_responses"))
