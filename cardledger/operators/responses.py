"""Validate, parse and analyze landed responses from the live search API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.json_text import (
    decode_data_list,
    extract_json_string,
    preserve_number_format,
)
from cardledger.functions.prices import cast_price, extract_usd, is_finite
from cardledger.functions.status import passes_no_error, passes_only_200
from cardledger.functions.text import search_terms
from cardledger.operators.as_of import with_price_as_of
from cardledger.schemas import SEARCH_HIT_JSON_SCHEMA
from cardledger.workspace import materialize


def validate_responses(responses: DataFrame) -> DataFrame:
    """Flag whether each HTTP status passes the download (no error) and search (200 only) checks."""
    status = F.col("http_status")
    return responses.select(
        "request_id",
        "http_status",
        passes_no_error(status).alias("passes_no_error"),
        passes_only_200(status).alias("passes_only_200"),
    )


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """Return one row per search hit, or a single ``outcome`` row for a failed or empty response.

    Duplicate deliveries are deduplicated after parsing, so that response bodies are never
    shuffled.
    """
    is_http_ok = passes_only_200(F.col("http_status"))
    body = preserve_number_format(F.col("response_body"), ["id", "name", "usd"])
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(F.col("hits").isNull(), "bad_body")
        .when(F.size("hits") == 0, "no_cards")
        .otherwise("ok")
    )
    return (
        responses.withColumn(
            "hits", evaluate_once(F.when(is_http_ok, _parse_search_hits(body)))
        )
        .withColumn("outcome", outcome)
        .select("*", F.posexplode_outer("hits").alias("pos", "hit"))
        .select(
            "request_id",
            "pos",
            "http_status",
            "outcome",
            F.col("hit.id").cast("string").alias("card_id"),
            F.col("hit.name").alias("card_name"),
            extract_usd(F.col("hit.prices")).alias("usd_text"),
        )
        .distinct()
    )


def reconcile_prices(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each price in a successful response with the logged price as of the request time."""
    quotes = (
        responses.filter(passes_only_200(F.col("http_status")))
        .select(
            "*",
            F.posexplode(_parse_search_hits(F.col("response_body"))).alias(
                "pos", "hit"
            ),
        )
        .select(
            "request_id",
            "asked_at",
            "pos",
            extract_json_string(F.col("hit.id")).alias("card_id"),
            cast_price(extract_usd(F.col("hit.prices"))).alias("search_usd"),
        )
        .filter(F.col("card_id").isNotNull() & is_finite(F.col("search_usd")))
        .distinct()
    )
    match_status = (
        F.when(F.col("usd").isNull(), "not_logged")
        .when(F.col("usd") == F.col("search_usd"), "same")
        .otherwise("different")
    )
    return with_price_as_of(materialize(quotes, "quotes"), "asked_at", log).select(
        "request_id",
        "pos",
        "card_id",
        "search_usd",
        F.col("usd").alias("logged_usd"),
        match_status.alias("verdict"),
    )


def frequent_terms(responses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return terms that occur in at least ``min_share`` of non-blank requests, with exact counts.

    Each distinct query string is tokenized only once, however often it was requested.
    """
    query_counts = (
        responses.filter(F.col("q").isNotNull())
        .groupBy("q")
        .agg(F.count_distinct("request_id").alias("n_requests"))
        .withColumn("terms", evaluate_once(search_terms(F.col("q"))))
        .filter(F.size("terms") > 0)
    )
    total_requests = query_counts.agg(F.sum("n_requests")).scalar()
    return (
        query_counts.select(F.explode("terms").alias("term"), "n_requests")
        .groupBy("term")
        .agg(F.sum("n_requests").alias("n_requests"))
        .filter(F.col("n_requests") / total_requests >= min_share)
    )


def _parse_search_hits(body: Column) -> Column:
    return decode_data_list(body, SEARCH_HIT_JSON_SCHEMA)
