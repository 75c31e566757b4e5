"""Catalog search that emulates the live search API.

The service's rules are undocumented. Its landed responses show that it ignores case and extra
whitespace, that an exact name match excludes partial matches, that it returns every printing,
priced or not, in feed order, and that it paginates results with a total count. The filters and
page size are specific to this library.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.prices import extract_usd
from cardledger.functions.text import SEPARATOR_PATTERN, normalize_name, search_terms
from cardledger.operators.search import join_on_terms
from cardledger.operators.skew import lookup_join, running_total
from cardledger.schemas import CARD_ATTRIBUTES
from cardledger.sources.frames import empty_frame
from cardledger.workspace import materialize

_FILTER_PATTERN = r"\A(set|rarity|type|color):."


def search_pages(
    catalog: DataFrame,
    queries: DataFrame,
    page_size: int = 25,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Return all printings matching each query, with their ``page`` and in-page index ``pos``.

    A token such as ``set:zq0``, ``rarity:rare``, ``type:relic`` or ``color:amber`` is a filter.
    All other tokens must occur in the name, and if they match a name exactly, partial matches
    are dropped. Printings are sorted by ``positions``, the output of ``feed_positions``. Those
    without a position come last, sorted by name, set and collector number (2 before 10).
    """
    if positions is None:
        positions = empty_frame(
            catalog.sparkSession, "card_id string, feed_position double"
        )
    printings = _tagged_printings(catalog).join(positions, "card_id", "left")
    matches = materialize(_match_printings(printings, _parse_queries(queries)), "found")
    exact_match_flags = matches.groupBy("query_id").agg(
        F.bool_or("whole_name").alias("whole_name")
    )
    matches = lookup_join(
        matches, exact_match_flags, ["query_id", "whole_name"], "left_semi"
    )
    collector_number = F.regexp_extract("collector_number", r"(\d+)\D*\z", 1).try_cast(
        "bigint"
    )
    feed_order = F.asc_nulls_last("feed_position")
    order_by = [
        feed_order,
        "searched",
        "set_code",
        collector_number,
        "collector_number",
        "card_id",
    ]
    page = F.floor(F.col("before") / page_size) + 1
    return running_total(matches, ["query_id"], order_by, F.lit(1)).select(
        "query_id",
        page.alias("page"),
        (F.col("before") % page_size).cast("int").alias("pos"),
        "card_id",
        *CARD_ATTRIBUTES,
        "usd_text",
        F.col("total").alias("total_cards"),
        (page * page_size < F.col("total")).alias("has_more"),
    )


def _tagged_printings(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by card ID and add the ``tags`` that filters match against."""
    tag_values = {
        "set": F.array("set_code"),
        "rarity": F.array("rarity"),
        "type": search_terms(F.col("type_line")),
        "color": F.coalesce("colors", F.array()),
    }
    tags = F.array_distinct(
        F.concat(*[_build_tags(key, values) for key, values in tag_values.items()])
    )
    usd_text = extract_usd(F.col("prices")).alias("usd_text")
    return (
        catalog.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.max(F.struct(*CARD_ATTRIBUTES, usd_text, tags.alias("tags"))).alias(
                "card"
            )
        )
        .select("card_id", "card.*")
        .withColumn("searched", normalize_name(F.col("card_name")))
    )


def _build_tags(key: str, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(f"{key}:"), F.lower(value)))


def _parse_queries(queries: DataFrame) -> DataFrame:
    tokens = F.array_remove(F.split(F.lower("q"), SEPARATOR_PATTERN), "")
    return queries.select(
        "query_id",
        F.filter(tokens, lambda token: ~token.rlike(_FILTER_PATTERN)).alias("terms"),
        F.filter(tokens, lambda token: token.rlike(_FILTER_PATTERN)).alias("filters"),
    )


def _match_printings(printings: DataFrame, parsed_queries: DataFrame) -> DataFrame:
    # Filter-only queries use their first filter as the join key.
    filter_only_queries = parsed_queries.filter(F.size("terms") == 0).withColumn(
        "tag", F.get("filters", 0)
    )
    tag_matches = lookup_join(
        printings.withColumn("tag", F.explode("tags")), filter_only_queries, ["tag"]
    )
    return (
        join_on_terms(printings, parsed_queries)
        .unionByName(tag_matches.drop("tag"))
        .filter(F.size(F.array_except("filters", "tags")) == 0)
        .withColumn(
            "whole_name", F.col("searched").eqNullSafe(F.array_join("terms", " "))
        )
        .drop("terms", "filters", "tags")
    )
