"""Batch name search that evaluates any number of queries in one pass over the cards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.text import search_terms
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize

# N-gram sizes for the anchor (join key). A query uses the first size that fits in its longest term.
ANCHOR_BYTES = (5, 3, 1)


def find_blank_queries(queries: DataFrame) -> DataFrame:
    """Return the queries that have no search terms and are therefore skipped."""
    return queries.filter(F.size(search_terms(F.col("q"))) == 0)


def search_cards(cards: DataFrame, queries: DataFrame) -> DataFrame:
    """Match each ``query_id`` to the cards whose name contains all terms of its ``q``.

    Terms are matched as literal substrings. Matching is case-insensitive but accent-sensitive.
    """
    tokenized_queries = queries.select(
        "query_id", search_terms(F.col("q")).alias("terms")
    )
    matches = join_on_terms(
        cards.withColumn("searched", F.lower("card_name")), tokenized_queries
    )
    return matches.select("query_id", *cards.columns)


def join_on_terms(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Join each row to the queries whose ``terms`` all occur in its ``searched`` text.

    A text can contain a term only if it contains the term's last few bytes, called the anchor.
    The search therefore runs as an equi-join between anchors and the byte n-grams of the texts,
    and the full terms are checked only on the resulting candidate pairs.
    """
    terms_with_length = F.transform(
        "terms", lambda t: F.struct(F.octet_length(t), t.alias("term"))
    )
    longest_term = F.array_max(terms_with_length)["term"].cast("binary")
    anchor_size = F.coalesce(
        *[F.when(F.length("anchor") >= n, n) for n in ANCHOR_BYTES]
    )
    keyed_queries = (
        queries.filter(F.size("terms") > 0)
        .withColumn("anchor", longest_term)
        .withColumns(
            {
                "anchor": F.substring("anchor", -anchor_size, anchor_size),
                "size": anchor_size,
            }
        )
    )

    text_bytes = F.col("bytes")
    start = F.col("start")
    width = F.col("width")
    ngrams = (
        documents.withColumn("bytes", F.col("searched").cast("binary"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.length(text_bytes))))
        .withColumn("width", F.explode(F.lit(list(ANCHOR_BYTES))))
        .filter(start + width <= F.length(text_bytes))
        .withColumn("anchor", F.substring(text_bytes, start + 1, width))
    )
    is_first_occurrence = ~F.contains(
        F.substring(text_bytes, 1, start + F.col("size") - 1), "anchor"
    )
    has_all_terms = F.forall("terms", lambda term: F.col("searched").contains(term))
    return (
        lookup_join(ngrams, keyed_queries, ["anchor"], where=is_first_occurrence)
        .withColumn("matches", evaluate_once(has_all_terms))
        .filter("matches")
        .drop("bytes", "start", "width", "anchor", "size", "matches")
    )


def top_matches_by_price(
    catalog: DataFrame, queries: DataFrame, latest_prices: DataFrame, top: int = 10
) -> DataFrame:
    """Return each query's ``top`` matching cards by latest price, with its total match count."""
    card_names = catalog.select("card_id", "card_name").filter(
        F.col("card_id").isNotNull()
    )
    matches = search_cards(card_names, queries).select("query_id", "card_id").distinct()
    matches = materialize(matches, "matches")
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc_nulls_last("usd"), "card_id"
    )
    return (
        matches.join(latest_prices, "card_id", "left")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .join(
            matches.groupBy("query_id").agg(F.count("*").alias("n_matches")), "query_id"
        )
        .select("query_id", "rank", "card_id", "usd", "priced_at", "n_matches")
    )
