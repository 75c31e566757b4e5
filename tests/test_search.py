"""Tests for card search and fuzzy name matching, checked against brute-force results."""

import itertools
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from cardledger.operators.catalog import feed_positions
from cardledger.operators.responses import parse_search_responses
from cardledger.operators.search import search_cards
from cardledger.operators.service_search import search_pages
from cardledger.operators.spelling import (
    SHORT_NAME_LENGTH,
    candidate_pairs,
    match_names,
)
from cardledger.plans import ingestion, searches
from cardledger.sources.tables import read_table
from tests.support import assert_rows_equal, create_df, append_input_file, settings

LETTERS = "abé\U0001f702"


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_nearest_names(entries, names):
    def normalize(text):
        return re.sub("[ \t\r\n]+", " ", (text or "").lower()).strip(" ")

    known_names = {normalize(name) for name in names} - {""}
    nearest = {"": (None, None)}
    for typed_name in {normalize(text) for _, text in entries} - {""}:
        candidates = [
            name for name in known_names if abs(len(name) - len(typed_name)) <= 2
        ]
        distance, name = min(
            ((edit_distance(typed_name, name), name) for name in candidates),
            default=(3, ""),
        )
        nearest[typed_name] = (name, distance) if distance <= 2 else (None, None)
    return [(entry_id, *nearest[normalize(text)]) for entry_id, text in entries]


def test_matches_names_within_two_edits_at_any_length(spark):
    rng = random.Random(4)
    lengths = [
        1,
        2,
        3,
        5,
        9,
        *range(SHORT_NAME_LENGTH - 3, SHORT_NAME_LENGTH + 5),
        47,
        90,
    ]
    names = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    typed_names = [None, "", " \t"]
    for name in names * 40:
        for _ in range(rng.choice([0, 1, 2, 2, 2, 3])):
            pos = rng.randrange(len(name) + 1)
            inserted, n_removed = rng.choice(
                [("", 1), (rng.choice(LETTERS), 0), (rng.choice(LETTERS), 1)]
            )
            name = name[:pos] + inserted + name[pos + n_removed :]
        typed_names.append(name.upper())
    entries = list(enumerate(typed_names))
    matched_df = match_names(
        create_df(spark, "entry_id bigint, typed_name string", entries),
        create_df(
            spark, "card_name string", [(name,) for name in [*names, *names, "", None]]
        ),
    )
    assert_rows_equal(matched_df.drop("typed_name"), find_nearest_names(entries, names))


def test_match_typed_names_returns_nearest_catalog_name(spark, data_dir):
    entries = (
        read_table(spark, data_dir, "card_lists")
        .select("entry_id", "typed_name")
        .collect()
    )
    names = [
        card.card_name for card in read_table(spark, data_dir, "card_catalog").collect()
    ]
    assert_rows_equal(
        searches.match_typed_names(spark, data_dir), find_nearest_names(entries, names)
    )


@pytest.mark.parametrize("prefix_length", [32, 200])
def test_common_prefix_does_not_cause_quadratic_candidate_growth(spark, prefix_length):
    rng = random.Random(5)
    prefix = "".join(rng.choices(string.ascii_lowercase, k=prefix_length))
    suffixes = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(300)]
    mistyped = [
        rng.choice([suffix[1:], f"{suffix[:3]}12{suffix[4:]}", f"123{suffix}"])
        for suffix in suffixes
    ]

    def count_candidates(n):
        names = [
            (prefix + suffix, suffix in suffixes)
            for suffix in suffixes[:n] + mistyped[:n]
        ]
        return candidate_pairs(
            create_df(spark, "name string, known boolean", names)
        ).count()

    assert count_candidates(300) < 2.4 * count_candidates(150)
    entries = [(entry_id, prefix + suffix) for entry_id, suffix in enumerate(mistyped)]
    matched_df = match_names(
        create_df(spark, "entry_id bigint, typed_name string", entries),
        create_df(
            spark, "card_name string", [(prefix + suffix,) for suffix in suffixes]
        ),
    )
    expected = find_nearest_names(list(enumerate(mistyped)), suffixes)
    expected = [
        (entry_id, suffix and prefix + suffix, distance)
        for entry_id, suffix, distance in expected
    ]
    assert_rows_equal(matched_df.drop("typed_name"), expected)


def test_search_finds_all_matches_with_broadcast_disabled(spark):
    rng = random.Random(6)

    def random_text(length_limit):
        return "".join(rng.choices(f"{LETTERS}AB \n", k=rng.randrange(length_limit)))

    names = [random_text(40) for _ in range(200)]
    queries = list(enumerate(random_text(9) for _ in range(200)))
    expected = [
        (query_id, name)
        for query_id, q in queries
        for name in names
        if q.split() and all(term in name.lower() for term in q.lower().split())
    ]
    cards_df = create_df(
        spark, "card_name string", [(name,) for name in [*names, None]]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            search_cards(cards_df, create_df(spark, "search_queries", queries)),
            expected,
        )


def test_blank_queries_are_logged_as_rejected(spark, odd_dir, caplog):
    searches.search_cards(spark, odd_dir)
    assert caplog.text.count("Rejected blank search") == 3


def test_paged_search_filters_sorts_and_prefers_exact_matches(spark):
    def make_card(card_id, name, collector_number, set_code="s1", **extra_columns):
        columns = {
            "card_name": name,
            "collector_number": collector_number,
            "set_code": set_code,
        }
        return {"card_id": card_id, **columns, **extra_columns}

    catalog = [
        *[
            make_card("ten", "Bolt", "10"),
            make_card("ten", "Bolt", "10"),
            make_card("two", " BOLT", "2"),
        ],
        make_card("promo", "Bolt", "P-1", "s2", colors=["Amber", None]),
        make_card("red", "Red Bolt", "1", rarity="rare", type_line="Old Relic"),
        *[make_card("nameless", None, "3", "s2"), make_card(None, "Bolt", "4")],
    ]
    expected_ids_by_query = {
        " bolt ": ["two", "ten", "promo"],
        "bol": ["two", "ten", "promo", "red"],
        "bolt red": ["red"],
        "bolt RARITY:rare": ["red"],
        "type:relic": ["red"],
        "set:s2": ["nameless", "promo"],
        "set:s2 color:amber": ["promo"],
        "bolt set:none": [],
        " ": [],
        None: [],
    }
    queries_df = create_df(spark, "search_queries", enumerate(expected_ids_by_query))
    pages_df = search_pages(
        create_df(spark, "card_catalog", catalog), queries_df, page_size=3
    )
    assert_rows_equal(
        pages_df.select(
            "query_id", "page", "pos", "card_id", "total_cards", "has_more"
        ),
        [
            (
                query_id,
                offset // 3 + 1,
                offset % 3,
                card_id,
                len(ids),
                offset < 3 < len(ids),
            )
            for query_id, ids in enumerate(expected_ids_by_query.values())
            for offset, card_id in enumerate(ids)
        ],
    )


def test_paged_search_is_consistent_with_plain_search(spark, data_dir):
    plain_rows = (
        searches.search_cards(spark, data_dir).filter("card_id IS NOT NULL").collect()
    )
    paged_rows = searches.search_like_the_service(spark, data_dir).collect()
    assert {(r.query_id, r.card_id) for r in paged_rows} <= {
        (r.query_id, r.card_id) for r in plain_rows
    }
    totals = {row.query_id: row.total_cards for row in paged_rows}
    assert totals.keys() == {row.query_id for row in plain_rows}
    offsets = sorted(
        (row.query_id, (row.page - 1) * 25 + row.pos) for row in paged_rows
    )
    assert offsets == sorted(
        (query_id, offset) for query_id, n in totals.items() for offset in range(n)
    )


def test_printing_order_matches_recorded_responses(spark, data_dir):
    responses_df = read_table(spark, data_dir, "search_responses")
    queries_df = responses_df.select(
        F.xxhash64("q").alias("query_id"), "q", "request_id"
    ).distinct()
    positions_df = feed_positions(read_table(spark, data_dir, "feed_records"))
    catalog_df = read_table(spark, data_dir, "card_catalog")
    actual_df = search_pages(
        catalog_df, queries_df.drop("request_id").distinct(), 10_000, positions_df
    )
    recorded_df = parse_search_responses(responses_df).select(
        "request_id", F.col("pos").alias("place"), "card_id"
    )
    joined = recorded_df.join(queries_df, "request_id").join(
        actual_df, ["query_id", "card_id"]
    )
    joined = (
        joined.join(positions_df, "card_id", "semi")
        .orderBy("request_id", "place")
        .collect()
    )
    pos_deltas = [
        b.pos - a.pos
        for a, b in itertools.pairwise(joined)
        if a.request_id == b.request_id
    ]
    assert len(pos_deltas) > 100
    assert sum(delta >= 0 for delta in pos_deltas) >= 0.99 * len(pos_deltas)


def test_stored_report_contains_all_rejected_prices(spark, tmp_path, caplog):
    cards = [{"card_id": f"c{i}", "prices": {"usd": "n/a"}} for i in range(5000)]
    append_input_file(tmp_path, "card_catalog", cards)
    ingestion.catalog_price_snapshot(spark, str(tmp_path))
    report_path = re.search(r"All 5000 of these are stored in (\S+)", caplog.text)[1]
    assert_rows_equal(
        spark.read.parquet(report_path), [(card["card_id"], "n/a") for card in cards]
    )
