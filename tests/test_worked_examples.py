"""Small test cases covering ties, gaps and nulls, with hand-computed expected rows."""

import json
import math

import pytest

from cardledger.models.backtest import backtest
from cardledger.models.features import compute_ratio_features
from cardledger.models.smoothing import smoothed_forecast
from cardledger.operators import (
    card_lists,
    feed_audit,
    log_audit,
    market,
    responses,
    trends,
)
from cardledger.operators.identity import stitch_series
from cardledger.operators.search import top_matches_by_price
from cardledger.operators.versions import attribute_versions, price_intervals
from tests.support import (
    assert_rows_equal,
    card_json,
    day,
    make_feed_rows,
    create_df,
    make_log_row,
    make_timestamp,
    run_row,
)


def daily(spark, by=None, **cards):
    """Build daily prices from ``card={day number: usd}``; ``by`` adds a group column set to ``g``."""
    rows = [
        (card, day(n), float(usd), "g")
        for card in cards
        for n, usd in cards[card].items()
    ]
    return create_df(
        spark, f"card_id string, day date, usd double, {by or '_'} string", rows
    ).drop("_")


def log(spark, *rows):
    return create_df(spark, "price_log", rows)


def answers(spark, *statuses_and_bodies):
    rows = [
        (n, make_timestamp(1), "bolt", *response)
        for n, response in enumerate(statuses_and_bodies)
    ]
    return create_df(spark, "search_responses", [*rows, rows[0]])


def hits(*cards):
    return json.dumps(
        {"data": [{"id": card_id, "prices": {"usd": usd}} for card_id, usd in cards]}
    )


def test_validates_response_status_codes(spark):
    statuses = [200, 206, 399, 400, 599, 600, None]
    validated_df = responses.validate_responses(
        answers(spark, *[(status, None) for status in statuses])
    )
    passing = [(200, True, True)] * 2 + [
        (status, True, False) for status in (206, 399, 600)
    ]
    failing = [(status, False, False) for status in (400, 599, None)]
    assert_rows_equal(validated_df.drop("request_id"), passing + failing)


def test_responses_are_deduplicated_and_parsed(spark):
    valid_body = '{"data": [{"id": "a", "name": "Bolt", "prices": {"usd": 1.50}}, {"prices": null}]}'
    bodies = [
        (200, valid_body),
        (206, valid_body),
        (200, valid_body[:-1]),
        (200, '{"data": {}}'),
        (200, hits()),
    ]
    null_fields = None, None, None
    assert_rows_equal(
        responses.parse_search_responses(answers(spark, *bodies)),
        [
            (0, 0, 200, "ok", "a", "Bolt", "1.50"),
            (0, 1, 200, "ok", *null_fields),
            (1, None, 206, "http_error", *null_fields),
            (2, None, 200, "bad_body", *null_fields),
            (3, None, 200, "bad_body", *null_fields),
            (4, None, 200, "no_cards", *null_fields),
        ],
    )


def test_reconciliation_uses_max_price_of_latest_run_as_of_request(spark):
    responses_df = answers(
        spark, (200, hits(("a", "2.0"), ("a", "n/a"), ("a", "1"), ("b", "3")))
    )
    log_df = log(
        spark,
        make_log_row("a", 1, 1.0),
        make_log_row("a", 1, 2.0),
        make_log_row("b", 1, 3.0, hour=9),
    )
    assert_rows_equal(
        responses.reconcile_prices(responses_df, log_df).drop("request_id", "card_id"),
        [
            (0, 2.0, 2.0, "same"),
            (2, 1.0, 2.0, "different"),
            (3, 3.0, None, "not_logged"),
        ],
    )


def test_runs_are_counted_in_chronological_order(spark):
    # As a string, the timestamp of day 29 (April 1) sorts before that of day 0.
    rows = [make_log_row(card, 0, None) for card in ("a", "a", "A", None)]
    rows += [
        make_log_row("a", 29, 1.0),
        make_log_row("a", 29, 1.0, hour=9),
        make_log_row("a", 0, 1.0, stamp="x"),
    ]
    assert_rows_equal(
        log_audit.compute_run_counts(log(spark, *rows)),
        [
            (make_timestamp(0), 4, 2, None),
            (make_timestamp(29), 1, 1, -3),
            (make_timestamp(29, 9), 1, 1, 0),
        ],
    )


def test_duplicate_id_and_schedule_audits(spark):
    log_df = log(
        spark,
        *[make_log_row("a", 0, usd) for usd in (1.0, 1.0, None)],
        make_log_row("b", 0, 1.0),
    )
    assert_rows_equal(
        log_audit.find_duplicate_ids(log_df), [(make_timestamp(0), "a", 3, 2, 1.0, 1.0)]
    )
    runs_df = create_df(
        spark, "fetch_runs", [run_row(0), run_row(2), run_row(2, 9, run_kind="retry")]
    )
    assert_rows_equal(
        log_audit.audit_schedule(runs_df, log_df),
        [
            (day(0), 1, 0, 1, 4, 2, "logged"),
            (day(1), 0, 0, 0, 0, 0, "missed"),
            (day(2), 2, 1, 0, 0, 0, "not_logged"),
        ],
    )


def test_unlogged_days_do_not_extend_or_split_price_gaps(spark):
    days_by_card = {"a": (0, 1, 3, 4, 5), "b": (0, 4), "c": (4, 5)}
    rows = [
        make_log_row(card, n, 0.0) for card in days_by_card for n in days_by_card[card]
    ] + [make_log_row("b", 1, None)]
    assert_rows_equal(
        log_audit.find_price_gaps(log(spark, *rows)),
        [("b", day(1), day(3), 2, False), ("b", day(5), day(5), 1, True)],
    )


def test_sustained_price_jump_is_not_an_outlier(spark):
    prices_df = daily(spark, a={0: 1, 5: 8, 6: 2, 7: 8}, b={0: 1, 1: 9, 2: 9})
    assert_rows_equal(
        log_audit.find_price_outliers(prices_df),
        [
            ("a", day(5), 8.0, 1.0, 2.0, "high", 1.5),
            ("a", day(6), 2.0, 8.0, 8.0, "low", 8.0),
        ],
    )


def test_trends_handle_gaps_and_tied_peaks(spark):
    prices_df = daily(spark, a={0: 4, 1: 1, 2: 4, 8: 2})
    assert_rows_equal(
        trends.summarize_prices(prices_df),
        [("a", 4, day(0), day(8), 2.0, 1.0, 4.0, day(0), 0.75)],
    )
    assert_rows_equal(
        trends.with_price_changes(prices_df).select("gap_days", "change_usd", "ratio"),
        [(None, None, None), (1, -3.0, 0.25), (1, 3.0, 4.0), (6, -2.0, 0.5)],
    )
    filled_rows = (
        trends.forward_fill_prices(prices_df, day(9))
        .orderBy("day")
        .select("usd", "age_days")
        .collect()
    )
    assert filled_rows == [
        (4, 0),
        (1, 0),
        *[(4, age) for age in range(6)],
        (2, 0),
        (2, 1),
    ]
    volatility = math.sqrt(2) * math.log(4)
    assert_rows_equal(
        trends.rolling_stats(prices_df).select(
            "n_30", "mean_7", "mean_30", "volatility_30"
        ),
        [
            (1, 4.0, 4.0, None),
            (2, 2.5, 2.5, None),
            (3, 3.0, 3.0, volatility),
            (4, 3.0, 2.75, volatility),
        ],
    )


def test_weekly_movers_exclude_low_missing_and_unchanged_prices(spark):
    cards = {
        "b": {0: 1, 7: 2},
        "a": {0: 2, 7: 4},
        "c": {0: 4, 7: 1},
        "penny": {0: 0.5, 7: 9},
    }
    prices_df = daily(spark, **cards, still={0: 3, 7: 3}, late={1: 1, 7: 9})
    assert_rows_equal(
        market.weekly_movers(prices_df).select("direction", "rank", "card_id", "ratio"),
        [("up", 1, "a", 2.0), ("up", 2, "b", 2.0), ("down", 1, "c", 0.25)],
    )


def test_price_ties_are_broken_by_smallest_card_id(spark):
    cards = {"d": {0: 4}, "c": {0: 4}, "b": {0: 1}, "a": {0: 1}}
    top_df = market.top_cards(daily(spark, "set_code", **cards), top=3).drop("set_code")
    assert_rows_equal(
        top_df, [(1, "c", 4.0, 0.4), (2, "d", 4.0, 0.8), (3, "a", 1.0, 0.9)]
    )
    cheapest_df = market.cheapest_printings(daily(spark, "card_name", **cards))
    assert_rows_equal(cheapest_df, [("g", day(0), 4, "a", 1.0, 2.5, 4.0)])


def test_set_index_is_unaffected_by_added_or_removed_cards(spark):
    prices_df = daily(
        spark, "set_code", a={0: 2, 2: 3}, b={2: 10, 4: 50}, c={3: 8, 4: 4}
    )
    assert_rows_equal(
        market.set_index(prices_df).select("day", "total_usd", "price_index"),
        [
            (day(0), 2.0, 100.0),
            (day(2), 13.0, 150.0),
            (day(3), 8.0, 150.0),
            (day(4), 54.0, 75.0),
        ],
    )


def test_reprint_impact_and_new_card_curve(spark):
    cards = {"a": {1: 1, 15: 2}, "b": {1: 8, 15: 1}, "c": {8: 5}, "d": {9: 4, 11: 1}}
    impact_df = market.reprint_impact(daily(spark, "card_name", **cards))
    assert_rows_equal(impact_df, [("g", day(8), 1, 2, 0.5)])
    curve_df = market.new_card_curve(daily(spark, "rarity", **cards), first_day=day(1))
    assert_rows_equal(curve_df, [("g", 0, 1, 1.0), ("g", 2, 1, 0.25)])


def test_feed_diff_uses_last_record_per_day(spark):
    before = {"same": "1", "gone": "2", "up": "1", "lost": "3", "found": None}
    after = [
        ("same", "9"),
        ("same", "1.0"),
        ("up", "2"),
        ("lost", "n/a"),
        ("found", "4"),
    ]
    rows = make_feed_rows(0, [card_json(*card) for card in before.items()])
    rows += make_feed_rows(
        2, [None, card_json("new", None), *[card_json(*card) for card in after]]
    )
    assert_rows_equal(
        feed_audit.diff_daily_feeds(create_df(spark, "feed_records", rows)),
        [
            (day(2), "gone", "removed", 2.0, None),
            (day(2), "up", "repriced", 1.0, 2.0),
            (day(2), "lost", "unpriced", 3.0, None),
            (day(2), "found", "priced", None, 4.0),
            (day(2), "new", "added", None, None),
        ],
    )


def test_schema_drift_and_coverage(spark):
    rows = make_feed_rows(0, ['{"id": "a"}', "{}", "[]"]) + make_feed_rows(
        1, ['{"id": "a", "id": 7}']
    )
    assert_rows_equal(
        feed_audit.profile_feed_schema(create_df(spark, "feed_records", rows)),
        [
            (make_timestamp(0), "id", "string", 1, 0.5, True),
            (make_timestamp(1), "id", "number", 1, 1.0, True),
        ],
    )
    cards = [{"prices": prices} for prices in ({"usd": "1"}, {"eur": "1"}, {}, None)]
    assert_rows_equal(
        feed_audit.price_coverage(create_df(spark, "card_catalog", cards)),
        [
            (level, None, None, 4, 1, 1, 0.25)
            for level in ("set_rarity", "set", "rarity", "total")
        ],
    )


def test_collections_are_valued_at_point_in_time_prices(spark):
    log_df = log(
        spark,
        *[make_log_row("a", n, usd) for n, usd in [(1, 1.0), (1, 2.0), (14, 9.0)]],
    )
    entries = [
        (0, 1, "a", None, 3, make_timestamp(1)),
        (1, 1, "a", None, 1, make_timestamp(1, hour=7)),
        (2, 1, "a", None, None, make_timestamp(13)),
        (3, 1, None, None, 2, make_timestamp(7)),
        (4, 1, "a", None, -1, make_timestamp(20)),
    ]
    entries = create_df(spark, "card_lists", entries)
    unpriced = [(entry_id, None, None, None) for entry_id in (1, 3)]
    priced = [
        (0, make_timestamp(1), 2.0, 6.0),
        (2, make_timestamp(1), 2.0, None),
        (4, make_timestamp(14), 9.0, -9.0),
    ]
    assert_rows_equal(card_lists.value_when_added(entries, log_df), priced + unpriced)
    weekly_df = card_lists.value_by_week(entries, log_df)
    assert_rows_equal(weekly_df, [(1, day(6), 2, 0, 8.0), (1, day(13), 3, 1, 8.0)])


def test_smoothing_updates_once_per_observation(spark):
    assert_rows_equal(
        smoothed_forecast(daily(spark, a={0: 1, 9: 4}, b={3: 5})),
        [("a", day(9), 2, 2.0, 2**1.7), ("b", day(3), 1, 5.0, 5.0)],
    )


def test_backtest_requires_seven_prices_and_a_target(spark):
    scores_df = backtest(
        daily(spark, a={n: 2**n for n in range(8)}, b=dict.fromkeys(range(7), 1))
    )
    expected_errors = {
        "last": math.log(2),
        "mean": math.log(128 / (127 / 7)),
        "trend": 0.0,
    }
    actual = {
        row.method: (row.horizon_days, row.n_cases, row.log_mae)
        for row in scores_df.collect()
    }
    assert actual == {
        method: (1, 1, pytest.approx(error, abs=1e-6))
        for method, error in expected_errors.items()
    }


def test_ratio_features_require_price_on_exact_lag_day(spark):
    features_df = compute_ratio_features(
        daily(spark, "set_code", a={0: 1, 7: 3}, b={6: 2, 7: 6})
    )
    columns = (
        "card_id",
        "day",
        "ratio_1",
        "ratio_7",
        "ratio_to_mean",
        "set_ratio_7",
        "target_usd",
    )
    assert_rows_equal(
        features_df.select(*columns),
        [
            ("a", day(0), None, None, 1.0, None, 3.0),
            ("a", day(7), None, 3.0, 1.5, 3.0, None),
            ("b", day(6), None, None, 1.0, None, None),
            ("b", day(7), 3.0, None, 1.5, 3.0, None),
        ],
    )


def test_stitched_series_uses_newest_id_per_group(spark):
    groups_df = create_df(
        spark, "card_id string, group_id string", [(card, "a") for card in "abz"]
    )
    prices_df = daily(spark, z={0: 1, 1: 2, 3: 5}, a={1: 3, 2: 3}, b={1: 4})
    assert_rows_equal(
        stitch_series(prices_df, groups_df).select("day", "card_id", "n_ids"),
        [(day(0), "z", 1), (day(1), "b", 3), (day(2), "a", 1), (day(3), "z", 1)],
    )


def test_unpriced_matches_rank_last(spark):
    cards = [{"card_id": card, "card_name": "Bolt"} for card in (*"abcdd", None)]
    latest_prices = [("d", make_timestamp(0), -1.0), ("c", make_timestamp(1), -1.0)]
    actual_df = top_matches_by_price(
        create_df(spark, "card_catalog", cards),
        create_df(spark, "search_queries", [(0, "bolt")]),
        create_df(
            spark, "card_id string, priced_at timestamp_ntz, usd double", latest_prices
        ),
        top=3,
    )
    assert_rows_equal(
        actual_df["rank", "card_id", "n_matches"],
        [(1, "c", 4), (2, "d", 4), (3, "a", 4)],
    )


def test_reverted_value_starts_new_validity_interval(spark):
    runs = [
        (0, 1.0, "s1"),
        (1, 0.5, None),
        (1, 1.0, "s1"),
        (5, 2.0, "s2"),
        (6, 1.0, "s1"),
    ]
    log_df = log(
        spark, *[make_log_row("a", n, usd, set_code=code) for n, usd, code in runs]
    )
    intervals = [
        (make_timestamp(0), make_timestamp(5)),
        (make_timestamp(5), make_timestamp(6)),
        (make_timestamp(6), None),
    ]
    assert_rows_equal(
        price_intervals(log_df),
        [
            ("a", *intervals[0], 1.0, 2),
            ("a", *intervals[1], 2.0, 1),
            ("a", *intervals[2], 1.0, 1),
        ],
    )
    assert_rows_equal(
        attribute_versions(log_df).select(
            "version", "set_code", "valid_from", "valid_to"
        ),
        [(1, "s1", *intervals[0]), (2, "s2", *intervals[1]), (3, "s1", *intervals[2])],
    )
